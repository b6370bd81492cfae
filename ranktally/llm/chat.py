"""Chat formatting: conversations as one training text each, and back.

A message's content is a list of typed parts.  Text parts are written out;
images, audio and documents become placeholders in the order in which they
occur, and a list beside the text says what each placeholder stands for and to
how many tokens it will expand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PART = "struct<type:string,text:string,ref:string,tokens:int>"


def escape(text: Column) -> Column:
    """Text in which no control string ``<|...`` is left: a backslash goes between ``<`` and ``|``.

    One more is put where backslashes stand between the two already, so
    :func:`unescape` gives back exactly what was there.
    """
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", r"<$1")


def text_part(text: Column) -> Column:
    """A message's plain text as its only part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens")))


def format_chats(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts",
                 learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: (key, formatted, loss_spans, attachments, expanded_tokens).

    ``parts`` is an array of (type, text, ref, tokens).  ``loss_spans`` holds
    (start, end) in code points of ``formatted`` for the content of every
    message by ``learn_from``.  ``attachments`` has (type, ref, tokens) for
    each placeholder in order, ``expanded_tokens`` their sum.

    Messages are sorted by turn, null first, and within a turn by role and
    content.  A null role, text or list of parts is an empty one.  Messages
    with a null key are one conversation.  Other columns are ignored.
    """
    rows = df.select(df[key].alias("key"), df[turn].alias("turn"), F.coalesce(df[role], F.lit("")).alias("role"),
                     F.coalesce(df[parts], F.array()).cast(f"array<{PART}>").alias("parts"))

    def write(so_far, part):  # adjacent texts are escaped as one: a control string may begin in one and end in the next
        text = F.concat(so_far["text"], F.coalesce(part["text"], F.lit("")))
        placed = F.concat(so_far["done"], escape(so_far["text"]), F.lit("<|"), escape(part["type"]), F.lit("|>"))
        is_text = F.coalesce(part["type"], F.lit("text")) == "text"
        return F.struct(F.when(is_text, so_far["done"]).otherwise(placed).alias("done"), F.when(is_text, text).otherwise("").alias("text"))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    rows = rows.withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))) \
        .withColumn("content", F.aggregate("parts", nothing, write, lambda x: F.concat(x["done"], escape(x["text"])))) \
        .withColumn("attached", F.transform(F.filter("parts", lambda p: p["type"] != "text"),
                                            lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens"))))
    length = F.length("head") + F.length("content") + len(END)
    line = Window.partitionBy("key").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("at", F.sum(length).over(line) - length)
    message = F.struct("at", "head", "content", (F.col("role") == learn_from).alias("learnt"), "attached")
    start = lambda m: (m["at"] + F.length(m["head"])).cast("int")
    return rows.groupBy("key").agg(F.sort_array(F.collect_list(message)).alias("messages")).select(
        F.col("key").alias(key),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["content"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("messages", lambda m: m["learnt"]),
                    lambda m: F.struct(start(m).alias("start"), (start(m) + F.length(m["content"])).alias("end"))).alias("loss_spans"),
        F.flatten(F.transform("messages", lambda m: m["attached"])).alias("attachments")) \
        .withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]))


def read_messages(formatted: Column) -> Column:
    """The (role, text) of every message in a formatted conversation; placeholders stay in the text."""
    messages = F.split(formatted, r"<\|im_end\|>")
    half = lambda m, i: unescape(F.split(m, r"<\|im_sep\|>")[i])
    return F.transform(F.slice(messages, 1, F.size(messages) - 1),
                       lambda m: F.struct(half(F.substring(m, len(START) + 1, F.length(m)), 0).alias("role"), half(m, 1).alias("text")))


def under_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
