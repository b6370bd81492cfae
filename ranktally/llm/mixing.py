"""Mixing sources to target weights along a curriculum.

Every source has a weight at the start and at the end of training, and the
weight moves evenly from one to the other.  Its integral is the share of the
source, and, for a document at some place in its source's line, the moment at
which the demand for the source has grown that far is the moment at which the
document is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 20_000


def count_words(text: str | Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _line(source: Column) -> Column:
    """The source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """(line, source_size, start, end, target) per source.

    The targets share ``share`` times the size of all sources by mean weight.
    None exceeds ``most`` times its source; what is left over goes to the
    others by weight.  With sources sorted by how little weight they bear,
    the amount per weight that is left when the first of them are full rises
    until all that will be full are; its peak is the level that all others get.
    """
    by_source = sizes.groupBy("line").agg(F.sum("size").alias("source_size")).join(weights, "line") \
        .withColumn("weight", (F.col("start") + F.col("end")) / 2).withColumn("limit", most * F.col("source_size"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "line")  # a row a source
    return by_source \
        .withColumn("total", share * F.sum("source_size").over(everything)) \
        .withColumn("full", F.sum("limit").over(order) - F.col("limit")) \
        .withColumn("bearing", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))) \
        .withColumn("level", F.max((F.col("total") - F.col("full")) / F.col("bearing")).over(everything)) \
        .select("line", "source_size", "start", "end", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def _moment(start: Column, end: Column, part: Column) -> Column:
    """When, from 0 to 1, a weight that moves from ``start`` to ``end`` has met ``part`` of its whole demand."""
    turn = end - start
    return F.when(turn == 0, part).otherwise((F.sqrt(start * start + turn * (start + end) * part) - start) / turn)


def mix(df: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, key: str = "doc_id", text: str = "text",
        source: str = "source", seed: int = 0) -> DataFrame:
    """Decide how often and when each document is trained on.

    ``weights`` has (source, start, end): positive weights at both ends of
    training; sources that it lacks are left out of the result, and null is a
    source like others.  Returns (key, source, size, source_size, target,
    positions): the size in words, and a sorted array with the moment, from 0
    to 1, of each time the document is taken.  The rows are range-sorted by the
    first of these moments, so the table and the files written from it follow
    the curriculum; documents that are never taken come last.

    Documents of a source stand in a line, ordered by a hash of key and
    ``seed``, and are taken from its start until the target is met, beginning
    again at its end; the last one is taken if more than half of it is wanted.
    So each source misses its target by half a document at most, and equal
    input gives an equal mix.  Rows that share a key are documents of their
    own; which of them comes first is open.  Empty documents are never taken.
    """
    sizes = materialize(df.select(df[key].alias("key"), df[source].alias("source"), _line(df[source]).alias("line"),
                                  count_words(df[text]).alias("size")).withColumn("hash", F.xxhash64("key", F.lit(seed))))
    wanted = weights.select(_line(weights["source"]).alias("line"), F.col("start").cast("double"), F.col("end").cast("double"))
    goals = materialize(targets(sizes, wanted, share, most))
    # A line is walked in buckets, each of which knows what stands before it.
    buckets = max(1, sizes.count() // BUCKET_ROWS)
    lines = sizes.withColumn("bucket", F.floor((F.col("hash") / 2.0**64 + 0.5) * buckets).cast("long"))
    before = lines.groupBy("line", "bucket").agg(F.sum("size").alias("held")) \
        .withColumn("before", F.sum("held").over(Window.partitionBy("line").orderBy("bucket")) - F.col("held")) \
        .join(goals, "line").drop("held")
    within = Window.partitionBy("line", "bucket").orderBy("hash", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.col("inside") - F.col("size") / 2
    rounds = F.when((F.col("size") > 0) & (middle < F.col("target")),
                    F.sequence(F.lit(0), F.ceil((F.col("target") - middle) / F.col("source_size")).cast("int") - 1)).otherwise(F.array())
    moment = lambda i: _moment(F.col("start"), F.col("end"), (middle + i * F.col("source_size")) / F.col("target"))
    return lines.withColumn("inside", F.sum("size").over(within)).join(before, ["line", "bucket"]) \
        .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", F.transform(rounds, moment).alias("positions")) \
        .orderBy(F.array_min("positions").asc_nulls_last(), key)
