"""Spellings that are a letter or two away from a filed one.

Comparing every spelling with every other is out of the question.  But if up to
``most`` edits turn one text into another, and one of them is cut into
``most + 1`` pieces, some piece was not edited, and stands in the other text, at
most ``most`` places away.  So filed spellings are indexed by their pieces, and
each new spelling looks up those of its substrings that could be one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, never_broadcast


def _cuts(length: Column, pieces: int) -> list[tuple[Column, Column]]:
    """0-based start and size of each piece of a text of this length."""
    ends = [F.floor(length * i / pieces).cast("int") for i in range(pieces + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _pieces(entry: str, length: Column, whole: Column, shifts: range, most: int) -> list[Column]:
    """Keys (length of the filed text, number of the piece, its text) of what ``entry`` has where a filed text has its pieces."""
    return [F.when((start + shift >= 0) & (start + shift + size <= whole),
                   F.struct(length.cast("int").alias("length"), F.lit(i).alias("piece"), F.substring(F.col(entry), start + shift + 1, size).alias("text")))
            for i, (start, size) in enumerate(_cuts(length, most + 1)) for shift in shifts]


def close_spellings(wanted: DataFrame, filed: DataFrame, most: int = 2) -> DataFrame:
    """(entry, filed_entry, edits) for all pairs that are 1 to ``most`` edits apart, whatever their lengths.

    Both tables have a column ``entry``.  An edit adds, drops or replaces one
    code point.  Nulls and repeated spellings add nothing.
    """
    size = F.char_length("entry")
    index = filed.where("entry is not null").select("entry").distinct() \
        .select(F.col("entry").alias("filed_entry"), F.explode(F.array(*_pieces("entry", size, size, range(1), most))).alias("key"))
    lengths = F.explode(F.sequence(F.greatest(size - most, F.lit(0)), size + most)).alias("length")
    looked_up = wanted.where("entry is not null").select("entry").distinct().select("entry", size.alias("whole"), lengths) \
        .select("entry", F.explode(F.array_distinct(F.array_compact(F.array(
            *_pieces("entry", F.col("length"), F.col("whole"), range(-most, most + 1), most))))).alias("key"))
    # Stored, so that Spark can split a piece that many spellings share.
    index = materialize(index.select("filed_entry", "key.*"))
    met = never_broadcast(looked_up.select("entry", "key.*")).join(index, ["length", "piece", "text"])
    near = met.withColumn("edits", F.levenshtein("entry", "filed_entry", most)).where(F.col("edits") > 0)
    return near.select("entry", "filed_entry", F.col("edits").cast("long")).distinct()


def misspelt_entries(missing: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Close filed spellings of each entry that needs curation, with the entry's votes."""
    missing = materialize(missing.select("entry", "votes"))
    return close_spellings(missing, catalogue).join(missing, "entry").select("entry", "filed_entry", "edits", "votes")
