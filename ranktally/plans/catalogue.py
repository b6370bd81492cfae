"""The curated catalogue: genre families, one album row per spelling, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALBUM_COLUMNS = ("entry", "row_id", "album", "genre", "origin", "family")


def catalogue_with_family(catalogue: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every catalogue row paired with each taxonomy row of exactly the same genre.

    Genre text must match exactly (case and spaces included); a null genre
    matches nothing.  The taxonomy is a small fixed table, so Spark broadcasts
    it by its measured size; nothing forces the broadcast.
    """
    joined = catalogue.join(taxonomy, catalogue["genre"] == taxonomy["genre"], "inner")
    return joined.select(catalogue["row_id"], catalogue["entry"], catalogue["album"],
                         catalogue["genre"], catalogue["origin"], taxonomy["family"])


def albums_dedup(with_family: DataFrame) -> DataFrame:
    """One album row per spelling: the joined row with the lowest ``row_id``.

    Rows with an unknown genre have already dropped out, so a spelling whose
    first row is unusable keeps a later one.  Null spellings form one group.
    A hash-free ``min`` over a struct led by ``row_id`` picks the row with
    map-side combining.
    """
    best = with_family.groupBy("entry").agg(
        F.min(F.struct("row_id", "family", "album", "genre", "origin")).alias("_r"))
    return best.select("entry", *[F.col(f"_r.{c}").alias(c) for c in ("row_id", "album", "genre", "origin", "family")])


def entry_coverage(votes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Voted and catalogued spellings matched in full: votes and catalogue rows per spelling.

    Both sides are reduced to one row per spelling before the full outer join.
    Catalogue rows with a null spelling form their own row.
    """
    voted = votes.groupBy("entry").agg(F.count(F.lit(1)).alias("_votes"))
    filed = catalogue.groupBy(F.col("entry").alias("_entry")).agg(F.count(F.lit(1)).alias("_rows"))
    joined = voted.join(filed, voted["entry"] == filed["_entry"], "full")
    return joined.select(F.coalesce(voted["entry"], filed["_entry"]).alias("entry"),
                         F.coalesce("_votes", F.lit(0)).cast("long").alias("votes"),
                         F.coalesce("_rows", F.lit(0)).cast("long").alias("catalogue_rows"))


def needing_curation(votes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Voted spellings absent from the catalogue, with votes, voters and first arrival.

    Votes are reduced to one row per spelling (map-side combined) before the
    anti-join, so the join sees one row per spelling however hot it is.
    """
    per_entry = votes.groupBy("entry").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_distinct("username").alias("voters"),
        F.min("_ingested").alias("first_ingested"))
    filed = catalogue.where(F.col("entry").isNotNull()).select("entry").distinct()
    return per_entry.join(filed, "entry", "left_anti") \
        .select("entry", F.col("votes").cast("long"), F.col("voters").cast("long"), "first_ingested") \
        .orderBy(F.desc("votes"), "entry")
