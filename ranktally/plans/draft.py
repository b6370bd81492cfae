"""A first draft of the catalogue: voted spellings grouped into albums without any curated list.

Spellings that differ in case, accents, punctuation or an edition suffix name
one album.  A bare title joins the album that the voters who typed it most
likely meant: the one with that title that has the most votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .learning import add_spelling_key

#: What stands between artist and title: a dash with spaces around it, or a colon.
SEPARATOR = r"\s+[-–—]\s+|\s*:\s+"


def draft_albums(votes: DataFrame) -> DataFrame:
    """(entry, album, votes) for every different ``entry`` of ``votes``.

    ``album`` is the most voted spelling of the entry's group, on ties the
    first by code point.  A spelling of punctuation alone is a group of its own.
    Votes are counted per spelling before anything else is shuffled.
    """
    counted = votes.groupBy("entry").agg(F.count(F.lit(1)).alias("votes"))
    # The title is what follows the first separator; null where there is none.
    titled = counted.withColumn("title", F.get(F.split("entry", SEPARATOR, 2), F.lit(1)))
    keyed = add_spelling_key(add_spelling_key(titled, "entry", "key"), "title", "title")
    entries = materialize(keyed.select("entry", "votes", F.coalesce(F.nullif("key", F.lit("")), "entry").alias("key"), F.nullif("title", F.lit("")).alias("title")))
    groups = materialize(entries.groupBy("key").agg(F.sum("votes").alias("votes"), F.min("title").alias("title")))
    meant = groups.where("title is not null").groupBy("title").agg(F.min(F.struct((-F.col("votes")).alias("votes"), "key"))["key"].alias("meant"))
    bare = materialize(groups.where("title is null").select(F.col("key").alias("title")).join(meant, "title")
                       .select(F.col("title").alias("key"), "meant"))
    grouped = materialize(entries.join(bare, "key", "left").select("entry", "votes", F.coalesce("meant", "key").alias("key")))
    albums = grouped.groupBy("key").agg(F.min(F.struct((-F.col("votes")).alias("votes"), "entry"))["entry"].alias("album"))
    return grouped.join(albums, "key").select("entry", "album", "votes")
