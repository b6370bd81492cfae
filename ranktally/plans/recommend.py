"""Albums that members may like, learned from which albums stand on one list.

Albums are compared by how often they are listed together, against how often
each is listed at all.  A member is recommended the albums that stand closest to
all they list; where these are too few, the most listed albums follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import entry_slug
from ..operators.ranking import add_rank
from ..session import materialize, shuffle_partitions

#: Albums that each album passes its members on to.
NEIGHBOURS = 50
#: Added to an album's listings, so that one chance meeting of two rare albums doesn't make them close.
PRIOR_LISTINGS = 10
#: Closeness is kept in whole millionths, so that sums don't depend on the order of rows.
STEPS = 1_000_000


def listed_albums(lists: DataFrame, albums: DataFrame) -> DataFrame:
    """(username, list_id, place, album) for every pick of a named member that is filed."""
    picks = lists.where("username is not null").select("username", "list_id", F.posexplode("picks").alias("place", "pick"))
    return picks.withColumn("entry", entry_slug("pick")).join(albums.select("entry", "album"), "entry") \
        .select("username", "list_id", "place", "album")


def hide_last(listed: DataFrame, least: int = 5) -> DataFrame:
    """(username, album, hidden): distinct pairs; of members with ``least`` albums, the one picked last is hidden."""
    pairs = materialize(listed.groupBy("username", "album").agg(F.max(F.struct("list_id", "place")).alias("last")))
    last = materialize(pairs.groupBy("username").agg(F.max_by("album", "last").alias("last_album"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    return pairs.join(last, "username", "left").select("username", "album", F.coalesce(F.col("album") == F.col("last_album"), F.lit(False)).alias("hidden"))


def close_albums(known: DataFrame) -> DataFrame:
    """(album, close, weights): the albums most often listed together with each one, as two arrays.

    ``known`` has (list_id, album).  A list is as long as the form allows, so
    its pairs are few; they are counted before they are shuffled.  An album is
    paired with itself too, which counts its lists.
    """
    one_list = known.groupBy("list_id").agg(F.collect_set("album").alias("albums"))
    pairs = one_list.select(F.explode("albums").alias("album"), "albums").select("album", F.explode("albums").alias("close")) \
        .groupBy("album", "close").agg(F.count(F.lit(1)).alias("n"))
    itself = F.col("album") == F.col("close")
    nearest = Window.partitionBy("album").orderBy(F.desc(itself), F.desc("n"), "close")
    near = pairs.withColumn("r", F.row_number().over(nearest)).where(F.col("r") <= NEIGHBOURS + 1).groupBy("album").agg(
        F.max(F.when(itself, F.col("n"))).alias("lists"), F.collect_list(F.when(~itself, F.struct("close", "n"))).alias("others"))
    weight = lambda other: F.round(STEPS * other["n"] / (F.col("lists") + PRIOR_LISTINGS)).cast("int")
    return near.select("album", F.col("others.close").alias("close"), F.transform("others", weight).alias("weights"))


def recommend(listed: DataFrame, pairs: DataFrame, every_album: DataFrame, k: int = 10) -> DataFrame:
    """(username, rank, album): ``k`` albums for each member of ``pairs``, best first, none of which is among their pairs.

    ``pairs`` has the distinct (username, album) to learn from and ``listed``
    the lists; places on lists that aren't among the pairs are left out.
    ``every_album`` has all albums that may be recommended: fewer than ``k``
    are returned only when a member has no more left.  Ties go to the first
    album by name.

    Albums are numbered by name and move as numbers.  What is close to a
    member's albums moves to the member as one array an album.
    """
    names = every_album.select("album").union(pairs.select("album")).distinct()
    numbers = materialize(add_rank(names, "album", "number", method="first", ascending=True).select(F.col("album").alias("name"), F.col("number").cast("int").alias("album")))

    def numbered(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("album", "name").join(numbers, "name").drop("name")

    pairs = materialize(numbered(pairs.select("username", "album")))
    known = numbered(listed.select("username", "list_id", "album")).join(pairs, ["username", "album"], "left_semi")
    close = materialize(close_albums(known.select("list_id", "album")))
    # A member's own albums go along without a weight, and are left out where all has met.
    dealt = pairs.join(close, "album", "left").select(
        "username", F.concat(F.array("album"), F.coalesce("close", F.array().cast("array<int>"))).alias("album"),
        F.concat(F.array(F.lit(None).cast("int")), F.coalesce("weights", F.array().cast("array<int>"))).alias("weight")) \
        .repartition(shuffle_partitions(pairs.sparkSession), "username")
    scored = dealt.select("username", F.explode(F.arrays_zip("album", "weight")).alias("c")).select("username", "c.album", "c.weight") \
        .groupBy("username", "album").agg(F.sum("weight").alias("weight"), F.count_if(F.col("weight").isNull()).alias("own")).where("own = 0")
    best = Window.partitionBy("username").orderBy(F.desc("weight"), "album")
    found = materialize(scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k).select("username", "album", "rank"))
    # The most listed albums fill up the rest.  Of the first k + n, n can be the member's own.
    counted = numbered(every_album.select("album").distinct()).join(pairs.groupBy("album").agg(F.count(F.lit(1)).alias("members")), "album", "left").na.fill(0)
    popular = materialize(add_rank(counted, "members", "place", method="first", tie_breakers=["album"]).select("album", "place"))
    needy = pairs.groupBy("username").agg(F.count(F.lit(1)).alias("own")) \
        .join(found.groupBy("username").agg(F.count(F.lit(1)).alias("found")), "username", "left").na.fill(0).where(F.col("found") < k)
    more = needy.select("username", "found", F.explode(F.sequence(F.lit(1).cast("long"), F.col("own") + k)).alias("place")).join(popular, "place") \
        .join(pairs, ["username", "album"], "left_anti").join(found, ["username", "album"], "left_anti")
    filling = more.withColumn("rank", (F.col("found") + F.row_number().over(Window.partitionBy("username").orderBy("place"))).cast("long"))
    return found.select("username", "rank", "album").unionByName(filling.where(F.col("rank") <= k).select("username", "rank", "album")) \
        .join(numbers, "album").select("username", "rank", F.col("name").alias("album"))
