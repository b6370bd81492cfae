"""Catalogued votes enriched with album statistics, and voter profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import ScoreRule, edgyness, pop_score
from ..operators.quantile import exact_quantile
from ..operators.ranking import add_rank
from ..operators.shares import share_within, share_within_few

ENTRIES_FINAL_COLUMNS = ("response_id", "username", "entry", "position", "score", "top_size",
                         "album", "family", "genre", "origin", "total_score", "nb_votes", "rarity",
                         "pop_score", "edgyness", "score_weight")
POPULARITY_QUANTILE = 0.666


def albums_by_spelling(albums: DataFrame, measures: DataFrame) -> DataFrame:
    """Each catalogued spelling with every leaderboard row of its album.

    A title with two attribute sets gives a spelling two rows; an album that
    misses an attribute has no leaderboard row and gives nulls.
    """
    return albums.select("entry", "album").join(measures, "album", "left")


def popularity_threshold(per_entry: DataFrame, by_spelling: DataFrame, quantile: float = POPULARITY_QUANTILE) -> DataFrame:
    """``n`` and the exact ``quantile`` ``q`` of total score over catalogued votes.

    The votes arrive counted per spelling (``_n``), so no vote is touched again.
    """
    counted = per_entry.select("entry", "_n").join(by_spelling.select("entry", "total_score"), "entry")
    return exact_quantile(counted, "total_score", quantile, weight="_n")


def matched_votes(votes: DataFrame, by_spelling: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Catalogued votes with their album's measures: one join, no aggregate.

    What follows from a vote's own columns, such as its score, is left to
    :func:`with_popularity`, so that it isn't moved.  ``carry`` names further
    columns of ``by_spelling`` to copy onto the votes.
    """
    columns = ["album", "family", "genre", "origin", "total_score", "nb_votes", "rarity", *carry]
    return votes.select("response_id", "username", "entry", "position", "top_size").join(by_spelling.select("entry", *columns), "entry")


def with_popularity(matched: DataFrame, threshold: DataFrame, rule: ScoreRule = ScoreRule()) -> DataFrame:
    """``matched`` votes with their score, popularity and edginess."""
    pop = pop_score(F.col("score"), F.col("total_score"), threshold.select("q").scalar())
    return matched.withColumn("score", rule.score(F.col("position"), F.col("top_size"))).withColumn("pop_score", pop) \
        .withColumn("edgyness", edgyness(F.col("top_size"), F.col("pop_score")))


def popular_votes(votes: DataFrame, by_spelling: DataFrame, threshold: DataFrame, rule: ScoreRule = ScoreRule()) -> DataFrame:
    """Catalogued votes with their album's measures, popularity and edginess."""
    return with_popularity(matched_votes(votes, by_spelling), threshold, rule)


def with_score_weight(matched: DataFrame) -> DataFrame:
    """``matched`` votes with ``score_weight``, the album total's share of the voter's summed totals.

    The votes are read twice, so they should be stored.
    """
    return share_within(matched, "total_score", ["username"], "score_weight")


def entries_final(popular: DataFrame) -> DataFrame:
    """``popular_votes`` with ``score_weight``."""
    return with_score_weight(popular).select(*ENTRIES_FINAL_COLUMNS)


def _zero(c):
    return F.coalesce(c, F.lit(0.0))


def user_stats_by_family(popular: DataFrame) -> DataFrame:
    """Taste profile per (voter, family).

    ``weight`` is the share of the voter's summed album totals.  It is taken of
    the families' sums, so a name that many voters share is a row a family.
    """
    per_family = popular.groupBy("username", "family").agg(
        F.sum("total_score").alias("_album_totals"),
        _zero(F.sum("score")).alias("total_score"),
        F.count(F.lit(1)).cast("long").alias("nb_votes"),
        F.min("position").cast("long").alias("highest_place"),
        F.max("position").cast("long").alias("lowest_place"),
        _zero(F.sum("pop_score")).alias("total_popularity"),
        _zero(F.avg("edgyness")).alias("avg_edgyness"))
    return share_within_few(per_family, "_album_totals", ["username"], "weight").where(F.col("family").isNotNull()) \
        .select("username", "family", "total_score", _zero(F.col("weight")).alias("weight"), "nb_votes", "highest_place", "lowest_place",
                "total_popularity", "avg_edgyness")


def edgelord_ranking(final: DataFrame) -> DataFrame:
    """Per voter: mean edginess, summed popularity, summed and mean rarity; edgiest first."""
    return final.groupBy("username").agg(
        _zero(F.avg("edgyness")).alias("edgelord_score"),
        _zero(F.sum("pop_score")).alias("oracle_score"),
        _zero(F.sum("rarity")).alias("total_loot"),
        _zero(F.avg("rarity")).alias("avg_loot")) \
        .orderBy(F.desc("edgelord_score"), "username")


def with_rarity_rank(by_spelling: DataFrame) -> DataFrame:
    """``by_spelling`` with ``rarity_rank``, the rank of each album's rarity over the whole poll.

    Rarity is ``1 / (votes x family share)``; ranking on the exact integer
    ``album votes x family votes``, ascending, gives the same order with exact
    ties.  Every leaderboard row has votes, so a dense rank over these rows is
    the rank over the votes, and it reaches each vote with its album.
    """
    return add_rank(by_spelling, "_rarity_key", "rarity_rank", ascending=True)


def user_picks_ranking(votes: DataFrame, by_spelling: DataFrame) -> DataFrame:
    """Every catalogued vote ranked over the whole poll by its album's rarity."""
    return votes.select("response_id", "username", "position", "entry") \
        .join(with_rarity_rank(by_spelling.select("entry", "_rarity_key")).select("entry", "rarity_rank"), "entry") \
        .select("response_id", "username", "position", "rarity_rank")


def family_sums(popular: DataFrame) -> DataFrame:
    """Sum of every numeric vote measure per (voter, family).

    The sum of ``score_weight`` is the share of the families' summed album
    totals, so the votes needn't be joined to their voters' totals first.
    """
    longs = ("position", "top_size", "nb_votes")
    doubles = ("score", "total_score", "rarity", "pop_score", "edgyness")
    order = ("position", "score", "top_size", "total_score", "nb_votes", "rarity", "pop_score",
             "edgyness", "score_weight")
    aggs = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in longs}
    aggs.update({c: _zero(F.sum(c)) for c in doubles})
    sums = popular.groupBy("username", "family").agg(*[agg.alias(c) for c, agg in aggs.items()], F.sum("total_score").alias("_album_totals"))
    return share_within_few(sums, "_album_totals", ["username"], "score_weight").where(F.col("family").isNotNull()) \
        .withColumn("score_weight", _zero(F.col("score_weight"))).select("username", "family", *order)


def family_genre_fanout(profiles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each (voter, family) score repeated onto every genre of that family."""
    genres = taxonomy.select(F.col("family").alias("_family"), "genre")
    joined = profiles.select("username", "family", "total_score") \
        .join(genres, F.col("family") == F.col("_family"), "left")
    return joined.select("username", "family", "total_score", "genre")


def family_affinity(profiles: DataFrame) -> DataFrame:
    """Votes per (voter's strongest family, album family), and each cell's share of its row.

    A voter's strongest family is the one with the largest weight (ties are
    broken by a fixed rule on the family name).  The profiles have a voter's
    votes for each family, so a shared placeholder name is a handful of rows,
    not its whole vote history.
    """
    strongest = F.max_by("family", F.struct("weight", F.lit(0) - F.ascii("family"), F.col("family"))).over(Window.partitionBy("username"))
    cells = profiles.select(strongest.alias("voter_family"), F.col("family").alias("album_family"), "nb_votes") \
        .groupBy("voter_family", "album_family").agg(F.sum("nb_votes").cast("long").alias("votes"))
    return share_within_few(cells, "votes", ["voter_family"], "share")
