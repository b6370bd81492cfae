"""Votes matched to albums, the album leaderboard and its category summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import ScoreRule, rarity, share
from ..operators.ranking import RankSpec, add_rank, add_ranks
from ..operators.shares import share_of_total
from ..session import materialize, shuffle_partitions

ALBUM_KEY = ("album", "family", "genre", "origin")
ENTRIES_FULL_COLUMNS = ("response_id", "username", "entry", "position", "score", "top_size",
                        "album", "genre", "origin", "family")
ALBUM_STATS_COLUMNS = ("album", "family", "genre", "origin", "rank", "family_rank", "genre_rank",
                       "country_rank", "total_score", "nb_votes", "avg_score", "highest_score",
                       "lowest_score", "avg_position", "best_position", "worst_position",
                       "family_weight", "rarity")


def entries_full(votes: DataFrame, albums: DataFrame) -> DataFrame:
    """Every vote with its album, genre, origin and family, null when not catalogued."""
    attrs = albums.select("entry", "album", "genre", "origin", "family")
    return votes.join(attrs, "entry", "left").select(*ENTRIES_FULL_COLUMNS, *[c for c in votes.columns if c.startswith("_")])


def _complete(df: DataFrame, columns=ALBUM_KEY):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def spelling_totals(votes: DataFrame) -> DataFrame:
    """Vote statistics per spelling: ``_n`` votes, ``_u`` score units, and score and position ranges."""
    return votes.groupBy("entry").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_units").alias("_u"),
        F.max("score").alias("_hi"), F.min("score").alias("_lo"),
        F.sum("position").alias("_pos"), F.min("position").alias("_best"), F.max("position").alias("_worst"))


def album_rows(per_entry: DataFrame, albums: DataFrame, rule: ScoreRule = ScoreRule()) -> DataFrame:
    """Vote statistics per (album, family, genre, origin), before ranks.

    Takes the votes combined per spelling (:func:`spelling_totals`), so the
    ~40 favourite albums that draw a third of all picks arrive at the
    catalogue join as a few rows instead of millions.  Totals are exact
    integer sums of score units, rounded once.
    """
    attrs = _complete(albums.select("entry", *ALBUM_KEY))
    matched = per_entry.join(attrs, "entry")
    grouped = matched.groupBy(*ALBUM_KEY).agg(
        F.sum("_n").alias("_n"), F.sum(F.col("_u").cast("decimal(38,0)")).alias("_u"),
        F.max("_hi").alias("highest_score"), F.min("_lo").alias("lowest_score"),
        F.sum("_pos").alias("_pos"), F.min("_best").alias("best_position"), F.max("_worst").alias("worst_position"))
    total = rule.total_from_units(F.col("_u"))
    nb = F.col("_n").cast("long")
    return grouped.select(
        *ALBUM_KEY,
        total.alias("total_score"),
        nb.alias("nb_votes"),
        (total / nb).alias("avg_score"),
        "highest_score", "lowest_score",
        (F.col("_pos").cast("double") / nb).alias("avg_position"),
        F.col("best_position").cast("long"), F.col("worst_position").cast("long"))


def category_stats(rows: DataFrame, category: str) -> DataFrame:
    """Total score, votes and vote share per category value, highest score first."""
    per = rows.groupBy(category).agg(F.sum("total_score").alias("total_score"),
                                     F.sum("nb_votes").cast("long").alias("nb_votes"))
    return share_of_total(per, "nb_votes", "vote_weight") \
        .select(category, "total_score", "nb_votes", "vote_weight") \
        .orderBy(F.desc("total_score"), category)


def album_measures(rows: DataFrame, family_stats: DataFrame) -> DataFrame:
    """Album rows with their family's weight and their rarity, unranked.

    Also carries ``_rarity_key`` = album votes times family votes, an exact
    integer that orders albums by rarity (ascending key = descending rarity).
    """
    fam = family_stats.select(F.col("family").alias("_fam"), F.col("vote_weight").alias("family_weight"),
                              F.col("nb_votes").alias("_family_votes"))
    out = rows.join(fam, rows["family"] == fam["_fam"], "left").drop("_fam")
    return out.withColumn("rarity", rarity(F.col("nb_votes"), F.col("family_weight"))) \
        .withColumn("_rarity_key", F.col("nb_votes") * F.col("_family_votes")).drop("_family_votes")


def album_stats_final(measures: DataFrame) -> DataFrame:
    """The leaderboard: album measures with four dense ranks."""
    out = add_ranks(measures, [RankSpec("total_score", "rank"),
                          RankSpec("total_score", "family_rank", ("family",)),
                          RankSpec("total_score", "genre_rank", ("genre",)),
                          RankSpec("total_score", "country_rank", ("origin",))])
    return out.select(*ALBUM_STATS_COLUMNS, "_rarity_key")


def album_stats_long(stats: DataFrame) -> DataFrame:
    """The leaderboard stacked: one (key, stat, value) row per album row and measure."""
    measures = [c for c in ALBUM_STATS_COLUMNS if c not in ALBUM_KEY]
    typed = stats.select(*ALBUM_KEY, *[F.col(c).cast("double").alias(c) for c in measures])
    return typed.unpivot(list(ALBUM_KEY), measures, "stat", "value")


def rank_methods(stats: DataFrame) -> DataFrame:
    """Album ranks by total score under the min, max, average and first tie methods."""
    # Stored once: the first-method numbering reads its input several times.
    base = materialize(stats.select(*ALBUM_KEY, "total_score"))
    out = add_ranks(base, [RankSpec("total_score", "rank_min", method="min"),
                           RankSpec("total_score", "rank_max", method="max"),
                           RankSpec("total_score", "rank_average", method="average")])
    out = add_rank(out, "total_score", "rank_first", method="first", tie_breakers=list(ALBUM_KEY))
    return out.select(*ALBUM_KEY, "rank_min", "rank_max", "rank_average", "rank_first").orderBy("rank_first")


def genre_share_of_family(stats: DataFrame) -> DataFrame:
    """Each genre's total score as a percentage of its family's total."""
    from ..operators.shares import share_within
    per = stats.groupBy("family", "genre").agg(F.sum("total_score").alias("total_score"))
    return share_within(per, "total_score", ["family"], "share").orderBy("family", F.desc("total_score"), "genre")


def category_union(genre: DataFrame, family: DataFrame, country: DataFrame) -> DataFrame:
    """Genre, family and country summaries appended under one schema with a kind column."""
    def tagged(df, kind, col):
        return df.select(F.lit(kind).alias("kind"), F.col(col).alias("category"),
                         "total_score", "nb_votes", "vote_weight")
    return tagged(genre, "genre", "genre").unionByName(tagged(family, "family", "family")) \
        .unionByName(tagged(country, "origin", "origin"))


def families_conformed(family_stats: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Family summary over every taxonomy family, zeros where a family has no votes."""
    families = taxonomy.select("family").distinct()
    joined = families.join(family_stats, "family", "left")
    return joined.select("family",
                         F.coalesce("total_score", F.lit(0.0)).alias("total_score"),
                         F.coalesce("nb_votes", F.lit(0)).cast("long").alias("nb_votes"),
                         F.coalesce("vote_weight", F.lit(0.0)).alias("vote_weight")) \
        .orderBy(F.desc("total_score"), "family")


def album_voter_counts(full: DataFrame) -> DataFrame:
    """Per leaderboard album row: votes, distinct voters and distinct ballots.

    Votes are dealt out once, by album and voter.  A ballot has one voter, so
    votes, ballots and voters are all counted where they then lie.
    """
    dealt = _complete(full).select(*ALBUM_KEY, "username", "response_id") \
        .repartition(shuffle_partitions(full.sparkSession), *ALBUM_KEY, "username")
    ballots = dealt.groupBy(*ALBUM_KEY, "username", "response_id").agg(F.count(F.lit(1)).alias("_n"))
    voters = ballots.groupBy(*ALBUM_KEY, "username").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_ballots"))
    return voters.groupBy(*ALBUM_KEY).agg(F.sum("_n").cast("long").alias("nb_votes"), F.count(F.lit(1)).cast("long").alias("voters"),
                                          F.sum("_ballots").cast("long").alias("ballots"))


def spelling_variants(full: DataFrame) -> DataFrame:
    """For each catalogued album, the spellings voters used: votes and distinct voters."""
    return full.where(F.col("album").isNotNull()).groupBy("album", "entry").agg(
        F.count(F.lit(1)).cast("long").alias("votes"),
        F.count_distinct("username").cast("long").alias("voters"))


def position_distribution(full: DataFrame) -> DataFrame:
    """Votes per leaderboard album row and ballot position."""
    return _complete(full).groupBy(*ALBUM_KEY, "position").agg(F.count(F.lit(1)).cast("long").alias("votes"))


def top_per_family(stats: DataFrame, k: int = 10) -> DataFrame:
    """Albums within the top ``k`` family ranks, ties included."""
    return stats.where(F.col("family_rank") <= k) \
        .select("family", "family_rank", "album", "genre", "origin", "total_score", "nb_votes") \
        .orderBy("family", "family_rank", "album", "genre", "origin")


def filter_votes(full: DataFrame) -> DataFrame:
    """Votes outside the US among each ballot's top three; a missing origin passes."""
    from ..operators.filters import Clause, filter_clauses
    return filter_clauses(full, [Clause("origin", "!=", "US"), Clause("position", "<=", 3)]) \
        .select(*ENTRIES_FULL_COLUMNS)
