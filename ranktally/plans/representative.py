"""The leaderboard as it would stand if the poll's voters had the tastes of the whole community.

Fans of one genre family may take part in a poll far more often than others.
The lists that members keep show how common each taste really is, so votes are
weighed by how rare their voter's taste is in the poll against the community.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import ScoreRule
from ..functions.text import entry_slug
from ..operators.ranking import add_rank
from ..session import materialize, respread
from .ballots import ballot_votes
from .insights import voter_families
from .leaderboard import ALBUM_KEY


def member_families(lists: DataFrame, albums: DataFrame) -> DataFrame:
    """(username, family): the family that each member lists the most different albums of, on ties the first by name.

    Members without a name or without a filed pick are left out; repeated
    picks and lists add nothing.
    """
    picks = lists.where("username is not null").select("username", F.explode("picks").alias("pick")) \
        .select("username", entry_slug("pick").alias("entry"))
    listed = picks.join(albums.select("entry", "album", "family"), "entry").select("username", "family", "album").distinct()
    return listed.groupBy("username", "family").agg(F.count(F.lit(1)).alias("albums")) \
        .groupBy("username").agg(F.min(F.struct((-F.col("albums")).alias("albums"), "family"))["family"].alias("family"))


def family_weights(voters: DataFrame, members: DataFrame) -> DataFrame:
    """(voter_family, weight): a family's share of ``members`` over its share of ``voters``; 1 if there are no members.

    Both tables have one row a person, and the result one a family.
    """
    def people(df: DataFrame, family: str, name: str) -> DataFrame:
        return materialize(df.groupBy(F.col(family).alias("voter_family")).agg(F.count(F.lit(1)).alias(name)))

    def total(df: DataFrame, name: str) -> Column:
        return df.agg(F.coalesce(F.sum(name), F.lit(0))).scalar()

    voted, listed = people(voters, "voter_family", "voters"), people(members, "family", "members")
    everyone = total(listed, "members")
    weight = F.coalesce("members", F.lit(0)) * total(voted, "voters") / (F.col("voters") * everyone)
    return voted.join(listed, "voter_family", "left").select("voter_family", F.when(everyone == 0, 1.0).otherwise(weight).alias("weight"))


def representative_leaderboard(ballots: DataFrame, stats: DataFrame, profiles: DataFrame, lists: DataFrame, albums: DataFrame,
                               rule: ScoreRule = ScoreRule()) -> DataFrame:
    """Each leaderboard row with its score and rank as they are, and as they would be with the community's tastes.

    ``ballots`` has the current ballots, ``profiles`` the voters' scores per
    family.  Scores are added up exactly per voter family before they are
    weighed, so the result doesn't depend on the order of votes.
    """
    voters = materialize(voter_families(profiles))
    weights = family_weights(voters, member_families(lists, albums))
    # Ballots get their voter's family while they are whole; votes then only move as sums of a spelling and family.
    # The voters are dealt out anew: a name that many share is then split over tasks.
    votes = ballot_votes(ballots.join(respread(voters), "username"), rule, carry=["voter_family"])
    by_family = votes.groupBy("entry", "voter_family").agg(F.sum("_units").alias("units")) \
        .join(albums.select("entry", *ALBUM_KEY), "entry").groupBy(*ALBUM_KEY, "voter_family").agg(F.sum("units").alias("units"))
    weighed = by_family.join(weights, "voter_family").groupBy(*ALBUM_KEY) \
        .agg(F.round(F.sum(F.col("units") * F.col("weight")) / rule.unit, rule.decimals).alias("weighted_score"))
    ranked = add_rank(stats.select(*ALBUM_KEY, "total_score", "rank").join(weighed, list(ALBUM_KEY)), "weighted_score", "weighted_rank")
    return ranked.select(*ALBUM_KEY, "total_score", "rank", "weighted_score", "weighted_rank")
