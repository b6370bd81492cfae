"""A voter name or spelling that holds a third of all votes is spread over tasks."""

import pytest
from pyspark.sql import functions as F

from ranktally import queries as Q
from ranktally.operators.shares import share_within
from ranktally.plans.leaderboard import entries_full
from ranktally.session import respread

#: So that a small table counts as large, and one key of it as hot.
SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def votes(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL}
    for key, value in SMALL.items():
        spark.conf.set(key, value)
    yield spark.range(0, 60_000, 1, 16).select(
        F.when(F.col("id") % 3 == 0, "anonymous").otherwise(F.concat(F.lit("voter "), F.col("id") % 5000)).alias("username"),
        F.when(F.col("id") % 3 == 1, "favourite").otherwise(F.concat(F.lit("album "), F.col("id") % 5000)).alias("entry"),
        (F.col("id") % 7).alias("score"), "id", *[F.lit(0).alias(c) for c in ("response_id", "position", "top_size")])
    for key, value in before.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_shares_of_a_hot_name(votes):
    shares = share_within(votes, "score", ["username"], "share")
    assert "skew=true" in final_plan(shares)
    assert shares.where("username = 'anonymous'").agg(F.sum("share")).first()[0] == pytest.approx(100)


def test_votes_for_a_hot_spelling(votes):
    albums = votes.groupBy("entry").agg(F.first("entry").alias("album"), *[F.lit("x").alias(c) for c in ("genre", "origin", "family")])
    full = entries_full(votes, respread(albums))
    assert "skew=true" in final_plan(full)
    assert full.where("album is not null").count() == 60_000


@pytest.mark.parametrize("query", ["album_voter_counts", "family_affinity", "user_stats_by_family", "voter_family_sums"])
def test_votes_are_read_once(spark, small, query):
    plan = getattr(Q, query)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate ") == 1
