"""How many voters took part in any span of days, from one small summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.outputs import OutputStore

#: A sketch keeps 2**16 bytes at most, whatever the number of voters, and is off by 0.4% as a rule.
SKETCH_BITS = 16

#: The exact numbers, counted from the ballots themselves.
EXACT_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(ingested_at)::DATE, max(ingested_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM ballots
)
SELECT a.day AS first_day, b.day AS last_day, count(DISTINCT username)::BIGINT AS voters
FROM days a JOIN days b ON a.day <= b.day
LEFT JOIN (SELECT DISTINCT username, ingested_at::DATE AS day FROM ballots) v ON v.day BETWEEN a.day AND b.day
GROUP BY a.day, b.day
"""


def daily_voters(ballots: DataFrame) -> DataFrame:
    """(day, voters): a mergeable sketch of the names that delivered a ballot on each day.

    Days are summed up each by itself, so those of new days can be added to a
    saved table, and a ballot that arrives late is merged into its day.
    """
    name = F.concat(F.lit("="), "username")  # sketches skip empty text, but an empty name is a name
    return ballots.where("username is not null").groupBy(F.to_date("ingested_at").alias("day")) \
        .agg(F.hll_sketch_agg(name, F.lit(SKETCH_BITS)).alias("voters"))


def every_day(ballots: DataFrame, daily: DataFrame) -> DataFrame:
    """``daily`` with a row, without a sketch, for each day on which only nameless ballots or none came."""
    ends = ballots.agg(F.to_date(F.min("ingested_at")).alias("first"), F.to_date(F.max("ingested_at")).alias("last")).where("first is not null")
    return ends.select(F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left")


def voters_in_spans(daily: DataFrame) -> DataFrame:
    """(first_day, last_day, voters) for every pair of days in ``daily``.

    A voter of several days counts once.  From each first day on, one sketch
    grows day by day, so every span costs a single merge.
    """
    start = daily.agg(F.min("day")).scalar()
    spans = daily.select(F.explode(F.sequence(start, F.col("day"))).alias("first_day"), F.col("day").alias("last_day"), "voters")
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("voters").over(so_far)), F.lit(0)).cast("long").alias("voters"))


def save_and_answer(ballots: DataFrame, store: OutputStore) -> DataFrame:
    """Save the daily summaries as ``daily_voters`` and answer every span from them alone."""
    store.write("daily_voters", every_day(ballots, daily_voters(ballots)))
    return voters_in_spans(store.read("daily_voters"))
