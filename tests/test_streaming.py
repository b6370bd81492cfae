"""Batches merged into the current ballots, and the live leaderboard over edited responses."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ranktally.sources.schemas import BALLOTS
from ranktally.streaming import upsert, votes
from ranktally.streaming.batchlog import BatchLog


def ballots(spark, *rows):
    """Made-up ballots from (response_id, hour of arrival, voter, picks)."""
    full = [{"response_id": i, "submitted_at": "2021-04-03", "ingested_at": dt.datetime(2021, 4, 3, hour), "username": voter,
             **{f"pick_{n}": pick for n, pick in enumerate(picks, 1)}} for i, hour, voter, picks in rows]
    return spark.createDataFrame([tuple(row.get(f.name) for f in BALLOTS) for row in full], BALLOTS)


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    assert upsert.current(log) is None
    first = ballots(spark, (1, 5, "ann", "A"), (2, 5, "bob", "B"), (500_000, 5, "cy", "C"))
    assert upsert.merge_batch(log, 0, first)
    assert upsert.merge_batch(log, 1, ballots(spark, (1, 6, "ann", "D"), (2, 4, "bob", "E"), (3, 6, "dee", "F")))
    assert upsert.merge_batch(log, 2, first)  # delivered again
    assert not upsert.merge_batch(log, 2, ballots(spark, (9, 9, "eve", "G")))  # replayed
    found = upsert.current(log)
    assert {(r.response_id, r.username, r.pick_1) for r in found.collect()} == \
        {(1, "ann", "D"), (2, "bob", "B"), (3, "dee", "F"), (500_000, "cy", "C")}
    assert found.columns == BALLOTS.names
    second, = (d for d in os.listdir(tmp_path / upsert.TABLE) if d.startswith("b=000000000001"))
    assert [d for d in os.listdir(tmp_path / upsert.TABLE / second) if d.startswith("bucket=")] == ["bucket=0"]


def test_leaderboard_follows_edited_responses(spark, tmp_path):
    landing, log, checkpoint = (str(tmp_path / name) for name in ("landing", "log", "checkpoint"))
    albums = spark.createDataFrame([(x, x.upper(), "f", "g", "o") for x in "abc"], "entry string, album string, family string, genre string, origin string")
    arrivals = [ballots(spark, (1, 1, "ann", ["a", "b"]), (2, 1, "bob", ["a"])), ballots(spark, (1, 3, "ann", ["c"]), (3, 3, "cy", ["b"])),
                ballots(spark, (1, 2, "ann", ["a"]), (2, 4, None, ["a"]))]  # an older version lands late, a voter withdraws
    for number, batch in enumerate(arrivals):
        batch.coalesce(1).write.parquet(f"{landing}/{number}")
        votes.start_leaderboard_stream(spark, f"{landing}/*", log, checkpoint, albums).awaitTermination()
    assert {r.album: r.nb_votes for r in votes.live_leaderboard(spark, log, albums).collect()} == {"B": 1, "C": 1}
    assert BatchLog(spark, log).read("changes").where(F.col("_batch") == 2).where("_n > 0").isEmpty()


def test_many_small_files_are_few_batches(spark, tmp_path):
    landing, log, checkpoint = (str(tmp_path / name) for name in ("landing", "log", "checkpoint"))
    rows = ballots(spark, *[(i, 1, f"voter {i}", ["a"]) for i in range(20)])
    rows.repartition(20, "response_id").write.option("maxRecordsPerFile", 1).parquet(landing)
    votes.start_vote_stream(spark, landing, log, checkpoint).awaitTermination()
    assert BatchLog(spark, log).batches() == [0]
    assert votes.current_votes(spark, log).count() == 20
