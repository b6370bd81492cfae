"""Votes and lists are moved between tasks as few times as a result needs, and as few columns."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranktally import queries as Q
from ranktally.operators.ranking import add_rank, dense_ranks_in_place
from ranktally.plans import certainty, jobs, recommend
from ranktally.plans.poll import Poll
from ranktally.session import materialize
from ranktally.sources.outputs import OutputStore


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges_of(text, rows):
    """For each line of the plan that matches ``rows``, the exchanges above it."""
    above, found = [], []
    for line in text.splitlines():
        depth = len(re.match(r"[\s:+\-]*", line)[0])
        above = [(d, t) for d, t in above if d < depth] + [(depth, line)]
        if re.search(rows, line):
            found.append([t for _, t in above if re.search(r"\bExchange", t)])
    return found


@pytest.fixture
def saved(monkeypatch):
    """The plans of all outputs that are saved, by name."""
    plans, write = {}, OutputStore.write

    def spy(self, name, df, *rest):
        plans[name] = plan(df)
        return write(self, name, df, *rest)

    monkeypatch.setattr(OutputStore, "write", spy)
    return plans


def test_votes_meet_their_albums_once(spark, small):
    assert "Generate" not in plan(Q.entries_final(spark, small))


def test_jobs_read_what_they_have(spark, small, tmp_path, saved):
    poll, store = Poll.read(spark, small), OutputStore(spark, str(tmp_path))
    jobs.process_entries(poll, store)
    jobs.user_stats(poll, store)
    assert "Generate" in saved["user_entries"] and "Generate" not in saved["entries_deduplicated"]
    assert "Join" not in saved["user_picks_ranking"]
    for name in ("entries_deduplicated", "user_picks_ranking"):
        got, expected = store.read(name), getattr(poll, name)
        assert got.count() and not got.exceptAll(expected).count() and not expected.exceptAll(got).count()


def test_ballots_get_their_voters_family_whole(spark, small, saved):
    Q.representative_leaderboard(spark, small)
    votes = exchanges_of(saved["representative_leaderboard"], "Generate posexplode")
    assert votes and not [e for above in votes for e in above if "username" in e]


def test_close_albums_move_as_arrays(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(recommend, "materialize", lambda df: plans.append(plan(df)) or materialize(df))
    listed = spark.createDataFrame([("a", 1, 0, "V"), ("a", 1, 1, "W"), ("b", 2, 0, "W")], "username string, list_id long, place int, album string")
    recommend.recommend(listed, listed.select("username", "album"), listed.select("album"))
    offered = [above for text in plans for above in exchanges_of(text, r"Generate explode\(arrays_zip")]
    assert offered == [[]]


def test_ranks_in_place(spark):
    df = materialize(spark.range(3000).select((F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(700)).alias("v")))
    assert not dense_ranks_in_place(df, "v", "r", ["g"]).exceptAll(add_rank(df, "v", "r", ["g"])).count()


def test_draws_follow_the_poisson_distribution():
    """Looked up by leading bits, the draws are those that a search of the whole number finds."""
    counts = certainty.drawn(np.arange(50_000), 20)
    assert counts.max() < certainty.UNSURE
    shares = np.bincount(counts.ravel(), minlength=12)[:5] / counts.size
    assert np.allclose(shares, np.diff(certainty._CUMULATIVE[:5], prepend=0), atol=0.002)
