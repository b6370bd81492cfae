"""Plan checks: the poll's core outputs run entirely inside the JVM (no Python UDFs)."""

import pytest

from ranktally.plans.poll import Poll

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["user_entries", "entries_full", "album_stats_final", "entries_final",
                                  "user_stats", "edgelord_ranking", "user_picks_ranking"])
def test_core_outputs_have_no_python(spark, small, name):
    df = Poll.read(spark, small).outputs()[name]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_votes_are_pre_aggregated_before_the_catalogue_join(spark, small):
    rows = Poll.read(spark, small).album_rows
    assert rows.count() > 0
    from ranktally.plans import leaderboard as L
    p = Poll.read(spark, small)
    plan = L.album_rows(L.spelling_totals(p.votes), p.albums)._jdf.queryExecution().optimizedPlan().toString()
    # the per-spelling aggregate sits below the join with the catalogue
    join_at = plan.find("Join Inner")
    assert join_at >= 0 and "Aggregate [entry" in plan[join_at:]


def test_vote_scan_prunes_the_comment_column(spark, small):
    plan = Poll.read(spark, small).user_entries._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scans and not any("comment" in line for line in scans)
