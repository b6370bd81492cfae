"""A refresh after curation equals a new run, and touches nothing that didn't change."""

import pytest

from ranktally.plans import curation
from ranktally.plans.curation import CuratedOutputs
from ranktally.plans.leaderboard import ALBUM_KEY, ENTRIES_FULL_COLUMNS
from ranktally.plans.poll import Poll

from .compare import same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def assert_equal(outputs, poll):
    for got, expected in ((outputs.entries_full(), poll.entries_full.select(*ENTRIES_FULL_COLUMNS)), (outputs.album_stats_final(), poll.album_stats_final)):
        ok, why = same_rows(rows(got.select(*expected.columns)), rows(expected))
        assert ok, why


@pytest.fixture
def poll(spark, small):
    return Poll.read(spark, small)


def test_refresh_equals_a_new_run(spark, poll, tmp_path):
    """The later catalogue lacks some rows, files others anew and moves one album to another country."""
    before = Poll(poll.ballots, poll.catalogue.where("row_id % 3 <> 0"), poll.taxonomy)
    after = Poll(poll.ballots, poll.catalogue.where("row_id % 7 <> 1").withColumn("origin", curation.F.expr("if(row_id = 9, 'XX', origin)")), poll.taxonomy)
    outputs = CuratedOutputs(spark, str(tmp_path))
    outputs.save(before)
    assert_equal(outputs, before)
    compared = {tuple(r[:4]): tuple(r[4:]) for r in outputs.refresh_and_compare(after.albums).collect()}
    assert_equal(outputs, after)
    standing = [{tuple(r[c] for c in ALBUM_KEY): (r["nb_votes"], r["rank"]) for r in p.album_stats_final.collect()} for p in (before, after)]
    assert compared == {key: (*standing[0].get(key, (None, None)), *standing[1].get(key, (None, None))) for key in standing[0] | standing[1]}


def test_only_changed_spellings_are_rewritten(spark, poll, tmp_path):
    outputs = CuratedOutputs(spark, str(tmp_path))
    outputs.save(poll)
    entry = poll.entries_full.where("album is null").first()["entry"]
    files = lambda: {(r[0], r[1]) for r in outputs.votes.newest("entries_full", "bucket").select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}
    first, batches = files(), outputs.votes.batches()
    assert not outputs.refresh(poll.albums)  # nothing new is filed
    assert files() == first and outputs.votes.batches() == batches and len(outputs.store.versions("album_stats_final")) == 1
    filed = poll.catalogue.unionByName(spark.createDataFrame([(10**9, entry, "New Album", "doom metal", "NO")], poll.catalogue.schema))
    genre = poll.taxonomy.first()["genre"]
    later = Poll(poll.ballots, filed.withColumn("genre", curation.F.expr(f"if(row_id = {10**9}, '{genre}', genre)")), poll.taxonomy)
    assert outputs.refresh(later.albums)
    assert_equal(outputs, later)
    assert len(first - files()) == 1 == len(files() - first)  # the one bucket that has the spelling
