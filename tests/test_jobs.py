"""Jobs, the output store and the full run: atomic versions, skip-empty, stop and resume."""

import uuid

import pytest

from ranktally.plans import jobs
from ranktally.plans.poll import Poll
from ranktally.plans.steps import ConfigError, run_steps
from ranktally.session import shared_dir
from ranktally.sources.outputs import OutputStore

from .compare import same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_store_versions_and_skips_empty(spark, tmp_path):
    store = OutputStore(spark, str(tmp_path))
    assert store.write("t", spark.range(3))
    assert store.write("t", spark.range(5))
    assert len(store.versions("t")) == 2 and store.read("t").count() == 5
    assert not store.write("t", spark.range(0))
    assert store.read("t").count() == 0
    assert not store.write("empty", spark.range(0)) and not store.has("empty")


def test_full_run_resumes_after_a_stop(spark, small, tmp_path):
    store = OutputStore(spark, str(tmp_path))
    poll = Poll.read(spark, small)
    jobs.full_run(poll, store, stop_after="album_stats")
    run = store.open_run()
    assert set(store.finished_stages(run)) == {"process_entries", "process_albums", "album_stats"}
    assert not store.has("entries_final")
    jobs.full_run(poll, store)
    assert store.open_run() is None
    for name, df in Poll.read(spark, small).outputs().items():
        assert len(store.versions(name)) == 1, name
        ok, why = same_rows(rows(store.read(name)), rows(df))
        assert ok, (name, why)


def test_steps_save_through_the_store(spark, tmp_path):
    config = {"Tables": {"t": spark.createDataFrame([("a", 1), ("a", 2), ("b", None)], "k string, v long")},
              "Steps": [{"Step": "Sum", "type": "group_compute", "input": "t", "output": "sums", "save": True,
                         "params": {"group_by": "k", "map": {"v": ["sum"]}}}]}
    with pytest.raises(ConfigError):
        run_steps(spark, config)
    store = OutputStore(spark, str(tmp_path))
    run_steps(spark, config, store)
    assert sorted(rows(store.read("sums"))) == [("a", 3), ("b", 0)]


def test_an_empty_result_hides_the_earlier_one(spark):
    store = OutputStore(spark, f"{shared_dir(spark)}/{uuid.uuid4().hex}")
    assert store.write("votes", spark.range(3)) and store.has("votes")
    assert not store.write("votes", spark.range(0)) and not store.has("votes")
    assert store.saved("votes") and store.read("votes").count() == 0
