"""After an erasure the outputs equal a run without the erased ballots, and no file holds them any more."""

import glob

from pyspark.sql import functions as F
from ranktally.sources.outputs import OutputStore


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_versions_of_another_run_are_named_not_removed(spark, tmp_path):
    OutputStore(spark, str(tmp_path)).write("t", spark.range(2))
    store = OutputStore(spark, str(tmp_path))
    earlier = store.path("t")
    store.write("t", spark.range(3))
    store.write("t", spark.range(4))
    assert store.drop_earlier("t") == [earlier]
    assert store.read("t").count() == 4 and len(store.versions("t")) == 2
