"""Spark session helpers: sensible defaults and the shared work folder."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Local mode runs everything in the driver JVM; ignored once it is running.
    "spark.driver.memory": "8g",
}


def build_session(app: str = "ranktally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary
    folder, because a machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="ranktally-")
    sc.setCheckpointDir(folder)
    return folder


def resolved(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI: one without a scheme lies in the cluster's default file system."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return "file://" + uri[len("file:"):] if uri.startswith("file:/") and not uri.startswith("file://") else uri


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size range buckets."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


_RUN = uuid.uuid4().hex[:12]
_COUNTER = itertools.count()
_STORED: list[str] = []


def materialize(df):
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Used at fan-out points, where one intermediate table feeds several
    branches: each branch then scans the stored columns instead of
    recomputing the upstream plan, the plan handed to the optimizer stays
    short, and a lost executor costs a re-read rather than a recomputation
    from the raw tables.  The read-back carries file sizes, so adaptive
    execution can still broadcast it when it turns out small.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/ranktally-{_RUN}/t{next(_COUNTER):05d}"
    _STORED.append(path)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)


@contextmanager
def nothing_left_behind(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes inside the block when it ends.

    For jobs on data that must not outlive them.  Their results have to be
    written by then: frames that read these tables no longer work.
    """
    first = len(_STORED)
    try:
        yield
    finally:
        sc = spark.sparkContext
        while len(_STORED) > first:
            path = sc._jvm.org.apache.hadoop.fs.Path(_STORED.pop())
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def respread(df):
    """Deal the rows of an aggregated table out anew, so that a join on its key splits hot keys of the other side.

    Spark splits a hot key only where both sides of a join are shuffled for the
    join itself.  A table that was grouped by the key already lies right and
    isn't, unless it is dealt out in between.  It has one row per key, so this
    costs little.
    """
    return df.repartition(shuffle_partitions(df.sparkSession))


def never_broadcast(df):
    """``df``, whose next join is a sort-merge join.

    Spark guesses the size of a table from the files it stems from.  It doesn't
    count the rows that an array is exploded to, so it takes millions of them for
    a few megabytes, gathers them on the driver to broadcast them, and runs out
    of memory there.  The same goes for stored rows that repeat a few texts:
    they take many times more memory than their files.
    """
    return df.hint("merge")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark context.

    Steps that run pandas functions on executors refer to functions of this
    package; when it is not installed on the workers, it is zipped and added
    with ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    fd, path = tempfile.mkstemp(prefix="ranktally-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(key)
