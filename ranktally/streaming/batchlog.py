"""An append-only log of micro-batches with exactly-once commits."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchLog:
    """Tables appended batch by batch under ``root``; only committed batches are read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self) -> dict[int, str]:
        """Committed batch ids and the attempt that completed each (marker ``<batch>-<attempt>``)."""
        folder = self._Path(f"{self.root}/_commits")
        if not self._fs.exists(folder):
            return {}
        out: dict[int, str] = {}
        for status in self._fs.listStatus(folder):
            batch, _, attempt = str(status.getPath().getName()).partition("-")
            out.setdefault(int(batch), attempt)
        return out

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._commits()

    def batches(self) -> list[int]:
        return sorted(self._commits())

    def write(self, batch_id: int, tables: dict[str, DataFrame], by: str | None = None) -> bool:
        """Write every table of one batch, then commit; a committed batch is left as it is.

        Each attempt writes to its own folder, and the commit marker names the
        attempt that completed, so a replay after a crash never touches files
        of the earlier attempt and readers never see a partial one.  With
        ``by``, the tables are partitioned by that column for :meth:`newest`.
        """
        if self.committed(batch_id):
            return False
        attempt = uuid.uuid4().hex[:12]
        for name, df in tables.items():
            df.withColumn("_batch", F.lit(batch_id).cast("long")) \
                .write.mode("errorifexists").parquet(f"{self.root}/{name}/b={batch_id:012d}-{attempt}", partitionBy=by, compression="zstd")
        self._fs.create(self._Path(f"{self.root}/_commits/{batch_id:012d}-{attempt}"), False).close()
        return True

    def read(self, name: str, only: Collection[int] | None = None) -> DataFrame | None:
        """The committed batches of table ``name``, or ``only`` some of them; None if there are none, an error if one is lost."""
        paths = [f"{self.root}/{name}/b={b:012d}-{a}" for b, a in sorted(self._commits().items()) if only is None or b in only]
        return self.spark.read.parquet(*paths) if paths else None

    def newest(self, name: str, by: str, only: Collection[int] | None = None) -> DataFrame | None:
        """Each partition of a table written ``by`` a column, as the last batch that has it left it; None if there are none."""
        found: dict[str, str] = {}
        for batch, attempt in sorted(self._commits().items()):
            folder = f"{self.root}/{name}/b={batch:012d}-{attempt}"
            for status in self._fs.listStatus(self._Path(folder)):
                column, _, value = str(status.getPath().getName()).partition("=")
                if column == by and (only is None or int(value) in only):
                    found[value] = f"{folder}/{by}={value}"
        return self.spark.read.parquet(*found.values()).drop("_batch") if found else None
