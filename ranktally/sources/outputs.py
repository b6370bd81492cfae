"""Named outputs under a root folder, each replaced whole by an atomic commit.

A write goes to a fresh version folder ``<root>/<name>/v=<version>``; only when
it has finished is a small commit marker ``<root>/<name>/_commits/<version>``
created.  Readers take the newest committed version, so a job stopped half-way
leaves no half-written output visible, and a rerun simply commits a newer
version.  Earlier versions are left in place for the owner of the folder to
expire; a store only ever removes versions that it wrote itself.  All file
operations go through Hadoop's FileSystem API, so the root may be HDFS, an
object store or a local path.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


EMPTY = ".empty"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class OutputStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # markers ---------------------------------------------------------------
    def _touch(self, path: str, text: str = "") -> None:
        stream = self._fs.create(self._Path(path), True)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _names(self, folder: str) -> list[str]:
        if not self._exists(folder):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._Path(folder)))

    # outputs ---------------------------------------------------------------
    def versions(self, name: str) -> list[str]:
        return self._names(f"{self.root}/{name}/_commits")

    def saved(self, name: str) -> bool:
        """Whether ``name`` was ever saved, be it as an empty result."""
        return bool(self.versions(name))

    def has(self, name: str) -> bool:
        """Whether the newest version of ``name`` has rows."""
        versions = self.versions(name)
        return bool(versions) and not versions[-1].endswith(EMPTY)

    def path(self, name: str) -> str:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no committed output named {name!r} under {self.root}")
        return f"{self.root}/{name}/v={versions[-1].removesuffix(EMPTY)}"

    def read(self, name: str) -> DataFrame:
        """The newest committed version of output ``name``."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, skip_empty: bool = True) -> bool:
        """Write ``df`` as the new version of ``name``; returns whether it was committed.

        The data is computed once by the write; emptiness is checked on the
        written files.  An empty result is recorded as such: it is no output,
        but readers then get an empty table instead of an earlier version.
        """
        version = _new_version()
        target = f"{self.root}/{name}/v={version}"
        self._written.add(target)
        df.write.mode("errorifexists").parquet(target, compression="zstd")
        if skip_empty and self.spark.read.schema(df.schema).parquet(target).isEmpty():
            self._touch(f"{self.root}/{name}/_commits/{version}{EMPTY}", version)
            return False
        self._touch(f"{self.root}/{name}/_commits/{version}", version)
        return True

    def drop_earlier(self, name: str) -> list[str]:
        """Remove the earlier versions of ``name`` that this store wrote, unfinished ones included; returns the folders of all others.

        What another store or run wrote is for the owner of the folder to remove.
        """
        newest, others = self.path(name), []
        for folder in (f"{self.root}/{name}/{v}" for v in self._names(f"{self.root}/{name}") if v.startswith("v=")):
            if folder == newest:
                continue
            if folder not in self._written:
                others.append(folder)
                continue
            version = folder.rpartition("v=")[2]
            for marker in (version, version + EMPTY):
                self._fs.delete(self._Path(f"{self.root}/{name}/_commits/{marker}"), False)
            self._fs.delete(self._Path(folder), True)
        return others

    # run bookkeeping -------------------------------------------------------
    def stage_done(self, run_id: str, stage: str) -> bool:
        return self._exists(f"{self.root}/_runs/{run_id}/{stage}.done")

    def mark_stage(self, run_id: str, stage: str) -> None:
        self._touch(f"{self.root}/_runs/{run_id}/{stage}.done", stage)

    def finished_stages(self, run_id: str) -> list[str]:
        return [n[:-5] for n in self._names(f"{self.root}/_runs/{run_id}") if n.endswith(".done")]

    def open_run(self, inputs: str | None = None) -> str | None:
        """The newest run if it did not finish and, when given, had these ``inputs``."""
        runs = self._names(f"{self.root}/_runs")
        if not runs or self.stage_done(runs[-1], "complete"):
            return None
        same = inputs is None or self._exists(f"{self.root}/_runs/{runs[-1]}/inputs-{inputs}")
        return runs[-1] if same else None

    def start_run(self, inputs: str = "") -> str:
        """Open a run over the inputs that the fingerprint ``inputs`` stands for."""
        run_id = _new_version()
        self._touch(f"{self.root}/_runs/{run_id}/inputs-{inputs}", inputs)
        self._touch(f"{self.root}/_runs/{run_id}/started", run_id)
        return run_id
