"""Merge delivered batches of responses into a current-ballots table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.ballots import current_ballots
from .batchlog import BatchLog

TABLE = "current_ballots"
IDS_TOGETHER = 1000
BUCKETS = 4096


def merge_batch(log: BatchLog, batch_id: int, batch: DataFrame, key: str = "response_id", version: str = "ingested_at") -> bool:
    """Upsert ``batch`` into the table that :func:`current` reads; False if ``batch_id`` was merged before.

    A new key is inserted; an existing key is replaced only by a row with a
    later ``version``; exact redeliveries change nothing.  The outcome does
    not depend on how the input is split into batches or in which order they
    arrive.

    The table is kept in buckets, and only those with keys of the batch are
    read and written anew.  Runs of ``IDS_TOGETHER`` neighbouring keys share a
    bucket, so a batch of new responses, which are numbered in order, touches
    few of them.  A failed merge leaves the table as it was.
    """
    if log.committed(batch_id):
        return False
    bucket = F.coalesce(F.pmod(F.floor(F.col(key) / IDS_TOGETHER), F.lit(BUCKETS)), F.lit(0)).cast("int")
    touched = [row[0] for row in batch.select(bucket).distinct().collect()]  # at most BUCKETS numbers
    before = log.newest(TABLE, "bucket", touched)
    merged = current_ballots(batch if before is None else before.unionByName(batch), key, version)
    return log.write(batch_id, {TABLE: merged.withColumn("bucket", bucket).repartition("bucket")}, by="bucket")


def current(log: BatchLog) -> DataFrame | None:
    """The merged table, one row per key (None before the first batch)."""
    return log.newest(TABLE, "bucket")
