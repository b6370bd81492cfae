"""Report files: one workbook per group key, bundling several saved tables.

The tables are stacked into one long frame of (key, table, row as JSON),
grouped by key with ``applyInPandas`` and written from the executors, so no
report passes through the driver.  A key with many rows is split into
numbered parts, cut by row number, so every file fits a task's memory and no
row is dropped.  Each file is written under a
temporary name and moved into place, so a report is either whole or absent.
"""

from __future__ import annotations

import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, resolved, ship_package
from ..sources.workbook import encode_workbook

#: Rows of each table in one file: a task builds a file in memory.
ROWS_A_PART = 100_000
REPORT_SCHEMA = "report_key string, part int, path string, rows long, bytes long"


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in name)[:80] or "_"


def _in_parts(stacked: DataFrame, max_rows: int) -> DataFrame:
    """``stacked`` with ``_part``: at most ``max_rows`` rows of a key and table have the same one.

    Rows are numbered where they lie, so that they move only once, to their
    file.  Just the few keys that don't fit one part need the counts of rows
    in earlier partitions.
    """
    group = ["_key", "_table"]
    rows = materialize(stacked.sortWithinPartitions(*group).withColumn("_id", F.monotonically_increasing_id()))
    place = [F.shiftright("_id", 33).alias("_pid"), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local")]
    runs = rows.select(*group, *place).groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start"))
    large = runs.groupBy(*group).agg(F.sum("_n").alias("_all")).where(F.col("_all") > max_rows).select(*group)
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.join(large, group).select(*group, "_pid", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_start")).alias("_shift"))
    numbered = rows.select(*stacked.columns, *place).join(F.broadcast(shifts), [*group, "_pid"], "left")
    part = F.coalesce(F.floor((F.col("_shift") + F.col("_local")) / max_rows), F.lit(0)).cast("int")
    return numbered.select(*stacked.columns, part.alias("_part"))


def export_reports(tables: dict[str, DataFrame], key: str, target: str, prefix: str = "report",
                   max_rows: int = ROWS_A_PART) -> DataFrame:
    """Write one workbook per value of ``key`` with one sheet per table; returns what was written.

    The files land in a new ``export-<id>`` folder under ``target``.
    """
    stacked = None
    for name, df in tables.items():
        part = df.select(F.col(key).cast("string").alias("_key"), F.lit(name).alias("_table"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false",
                                   "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
                         .alias("_row"))
        stacked = part if stacked is None else stacked.unionByName(part)
    tagged = _in_parts(stacked.where(F.col("_key").isNotNull()), max_rows)
    columns = {name: list(df.columns) for name, df in tables.items()}
    # Each export goes to a folder of its own, so no earlier file is replaced.
    target = f"{resolved(stacked.sparkSession, target)}/export-{uuid.uuid4().hex[:12]}"

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        import pyarrow.fs as pafs
        report_key, part = pdf["_key"].iloc[0], int(pdf["_part"].iloc[0])
        sheets = {}
        for name, cols in columns.items():
            rows = [json.loads(r) for r in pdf.loc[pdf["_table"] == name, "_row"]]
            sheets[name] = pd.DataFrame(rows, columns=cols)
        data = encode_workbook(sheets)
        fs, base = pafs.FileSystem.from_uri(target)
        fs.create_dir(base, recursive=True)
        final = f"{base}/{prefix}-{_safe(str(report_key))}-part{part:03d}.xlsx"
        temp = f"{final}.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(temp) as out:
            out.write(data)
        fs.move(temp, final)
        return pd.DataFrame([{"report_key": report_key, "part": part, "path": final,
                              "rows": int(len(pdf)), "bytes": len(data)}])

    ship_package(tagged.sparkSession)
    written = tagged.groupBy("_key", "_part").applyInPandas(write, REPORT_SCHEMA)
    return materialize(written)
