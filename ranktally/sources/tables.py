"""Load named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .schemas import POLL_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; with a schema, columns are checked on read.

    Nullability in the declared schema documents the table's promises; Spark
    reads every file column as nullable.
    """
    schema = schema or POLL_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
