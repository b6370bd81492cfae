"""User functions applied to a table: per table, per row, per row returning rows, per column.

Functions are looked up by name in a registry, so a declarative step can
name them.  Row functions run as Arrow-batched pandas functions with a
declared output schema; column functions are Column -> Column expressions
and stay inside Spark's code generation.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..session import ship_package

REGISTRY: dict[str, Callable] = {}


def register(name: str | None = None):
    """Decorator adding a function to the registry under ``name`` (default: its own name)."""
    def wrap(fn):
        REGISTRY[name or fn.__name__] = fn
        return fn
    return wrap


def lookup(name: str) -> Callable:
    if name not in REGISTRY:
        raise KeyError(f"no user function named {name!r}; registered: {sorted(REGISTRY)}")
    return REGISTRY[name]


def apply_table_function(df: DataFrame, name: str, **kwargs) -> DataFrame:
    """Call a registered DataFrame -> DataFrame function with keyword arguments."""
    return df.transform(lookup(name), **kwargs)


def apply_row_function(df: DataFrame, name: str, schema: str) -> DataFrame:
    """Call a registered ``pandas row batch -> pandas frame`` function on every batch of rows.

    The function receives a pandas DataFrame of rows and returns a frame with
    ``schema``: one row per input row for a row function, any number for a
    row-to-rows (table-valued) function.
    """
    fn = lookup(name)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def apply_column_function(df: DataFrame, name: str, columns: list[str] | None = None,
                          reduce: bool = False) -> DataFrame:
    """Apply a registered ``Column -> Column`` function to each column.

    As a transform, every listed column is replaced by its result; with
    ``reduce`` the function is an aggregate and the result is one row.
    """
    fn: Callable[[Column], Column] = lookup(name)
    columns = columns or df.columns
    if reduce:
        return df.agg(*[fn(F.col(c)).alias(c) for c in columns])
    return df.select(*[fn(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def reduce_columns(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value): the one value that a registered function makes of each column, by default of all number columns.

    The function gets a table with the column's values, as doubles, called
    ``value``, and returns a table with one row and column.  It may aggregate,
    rank or join them with Spark as it needs; no column has to fit one task.
    """
    fn = lookup(name)
    columns = columns or [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
    parts = [fn(df.select(F.col(c).cast("double").alias("value"))).toDF("value").select(F.lit(c).alias("column_name"), F.col("value").cast("double")) for c in columns]
    return functools.reduce(DataFrame.unionByName, parts)
