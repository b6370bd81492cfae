"""Shares of a total: of the whole table, or of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import share
from ..session import respread


def share_of_total(df: DataFrame, column: str, name: str) -> DataFrame:
    """``100 * column / sum(column)`` over the table.

    The total is a one-row scalar subquery, computed once and attached to every
    row; no window over the whole table is involved.
    """
    total = df.agg(F.sum(column)).scalar()
    return df.withColumn(name, share(F.col(column), total))


def share_within(df: DataFrame, column: str, group_by: Sequence[str], name: str) -> DataFrame:
    """``100 * column / sum(column)`` within each group; null when that sum is null or 0.

    Group sums are aggregated with map-side combining and joined back, so a hot
    group is pre-summed before any shuffle, and the join-back splits it over
    tasks (see :func:`~ranktally.session.respread`).
    """
    keys = list(group_by)
    sums = df.groupBy(*keys).agg(F.sum(column).alias("_group_sum")) \
        .select(*[F.col(k).alias(f"_gk{i}") for i, k in enumerate(keys)], "_group_sum")
    joined = df.join(respread(sums), [df[k].eqNullSafe(F.col(f"_gk{i}")) for i, k in enumerate(keys)], "left")
    return joined.select(*[df[c] for c in df.columns],
                         share(df[column], F.col("_group_sum")).alias(name))


def share_within_few(df: DataFrame, column: str, group_by: Sequence[str], name: str) -> DataFrame:
    """:func:`share_within` for a table that has few rows in each group, such as sums.

    ``df`` is computed once instead of twice, but all rows of a group come to one task.
    """
    return df.withColumn(name, share(F.col(column), F.sum(column).over(Window.partitionBy(*group_by))))
