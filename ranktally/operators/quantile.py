"""Exact, linearly interpolated quantiles without holding every value in one task.

For ``n`` sorted values ``v_0 .. v_(n-1)`` and fraction ``q``, with
``h = q (n - 1)``: ``Q = v_floor(h) + (h - floor(h)) (v_ceil(h) - v_floor(h))``.

The values are reduced to distinct values with counts and ranked with the
bucketed ranks of :mod:`ranking`, which give each distinct value its first
0-based position.  The two values covering ``floor(h)`` and ``ceil(h)`` are
then found by a filter; nothing larger than one row ever reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ranking import distinct_values, value_ranks


def exact_quantile(df: DataFrame, value: str, q: float, group_by: Sequence[str] = (),
                   n_name: str = "n", q_name: str = "q", weight: str | None = None) -> DataFrame:
    """One row per group: ``n`` non-null values and their interpolated ``q`` quantile.

    With ``weight``, each row stands for that many equal values.
    """
    keys = list(group_by)
    # The distinct values are few next to the rows; storing them once keeps the
    # input from being recomputed by each of the steps below.
    counts = materialize(distinct_values(df, value, keys, weight))
    ranks = value_ranks(counts, value, keys, ascending=True, counted=True)
    totals = ranks.groupBy(*keys).agg(F.sum("_mult").alias(n_name))
    sized = ranks.join(totals, keys) if keys else ranks.withColumn(n_name, totals.select(n_name).scalar())
    h = F.lit(float(q)) * (F.col(n_name) - 1)
    lo, hi = F.floor(h), F.ceil(h)
    first = F.col("_min") - 1
    last = first + F.col("_mult") - 1
    covers_lo = (first <= lo) & (lo <= last)
    covers_hi = (first <= hi) & (hi <= last)
    picked = sized.where(covers_lo | covers_hi).groupBy(*keys, n_name).agg(
        F.max(F.when(covers_lo, F.col(value))).alias("_vlo"),
        F.max(F.when(covers_hi, F.col(value))).alias("_vhi"),
        F.max(h - lo).alias("_frac"))
    result = picked.select(*keys, F.col(n_name).cast("long").alias(n_name),
                           (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias(q_name))
    if keys:
        return result
    # Keep the one-row shape even when there are no values: q is then null.
    return counts.agg(F.coalesce(F.sum("_mult"), F.lit(0)).cast("long").alias(n_name)) \
        .select(n_name, result.select(q_name).scalar().alias(q_name))
