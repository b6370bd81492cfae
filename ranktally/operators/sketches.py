"""One-pass approximate summaries: distinct counts, quantiles and heavy hitters.

Each is a mergeable summary: every task builds a small sketch of its rows and
the sketches are merged, so memory per task is bounded by the sketch size,
not by the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values (``rsd`` is its relative standard error)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("long").alias(name))


def approx_quantile(df: DataFrame, column: str, q: float, accuracy: int = 10000) -> DataFrame:
    """Exact count of non-null values and a Greenwald-Khanna quantile with rank error ``1/accuracy``."""
    return df.agg(F.count(column).cast("long").alias("n"),
                  F.percentile_approx(column, q, accuracy).alias("q"))


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep the k largest counters, each reduced by the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False)
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.0025,
                  name: str = "votes_estimate") -> DataFrame:
    """Values holding at least ``support`` of the non-null rows, found in one pass.

    Every task keeps a Misra-Gries summary of ``ceil(1/error)`` counters over
    its rows, updated batch by batch, and emits it with its row count.  The
    summaries are summed per value; each estimate then undercounts by at most
    ``error x N``.  Values with an estimate of at least ``(support - error) x N``
    are returned, so every value at ``support`` is found and none below
    ``support - 2 x error`` is.
    """
    k = max(1, int(-(-1 // error)))

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[column].dropna()
            rows += len(values)
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            counters = _misra_gries(counters, k)
        out = pd.DataFrame({"_value": counters.index.astype(object), "_count": counters.values.astype("int64"),
                            "_rows": 0})
        yield pd.concat([out, pd.DataFrame({"_value": [None], "_count": [0], "_rows": [rows]})],
                        ignore_index=True)

    ship_package(df.sparkSession)
    dtype = df.schema[column].dataType.simpleString()
    # Stored: they are small, and both the total and the result read them.
    summaries = materialize(df.select(column).mapInPandas(summarize, f"_value {dtype}, _count long, _rows long"))
    total = summaries.agg(F.sum("_rows")).scalar()
    merged = summaries.where(F.col("_value").isNotNull()).groupBy("_value").agg(F.sum("_count").alias(name))
    return merged.where(F.col(name) >= F.lit(support - error) * total) \
        .select(F.col("_value").alias(column), F.col(name).cast("long")).orderBy(F.desc(name), column)
