"""Ranks over a whole table or within groups, without a single-partition window.

A plain ``Window.orderBy(value)`` sends every row to one task.  Here the
table is first reduced to its distinct ``(group, value)`` pairs with their
multiplicities (map-side partial aggregation absorbs hot values).  Distinct
values are cut into range buckets at approximate quantiles, ranked inside
each ``(group, bucket)`` in parallel, and shifted by the counts of all
earlier buckets, which form a table of at most ``groups x buckets`` rows.
The ranks are joined back on ``(group, value)``.

Tie methods follow the usual definitions: ``dense`` (1, 1, 2), ``min``
(1, 1, 3), ``max`` (2, 2, 3), ``average`` (1.5, 1.5, 3) and ``first``
(1, 2, 3, ties broken by extra order columns).  A null value, or a null in a
group key, gets a null rank and takes no rank value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, shuffle_partitions

METHODS = ("dense", "min", "max", "average", "first")
_LOW_BITS = (1 << 33) - 1


def _order(col: str | Column, ascending: bool) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.asc_nulls_last() if ascending else c.desc_nulls_last()


def _bucketed(vals: DataFrame, value: str, ascending: bool, buckets: int, accuracy: int) -> DataFrame:
    """Tag each distinct value with a range bucket; buckets are ordered like the ranks."""
    if buckets <= 1:
        return vals.withColumn("_bucket", F.lit(0))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = vals.agg(F.percentile_approx(value, fractions, accuracy)).scalar()
    v = F.col(value)
    before = (lambda b: b > v) if not ascending else (lambda b: b < v)
    return vals.withColumn("_bounds", bounds) \
        .withColumn("_bucket", F.size(F.filter("_bounds", before))) \
        .drop("_bounds")


def distinct_values(df: DataFrame, value: str, group_by: Sequence[str] = (),
                    weight: str | None = None) -> DataFrame:
    """Distinct non-null ``(group, value)`` pairs with their row count (or summed weight) as ``_mult``."""
    keys = list(group_by)
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    mult = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.where(cond).groupBy(*keys, value).agg(mult.cast("long").alias("_mult"))


def value_ranks(df: DataFrame, value: str, group_by: Sequence[str] = (), ascending: bool = False,
                buckets: int | None = None, accuracy: int = 10000, counted: bool = False) -> DataFrame:
    """Per distinct non-null ``(group, value)``: its multiplicity and its ranks.

    Returns ``group..., value, _mult, _dense, _min`` where ``_dense`` is the
    dense rank and ``_min`` the 1-based position of the value's first row.
    With ``counted``, ``df`` already holds distinct values with ``_mult``.
    """
    keys = list(group_by)
    if buckets is None:
        buckets = shuffle_partitions(df.sparkSession)
    vals = df if counted else distinct_values(df, value, keys)
    vals = _bucketed(vals, value, ascending, buckets, accuracy)

    local = Window.partitionBy(*keys, "_bucket").orderBy(_order(value, ascending))
    vals = vals.withColumn("_ldense", F.row_number().over(local)) \
        .withColumn("_lbefore", F.coalesce(
            F.sum("_mult").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    per_bucket = vals.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_nd"), F.sum("_mult").alias("_nr"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_nd").over(earlier), F.lit(0)).alias("_od"),
        F.coalesce(F.sum("_nr").over(earlier), F.lit(0)).alias("_or"))

    return vals.join(offsets, [*keys, "_bucket"]).select(
        *keys, value, "_mult",
        (F.col("_od") + F.col("_ldense")).cast("long").alias("_dense"),
        (F.col("_or") + F.col("_lbefore") + 1).cast("long").alias("_min"))


def dense_ranks_in_place(df: DataFrame, value: str, name: str, group_by: Sequence[str], buckets: int = 16) -> DataFrame:
    """Append the dense rank of ``value``, largest first, within ``group_by``, without a join of the rows to their ranks.

    For large tables whose values mostly differ, where :func:`value_ranks` would
    have about as many rows as the table.  Rows move once, and equal values of a
    group meet in one task.  ``df`` is read twice, so it should be stored; it must have no nulls.
    """
    keys = list(group_by)
    local = Window.partitionBy(*keys, "_bucket").orderBy(_order(value, False))
    placed = materialize(_bucketed(df, value, False, buckets, 10000).withColumn("_place", F.dense_rank().over(local)))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*keys, "_bucket").agg(F.max("_place").alias("_n")) \
        .select(*keys, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # At most groups x buckets rows.
    return placed.join(F.broadcast(offsets), [*keys, "_bucket"]).select(*df.columns, (F.col("_before") + F.col("_place")).cast("long").alias(name))


@dataclass(frozen=True)
class RankSpec:
    """One rank column: ``name`` ranks ``value`` within ``group_by``."""

    value: str
    name: str
    group_by: tuple[str, ...] = ()
    method: str = "dense"
    ascending: bool = False


def _rank_expr(method: str) -> Column:
    lo = F.col("_min")
    hi = F.col("_min") + F.col("_mult") - 1
    return {"dense": F.col("_dense"), "min": lo, "max": hi,
            "average": (lo + hi).cast("double") / 2.0}[method]


def add_ranks(df: DataFrame, specs: Sequence[RankSpec], buckets: int | None = None) -> DataFrame:
    """Append several rank columns, all computed from ``df`` itself.

    Specs ranking the same value in the same direction share one rank
    pipeline: specs with equal groups share one rank table, and different
    group sets are stacked into one table under an encoded group key, so four
    ranks cost one bucketing pass, one window and one offsets table.  Each
    rank table is joined back on ``(group, value)``; the plan grows linearly
    with the number of ranks.
    """
    from ..functions.hashing import encode

    for spec in specs:
        if spec.method not in METHODS or spec.method == "first":
            raise ValueError(f"rank method {spec.method!r} needs add_rank")
    families: dict[tuple, list[RankSpec]] = {}
    for spec in specs:
        families.setdefault((spec.value, spec.ascending), []).append(spec)
    out = df
    n = 0
    for (value, ascending), members in families.items():
        keysets = list(dict.fromkeys(tuple(m.group_by) for m in members))
        if len(keysets) == 1:
            keys = list(keysets[0])
            ranks = value_ranks(df, value, keys, ascending, buckets)
            tables = [(keys, ranks, None)]
        else:
            def group_key(keys):
                return encode(list(keys)) if keys else F.lit("")
            stacked = None
            for i, keys in enumerate(keysets):
                valid = df
                for k in keys:
                    valid = valid.where(F.col(k).isNotNull())
                part = valid.select(F.lit(i).alias("_scope"), group_key(keys).alias("_g"), value)
                stacked = part if stacked is None else stacked.unionByName(part)
            # Stored once: it is small (distinct values per group set) and each
            # group set's join-back reads it.
            ranks = materialize(value_ranks(stacked, value, ["_scope", "_g"], ascending, buckets))
            tables = [(list(keys), ranks.where(F.col("_scope") == i), group_key(keys)) for i, keys in enumerate(keysets)]
        for keys, ranks, gkey in tables:
            mine = [m for m in members if list(m.group_by) == keys]
            rk, rv = f"_rk{n}", f"_rv{n}"
            n += 1
            cols = [_rank_expr(m.method).alias(m.name) for m in mine]
            if gkey is None:
                on = [*keys, value]
                table = ranks.select(*[F.col(c).alias(f"{rk}_{j}") for j, c in enumerate(on)], *cols)
                cond = [out[c].eqNullSafe(F.col(f"{rk}_{j}")) for j, c in enumerate(on)]
                drop = [f"{rk}_{j}" for j in range(len(on))]
            else:
                table = ranks.select(F.col("_g").alias(rk), F.col(value).alias(rv), *cols)
                cond = [gkey == F.col(rk), out[value].eqNullSafe(F.col(rv))]
                drop = [rk, rv]
            out = out.join(table, cond, "left").drop(*drop)
    return out


def add_rank(df: DataFrame, value: str, name: str | None = None, group_by: Sequence[str] = (),
             method: str = "dense", ascending: bool = False, tie_breakers: Sequence[str] = (),
             buckets: int | None = None) -> DataFrame:
    """Append a rank of ``value`` (within ``group_by``) as column ``name``.

    Ranks are ``long`` except ``average``, which is ``double``.  ``first``
    numbers tied rows in ``tie_breakers`` order.
    """
    if method not in METHODS:
        raise ValueError(f"unknown rank method {method!r}; use one of {METHODS}")
    name = name or value
    keys = list(group_by)
    if method == "first":
        return _add_rank_first(df, value, name, keys, ascending, list(tie_breakers), buckets)
    base = df.drop(name) if name in df.columns else df
    return add_ranks(base, [RankSpec(value, name, tuple(keys), method, ascending)], buckets)


def _add_rank_first(df: DataFrame, value: str, name: str, keys: list[str], ascending: bool,
                    ties: list[str], partitions: int | None) -> DataFrame:
    """Row numbers in (group, value, ties) order, computed from range partitions.

    The rows are range-partitioned and sorted on the full order, so each
    partition holds a contiguous slice.  A row's number is its place inside
    its partition plus the rows of its group in earlier partitions; the
    per-partition counts are a table of at most ``partitions x groups`` rows.
    """
    spark = df.sparkSession
    partitions = partitions or shuffle_partitions(spark)
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    order = [*[F.col(k).asc_nulls_last() for k in keys], _order(value, ascending),
             *[F.col(t).asc_nulls_last() for t in ties]]
    valid = df.where(cond)
    rest = df.where(~cond).withColumn(name, F.lit(None).cast("long"))
    ranged = valid.repartitionByRange(partitions, *order).sortWithinPartitions(*order) \
        .withColumn("_rid", F.monotonically_increasing_id())
    # Stored, because a second run of the range partitioning may draw other bounds.
    ranged = materialize(ranged)
    ranged = ranged.withColumn("_pid", F.shiftright("_rid", 33)) \
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)))
    segments = ranged.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = ranged.join(segments, ["_pid", *keys]) \
        .withColumn(name, (F.col("_off") + F.col("_local") - F.col("_start") + 1).cast("long"))
    return numbered.select(*df.columns, name).unionByName(rest.select(*df.columns, name))


def rank_table(df: DataFrame, value: str, name: str | None = None, group_by: Sequence[str] = (),
               method: str = "dense", ascending: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """The rank alone, next to ``keep`` columns (the row's key), as a separate table."""
    ranked = add_rank(df, value, name, group_by, method, ascending)
    return ranked.select(*keep, name or value)
