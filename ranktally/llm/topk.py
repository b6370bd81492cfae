"""Exact top-k search by inner product, with a uniform threshold in three phases.

A vector is cut into slices, and the products of one slice make a list of
partial scores.  First, every task looks at the top of each of its lists and
reports the full scores of what it finds; the k-th best of all reports is a
score that the true k-th best can't be below.  An entry that reaches this
cutoff must reach its uniform share of it in at least one list, so in the
second phase each task collects only entries that do, and in the third their
scores are summed up in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package

QUERY_BLOCK = 4096
SLICES = 2
SCORES_AT_ONCE = 1 << 21


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (query, score, id) the k with the highest scores per query, ties to the smaller id."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    starts = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - starts < k]


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products per slice: (slice, query, vector)."""
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1] < 2**53
    kind = np.float64 if exact else np.int64  # doubles hold such sums without rounding, and are multiplied faster
    cuts = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return np.stack([(queries[:, a:b].astype(kind) @ vectors[:, a:b].astype(kind).T).astype(np.int64) for a, b in zip(cuts, cuts[1:])])


def _search(vectors: DataFrame, block, k: int) -> DataFrame:
    """(query, score, id) that the tasks find; ``block`` has the query ids, vectors and cutoffs, these None in the first phase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, cutoffs = block.value
        found = np.zeros((0, 3), np.int64)
        step = max(1, SCORES_AT_ONCE // len(queries))
        for batch in batches:
            ids = batch.column("id").to_numpy()
            matrix = batch.column("vector").flatten().to_numpy().reshape(len(ids), queries.shape[1])
            for at in range(0, len(ids), step):
                some = ids[at:at + step]
                scores = _partial_scores(queries, matrix[at:at + step])
                if cutoffs is None:
                    top = np.zeros(scores.shape[1:], bool)
                    for part in scores:
                        np.put_along_axis(top, np.argpartition(-part, min(k, len(some) - 1), axis=1)[:, :k + 1], True, axis=1)
                else:
                    top = (scores * SLICES >= cutoffs[None, :, None]).any(axis=0)
                q, v = np.nonzero(top & (query_ids[:, None] != some[None, :]))
                full = scores[:, q, v].sum(axis=0)
                if cutoffs is not None:
                    enough = full >= cutoffs[q]
                    q, v, full = q[enough], v[enough], full[enough]
                found = _best(np.concatenate([found, np.stack([query_ids[q], full, some[v]], axis=1)]), k)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], names=["query", "score", "id"])

    return vectors.mapInArrow(run, "query long, score long, id long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """(query, rank, id, score) of the ``k`` highest inner products with each query.

    ``vectors`` has (id long, vector array<long>); rows for which the SQL
    condition ``is_query`` holds are queries and are compared with all rows of
    other ids.  Fewer rows than ``k`` are all returned; ties go to the smaller
    id.  Rows without id or vector, with a null component, or whose vector
    isn't of the most frequent length, take no part.  Rows that share an id are all
    candidates, and one of them is the query.

    Queries are taken in blocks of about ``QUERY_BLOCK``, each of which is
    broadcast and meets every row once in either phase.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")) \
        .where("id is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    usable = materialize(usable)
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    width = (widths.first() or [0])[0]
    usable = usable.where(F.size("vector") == width)
    queries = usable.where(is_query).dropDuplicates(["id"])
    blocks = -(-queries.count() // QUERY_BLOCK)
    result = None
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toPandas()
        if rows.empty:
            continue
        ids, matrix = rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()).astype(np.int64)
        first = _search(usable, spark.sparkContext.broadcast((ids, matrix, None)), k)
        known = _ranked(first, k).groupBy("query").agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k).toPandas()
        cutoff, none = dict(zip(known["query"], known["score"])), np.iinfo(np.int64).min // (2 * SLICES)
        cutoffs = np.array([cutoff.get(i, none) for i in ids.tolist()], np.int64)
        found = _ranked(_search(usable, spark.sparkContext.broadcast((ids, matrix, cutoffs)), k), k).select("query", "rank", "id", "score")
        result = found if result is None else result.unionByName(found)
    return result if result is not None else spark.createDataFrame([], "query long, rank int, id long, score long")
