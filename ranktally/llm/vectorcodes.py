"""Compression of vectors: each part of a vector becomes the number of the nearest entry in the part's codebook.

The codebooks are learnt by Lloyd's rounds: assign every part to its nearest
entry, then move every entry to the mean of its parts.  Late rounds move few
entries.  A part whose own entry stayed where it was still has the distance that
was stored with it, and so have all entries that stayed; only the moved ones can
have come nearer, so it is compared with these alone.  Parts whose entry moved
are compared with all entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ..session import materialize, ship_package

ROWS_AT_ONCE = 1 << 14
#: Components beyond this, either way, would make squared distances overflow 64 bits in vectors of up to 32 components a part.
LARGEST = 1 << 28


def nearest_entries(parts: np.ndarray, entries: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest of ``entries[numbers]`` for each part and its squared distance; ties to the lower number."""
    distances = np.stack([np.square(parts - entries[n]).sum(axis=1) for n in numbers])
    best = distances.argmin(axis=0)  # the first of equals
    return numbers[best], distances[best, np.arange(len(parts))]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New (codes, errors) of the parts of one position, given those before the entries in ``moved`` (a flag each) moved.

    A negative code stands for a part that has none yet.
    """
    codes, errors = codes.copy(), errors.copy()
    everything = (codes < 0) | moved[codes]
    if everything.any():
        codes[everything], errors[everything] = nearest_entries(parts[everything], entries, np.arange(len(entries)))
    rest = np.flatnonzero(~everything)
    if len(rest) and moved.any():
        number, distance = nearest_entries(parts[rest], entries, np.flatnonzero(moved))
        closer = (distance < errors[rest]) | ((distance == errors[rest]) & (number < codes[rest]))
        codes[rest[closer]], errors[rest[closer]] = number[closer], distance[closer]
    return codes, errors


def _assigned(vectors: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` with new codes and errors, stored.

    Every task adds a row of its own, which has ``sums``: per part and entry, the number of parts assigned to it and the
    sum of their components.  So a round reads and writes the vectors once.
    """
    parts, size, width = books.shape
    shared = vectors.sparkSession.sparkContext.broadcast((books, moved))  # a few kilobytes, whatever the table's size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, changed = shared.value
        sums = np.zeros((parts, size, 1 + width), np.int64)
        schema = None
        for whole in batches:
            schema = whole.schema
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                flat = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False)
                rows = flat("vector").astype(np.int64).reshape(len(batch), parts, width)
                codes, errors = (flat(name).astype(np.int64).reshape(len(batch), parts) for name in ("codes", "errors"))
                for p in range(parts):
                    codes[:, p], errors[:, p] = reassign(rows[:, p], entries[p], changed[p], codes[:, p], errors[:, p])
                    for n in np.unique(codes[:, p]):
                        own = rows[codes[:, p] == n, p]
                        sums[p, n] += [len(own), *own.sum(axis=0)]
                ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * parts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(errors.ravel())), pa.nulls(len(batch), pa.list_(pa.int64()))],
                    names=["row", "vector", "codes", "errors", "sums"])
        if schema is not None:
            none = [pa.nulls(1, schema.field(name).type) for name in ("row", "vector")]
            yield pa.RecordBatch.from_arrays([*none, pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.int64())),
                                              pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))],
                                             names=["row", "vector", "codes", "errors", "sums"])

    columns = [StructField(f.name, f.dataType) for f in vectors.schema]  # all may be null
    return materialize(vectors.mapInArrow(run, StructType([*columns, StructField("sums", ArrayType(LongType()))])))


def _moved_entries(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The entries at the floored means of the parts assigned to them; those without parts stay."""
    parts, size, width = books.shape
    cells = assigned.where("sums is not null").select(F.posexplode("sums").alias("cell", "value")).groupBy("cell").agg(F.sum("value").alias("value"))
    totals = np.zeros(parts * size * (1 + width), np.int64)
    for cell, value in cells.collect():  # as many rows as the codebooks have numbers
        totals[cell] = value
    totals = totals.reshape(parts, size, 1 + width)
    counts = totals[:, :, :1]
    return np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), books)


def compress(df: DataFrame, parts: int = 8, entries: int = 256, rounds: int = 10, key: str = "id",
             vector: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """Codes of integer vectors, and the codebooks as an array (part, entry, component).

    The table returned has every row of ``df`` that takes part, with two more
    columns (columns of these names are replaced): ``codes``, the 0-based
    entry of each part, and ``errors``, the squared distance of each part to
    it.  The codebooks start as the parts of the ``entries`` rows with the
    smallest keys (of rows that share a key, those with the smaller vectors).
    After ``rounds`` rounds all parts are assigned once more.  Means are
    floored, so all numbers are exact and don't depend on the order of rows.
    With fewer rows than ``entries``, the codebooks have an entry per row; an
    empty table gives empty ones.

    Rows without key or vector, with a null component, or whose vector isn't of
    the most frequent length, take no part; the length must be a multiple of
    ``parts``, and components must lie within +-2**28.
    """
    ship_package(df.sparkSession)
    others = [c for c in df.columns if c not in (vector, "codes", "errors")]
    sound = df.select(F.struct(*others).alias("row"), df[vector].alias("wide")) \
        .where(F.col(f"row.{key}").isNotNull() & (F.size("wide") > 0) & F.forall("wide", lambda x: x.isNotNull()))
    widths = sound.groupBy(F.size("wide").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    length = widths["width"] if widths else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    within = F.when(F.forall("wide", lambda x: F.abs(x) <= LARGEST), F.col("wide").cast("array<int>")) \
        .otherwise(F.raise_error(F.lit(f"a vector has a component beyond {LARGEST}")))
    fresh = lambda kind: F.array_repeat(F.lit(-1).cast(kind), parts)
    state = sound.where(F.size("wide") == length).select("row", within.alias("vector"), fresh("int").alias("codes"), fresh("long").alias("errors"))
    first = [r["vector"] for r in state.orderBy(f"row.{key}", "vector").limit(entries).select("vector").collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    if not first:
        return state.select("row.*", F.col("vector").alias(vector), "codes", "errors"), books
    for left in range(rounds, -1, -1):
        state = _assigned(state, books, moved)
        if left:
            after = _moved_entries(state, books)
            moved, books = (after != books).any(axis=2), after
        state = state.where("sums is null").drop("sums")
        if not moved.any():
            break  # all parts have their nearest entries, and would keep them
    return state.select("row.*", F.col("vector").alias(vector), "codes", "errors"), books
