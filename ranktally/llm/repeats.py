"""Removal of long word sequences that occur more than once in a corpus.

Runs of ``window`` words are the edges of a De Bruijn graph.  The graph is
never written out edge by edge: every edge is filed under its anchor, the
``ANCHOR_WORDS``-word sequence in it with the smallest hash, which equal edges
have in common, and consecutive edges with one anchor form a path.

1. Anchors that occur once are dropped: none of their edges can repeat.
2. Where an anchor always lies on one and the same path, the path does not
   branch and repeats as a whole.
3. Only where several paths meet at an anchor are they taken apart, and a join
   tells which of their edges repeat.
4. Each path's source coordinates (document and word offset) turn repeated
   edges into spans of words, which are cut out of the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .batches import PIECE_BYTES, text_pieces

ANCHOR_WORDS = 12
#: Sums modulo 2**64 can be equal for different sequences of a thousand values or more, so longer words get a hash of their own.
LONGEST_SUMMED = 256

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_EDGE_BASE = 0xD6E8FEB86659FD93


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**n modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base]) <= n:
        factors = np.full(max(n, PIECE_BYTES) + 2, base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors)
    return _POWERS[base]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each pair, from running sums of a polynomial modulo 2**64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values))[:len(values)], out=sums[1:])
    back = _powers(pow(base, -1, 2**64), len(values))
    return _mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class Edges:
    """The edges of some texts: hashes, anchors, and where each text's words lie."""

    def __init__(self, texts: list[bytes | None], window: int):
        joined = b"\n".join(t or b"" for t in texts) + b"\n"
        data = np.frombuffer(joined, np.uint8)
        space = _SPACE[data]
        turns = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = turns[::2], turns[1::2]
        closing = np.cumsum([len(t or b"") + 1 for t in texts])
        self.word_ends = np.searchsorted(starts, closing)  # of each text
        text_of = np.repeat(np.arange(len(texts)), np.diff(self.word_ends, prepend=0))
        words = _span_hashes(_BYTE_VALUES[data], starts, ends, _BASE)
        for i in np.flatnonzero(ends - starts > LONGEST_SUMMED).tolist():
            words[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
        none = np.zeros(0, np.int64)
        self.at = self.anchor_at = none  # word offset of every edge and of its anchor
        self.hashes = self.anchors = none.view(np.uint64)
        n = len(words) - window + 1
        if n < 1:
            return
        at = np.arange(n)
        width = min(ANCHOR_WORDS, window)
        short = np.arange(len(words) - width + 1)
        anchors = _span_hashes(words, short, short + width, _BASE)
        least, reach = short, 1  # position of the smallest of the next ``reach`` anchors, the first of equals
        choices = window - width + 1

        def smaller(a, b):
            return np.where(anchors[a] <= anchors[b], a, b)

        while reach * 2 <= choices:
            least = smaller(least[:-reach], least[reach:])
            reach *= 2
        if reach < choices:
            least = smaller(least[:len(least) - choices + reach], least[choices - reach:])
        keep = text_of[at] == text_of[at + window - 1]
        self.at, self.anchor_at = at[keep], least[keep]
        self.anchors = anchors[self.anchor_at]
        self.hashes = _span_hashes(words, self.at, self.at + window, _EDGE_BASE)


def _row_key(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, text, row_hash): the hash tells rows that share a key apart."""
    return df.select(df[key].alias("key"), df[text].alias("text")).withColumn("row_hash", F.xxhash64("text"))


def _with(rows: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of ``found`` to the rows it belongs to; null elsewhere."""
    found = found.select(F.col("key").alias("found_key"), F.col("row_hash").alias("found_hash"), column)
    return rows.join(found, F.col("key").eqNullSafe(F.col("found_key")) & (F.col("row_hash") == F.col("found_hash")), "left")


def _anchors(rows: DataFrame, window: int) -> DataFrame:
    """(key, row_hash, anchor, at) for every anchor; ``at`` is a word offset in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_pieces(batch, "text"):
                edges = Edges(texts, window)
                places, index = np.unique(edges.anchor_at, return_index=True)
                owner = np.searchsorted(edges.word_ends, places, side="right")
                at = places - np.concatenate([[0], edges.word_ends])[owner]
                owner = pa.array(first + owner)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(owner), batch.column("row_hash").take(owner),
                     pa.array(edges.anchors[index].view(np.int64)), pa.array(at.astype(np.int32))],
                    names=["key", "row_hash", "anchor", "at"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, row_hash long, anchor long, at int")


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


_PATH = pa.struct([("anchor", pa.int64()), ("path", pa.int64()), ("at", pa.int32()), ("edges", pa.list_(pa.int64()))])


def _paths(rows: DataFrame, window: int) -> DataFrame:
    """Add to rows with ``marks`` (word offsets of repeated anchors) the paths through these anchors.

    A path has its anchor, a hash of its words, its word offset and the hashes
    of its edges.  Rows without marks are done with: their text is dropped and
    the digest of all their words stands for it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_pieces(batch, "text"):
                marks = batch.column("marks").slice(first, len(texts)).to_pylist()
                edges = Edges([t if m else b"" for t, m in zip(texts, marks)], window)
                begins = np.concatenate([[0], edges.word_ends])
                wanted = np.concatenate([np.zeros(0, np.int64), *(begins[i] + np.array(m) for i, m in enumerate(marks) if m)])
                chosen = np.isin(edges.anchor_at, wanted)
                at, anchor_at, hashes, anchors = (x[chosen] for x in (edges.at, edges.anchor_at, edges.hashes, edges.anchors))
                heads = np.flatnonzero(np.diff(anchor_at, prepend=-1))
                stops = np.append(heads[1:], len(at))
                names = _span_hashes(hashes, heads, stops, _BASE)
                owner = np.searchsorted(edges.word_ends, at[heads], side="right")
                paths = pa.StructArray.from_arrays(
                    [pa.array(anchors[heads].view(np.int64)), pa.array(names.view(np.int64)),
                     pa.array((at[heads] - begins[owner]).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.append(heads, len(at)).astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    fields=list(_PATH))
                split = [(t or b"").split() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, len(texts)), batch.column("row_hash").slice(first, len(texts)),
                     pa.array([t if m else None for t, m in zip(texts, marks)], pa.binary()),
                     pa.array(map(len, split), pa.int64()),
                     pa.array([None if m else digest(words) for words, m in zip(split, marks)], pa.string()),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), paths)],
                    names=["key", "row_hash", "text", "n_words", "kept_sha256", "paths"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, row_hash long, text binary, n_words long, kept_sha256 string, "
                                "paths array<struct<anchor:long, path:long, at:int, edges:array<long>>>")


def _repeated_spans(paths: DataFrame, window: int) -> DataFrame:
    """(key, row_hash, spans): per text the word ranges that repeated edges cover."""
    places = paths.select("key", "row_hash", F.explode("paths").alias("p")).select("key", "row_hash", "p.*")
    distinct = materialize(places.groupBy("anchor", "path").agg(F.count(F.lit(1)).alias("n"), F.first("edges").alias("edges")))
    meets = materialize(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("paths"), F.sum("n").alias("places")).where("places > 1"))
    known = distinct.join(meets, "anchor")
    branching = materialize(known.where("paths > 1").select("anchor", "path", "n", F.posexplode("edges").alias("i", "edge")))
    repeated = materialize(branching.groupBy("anchor", "edge").agg(F.sum("n").alias("n")).where("n > 1").select("anchor", "edge"))
    whole = known.where("paths = 1").select("anchor", "path", F.array(F.struct(F.lit(0).alias("from"), F.size("edges").alias("to"))).alias("runs"))
    # Consecutive edges of a path that repeat: their index less their rank is the same.
    kept = branching.join(repeated, ["anchor", "edge"]).groupBy("anchor", "path").agg(F.sort_array(F.collect_list("i")).alias("i"))
    runs = kept.select("anchor", "path", F.transform("i", lambda i: F.struct(i.alias("from"), (i + 1).alias("to"))).alias("runs"))
    found = materialize(whole.unionByName(runs))
    return places.select("key", "row_hash", "anchor", "path", "at").join(found, ["anchor", "path"]) \
        .groupBy("key", "row_hash") \
        .agg(F.flatten(F.collect_set(F.transform("runs", lambda r: F.struct(
            (F.col("at") + r["from"]).alias("from"), (F.col("at") + r["to"] + window - 1).alias("to"))))).alias("spans"))


def _cut(rows: DataFrame) -> DataFrame:
    """(key, n_words, n_removed, kept) from texts and the spans to remove from each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_pieces(batch, "text"):
                kept, removed = [], []
                for text, spans in zip(texts, batch.column("spans").slice(first, len(texts)).to_pylist()):
                    words = (text or b"").split()
                    change = np.zeros(len(words) + 1, np.int64)
                    for span in spans or ():
                        change[span["from"]] += 1
                        change[span["to"]] -= 1
                    stay = np.cumsum(change[:-1]) == 0
                    kept.append(b" ".join([w for w, s in zip(words, stay.tolist()) if s]))
                    removed.append(len(words) - int(stay.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, len(texts)), batch.column("n_words").slice(first, len(texts)),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], names=["key", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n_words long, n_removed long, kept binary")


def remove_repeats(df: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a run of ``window`` words occurring more than once.

    Returns (key, n_words, n_removed, kept_sha256, kept) per row of ``df``.
    ``kept`` holds the remaining words joined by a space and is null where
    nothing was in question, so that the text itself stands; ``kept_sha256``
    is always that of the remaining words.  Occurrences count wherever they
    start, in the same text too, and are judged on the texts as given.  A
    null, empty or shorter text loses nothing; of texts that occur twice
    nothing stays if they have ``window`` words.  Rows may share a key or lack
    one.  Other columns are ignored.
    """
    ship_package(df.sparkSession)
    rows = _row_key(df, key, text)
    anchors = materialize(_anchors(rows, window))
    repeated = materialize(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    marks = anchors.join(repeated, "anchor").groupBy("key", "row_hash").agg(F.collect_set("at").alias("marks"))
    looked_at = materialize(_paths(_with(rows, marks, "marks").select("key", "row_hash", "text", "marks"), window))
    in_question = looked_at.where("kept_sha256 is null")
    cut = _cut(_with(in_question, _repeated_spans(in_question, window), "spans").select("key", "text", "n_words", "spans"))
    done = looked_at.where("kept_sha256 is not null") \
        .select("key", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256", F.lit(None).cast("binary").alias("kept"))
    return done.unionByName(cut.withColumn("kept_sha256", F.sha2("kept", 256))).withColumnRenamed("key", key)
