"""Removal of long byte strings that occur more than once in a corpus, by suffix order.

In the sorted order of all suffixes, those with long common beginnings stand
side by side.  The longest earlier copy of what begins at a position is found at
the nearest suffix before it, or the nearest after it, that begins earlier in
the corpus: the longest previous factor.  Where it reaches the wanted length, the
position begins a later copy.

One order of all suffixes of a corpus fits no machine, so it is taken apart:

1. Every ``window`` bytes of a text have an anchor, the short string in them with
   the smallest hash.  Copies have the same anchor, so only suffixes with a
   common anchor need to be compared.  Consecutive windows with one anchor make
   up a stretch.
2. Anchors that occur once are dropped.  Of equal stretches, one is looked at.
3. Stretches are dealt by anchor into blocks of bounded size, and each block gets
   a suffix order and an array of longest previous factors of its own.
4. Anchors with more stretches than a block should hold have their windows
   compared by hash, in a plain grouping that Spark spreads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..session import materialize, ship_package
from .batches import PIECE_BYTES, text_pieces

BLOCK_WINDOWS = 1 << 19
LARGEST_GROUP = 1 << 20


def block_hashes(data: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """For 1, 2, 4 and so on up to ``longest``: a 64-bit hash of that many bytes from each position on."""
    hashes, length = {1: data.astype(np.uint64) + np.uint64(1)}, 1
    while length * 2 <= longest and len(data) >= length * 2:
        half = hashes[length]
        x = half[:-length] * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(32)
        x += half[length:]
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(29)
        length *= 2
        hashes[length] = x
    return hashes


def _joined_hash(hashes: np.ndarray, length: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of the ``sizes`` bytes from each start, out of those of ``length`` bytes; sizes are from one to four lengths."""
    x = sizes.astype(np.uint64)
    for i in range(4):
        x = x * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + np.minimum(i * length, sizes - length)]
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
    return x


def _power(n: int) -> int:
    """The largest power of two up to ``n``."""
    return 1 << (n.bit_length() - 1)


def stretches(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """(text, from, windows, anchor, stretch) of every stretch: where its windows begin, how many they are, and two hashes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(data) < window:
        return none, none, none, none, none
    ends = np.cumsum([len(t) for t in texts])
    long, short = _power(window), max(1, _power(window) // 2)
    hashes = block_hashes(data, long)
    bits = np.uint64(len(data).bit_length())
    # The smallest hash and its place in one number, so that the smallest of a window is a running minimum.
    least = hashes[short][:len(data) - short + 1] >> bits << bits | np.arange(len(data) - short + 1, dtype=np.uint64)
    choices, reach = window - short + 1, 1
    while reach < choices:
        step = min(reach, choices - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor_at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    begins = np.arange(len(anchor_at))
    text = np.searchsorted(ends, begins, side="right")
    inside = begins + window <= ends[text]
    begins, anchor_at, text = begins[inside], anchor_at[inside], text[inside]
    heads = np.flatnonzero((np.diff(anchor_at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    windows = np.diff(np.append(heads, len(begins)))
    start = begins[heads]
    return (text[heads], start - np.concatenate([[0], ends])[text[heads]], windows,
            hashes[short][anchor_at[heads]].view(np.int64), _joined_hash(hashes[long], long, start, windows + window - 1).view(np.int64))


def _stretches(rows: DataFrame, window: int) -> DataFrame:
    """(key, row_hash, from, windows, anchor, stretch) for all texts; long ones are walked in slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_pieces(batch, "text"):
                slices = [(first + i, at, (t or b"")[at:at + PIECE_BYTES + window - 1])
                          for i, t in enumerate(texts) for at in range(0, len(t or b"") - window + 1, PIECE_BYTES)]
                groups = [[s] for s in slices] if len(texts) == 1 else [slices]
                for group in groups:
                    text, start, windows, anchor, stretch = stretches([s[2] for s in group], window)
                    owner = np.array([s[0] for s in group], np.int64)[text]
                    start = start + np.array([s[1] for s in group], np.int64)[text]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(pa.array(owner)), batch.column("row_hash").take(pa.array(owner)),
                         *[pa.array(x.astype(np.int32)) for x in (start, windows)], pa.array(anchor), pa.array(stretch)],
                        names=["key", "row_hash", "from", "windows", "anchor", "stretch"])

    return rows.mapInArrow(run, StructType([rows.schema["key"], StructField("row_hash", LongType()), StructField("from", IntegerType()),
                                            StructField("windows", IntegerType()), StructField("anchor", LongType()), StructField("stretch", LongType())]))


def _named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number the pairs in their order, equal pairs alike."""
    n = len(first)
    bits = max(n, int(first.max()) + 1, int(second.max()) + 1).bit_length()
    if 3 * bits < 64:  # pairs and their places fit one number each, which are sorted many times faster than places
        packed = np.sort(first << 2 * bits | second << bits | np.arange(n))
        order, pairs = packed & ((1 << bits) - 1), packed >> bits
    else:
        pairs = first << 32 | second
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
    names = np.empty(n, np.int64)
    names[order] = np.cumsum(np.diff(pairs, prepend=pairs[0]) != 0)
    return names


def suffix_names(data: np.ndarray, window: int) -> dict[int, np.ndarray]:
    """For 1, 2, 4 and so on, and for ``window``: the place of each suffix in an order by that many of its first bytes."""
    later = lambda x, by: np.concatenate([x[by:] + 1, np.zeros(min(by, len(x)), np.int64)])
    names, length = {1: data.astype(np.int64)}, 1
    while length < window:
        step = min(length, window - length)
        names[length + step] = _named(names[length], later(names[length], step))
        length += step
    return names


def common_lengths(names: dict[int, np.ndarray], a: np.ndarray, b: np.ndarray, window: int) -> np.ndarray:
    """How many first bytes the suffixes at ``a`` and ``b`` share, up to ``window``."""
    whole = names[window][a] == names[window][b]
    shared, last = np.zeros(len(a), np.int64), len(names[window]) - 1
    for length in sorted((n for n in names if n < window), reverse=True):
        x, y = a + shared, b + shared
        same = names[length][np.minimum(x, last)] == names[length][np.minimum(y, last)]
        shared += length * (same & (np.maximum(x, y) <= last))
    return np.where(whole, window, shared)


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each one; -1 where there is none."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while True:
        # All between an index and the one found for it are larger, so what that one has found is the next to try.
        open_ = open_[(found[open_] >= 0) & (values[found[open_]] > values[open_])]
        if not len(open_):
            return found
        found[open_] = found[found[open_]]


def longest_previous_factors(data: np.ndarray, begins: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the rising positions ``begins``: the length, up to ``window``, of the longest copy that begins at an earlier one of them,
    and a number that positions with the same ``window`` bytes share."""
    names = suffix_names(data, window)
    order = np.argsort(names[window][begins], kind="stable")
    longest = np.zeros(len(begins), np.int64)
    for near in (nearest_smaller(order), len(order) - 1 - nearest_smaller(order[::-1])[::-1]):
        some = np.flatnonzero((near >= 0) & (near < len(order)))
        a, b = order[some], order[near[some]]
        longest[a] = np.maximum(longest[a], common_lengths(names, begins[a], begins[b], window))
    return longest, names[window][begins]


def runs(flags: np.ndarray) -> np.ndarray:
    """(from, to) of every run of true flags."""
    return np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)


_RUNS = "array<struct<from:int,to:int>>"


def _compared(snippets: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """(anchor, stretch, runs): the windows of each stretch that are to go, found in the suffix order of its block.

    ``snippets`` has (block, anchor, stretch, windows, place, bytes); places say which stretch comes first.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(pa.compute.sort_indices(table, [(f"place_{i}", "ascending") for i in range(3)]))
        sizes = table.column("windows").to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
        heads = np.cumsum(sizes + window - 1) - (sizes + window - 1)
        firsts = np.cumsum(sizes) - sizes
        begins = np.repeat(heads - firsts, sizes) + np.arange(sizes.sum())
        longest, names = longest_previous_factors(data, begins, window)
        go = longest >= window
        if not keep_first:
            go = np.bincount(names[go], minlength=len(data))[names] > 0  # what has a later copy has its name
        go_runs = [[{"from": int(a), "to": int(b)} for a, b in runs(go[at:at + n])] for at, n in zip(firsts.tolist(), sizes.tolist())]
        return pa.table({"anchor": table.column("anchor"), "stretch": table.column("stretch"),
                         "runs": pa.array(go_runs, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))})

    return snippets.groupBy("block").applyInArrow(compare, f"anchor long, stretch long, runs {_RUNS}")


def _counted(snippets: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """The same as :func:`_compared`, by hashes of single windows: for anchors that have more stretches than fit a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        power = _power(window)
        for batch in batches:
            for row in range(len(batch)):
                n = batch.column("windows")[row].as_py()
                data = np.frombuffer(batch.column("bytes")[row].as_py(), np.uint8)
                names = _joined_hash(block_hashes(data, power)[power], power, np.arange(n), np.full(n, window))
                same = batch.slice(row, 1).select(["anchor", "stretch", "place"]).take(pa.array(np.zeros(n, np.int64)))
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(np.arange(n, dtype=np.int32)), pa.array(names.view(np.int64))],
                                                 names=["anchor", "stretch", "place", "i", "name"])

    columns = [StructField(f.name, f.dataType) for f in snippets.select("anchor", "stretch", "place").schema]
    windows = materialize(snippets.mapInArrow(run, StructType([*columns, StructField("i", IntegerType()), StructField("name", LongType())])))
    same = materialize(windows.groupBy("anchor", "name").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).where("n > 1").drop("n"))
    found = windows.join(same, ["anchor", "name"])
    if keep_first:
        found = found.where("place <> first")
    single = F.sort_array(F.collect_list(F.struct(F.col("i").alias("from"), (F.col("i") + 1).alias("to"))))
    return found.groupBy("anchor", "stretch").agg(single.cast(_RUNS).alias("runs"))


def _windows_to_go(rows: DataFrame, places: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """(key, row_hash, spans): per text the byte ranges to remove."""
    distinct = materialize(places.groupBy("anchor", "stretch", "windows").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "row_hash", "from")).alias("place")))
    meeting = materialize(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.sum("windows").alias("all_windows")).where("different > 1"))
    # The bytes of a stretch are read from the text where it stands first.
    wanted = distinct.join(meeting, "anchor").groupBy("place.key", "place.row_hash") \
        .agg(F.collect_list(F.struct("anchor", "stretch", "windows", "place", "all_windows")).alias("wanted"))
    snippets = materialize(
        with_found(rows, wanted, "wanted", "inner").dropDuplicates(["key", "row_hash"]).select("text", F.explode("wanted").alias("w"))
        .select("w.*", F.substring(F.col("text"), F.col("w.place.from") + 1, F.col("w.windows") + (window - 1)).alias("bytes")))
    blocks = (snippets.agg(F.sum("windows")).first()[0] or 0) // BLOCK_WINDOWS + 1
    small = snippets.where(F.col("all_windows") <= LARGEST_GROUP).select(
        F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block"), "anchor", "stretch", "windows", "bytes",
        F.col("place.key").alias("place_0"), F.col("place.row_hash").alias("place_1"), F.col("place.from").alias("place_2"))
    found = _compared(small, window, keep_first)
    large = snippets.where(F.col("all_windows") > LARGEST_GROUP)
    if not large.isEmpty():
        found = found.unionByName(_counted(large, window, keep_first))
    found = materialize(distinct.join(found, ["anchor", "stretch"], "left"))
    # Copies of a whole stretch need no order: all of them go, but for the first if it is to be kept.
    copy = (F.col("n") > 1) & (~F.col("place").eqNullSafe(F.struct("key", "row_hash", "from")) if keep_first else F.lit(True))
    whole = F.array(F.struct(F.lit(0).alias("from"), F.col("windows").alias("to"))).cast(_RUNS)
    span = lambda r: F.struct((F.col("from") + r["from"]).alias("from"), (F.col("from") + r["to"] + (window - 1)).alias("to"))
    return places.drop("windows").join(found, ["anchor", "stretch"]) \
        .select("key", "row_hash", F.transform(F.when(copy, whole).otherwise(F.col("runs")), span).alias("spans")).where("size(spans) > 0") \
        .groupBy("key", "row_hash").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def with_found(rows: DataFrame, found: DataFrame, column: str, how: str = "left") -> DataFrame:
    """Add ``column`` of ``found`` to the rows it belongs to."""
    found = found.select(F.col("key").alias("found_key"), F.col("row_hash").alias("found_hash"), column)
    return rows.join(found, F.col("key").eqNullSafe(F.col("found_key")) & (F.col("row_hash") == F.col("found_hash")), how) \
        .drop("found_key", "found_hash")


def _cut(rows: DataFrame) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) from texts and the spans to remove from each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_pieces(batch, "text"):
                results = []
                for text, spans in zip(texts, batch.column("spans").slice(first, len(texts)).to_pylist()):
                    text, kept, at, merged = text or b"", [], 0, []
                    for start, end in sorted((s["from"], s["to"]) for s in spans or ()):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(end, merged[-1][1])
                        else:
                            merged.append([start, end])
                    for start, end in merged:
                        kept.append(text[at:start])
                        at = end
                    kept = b"".join([*kept, text[at:]])
                    results.append((len(text), len(text) - len(kept), len(merged), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*results), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, len(texts)), *columns],
                                                 names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(run, StructType([rows.schema["key"], *StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")]))


def remove_copies(df: DataFrame, window: int = 200, keep_first: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes which begins elsewhere too.

    With ``keep_first``, only what also begins earlier goes, by the order of
    keys and of places in a text, so that one copy stays; without, all copies
    go.  Texts count as UTF-8, copies may overlap and lie in one text, never
    across two, and are judged on the texts as given.  What is left may begin
    or end within a character.

    Returns (key, n_bytes, n_removed, n_spans, kept) per row of ``df``:
    ``kept`` has the remaining bytes, ``n_spans`` the number of gaps.  A null
    text counts as empty; texts shorter than ``window`` lose nothing.  Rows may
    share a key or lack one; of rows with equal key and text, all count as the
    first.  Other columns are ignored.
    """
    ship_package(df.sparkSession)
    rows = df.select(df[key].alias("key"), df[text].cast("binary").alias("text")).withColumn("row_hash", F.xxhash64("text"))
    places = materialize(_stretches(rows, window))
    repeated = materialize(places.groupBy("anchor").count().where("count > 1").select("anchor"))
    spans = _windows_to_go(rows, materialize(places.join(repeated, "anchor")), window, keep_first)
    return _cut(with_found(rows, spans, "spans").select("key", "text", "spans")).withColumnRenamed("key", key)
