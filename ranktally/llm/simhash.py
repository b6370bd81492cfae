"""SimHash near-duplicates: every pair of fingerprints within a few bits, found exactly.

Fingerprints are compared in tiles: numpy takes the exclusive-or of two tiles
and counts the set bits.  Two fingerprints within ``radius`` bits agree on at
least one of ``radius + 1`` bands of their bits, so tiles are only formed
among fingerprints that share a band; that loses no pair.  A band value that
many fingerprints share is cut again by bands of their other bits.  What is
still too large for a tile is cut by population count, and tile pairs whose
population counts differ by more than the radius are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .batches import text_pieces
from .components import connected_components

SEED = 42
TILE = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles; 0 without words.

    A-Z count as a-z, words are parted by ASCII white space, repeated
    shingles count each time, and a text shorter than a shingle is one.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1)[:len(words) - shingle + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[shingle - 1:] - 1).tolist())], np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(df: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint long) per row; a null text has the fingerprint of an empty one, 0."""
    ship_package(df.sparkSession)
    rows = df.select(df[key].alias("key"), df[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t or b"", shingle) for _, texts in text_pieces(batch, "text") for t in texts]
            signed = np.array(bits, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(signed)], names=["key", "fingerprint"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long") \
        .withColumnRenamed("key", key)


def _linked(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in left, in right) of the fingerprints within ``radius`` bits."""
    return np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)


def tile_links(bits: np.ndarray, radius: int, step: int = 512) -> np.ndarray:
    """For each fingerprint of a tile pair the position of the first one that its links lead to.

    Only that position is kept, not the links, of which a tile of near copies
    has a square number.
    """
    order = np.argsort(np.bitwise_count(bits), kind="stable")
    ones = np.bitwise_count(bits[order])
    leader = np.arange(len(bits))
    for a in range(0, len(order), step):
        rows = order[a:a + step]
        last = int(np.searchsorted(ones, int(ones[min(a + step, len(order)) - 1]) + radius, side="right"))
        for b in range(a, last, step):
            columns = order[b:min(b + step, last)]
            i, j = _linked(bits[rows], bits[columns], radius)
            i, j = rows[i], columns[j]
            while len(i):
                low, high = np.minimum(leader[i], leader[j]), np.maximum(leader[i], leader[j])
                open_ = low != high
                if not open_.any():
                    break
                i, j = i[open_], j[open_]
                np.minimum.at(leader, high[open_], low[open_])
                while (leader[leader] != leader).any():
                    leader = leader[leader]
    return leader


def _bands(bits: str, width: int, count: int) -> Column:
    """The lowest ``width`` bits cut into ``count`` bands: each one's number, its value, and ``rest``, which has the other bits lowest."""
    cuts = [round(width * i / count) for i in range(count + 1)]
    return F.array(*[F.struct(F.lit(i).alias("band"), F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1 if b - a < 64 else -1)).alias("value"),
                              F.shiftrightunsigned(bits, b).bitwiseOR(F.shiftleft(bits, 64 - b)).alias("rest"))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def _places(nodes: DataFrame, radius: int, tile: int) -> DataFrame:
    """(place, bits, node, ones): fingerprints within ``radius`` bits of each other share at least one place.

    A place is a band value.  In a large corpus thousands of tiles of unlike
    fingerprints share one.  The bits beside the band differ in at most
    ``radius`` places too, so such a value is cut again by bands of these bits,
    unless its fingerprints are so alike that this would save no comparisons.
    """
    count = radius + 1
    rows = nodes.select("bits", "node", F.inline(_bands("bits", 64, count)))
    crowded = materialize(rows.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile))
    finer = F.transform(_bands("rest", 64 - 64 // count, count), lambda b: F.struct(b["band"].alias("band"), b["value"].alias("value")))
    pairs = rows.join(crowded, ["band", "value"]).select("band", "value", "n", F.explode(finer).alias("finer")) \
        .groupBy("band", "value", "n", "finer").agg(F.count(F.lit(1)).cast("double").alias("m")) \
        .groupBy("band", "value", "n").agg(F.sum(F.col("m") * F.col("m")).alias("pairs"))
    cut = materialize(pairs.where(F.col("pairs") < F.col("n").cast("double") * F.col("n")).select("band", "value", F.lit(True).alias("cut")))
    return rows.join(cut, ["band", "value"], "left").withColumn("finer", F.explode_outer(F.when(F.col("cut"), finer))) \
        .select(F.struct("band", "value", "finer").alias("place"), "bits", "node", F.bit_count("bits").alias("ones"))


def _tiles(nodes: DataFrame, radius: int, tile: int) -> DataFrame:
    """(tile_pair, bits, node): each fingerprint once for every tile pair that it belongs to."""
    rows = _places(nodes, radius, tile).withColumn("place", F.xxhash64("place"))
    sizes = rows.groupBy("place", "ones").agg(F.count(F.lit(1)).alias("n"))
    # Only places that overflow a tile are cut: by population count, and a count's rows at random.
    large = materialize(sizes.groupBy("place").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("ones", F.ceil(F.col("n") / tile).cast("int")))).alias("parts"))
        .where(F.col("n") > tile).drop("n"))
    part = F.pmod(F.xxhash64("bits"), F.element_at("parts", F.col("ones"))).cast("int")
    own = F.struct(F.col("ones").alias("ones"), part.alias("part"))
    near = F.flatten(F.transform(
        F.filter(F.map_keys("parts"), lambda k: F.abs(k - F.col("ones")) <= radius),
        lambda k: F.transform(F.sequence(F.lit(0), F.element_at("parts", k) - 1), lambda p: F.struct(k.alias("ones"), p.alias("part")))))
    return rows.join(large, "place", "left") \
        .withColumn("own", F.when(F.col("parts").isNotNull(), own)) \
        .withColumn("other", F.explode_outer(F.when(F.col("parts").isNotNull(), near))) \
        .select(F.struct("place", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")).alias("tile_pair"),
                "bits", "node")


def links(nodes: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """(a, b) edges that connect the same nodes as all pairs of ``nodes`` (bits, node) within ``radius`` bits."""
    ship_package(nodes.sparkSession)
    pairs = _tiles(nodes, radius, tile).select(F.xxhash64("tile_pair").alias("pair"), "bits", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compared(batch: pa.RecordBatch) -> pa.RecordBatch:
            pair, bits, node = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero(np.diff(pair)) + 1
            a, b = [], []
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(pair)]):
                if stop - start > 1:
                    leader = tile_links(bits[start:stop].view(np.uint64), radius)
                    moved = np.flatnonzero(leader != np.arange(stop - start))
                    a.append(node[start + leader[moved]])
                    b.append(node[start + moved])
            empty = np.zeros(0, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([empty, *a])), pa.array(np.concatenate([empty, *b]))], names=["a", "b"])

        for batch in batches:  # a tile pair may go on in the next batch
            pair = batch.column("pair").to_numpy()
            if not len(pair):
                continue
            if held and held[-1].column("pair")[-1].as_py() != pair[0]:
                yield compared(pa.concat_batches(held))
                held = []
            last = int(np.searchsorted(pair, pair[-1]))
            if last:
                yield compared(pa.concat_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield compared(pa.concat_batches(held))

    return pairs.repartition("pair").sortWithinPartitions("pair").mapInArrow(run, "a long, b long")


def near_duplicates(df: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text",
                    tile: int = TILE) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``df``.

    Rows are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest key that links lead to, the row's own
    included.  ``key`` is a whole number.  Null and empty texts share
    fingerprint 0 and are linked like others.  Rows with a null key join the
    group of rows with their very fingerprint, or have a null ``component_id``
    where there is none.  Other columns are ignored.
    """
    prints = materialize(fingerprints(df, shingle, key, text))
    nodes = materialize(prints.groupBy(F.col("fingerprint").alias("bits")).agg(F.min(key).cast("long").alias("node")))
    named = nodes.where("node is not null")
    groups = connected_components(materialize(links(named, radius, tile)))
    classes = materialize(nodes.join(groups, "node", "left")
                          .select(F.col("bits").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")))
    return prints.join(classes, "fingerprint", "left").select(key, "fingerprint", "component_id")
