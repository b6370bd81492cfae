"""Language identification by compression.

A text is written most briefly with the help of text in its own language.
Each language is therefore a zstandard compressor with a raw-content
dictionary of sample text, and the language whose compressor makes a text
smallest is its language.  Where the runner-up comes close, the answer is
marked as not sure.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .batches import text_pieces

SAMPLE_TEXTS = 400
LEAST_PARTS = 50
DICTIONARY_BYTES = 100 << 10
LEVEL = 5
BLOCK_BYTES = 2000
SHORT_BYTES = 100
NARROW_MARGIN = 0.02
UNKNOWN = "und"

_LETTERS = bytes(c if c >= 0x80 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))


def plain(text: bytes) -> bytes:
    """Lower-case text whose ASCII digits, signs and white space have become single spaces."""
    return b" ".join(text.decode("utf-8", "replace").lower().encode().translate(_LETTERS).split())


def learn(df: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> list[tuple[str, bytes]]:
    """(language, dictionary) pairs from labelled rows, the most frequent language first.

    At most ``sample_texts`` different texts a language are used, picked by a
    hash, so equal input gives equal dictionaries.  None fills more than one of
    ``LEAST_PARTS`` parts of a dictionary, or its equal part where a language
    has fewer texts.  Rows without text or language teach nothing.
    """
    rows = df.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("count"), F.approx_count_distinct("hash").alias("different")) \
        .orderBy(F.desc("count"), "lang").collect()  # one row a language
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, 3 * sample_texts / row["different"]))])
    picked = rows.where(F.pmod("hash", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000) \
        .groupBy("lang", "hash").agg(F.first(F.substring("text", 1, DICTIONARY_BYTES)).alias("text")) \
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))) \
        .where(F.col("place") <= sample_texts).collect()
    texts: dict[str, list] = {row["lang"]: [] for row in counts}
    for row in sorted(picked, key=lambda row: row["place"]):
        texts[row["lang"]].append(plain(row["text"].encode()))
    part = lambda found: DICTIONARY_BYTES // max(1, min(len(found), LEAST_PARTS))
    return [(name, b" ".join(t[:part(found)] for t in found)[:DICTIONARY_BYTES]) for name, found in texts.items()]


@functools.lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for name, sample in dictionaries:
        data = zstandard.ZstdCompressionDict(sample or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        made[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)
    return made


def classify(text: bytes | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """(language, margin): by what share the best language's size stays below the next one's."""
    letters = plain(text or b"")
    if not compressors or not any(map(str.isalpha, letters.decode())):
        return UNKNOWN, 0.0
    if len(letters) < SHORT_BYTES:  # too short for any dictionary to save a byte
        letters = b" ".join([letters] * -(-SHORT_BYTES // len(letters)))
    blocks = [letters[i:i + BLOCK_BYTES] for i in range(0, len(letters), BLOCK_BYTES)]  # so that the dictionary counts throughout
    sizes = {name: sum(len(c.compress(block)) for block in blocks) for name, c in compressors.items()}
    best = min(sizes, key=sizes.get)
    others = [size for name, size in sizes.items() if name != best]
    return best, 1 - sizes[best] / min(others) if others else 1.0


def identify(df: DataFrame, dictionaries: list[tuple[str, bytes]], key: str = "doc_id", text: str = "text",
             narrow: float = NARROW_MARGIN) -> DataFrame:
    """(key, lang, margin, sure) for the whole text of every row.

    ``lang`` is the closest language that was learnt, ties going to the more
    frequent one, or ``und`` for a null text, one without letters, or when
    nothing was learnt.  ``sure`` is false when the margin is below ``narrow``.
    Other columns are ignored.
    """
    ship_package(df.sparkSession)
    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(tuple(dictionaries))  # DICTIONARY_BYTES a language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(shared.value)
        for batch in batches:
            found = [classify(t, compressors) for _, texts in text_pieces(batch, "text") for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                 pa.array([x[0] != UNKNOWN and x[1] >= narrow for x in found], pa.bool_())], names=["key", "lang", "margin", "sure"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, lang string, margin double, sure boolean").withColumnRenamed("key", key)
