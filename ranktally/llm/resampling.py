"""Drawing the documents that look most like a target text collection.

Short runs of words are hashed into buckets, in the corpus and in the target.
A bucket that the target fills relatively more than the corpus does is worth a
gain, and a document's weight is the mean gain of its runs.  Random noise that
depends on nothing but the document's key turns the best weights into a draw:
the highest sums of weight and noise are a sample without replacement in which a
document's chance grows with its weight.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ..operators.ranking import add_rank
from ..session import materialize, ship_package
from .batches import text_pieces

#: ASCII characters other than digits and letters separate words; of all others, every byte belongs to a word.
_SEPARATORS = bytes(c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in range(256))


@functools.cache
def runs_of(length: int) -> regex.Pattern:
    """Matches ``length`` whole words in text whose words are one space apart; runs may overlap."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (length - 1))


def features(text: bytes, longest: int, buckets: int) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words; only A-Z are lower-cased."""
    words = text.lower().translate(_SEPARATORS).split()
    spaced = b" ".join(words)
    return len(words), [zlib.crc32(run[0]) % buckets for length in range(1, longest + 1)
                        for run in runs_of(length).finditer(spaced, overlapped=True)]


def _features(df: DataFrame, key: str | None, text: str, longest: int, buckets: int) -> DataFrame:
    """(key, n_words, found) with the buckets of each text; without ``key``, that column is null."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_pieces(batch, "text"):
                words, found = zip(*(features(t or b"", longest, buckets) for t in texts))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, len(texts)), pa.array(words, pa.int64()),
                                                  pa.array(found, pa.list_(pa.int32()))], names=["key", "n_words", "found"])

    rows = df.select((df[key] if key else F.lit(None).cast("long")).alias("key"), df[text].alias("text"))
    return rows.mapInArrow(run, StructType([StructField("key", rows.schema["key"].dataType), StructField("n_words", LongType()),
                                            StructField("found", ArrayType(IntegerType()))]))


def _counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fell into each bucket."""
    counts = np.zeros(buckets)
    for bucket, n in found.select(F.explode("found").alias("bucket")).groupBy("bucket").count().collect():  # a row a bucket
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over that in the corpus, floored; one is added to all counts."""
    s, t, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _weights(found: DataFrame, worth: np.ndarray) -> DataFrame:
    """(key, n_words, n_features, weight): the floored mean gain of each text's runs, 0 without any."""
    shared = found.sparkSession.sparkContext.broadcast(worth)  # a number a bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("found")
            sums = np.concatenate([[0], np.cumsum(shared.value[lists.flatten().to_numpy()])])
            ends = np.cumsum(lists.value_lengths().to_numpy())
            sizes = np.diff(ends, prepend=0)
            weight = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n_words"), pa.array(sizes, pa.int64()), pa.array(weight, pa.int64())],
                                             names=["key", "n_words", "n_features", "weight"])

    return found.mapInArrow(run, StructType([found.schema["key"], *[StructField(c, LongType()) for c in ("n_words", "n_features", "weight")]]))


def resample(df: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20,
             seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` percent of the documents with ``least_words`` words or more, by their likeness to ``target``.

    Returns (key, n_features, weight, score, rank) for every row of ``df``;
    ``rank`` numbers the drawn documents from 1, highest score first, ties to
    the smaller key, and is null for all others.  ``target`` has texts in a
    column called ``text`` too.  Other columns of either table are ignored.

    A null or blank text has no words, weight 0, and is never drawn if
    ``least_words`` is above 0.  Rows that share a key get the same noise; a
    null key counts as an empty one.  An empty target leaves all gains to the
    corpus, and an empty corpus gives an empty table.
    """
    found = materialize(_features(df, key, text, longest, buckets))
    worth = gains(_counts(found, buckets), _counts(_features(target, None, text, longest, buckets), buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = materialize(_weights(found, worth).withColumn("score", F.col("weight") + noise)
                         .withColumn("eligible", F.when(F.col("n_words") >= least_words, F.col("score"))))
    most = scored.where("eligible is not null").count() * percent // 100
    ranked = add_rank(scored, "eligible", "rank", method="first", tie_breakers=["key"])
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("rank") <= most, F.col("rank")).alias("rank"))
