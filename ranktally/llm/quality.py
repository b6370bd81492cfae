"""Quality rules: counts of a text's words and lines, and how well a public tokenizer fits it.

A vocabulary built on ordinary text needs few tokens for ordinary text.
Garbage, encoded data and other scripts' leftovers show as few characters per
token, many bytes that no token covers, or a token distribution that is too
flat or too uniform.  The bands that texts have to keep to come from the corpus,
by language or script.
"""

from __future__ import annotations

import functools
import itertools
import math
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from ..session import ship_package
from .batches import text_pieces

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
CACHED_TOKENS = 800_000

# First bytes of UTF-8 characters: of all, and of those from U+0280 on, where the Latin letters end.
_LEADS = bytes([*range(0x80), *range(0xC0, 0x100)])
_BEYOND_LATIN = bytes(range(0xCA, 0x100))


#: A text is out of its language's band when its characters per token, its token entropy or the share of its tokens
#: that aren't bytes lie further below the language's median than this many standard deviations.  A wider band keeps more
#: junk, a narrower one loses clean texts: of labelled clean documents this one loses less than 1%.
DEVIATIONS = 3.9
#: Most texts of a well covered language have no byte tokens at all, so their deviation says nothing about a text with
#: some emoji or foreign names.  The share of other tokens may therefore always fall to this part of its median.
COVERED_PART = 0.5
#: A language's own deviation counts by the number of its texts, and that seen across all languages as if it came from this many.
TEXTS_OF_OTHERS = 20
#: A deviation counts as this share of the median at least, since copies of a text don't deviate at all.
LEAST_DEVIATION = 0.01


class Vocabulary:
    """A SentencePiece model and the tokens of the words seen of late."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        self.is_byte = np.fromiter(map(self.processor.is_byte, range(size)), bool, size)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.tokens = np.zeros(0, np.int64)  # of all words, one after the other
        self.ends = np.zeros(0, np.int64)

    def learn(self, words: set[bytes]) -> None:
        """Tokenise the new ones among ``words`` in one call; a full cache starts anew."""
        if len(self.tokens) >= CACHED_TOKENS:
            self._forget()
        new = [w for w in words if w not in self.numbers]
        self.numbers.update(zip(new, itertools.count(len(self.numbers))))
        found = self.processor.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ends = np.concatenate([self.ends, len(self.tokens) + np.cumsum(lengths)])
        self.tokens = np.concatenate([self.tokens, np.fromiter(itertools.chain.from_iterable(found), np.int64, int(lengths.sum()))])

    def tokens_of(self, numbers: np.ndarray) -> np.ndarray:
        """The tokens of the words with these numbers, one after the other."""
        lengths = self.ends[numbers] - np.where(numbers > 0, self.ends[numbers - 1], 0)
        stops = np.cumsum(lengths)
        return self.tokens[np.repeat(self.ends[numbers] - stops, lengths) + np.arange(stops[-1])]


def repeated_words(numbers: np.ndarray) -> int:
    """How many words lie in a three-word window that occurs more than once."""
    if len(numbers) < 4:
        return 0
    pairs = np.unique(numbers[:-1] << 32 | numbers[1:], return_inverse=True)[1]
    windows = pairs[:-1] << 32 | numbers[2:]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(numbers), bool)
    for shift in range(3):
        covered[shift:len(numbers) - 2 + shift] |= again
    return int(covered.sum())


def script_of(letters: bytes) -> str:
    """The script of most letters beyond Latin, by the first word of their Unicode names."""
    scripts: Counter[str] = Counter()
    for letter, n in Counter(letters.decode("utf-8", "replace")).items():
        if letter >= "\u0280" and letter.isalpha():
            scripts[unicodedata.name(letter, "other").split()[0].lower()] += n
    return max(scripts, key=lambda name: (scripts[name], name), default="other")


def measures(text: bytes, found: list[bytes], vocabulary: Vocabulary) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, chars_per_token, byte_share, entropy, script).

    ``found`` are the words of ``text``, which the vocabulary has learnt.
    """
    if not found:
        return 0, 0, 0, 0, 0, None, None, None, None
    letters = b"".join(found)
    n_chars = len(letters) - len(letters.translate(None, _LEADS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    numbers = np.fromiter(map(vocabulary.numbers.__getitem__, found), np.int64, len(found))
    tokens = vocabulary.tokens_of(numbers)
    counts = np.bincount(tokens, minlength=1)
    used = counts[counts > 0] / max(1, len(tokens))
    foreign = len(letters) - len(letters.translate(None, _BEYOND_LATIN))
    return (len(found), n_chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(numbers), n_chars / max(1, len(tokens)),
            float(counts[vocabulary.is_byte[:len(counts)]].sum()) / max(1, len(tokens)),
            float(-(used * np.log2(used)).sum()), script_of(letters) if 2 * foreign > n_chars else "latin")


def measure_all(texts: list[bytes | None], vocabulary: Vocabulary) -> list[tuple]:
    """The measures of each text."""
    words = [(t or b"").split() for t in texts]
    vocabulary.learn(set().union(*words))
    return [measures(t or b"", found, vocabulary) for t, found in zip(texts, words)]


_MEASURES = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("chars_per_token", pa.float64()), ("byte_share", pa.float64()), ("entropy", pa.float64()), ("script", pa.string())])

_LOADED: dict[int, Vocabulary] = {}


def measure(df: DataFrame, model_path: str, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the measures of every row's whole text to ``df`` as one struct column, ``into``.

    ``model_path`` is a SentencePiece model with byte fallback that the driver
    can read.  Words are runs without ASCII white space.  A null or blank text
    has no words, and its tokenizer measures are null.  A column that is
    already called ``into`` is replaced; all others are left as they are.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as f:
        model = f.read()
    shared = spark.sparkContext.broadcast((hash(model), model))  # a vocabulary file: its size is fixed
    passed = [c for c in df.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, data = shared.value
        if name not in _LOADED:
            _LOADED[name] = Vocabulary(data)
        for batch in batches:
            found = [x for _, texts in text_pieces(batch, text) for x in measure_all(texts, _LOADED[name])]
            columns = zip(*found) if found else [()] * _MEASURES.num_fields
            measured = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MEASURES)], fields=list(_MEASURES))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in passed], measured], names=[*passed, into])

    return df.mapInArrow(run, StructType([*df.select(*passed).schema, StructField(into, from_arrow_type(_MEASURES))]))


def judge(measured: DataFrame, lang: str = "lang", into: str = "quality") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to what :func:`measure` returns.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows.  ``kept``: not failed, and within the band of the
    language (see ``DEVIATIONS``).  Bands come from all texts of a language in
    ``measured``, which is read twice and so should be a stored table.  Every
    language has a band around its own median, however few its texts, so a
    large language never decides where a small one lies.  How far texts deviate
    from the median is learnt from all languages as well, since few texts don't
    tell.  A text without language has to keep to the lowest band among the
    languages of its script; only where no text of the script has a language do
    these texts make a band of their own.
    """
    n_words, repeated, script = F.col(f"{into}.n_words"), F.col(f"{into}.n_repeat_words"), F.col(f"{into}.script")
    failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
    # Rounded, a measure has few different values, so exact quartiles need only their counts.
    fitting = {"chars_per_token": F.col(f"{into}.chars_per_token"), "entropy": F.col(f"{into}.entropy"), "covered": 1 - F.col(f"{into}.byte_share")}
    rounded = {c: F.round(value, 3) for c, value in fitting.items()}
    quarters = [F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c) for c, value in rounded.items()]
    bands = measured.where(~failed).groupBy(F.col(lang).alias("lang"), F.when(F.col(lang).isNull(), script).alias("unknown")) \
        .agg(F.count(F.lit(1)).alias("n"), F.mode(script, True).alias("script"), *quarters).collect()  # one row a language or script

    labelled = {row["script"] for row in bands if row["lang"] is not None}

    def deviation(low: float, middle: float, high: float) -> float:
        return max((high - low) / 1.349, LEAST_DEVIATION * middle)  # the quartiles of a normal curve lie 1.349 deviations apart

    def floor(column: str) -> Column:
        languages, scripts = {}, {}
        known_bands = [row for row in bands if row["lang"] is not None or row["script"] not in labelled]
        telling = [row for row in known_bands if row[column][1] > 0]
        usual = sum(row["n"] * deviation(*row[column]) / row[column][1] for row in telling) / max(1, sum(row["n"] for row in telling))
        for row in known_bands:
            n, middle = row["n"], row[column][1]
            spread = (n * deviation(*row[column]) + TEXTS_OF_OTHERS * usual * middle) / (n + TEXTS_OF_OTHERS)
            lowest = middle - DEVIATIONS * (1 + 1.2 / math.sqrt(n)) * spread  # median and quartiles of n texts are themselves off by about as much
            if column == "covered":
                lowest = min(lowest, COVERED_PART * row[column][1])
            scripts[row["script"]] = min(lowest, scripts.get(row["script"], lowest))
            if row["lang"] is not None:
                languages[row["lang"]] = lowest
        known = lambda floors, name: F.create_map(*[F.lit(x) for pair in floors.items() for x in pair])[name] if floors else F.lit(None)
        return F.coalesce(known(languages, F.col(lang)), known(scripts, script), F.lit(0.0))

    fits = functools.reduce(Column.__and__, [value >= floor(c) for c, value in rounded.items()])
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
