"""Stable row fingerprints.

Each value is written as ``N`` when null, else ``S<length>:<value>``, and the
pieces are concatenated in column order.  Marking nulls and lengths keeps
``('a', null)`` apart from ``(null, 'a')`` and ``('ab', 'c')`` apart from
``('a', 'bc')``; hashing the text in order makes the fingerprint order
sensitive and the same in every process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode(columns: Sequence[str | Column]) -> Column:
    pieces = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        text = col.cast("string")
        pieces.append(F.when(col.isNull(), F.lit("N"))
                      .otherwise(F.concat(F.lit("S"), F.char_length(text).cast("string"), F.lit(":"), text)))
    return F.concat(*pieces)


def fingerprint(columns: Sequence[str | Column]) -> Column:
    """Lower-case hex MD5 of the length-prefixed, null-marked encoding."""
    return F.md5(F.encode(encode(columns), "UTF-8"))


def fast_fingerprint(columns: Sequence[str | Column]) -> Column:
    """64-bit xxHash of the same encoding, for joins and grouping at speed."""
    return F.xxhash64(encode(columns))
