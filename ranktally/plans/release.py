"""Ballots for publication, with a stand-in for every voter name.

A stand-in is a keyed hash (HMAC-SHA256) of the name.  Without the secret key
nobody can compute it, so nobody who holds the release can confirm a guessed
name, and with it, every run gives the same stand-ins.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.outputs import OutputStore
from ..sources.schemas import PICK_COLUMNS

BLOCK = 64  # bytes of a SHA-256 block


def keyed_hash(text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of the text's UTF-8 bytes, in lower-case hex; null for null."""
    if len(key) > BLOCK:
        raise ValueError(f"keys have at most {BLOCK} bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def kept_secret(store: OutputStore, name: str = "release_secret") -> bytes:
    """The secret kept under ``name``, made up at the first call.  It lies beside the outputs, not in them: don't publish it."""
    if not store.saved(name):
        spark = store.spark
        store.write(name, spark.createDataFrame([(bytearray(secrets.token_bytes(32)),)], "secret binary"))
    return bytes(store.read(name).first()["secret"])


def anonymised(current: DataFrame, secret: bytes) -> DataFrame:
    """``response_id``, ``voter`` and the picks of current ballots; nothing else is released.

    Equal names, blank ones included, share a stand-in, and null stays null.
    Should voters have called themselves something that looks like a stand-in,
    stand-ins get more dashes than any such name.
    """
    dashes = F.length(F.regexp_extract("username", "^voter(-*)", 1))
    most = current.agg(F.max(dashes)).first()[0] or 0
    voter = F.concat(F.lit("voter" + "-" * (most + 1)), keyed_hash(F.col("username"), secret))
    return current.select("response_id", voter.alias("voter"), *PICK_COLUMNS)


def publish(current: DataFrame, store: OutputStore, secret: bytes | None = None) -> DataFrame:
    """Write the release as output ``anonymised_release``; without ``secret``, the store's own is used."""
    store.write("anonymised_release", anonymised(current, secret or kept_secret(store)))
    return store.read("anonymised_release")
