"""Byte-level BPE against the tiktoken library, and round trips."""

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from ranktally.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ATOMS = ["'", "s", "re", "ll", "'ll", "'s", " ", "  ", "\n", "\t", "a", "é", "1", "²", "!", "　", "\x85", "\x1c", "字", "😀", "Word"]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library(spark, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(ATOMS, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", "'", " ", "ab" * 50_000, "<|endoftext|>", texts[5], texts[5]]
    df = spark.createDataFrame([(i if i % 50 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    encoded = byte_bpe.encode_texts(df.withColumn("doc_id", F.monotonically_increasing_id()).coalesce(1), RANKS)
    rows = byte_bpe.decode_tokens(encoded, RANKS).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows):
        assert row["token_ids"] == library.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()


def test_a_range_of_tokens_decodes_alone(library):
    with open(RANKS, "rb") as f:
        bpe = byte_bpe.ByteBpe.parse(f.read())
    text = "It's the 3rd naïve façade."
    ids = bpe.encode([text])[0]
    ends = bpe.ends(ids)
    assert bpe.decode(ids[2:5], ends[2:5]) == text.encode()[ends[1]:ends[4]]


def test_empty_table_and_null_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode_tokens(byte_bpe.encode_texts(empty, RANKS), RANKS).count() == 0
    nulls = spark.createDataFrame([(None, None), (None, "a")], "doc_id long, text string")
    assert sorted(len(r["token_ids"]) for r in byte_bpe.encode_texts(nulls, RANKS).collect()) == [0, 1]
