"""Vector codes, and documents drawn by their likeness to a target collection."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from ranktally.llm import resampling, vectorcodes


def slow_codes(vectors, parts, entries, rounds):
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distances = np.square(cut[:, :, None] - books[None]).sum(axis=3)
        codes = distances.argmin(axis=2)
        for p, n in np.ndindex(books.shape[:2]) if left else ():
            if (codes[:, p] == n).any():
                books[p, n] = cut[codes[:, p] == n, p].sum(axis=0) // (codes[:, p] == n).sum()
    return codes, distances.min(axis=2), books


@pytest.mark.parametrize("spread", [3, 1000])
def test_codes_equal_full_comparison(spark, spread):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-spread, spread, (600, 6))  # a small spread gives many ties and unused entries
    vectors[50:200] = vectors[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(None, [1] * 6, "x"), (900, None, "x"), (910, [None] * 6, "x"), (920, [1], "x")]
    df = spark.createDataFrame(rows + odd, "id long, vector array<long>, codes string").repartition(5)
    coded, books = vectorcodes.compress(df, parts=3, entries=8, rounds=5)
    codes, errors, expected = slow_codes(vectors, 3, 8, 5)
    assert (books == expected).all()
    assert sorted((r["id"], r["codes"], r["errors"]) for r in coded.collect()) == [(i, c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist()))]


def test_codes_of_few_rows(spark):
    df = spark.createDataFrame([(2, [5, 5]), (1, [0, 1])], "id long, vector array<int>")
    coded, books = vectorcodes.compress(df, parts=2, entries=4, rounds=3)
    assert {r["id"]: (r["codes"], r["errors"]) for r in coded.collect()} == {1: ([0, 0], [0, 0]), 2: ([1, 1], [0, 0])}
    assert books.tolist() == [[[0], [5]], [[1], [5]]]
    assert vectorcodes.compress(df.limit(0), parts=2)[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vectorcodes.compress(df, parts=3)


def slow_draw(texts, target, percent, longest, buckets, least, seed):
    def features(text):
        words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    own, wanted = {k: features(t) for k, t in texts}, [b for t in target for b in features(t)[1]]
    corpus = [b for _, found in own.values() for b in found]
    s, t = np.bincount(corpus, minlength=buckets).tolist(), np.bincount(wanted, minlength=buckets).tolist()
    gain = [math.floor(1000 * math.log((b + 1) * (len(corpus) + buckets) / ((a + 1) * (len(wanted) + buckets)))) for a, b in zip(s, t)]
    rows = {}
    for key, (n_words, found) in own.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((k for k in rows if own[k][0] >= least), key=lambda k: (-rows[k][2], k))
    for rank, key in enumerate(able[:percent * len(able) // 100], 1):
        rows[key][3] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_counting(spark, longest):
    rng = np.random.default_rng(5)
    words = ["Alpha", "beta-2", "été", "ÀB", "x", "delta", "don't", "漢字"]
    texts = [(i, "  ".join(rng.choice(words, rng.integers(0, 30)))) for i in range(300)] + [(300, None), (301, ""), (302, ".,; \n")]
    target = ["alpha beta x", "été été", None]
    df = spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, score string").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(df, wanted, percent=20, longest=longest, buckets=97, least_words=10, seed=7)
    assert {r[0]: list(r[1:]) for r in got.collect()} == slow_draw(texts, target, 20, longest, 97, 10, 7)
    assert resampling.resample(df.limit(0), wanted).count() == 0
    assert resampling.resample(df, wanted.limit(0), least_words=1).where("rank is not null").count() == sum(re.search(r"\w", t or "") is not None for _, t in texts) // 10
