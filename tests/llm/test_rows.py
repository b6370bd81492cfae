"""WARC archives, source mixing and top-k search."""

import base64
import gzip
import hashlib
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranktally.llm import mixing, topk, warc
from ranktally.session import shared_dir


def test_archives_hold_every_page(spark):
    rng = random.Random(9)
    bodies = [None, "", "é\r\n\r\nx", "b" * 300_000, *(f"page {i}" for i in range(20))]
    rows = [(i, f"http://e.x/{i} \n" if i % 5 else None, rng.choice(bodies), "x") for i in range(300)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, key string").repartition(4)
    archives = warc.write_archives(df, shared_dir(spark), least_bytes=1)
    assert archives.agg(F.sum("records")).first()[0] == 300
    got = {r["key"]: r for r in warc.read_archives(archives).collect()}
    for i, _, html, _ in rows:
        data, row = (html or "").encode(), got[i]
        last = max(j for j, _, other, _ in rows if (other or "") == (html or "")) if data else i
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row["payload_bytes"], row["refers_to"]) == (len(data), last if last != i else None)
        assert (row["record_type"], row["payload"] and bytes(row["payload"])) == (("revisit", None) if last != i else ("response", data))
    assert warc.read_archives(warc.write_archives(df.limit(0), shared_dir(spark))).count() == 0


def test_reader_frames_and_verifies():
    members = [warc.encode_record(i, None, b"body" * i, None, "1970-01-01T00:00:00Z") for i in range(5)]
    assert [f["warc-record-id"] for f, _ in warc.records(io.BytesIO(b"".join(members)))] == [f"<urn:page:{i}>" for i in range(5)]
    broken = gzip.compress(gzip.decompress(members[3]).replace(b"bodybody", b"bodybodx"))
    for bad, message in ((members[0] + members[1][:-30], "breaks off"), (broken, "digest"), (gzip.compress(gzip.decompress(members[2])[:-3]), "shorter")):
        with pytest.raises(ValueError, match=message):
            list(warc.records(io.BytesIO(bad)))


def slow_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / free for s in sizes}
        over = {s for s in sizes if target[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 100)
    rng = random.Random(10)
    names = ["a", "b", "c", None, "huge"]
    rows = [(i, " ".join("w" * rng.randint(0, 30)), rng.choices(names, [1, 2, 5, 3, 20])[0], "x") for i in range(3000)] + [(3000, None, "a", "x"), (None, "w w", "a", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    weights = {"a": (3, 1), "b": (1, 1), "c": (1, 5), None: (2, 2), "huge": (1, 0.5)}
    table = spark.createDataFrame([(s, float(a), float(b)) for s, (a, b) in weights.items()], "source string, start double, end double")
    got = mixing.mix(df, table, share=1.5, most=2.0).collect()
    assert len(got) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, source, _ in rows if source == s) for s in names}
    target = slow_targets(sizes, {s: sum(w) / 2 for s, w in weights.items()}, 1.5, 2.0)
    for s in names:
        own = [r for r in got if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target[s]) and own[0]["source_size"] == sizes[s]
        assert abs(sum(r["size"] * len(r["positions"]) for r in own) - target[s]) <= 15
        assert all(len(r["positions"]) <= 2 and all(0 <= p <= 1 for p in r["positions"]) for r in own)
    # The weight of "c" grows fivefold, so most of it comes late: a third of its area lies in the first half.
    late = [(r["size"], p) for r in got if r["source"] == "c" for p in r["positions"]]
    assert sum(n for n, p in late if p < 0.5) / sum(n for n, _ in late) == pytest.approx(1 / 3, abs=0.02)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(df.repartition(3), table, share=1.5, most=2.0).collect()))
    assert mixing.mix(df.limit(0), table).count() == 0


def test_mix_follows_the_curriculum(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2], "word " * (i % 5)) for i in range(400)], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 3.0, 1.0), ("b", 1.0, 3.0)], "source string, start double, end double")
    got = [r["positions"] for r in mixing.mix(df.repartition(4), weights, share=0.8).collect()]
    first = [p[0] if p else 2.0 for p in got]
    assert first == sorted(first) and first[0] < 0.1 and first[-1] == 2.0


@pytest.mark.parametrize("scale", [100, 2**28])
def test_nearest_equals_a_full_search(spark, monkeypatch, scale):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(11)
    vectors = rng.integers(-scale, scale, (700, 6))
    vectors[100:400] = vectors[100]  # ties at every cutoff
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(None, [1] * 6, "x"), (900, None, "x"), (910, [None] * 6, "x"), (920, [1], "x")]
    df = spark.createDataFrame(rows + odd, "id long, vector array<long>, score string").repartition(6)
    got = {(r["query"], r["rank"]): (r["id"], r["score"]) for r in topk.nearest(df, "id % 10 = 0").collect()}
    scores = vectors @ vectors.T
    expected = {}
    for q in range(0, 700, 10):
        order = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[q, i], i))[:10]
        expected |= {(q, rank): (i, scores[q, i]) for rank, i in enumerate(order, 1)}
    assert got == expected


def test_one_longer_vector_removes_no_other(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [1, 1]), (3, [9, 9, 9]), (4, [9])], "id long, vector array<long>")
    assert [tuple(r) for r in topk.nearest(df, "id in (0, 3)").orderBy("rank").collect()] == [(0, 1, 1, 11), (0, 2, 2, 3)]


def test_nearest_with_few_rows(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [-1, 0])], "id long, vector array<long>")
    assert [tuple(r) for r in topk.nearest(df, "id = 0").orderBy("rank").collect()] == [(0, 1, 1, 11), (0, 2, 2, -1)]
    assert topk.nearest(df.limit(0), "id = 0").count() == 0
