"""SimHash groups and repeated passages against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from ranktally.llm import components, repeats, simhash
from ranktally.llm.components import connected_components
from ranktally.session import materialize


def groups(bits: np.ndarray, radius: int) -> np.ndarray:
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
    label = np.arange(len(bits))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label
        label = new


def slow_fingerprint(text: str | None, shingle: int) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile", [2048, 8])
def test_links_connect_all_close_fingerprints(spark, tile):
    rng = np.random.default_rng(0)
    bits = []
    for base in rng.integers(0, 2**63, 60).tolist():
        for _ in range(rng.integers(1, 25)):
            bits.append(base ^ sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6))}))
    bits = np.unique(np.array(bits, np.uint64))
    rng.shuffle(bits)
    nodes = spark.createDataFrame([(int(b), i) for i, b in enumerate(bits.view(np.int64))], "bits long, node long")
    found = np.arange(len(bits))
    for row in connected_components(materialize(simhash.links(nodes, 4, tile))).collect():
        found[row["node"]] = row["component"]
    assert (found == groups(bits, 4)).all()


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_crowded_bands_are_cut_without_losing_links(spark, radius):
    """Fingerprints that share their lowest 13 bits and are otherwise unlike, each with a close one."""
    rng = np.random.default_rng(radius)
    bits = rng.integers(0, 2**50, 400, dtype=np.uint64) << np.uint64(13) | np.uint64(5)
    near = [int(b) ^ sum({1 << int(i) for i in rng.integers(13, 63, radius)}) for b in bits]
    bits = np.unique(np.concatenate([bits, np.array(near, np.uint64)]))
    nodes = spark.createDataFrame([(int(b), i) for i, b in enumerate(bits.view(np.int64))], "bits long, node long")
    found = np.arange(len(bits))
    for row in connected_components(materialize(simhash.links(nodes, radius, 32))).collect():
        found[row["node"]] = row["component"]
    assert (found == groups(bits, radius)).all()
    if radius:  # no place is left with more than a fraction of them
        places = simhash._places(nodes, radius, 32)
        assert places.groupBy("place").count().agg({"count": "max"}).first()[0] < len(bits) / 10


def test_near_duplicates(spark):
    rng = random.Random(2)
    words = [f"Wörd{i}" for i in range(50)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 300))) for _ in range(60)]
    texts += [t.replace("Wörd7 ", "changed ") for t in texts] + texts[:5] + [None, "", " \n", "one", "ONE\tone"]
    df = spark.createDataFrame([(1000 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    expected = [slow_fingerprint(t, 4) for t in texts]
    label = groups(np.array(expected[::-1], np.uint64), 4)[::-1]  # ids fall, so the last row has the smallest
    first = 1000 - len(texts) + 1
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(df).collect()}
    assert got == {1000 - i: (e, first + g) for i, (e, g) in enumerate(zip(expected, label.tolist()))}


def test_near_duplicates_without_keys_or_rows(spark):
    rows = [(None, "a b c d e"), (3, "a b c d e"), (None, "q r s t u"), (3, "a b c d e")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(4).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 500), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_components_of_rising_numbers_take_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "materialize", lambda df: stored.append(1) or materialize(df))
    edges = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    assert connected_components(edges).where("component <> 0").isEmpty()
    assert len(stored) < 60


def slow_removal(texts: list, window: int) -> list[tuple]:
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if counts[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("window", [5, 13, 35])
def test_repeated_passages(spark, window):
    rng = random.Random(window)
    words = [f"w{i}" for i in range(40)]
    bank = [" ".join(rng.choices(words, k=rng.randint(1, 3 * window))) for _ in range(30)]
    part = lambda: rng.choice(bank) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(1, window)))
    texts = [rng.choice(" \n").join(part() for _ in range(rng.randint(0, 8))) for _ in range(250)]
    texts += [None, "", " ", "same " * 200, texts[3]]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in repeats.remove_repeats(df, window).collect()}
    assert got == dict(enumerate(slow_removal(texts, window)))


def test_repeated_passages_with_odd_keys(spark):
    a, b = " ".join(map(str, range(60))), " ".join(map(str, range(100, 160)))
    rows = [(None, a), (None, b), (1, "new " + a), (2, "x y"), (2, "x y")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found) == [(0, 60, 0), (0, 60, 60), (1, 61, 60), (2, 2, 0), (2, 2, 0)]
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_words_that_differ_do_not_repeat(spark):
    """Two words, made up to have equal polynomial sums modulo 2**64 whatever the base: each the other's letters swapped."""
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    rows = [(i, " ".join([*(f"w{n}" for n in range(17)), w, *(f"v{n}" for n in range(17))])) for i, w in enumerate([word, other])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=35).collect()
    assert [r["n_removed"] for r in got] == [0, 0]
    again = repeats.remove_repeats(spark.createDataFrame([*rows, (2, rows[0][1])], "doc_id long, text string"), window=35).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in again) == [(0, 35), (1, 0), (2, 35)]
