"""Removal of repeated byte strings by suffix order."""

import random
from collections import Counter

import numpy as np
import pytest

from ranktally.llm import copies


def slow_removal(rows, window, keep_first):
    """(key, n_bytes, n_removed, n_spans, kept) from a count of every string of ``window`` bytes."""
    texts = sorted((k, (t or "").encode()) for k, t in rows)
    seen, first = Counter(), {}
    for key, text in texts:
        for i in range(len(text) - window + 1):
            seen[text[i:i + window]] += 1
            first.setdefault(text[i:i + window], (key, i))
    for key, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            string = text[i:i + window]
            if seen[string] > 1 and not (keep_first and first[string] == (key, i)):
                gone[i:i + window] = True
        yield key, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(text, np.uint8)[~gone])


@pytest.mark.parametrize("keep_first, largest_group", [(True, 1 << 20), (False, 1 << 20), (True, 50), (False, 50)])
def test_equals_a_count_of_all_strings(spark, monkeypatch, keep_first, largest_group):
    monkeypatch.setattr(copies, "LARGEST_GROUP", largest_group)
    monkeypatch.setattr(copies, "BLOCK_WINDOWS", 3000)
    monkeypatch.setattr(copies, "PIECE_BYTES", 700)  # the longest texts are walked in slices
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcé ") for _ in range(60)) for _ in range(12)]
    rows = [(i, "".join(rng.choice(passages)[rng.randint(0, 20):rng.randint(25, 60)] for _ in range(rng.randint(0, 40)))) for i in range(80)]
    rows += [(300, None), (301, ""), (302, "a" * 900), (303, "ab" * 300), (304, rows[5][1]), (305, rows[5][1])]
    df = spark.createDataFrame([(*r, 0, b"x") for r in rows], "doc_id long, text string, anchor int, spans binary").repartition(4)
    got = sorted((*r[:4], bytes(r[4])) for r in copies.remove_copies(df, 30, keep_first).collect())
    assert got == list(slow_removal(rows, 30, keep_first))


def test_longest_previous_factors():
    rng = random.Random(1)
    for window in (5, 8, 11):
        data = bytes(rng.choice(b"ab") for _ in range(300))
        begins = sorted(rng.sample(range(300 - window + 1), 150))
        longest, _ = copies.longest_previous_factors(np.frombuffer(data, np.uint8), np.array(begins), window)
        for place, found in zip(begins, longest.tolist()):
            shared = lambda other: next((n for n in range(window) if data[place + n] != data[other + n]), window)
            assert found == max(map(shared, (b for b in begins if b < place)), default=0)


def test_rows_without_key_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "x" * 40 + "end"), (None, "y" + "x" * 40), ("b", None)], "doc_id string, text string")
    got = {r["n_removed"]: bytes(r["kept"]) for r in copies.remove_copies(df, 40, keep_first=False).collect()}
    assert got == {40: b"end" if got[40] == b"end" else b"y", 0: b""}
    assert copies.remove_copies(df.limit(0), 40).count() == 0
