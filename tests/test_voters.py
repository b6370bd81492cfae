"""Edits, turnout, copied ballots, misspelt titles and the certainty of ranks, against plain computations."""

import datetime as dt
import itertools
import random

import duckdb
import numpy as np
import pytest

from ranktally import queries as Q
from ranktally.plans import turnout
from ranktally.plans.certainty import rank_ranges
from ranktally.plans.misspelling import close_spellings
from ranktally.plans.poll import Poll
from ranktally.plans.versions import ballot_edits
from ranktally.sources.outputs import OutputStore
from ranktally.sources.schemas import BALLOTS


def test_edits_turn_the_first_version_into_the_last(spark):
    """Random versions of forty ballots, with skipped cells, changes of case and an album listed twice."""
    rng = random.Random(6)
    rows, last, first = [], {}, {}
    for response in range(40):
        for version in range(rng.randint(1, 4)):
            picks = [rng.choice(["A", "a ", "b", "C", "d", None]) for _ in range(15)] if rng.random() < 0.8 else rows[-1][4:19]
            at = dt.datetime(2021, 1, 1 + version)
            rows += [(response, None, at, rng.choice(["x", None]), *picks, None)] * rng.randint(1, 2)
            last[response] = [p.lower().strip(" ") for p in picks if p is not None]
            first.setdefault(response, last[response])
    edits = ballot_edits(spark.createDataFrame(rows, BALLOTS).repartition(3)).collect()
    assert {r["change"] for r in edits} == {"added", "dropped", "moved"}
    for response, picks in first.items():
        numbered = {(p, picks[:i].count(p)): i for i, p in enumerate(picks, 1)}
        own = sorted((r for r in edits if r["response_id"] == response), key=lambda r: r["edited_at"])
        for r in own:
            place = numbered.pop((r["entry"], r["occurrence"]), None)
            assert place == r["position_before"] != r["position_after"]
            if r["position_after"]:
                numbered[r["entry"], r["occurrence"]] = r["position_after"]
        assert [p for (p, _), _ in sorted(numbered.items(), key=lambda x: x[1])] == last[response]


def test_voters_of_every_span(spark, small, tmp_path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ballots AS FROM '{small}/ballots.parquet'")
    exact = {r[:2]: r[2] for r in con.execute(turnout.EXACT_SQL).fetchall()}
    ballots = Poll.read(spark, small).ballots
    store = OutputStore(spark, str(tmp_path))
    got = {(r[0], r[1]): r[2] for r in turnout.save_and_answer(ballots, store).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[span] - n) <= (0.02 * n if n >= 50 else 0) for span, n in exact.items())
    # The answers come from one row a day, and ballots of a new day leave earlier spans as they are.
    saved = store.read("daily_voters")
    assert saved.count() == len({day for day, _ in exact}) and all(len(r["voters"] or b"") < 70_000 for r in saved.collect())
    last = max(day for _, day in exact)
    later = turnout.every_day(ballots, turnout.daily_voters(ballots.where(f"ingested_at < '{last}'")))
    assert {(r[0], r[1]): r[2] for r in turnout.voters_in_spans(later).where(f"last_day < '{last}'").collect()} == {s: n for s, n in got.items() if s[1] < last}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_close_spelling_is_found(spark):
    rng = random.Random(7)
    word = lambda n: "".join(rng.choice("abé漢") for _ in range(n))
    filed = ["", "a", "ab", *(word(rng.randint(1, 14)) for _ in range(150)), "x" * 700]
    wanted = ["b", "x" * 699 + "y", "x" * 698]
    for text in filed * 2:
        for _ in range(rng.randint(0, 3)):  # typing errors, made up for the test
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", word(1)]) + text[at + rng.randint(0, 1):]
        wanted.append(text)
    table = lambda texts: spark.createDataFrame([(t,) for t in [*texts, None]], "entry string").repartition(3)
    got = {tuple(r) for r in close_spellings(table(wanted), table(filed)).collect()}
    pairs = ((a, b) for a, b in itertools.product(set(wanted), set(filed)) if abs(len(a) - len(b)) < 3)
    assert got == {(a, b, n) for a, b in pairs if 0 < (n := edit_distance(a, b)) < 3}


def test_rank_ranges_hold_for_repeated_polls(spark, small):
    poll = Poll.read(spark, small)
    ranges = rank_ranges(poll.votes, poll.stored_albums, poll.album_stats).collect()
    assert sorted(map(tuple, ranges)) == sorted(map(tuple, rank_ranges(poll.votes.repartition(5), poll.stored_albums, poll.album_stats).collect()))
    key = lambda r: (r["album"], r["family"], r["genre"], r["origin"])
    number = {key(r): i for i, r in enumerate(ranges)}
    votes = [(r["response_id"], number[key(r)], r["_units"]) for r in poll.entries_full.collect() if key(r) in number]
    responses = {v: i for i, v in enumerate(sorted({r[0] for r in poll.votes.select("response_id").collect()}))}
    points = np.zeros((len(responses), len(number)), np.int64)
    for response, album, units in votes:
        points[responses[response], album] += units
    rng = np.random.default_rng(9)
    polls = [rng.multinomial(len(responses), np.full(len(responses), 1 / len(responses))) @ points for _ in range(1500)]
    ranks = np.array([len(levels := np.unique(totals)) - np.searchsorted(levels, totals) for totals in polls])
    quantile = lambda q: np.quantile(ranks, q, axis=0, method="inverted_cdf")
    low, high = (np.array([r[c] for r in ranges]) for c in ("rank_low", "rank_high"))
    assert ((quantile(0.01) <= low) & (low <= quantile(0.10))).mean() >= 0.95
    assert ((quantile(0.90) <= high) & (high <= quantile(0.99))).mean() >= 0.95
    width = high - low
    assert (width >= 0).all() and width[np.argsort([-r["nb_votes"] for r in ranges])[:10]].mean() < width.mean()


@pytest.mark.parametrize("query", ["edgelord_ranking", "user_picks_ranking"])
def test_ballots_are_compared_once(spark, small, query):
    """The votes come from stored current ballots, which the albums' totals have used before."""
    assert not [f for f in getattr(Q, query)(spark, small).inputFiles() if "ballots.parquet" in f]
