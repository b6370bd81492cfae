"""A five-ballot poll worked out by hand: case and padding, a skipped cell, two
spellings of one album, a duplicate catalogue row, an unknown genre and an
empty ballot.  Voter names and titles are made up for the test."""

import datetime as dt

import pytest

from ranktally.plans.poll import Poll
from ranktally.sources.schemas import ALBUM_CATALOGUE, BALLOTS, GENRE_FAMILIES

T0 = dt.datetime(2026, 12, 1, 10, 0, 0)


def ballot(rid, user, *picks):
    cells = list(picks) + [None] * (15 - len(picks))
    return (rid, "01/12/2026 10:00:00", T0, user, *cells, None)


@pytest.fixture(scope="module")
def poll(spark):
    ballots = spark.createDataFrame([
        ballot(1, "ana", "Alpha", " beta ", "GAMMA"),
        ballot(2, "bo", "beta", None, "alfa"),
        ballot(3, "cy", "delta", "gamma", "alpha", "zeta"),
        ballot(4, "di", "epsilon", "beta"),
        ballot(5, "ed"),
    ], BALLOTS)
    catalogue = spark.createDataFrame([
        (0, "alpha", "Alpha", "doom", "SE"), (1, "alfa", "Alpha", "doom", "SE"),
        (2, "beta", "Beta", "thrash", "US"), (3, "beta", "Beta Live", "thrash", "US"),
        (4, "gamma", "Gamma", "prog", "SE"), (5, "delta", "Delta", "doom", "US"),
        (6, "epsilon", "Epsilon", "prog", "FR"), (7, "zeta", "Zeta", "polka", "DE"),
    ], ALBUM_CATALOGUE)
    taxonomy = spark.createDataFrame([("doom", "metal"), ("thrash", "metal"), ("prog", "rock"), ("punk", "rock")],
                                     GENRE_FAMILIES)
    return Poll(ballots, catalogue, taxonomy)


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_votes(poll):
    votes = poll.user_entries.collect()
    assert len(votes) == 11
    cy = sorted((r.position, r.score) for r in votes if r.username == "cy")
    assert [s for _, s in cy] == pytest.approx([30, 21.6666667, 13.3333333, 5])
    assert {r.entry for r in votes if r.username == "ana"} == {"alpha", "beta", "gamma"}
    bo = sorted((r.position, r.entry) for r in votes if r.username == "bo")
    assert bo == [(1, "beta"), (2, "alfa")]


def test_albums_dedup(poll):
    albums = rows_by(poll.albums, "entry")
    assert len(albums) == 6
    assert albums["beta"]["album"] == "Beta"


def test_family_stats(poll):
    fam = rows_by(poll.family_stats, "family")
    assert fam["metal"]["total_score"] == pytest.approx(130.8333333)
    assert fam["metal"]["nb_votes"] == 7 and fam["metal"]["vote_weight"] == pytest.approx(70)
    assert fam["rock"]["total_score"] == pytest.approx(56.6666667)


def test_leaderboard(poll):
    a = rows_by(poll.album_stats_final, "album")
    expected = {
        "Beta": (1, 1, 1, 1, 52.5, 3, 17.5, 1.6666667, 70, 0.0047619),
        "Alpha": (2, 2, 1, 1, 48.333333, 3, 16.111111, 2, 70, 0.0047619),
        "Delta": (3, 3, 2, 2, 30, 1, 30, 1, 70, 0.0142857),
        "Epsilon": (3, 1, 1, 1, 30, 1, 30, 1, 30, 0.0333333),
        "Gamma": (4, 2, 2, 2, 26.666667, 2, 13.333333, 2.5, 30, 0.0166667),
    }
    assert set(a) == set(expected)
    cols = ("rank", "family_rank", "genre_rank", "country_rank", "total_score", "nb_votes", "avg_score",
            "avg_position", "family_weight", "rarity")
    for album, values in expected.items():
        for c, v in zip(cols, values):
            assert a[album][c] == pytest.approx(v, rel=1e-5), (album, c)


def test_voter_profiles(poll):
    stats = {(r.username, r.family): r for r in poll.user_stats_by_family.collect()}
    assert len(stats) == 7
    ana = stats[("ana", "metal")]
    assert ana.total_score == pytest.approx(47.5) and ana.weight == pytest.approx(79.0850, rel=1e-4)
    assert ana.total_popularity == pytest.approx(0.0729, abs=1e-4)
    assert ana.avg_edgyness == pytest.approx(41.1429, rel=1e-4)
    assert stats[("di", "rock")].avg_edgyness == pytest.approx(-3.6364, rel=1e-4)


def test_edgelord(poll):
    e = rows_by(poll.edgelord_ranking, "username")
    assert [r.username for r in poll.edgelord_ranking.collect()] == ["di", "bo", "ana", "cy"]
    assert e["di"]["edgelord_score"] == pytest.approx(46.1818, rel=1e-4)
    assert e["cy"]["oracle_score"] == pytest.approx(-1.0194, rel=1e-4)
    assert e["ana"]["total_loot"] == pytest.approx(0.026190, rel=1e-4)


def test_alpha_votes_have_zero_popularity(poll):
    alpha = [r for r in poll.entries_final.collect() if r.album == "Alpha"]
    assert len(alpha) == 3
    assert all(r.pop_score == 0 and r.edgyness is None for r in alpha)


def test_picks_ranking_is_gapless(poll):
    ranks = sorted({r.rarity_rank for r in poll.user_picks_ranking.collect() if r.rarity_rank is not None})
    assert ranks == list(range(1, len(ranks) + 1))
