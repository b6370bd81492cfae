"""Learned queries checked on held-out catalogue spellings, and the registered row function."""

import os
import random

import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from ranktally import queries as Q
from ranktally.plans import leaderboard as L
from ranktally.plans import voters as V
from ranktally.plans.learning import _word_keys, predict_families, suggest_albums, taste_clusters
from ranktally.plans.poll import Poll
from ranktally.plans.user_functions import ballot_shape
from ranktally.sources.schemas import PICK_COLUMNS


@pytest.fixture(scope="module")
def poll(spark, data_dir):
    return Poll.read(spark, os.path.join(data_dir, "sf0.01"))


def held_out():
    return F.pmod(F.xxhash64("entry"), F.lit(10)) == 0


def test_spelling_suggestions_recover_held_out_albums(poll):
    cat = poll.catalogue.where(F.col("entry").isNotNull())
    test = cat.where(held_out()).select("entry", F.col("album").alias("truth"))
    got = suggest_albums(test, cat.where(~held_out())).join(test, "entry")
    r = got.agg(F.count("*").alias("n"), F.sum((F.col("album") == F.col("truth")).cast("int")).alias("ok")).first()
    assert r.n >= 0.8 * test.count()
    assert r.ok >= 0.9 * r.n


def test_family_prediction_is_not_below_the_prior(poll):
    albums = poll.albums.where(~held_out())
    totals = L.spelling_totals(poll.votes)
    rows = L.album_rows(totals, albums)
    by_spelling = V.albums_by_spelling(albums, L.album_measures(rows, L.category_stats(rows, "family")))
    popular = V.popular_votes(poll.votes, by_spelling, V.popularity_threshold(totals, by_spelling))
    profiles = V.user_stats_by_family(V.entries_final(popular))
    truth = poll.albums.where(held_out()).select("entry", F.col("family").alias("truth"))
    got = predict_families(poll.votes, albums, profiles).join(truth, "entry")
    r = got.agg(F.count("*").alias("n"), F.sum((F.col("family") == F.col("truth")).cast("int")).alias("ok")).first()
    majority = truth.groupBy("truth").count().agg(F.max("count")).first()[0] / truth.count()
    assert r.n > 0
    assert r.ok / r.n >= 0.9 * majority
    assert got.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_family_of_an_album_that_only_its_fans_list(spark):
    # Everybody lists pop most; the unknown album's voters list more doom than others do.
    weights = {"ann": (55.0, 45.0), "bob": (60.0, 40.0), **{f"v{i}": (97.0, 3.0) for i in range(20)}}
    profiles = spark.createDataFrame([(v, f, w) for v, pair in weights.items() for f, w in zip(("pop", "doom"), pair)],
                                     "username string, family string, weight double")
    votes = spark.createDataFrame([("x", "ann"), ("x", "bob"), ("y", "v1"), ("y", "v2"), ("known", "ann")], "entry string, username string")
    albums = spark.createDataFrame([("known",)], "entry string")
    found = {r.entry: r for r in predict_families(votes, albums, profiles).collect()}
    assert {e: r.family for e, r in found.items()} == {"x": "doom", "y": "pop"}
    assert all(0.5 < r.confidence <= 1 for r in found.values())


def test_taste_clusters_cover_every_voter_once(spark, small):
    clusters = Q.voter_taste_clusters(spark, small)
    voters = Poll.read(spark, small).user_stats_by_family.select("username").distinct().count()
    assert clusters.count() == voters == clusters.select("username").distinct().count()
    assert clusters.select("cluster").distinct().count() <= 6


def test_taste_clusters_start_from_stored_weights(spark, monkeypatch):
    """K-means reads its input several times; votes mustn't be matched again each time."""
    plans, fit = [], KMeans.fit

    def spy(self, df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return fit(self, df, *rest)

    monkeypatch.setattr(KMeans, "fit", spy)
    profiles = spark.createDataFrame([("ana", "metal", 100.0), ("bo", "folk", 100.0), ("cy", "folk", 60.0), ("cy", "metal", 40.0)],
                                     "username string, family string, weight double")  # made-up voters
    assert taste_clusters(profiles, ["folk", "metal"], k=2).count() == 3
    assert plans and not any("Exchange" in plan for plan in plans)


def test_ballot_shape_row_function():
    # made-up form rows for the test
    row = {c: None for c in PICK_COLUMNS}
    row.update(pick_1="Alpha", pick_2=" alpha ", pick_3="  ", pick_5="Beta")
    out = ballot_shape(pd.DataFrame([{"response_id": 1, **row}]))
    assert out.iloc[0].to_dict() == {"response_id": 1, "filled": 4, "blank": 1, "repeated": 1, "longest": 7}


def test_suggestions_by_words_equal_brute_force(spark):
    # Made-up titles: all have "the", and names of two syllables are shared now and then.
    chance = random.Random(3)
    title = lambda: " ".join(["the", *chance.choices([a + b for a in "kmrst" for b in "aeiou"], k=chance.choice((1, 2, 3, 4, 5, 14)))])
    filed, asked = sorted({title() for _ in range(300)}), sorted({title() for _ in range(200)})
    near = lambda a, b: 1 - len({*a.split()} & {*b.split()}) / len({*a.split()} | {*b.split()})
    expected = {e: (0.0, e) if e in filed else min((near(e, f), f) for f in filed) for e in asked}
    found = suggest_albums(spark.createDataFrame([(e,) for e in asked], "entry string"), spark.createDataFrame([(f, f) for f in filed], "entry string, album string"))
    assert {r.entry: (round(r.distance, 9), r.album) for r in found.collect()} == {e: (round(d, 9), f) for e, (d, f) in expected.items() if d < 0.5}


def test_titles_that_share_a_word_or_two_never_meet(spark):
    titles = spark.createDataFrame([(["the", f"a{i}", f"b{i}", "of", f"c{i}"],) for i in range(50)], "words array<string>")
    keys = titles.select(F.explode(_word_keys(F.col("words"))).alias("key"))
    assert keys.count() == keys.distinct().count() > 50
