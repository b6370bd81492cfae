"""General operators checked against brute-force Python on small tables with odd rows."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ranktally.functions.dates import parse_form_timestamp
from ranktally.functions.hashing import fingerprint
from ranktally.operators.filters import Clause, filter_clauses
from ranktally.operators.quantile import exact_quantile
from ranktally.operators.ranking import add_rank
from ranktally.operators.sketches import heavy_hitters
from ranktally.plans.steps import ConfigError, validate


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([1.5, 2.0, 2.0, 3.25, 7.0, None])) for i in range(300)]
    return spark.createDataFrame(rows, "id long, grp string, v double"), pd.DataFrame(rows, columns=["id", "grp", "v"])


@pytest.mark.parametrize("method", ["dense", "min", "max", "average", "first"])
@pytest.mark.parametrize("ascending", [False, True])
@pytest.mark.parametrize("grouped", [False, True])
def test_ranks_match_pandas(spark, scores, method, ascending, grouped):
    df, pdf = scores
    group = ["grp"] if grouped else []
    got = add_rank(df, "v", "r", group, method, ascending, tie_breakers=["id"], buckets=3)
    got = {r.id: r.r for r in got.collect()}
    ordered = pdf.sort_values("id")
    if grouped:
        expected = ordered.groupby("grp")["v"].rank(method=method, ascending=ascending)
    else:
        expected = ordered["v"].rank(method=method, ascending=ascending)
    for i, e in zip(ordered["id"], expected):
        if grouped and ordered.loc[ordered.id == i, "grp"].isna().item():
            e = np.nan
        assert (got[i] is None) == bool(np.isnan(e)), i
        if got[i] is not None:
            assert got[i] == pytest.approx(e), (i, method)


def test_rank_is_independent_of_partitioning(spark, scores):
    df, _ = scores
    a = {r.id: r.r for r in add_rank(df.repartition(7), "v", "r", buckets=5).collect()}
    b = {r.id: r.r for r in add_rank(df.coalesce(1), "v", "r", buckets=1).collect()}
    assert a == b


@pytest.mark.parametrize("q", [0.0, 0.5, 0.666, 1.0])
def test_exact_quantile(spark, scores, q):
    df, pdf = scores
    row = exact_quantile(df, "v", q).collect()[0]
    vals = pdf["v"].dropna()
    assert row.n == len(vals)
    assert row.q == pytest.approx(float(np.quantile(vals, q, method="linear")))


def test_exact_quantile_empty(spark):
    row = exact_quantile(spark.createDataFrame([(None,)], "v double"), "v", 0.5).collect()[0]
    assert row.n == 0 and row.q is None


def test_configured_filters_take_arithmetic(spark):
    df = spark.createDataFrame([(10.0, 2), (3.0, 2), (None, 1)], "total double, n long")
    clause = {"left": "total", "op": ">", "right": {"column": "n", "times": 2, "plus": 1}}
    assert [r.total for r in filter_clauses(df, [clause]).collect()] == [10.0]


def test_filter_not_equal_lets_nulls_pass(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    assert sorted(r.x or -1 for r in filter_clauses(df, [Clause("x", "!=", 1)]).collect()) == [-1, 2]
    assert filter_clauses(df, [Clause("x", "not in", [2])]).count() == 2
    names = spark.createDataFrame([("O'Neil",), ("ONeil",)], "n string")
    assert filter_clauses(names, [Clause("n", "==", "O'Neil")]).count() == 1
    assert filter_clauses(df, []).count() == 3
    pairs = spark.createDataFrame([(1, 3), (4, 2), (None, 1)], "a long, b long")
    assert [r.a for r in filter_clauses(pairs, [Clause("a", "<", F.col("b") - 1)]).collect()] == [1]
    assert [r.a for r in filter_clauses(pairs, [Clause("a", ">", "b", right_is_column=True)]).collect()] == [4]


def test_form_dates(spark):
    df = spark.createDataFrame([("03/04/2021",), ("04/25/2021",), ("2021-04-03",), ("25/04/2021 10:11:12",), (None,)],
                               "s string")
    got = [r.t for r in df.select(parse_form_timestamp("s").alias("t")).collect()]
    assert got == [dt.datetime(2021, 4, 3), dt.datetime(2021, 4, 25), dt.datetime(2021, 4, 3),
                   dt.datetime(2021, 4, 25, 10, 11, 12), None]
    bad = spark.createDataFrame([("31/31/2021",)], "s string")
    with pytest.raises(Exception):
        bad.select(parse_form_timestamp("s")).collect()


def test_fingerprint_marks_nulls_and_lengths(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("", None)], "x string, y string")
    prints = [r.h for r in df.select(fingerprint(["x", "y"]).alias("h")).collect()]
    assert len(set(prints)) == 5


def test_heavy_hitters_against_exact_counts(spark):
    rng = random.Random(3)
    values = [f"hot{rng.randrange(5)}" if rng.random() < 0.3 else f"tail{rng.randrange(2000)}" for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "album string").repartition(6)
    got = {r.album: r.votes_estimate for r in heavy_hitters(df, "album").collect()}
    counts = pd.Series(values).value_counts()
    n = len(values)
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[a] >= 0.005 * n for a in got)
    assert all(abs(got[a] - counts[a]) <= 0.005 * n for a in got)


def test_config_validation_reports_all_problems():
    bad = {"Tables": {"t": None}, "Steps": [
        {"Step": "A", "type": "nope", "input": "t", "output": "a"},
        {"Step": "B", "type": "group_compute", "input": "missing", "output": "b", "params": {}},
    ]}
    with pytest.raises(ConfigError) as err:
        validate(bad)
    text = str(err.value)
    assert "unknown type" in text and "missing" in text and "'map'" in text


def test_first_rank_numbers_every_row_once(spark):
    df = spark.range(40_000).select("id", (F.col("id") % 97).alias("v"), F.repeat(F.lit("x"), F.col("id").cast("int") % 50).alias("text"))
    got = add_rank(df, "v", "r", method="first", tie_breakers=["id"], buckets=7)
    assert tuple(got.agg(F.min("r"), F.max("r"), F.count_distinct("r")).first()) == (1, 40_000, 40_000)


def test_a_date_with_a_line_break_is_no_date(spark):
    row = spark.createDataFrame([("2021-04-03\n",)], "s string").select(parse_form_timestamp("s", strict=False)).first()
    assert row[0] is None
