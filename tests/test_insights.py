"""Hand-worked results of the checks on raw tables and of reading ambiguous dates."""

import datetime as dt

from pyspark.sql import functions as F

from ranktally.functions.dates import parse_form_timestamp_near
from ranktally.plans.poll_steps import origin_sheet_config, word_votes_config
from ranktally.plans.steps import run_steps


def test_of_two_possible_days_the_one_before_the_arrival_counts(spark):
    seen = dt.datetime(2021, 4, 5, 12)
    rows = [("03/04/2021", seen), ("04/03/2021", seen), ("04/05/2021", seen), ("05/06/2021", seen), (None, seen)]
    df = spark.createDataFrame(rows, "text string, seen timestamp_ntz")
    got = [r[0] for r in df.select(F.to_date(parse_form_timestamp_near("text", "seen"))).collect()]
    # 4 March and 3 April have both passed: the later one counts; 5 June and 6 May lie ahead: day first.
    assert got == [dt.date(2021, 4, 3), dt.date(2021, 4, 3), dt.date(2021, 4, 5), dt.date(2021, 6, 5), None]


def test_families_side_by_side_per_country(spark):
    albums = spark.createDataFrame([("A", "doom", "NO", 5), ("B", "doom", "NO", 3), ("C", "black", "NO", 4), ("D", "doom", "FI", 1), ("E", "doom", None, 9)],
                                   "album string, family string, origin string, nb_votes long")
    sheet = run_steps(spark, origin_sheet_config(albums, ["black", "doom"]))["origin_sheet"]
    assert sheet.columns == ["country", *(f"{x}:{family}" for family in ("black", "doom") for x in ("album:count", "nb_votes:sum", "nb_votes:max"))]
    assert {tuple(r) for r in sheet.collect()} == {("NO", 1, 4, 4, 2, 8, 5), ("FI", 0, 0, 0, 1, 1, 1)}


def test_votes_per_word(spark):
    spellings = spark.createDataFrame([("Élan Vital - Élan", 5), ("elan/VITAL!", 2), ("...", 7), (None, 1)], "entry string, nb_votes long")
    found = run_steps(spark, word_votes_config(spellings))["word_votes"]
    assert found.columns == ["word", "spellings", "votes"]
    assert {tuple(r) for r in found.collect()} == {("élan", 1, 5), ("vital", 2, 7), ("elan", 1, 2)}
