"""Workbook codec, report files and CSV reading.  Names and comments are made up for the test."""

import pandas as pd
from pyspark.sql import functions as F

from ranktally.plans.reports import _in_parts, export_reports
from ranktally.sources.csv import read_csv
from ranktally.sources.workbook import decode_workbook, encode_workbook, read_workbooks, workbook_table
from pyspark.sql.types import LongType, StringType, StructField, StructType


def test_workbook_codec_round_trip():
    sheets = {"votes": pd.DataFrame({"name": ["ana", " bo ", None, "tab\there", "<&>"], "n": [1, 2, 3, None, 5]}),
              "empty": pd.DataFrame({"x": []})}
    back = decode_workbook(encode_workbook(sheets))
    assert list(back) == ["votes", "empty"]
    assert back["votes"][0] == ["name", "n"]
    assert [r[0] if r else None for r in back["votes"][1:]] == ["ana", " bo ", None, "tab\there", "<&>"]
    assert back["votes"][4] == ["tab\there"]
    assert back["empty"] == [["x"]]


def test_parsed_rows_stay_where_they_are(spark):
    """Only headers are sent to the tasks that hold a sheet's rows."""
    rows = spark.createDataFrame([("form", 0, "s", 0, ["b", "a"]), ("form", 0, "s", 1, ["2", "x"]), ("form", 0, "s", 2, ["3"])],
                                 "workbook string, sheet_index int, sheet string, row long, cells array<string>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many rows
    try:
        table = workbook_table(rows, None, StructType([StructField("a", StringType()), StructField("b", LongType()), StructField("c", LongType())]))
        assert "hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, table.collect()), key=lambda r: r[1]) == [("x", 2, None), (None, 3, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_reports_split_and_read_back(spark, tmp_path):
    df = spark.range(25).select(F.when(F.col("id") < 20, "big").otherwise("small").alias("grp"),
                                F.col("id").alias("id"), F.concat(F.lit("r"), F.col("id")).alias("label"))
    written = export_reports({"rows": df}, "grp", str(tmp_path), prefix="t", max_rows=8)
    parts = {(r.report_key, r.part): r.rows for r in written.collect()}
    assert sum(parts.values()) == 25
    assert len([k for k in parts if k[0] == "big"]) == 3 and parts[("small", 0)] == 5
    landed = read_workbooks(spark, f"{tmp_path}/export-*/*.xlsx")
    schema = StructType([StructField("grp", StringType()), StructField("id", LongType()),
                         StructField("label", StringType())])
    names = [r.workbook for r in landed.select("workbook").distinct().collect()]
    back = None
    for n in names:
        t = workbook_table(landed, n, schema)
        back = t if back is None else back.unionByName(t)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_csv_keeps_spaces_and_flags_bad_lines(spark, tmp_path):
    path = tmp_path / "form.csv"
    path.write_text('id,name\n1," padded "\n2,\nx,bad\n')
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    rows = read_csv(spark, str(path), schema).orderBy("id").collect()
    assert [(r.id, r.name) for r in rows if r.id is not None] == [(1, " padded "), (2, None)]
    assert [r._corrupt_record for r in rows if r.id is None] == ["x,bad"]


def test_csv_files_are_cut_unless_a_value_has_a_line_break(spark, tmp_path):
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    flat, broken = tmp_path / "flat.csv", tmp_path / "broken.csv"
    flat.write_text("id,name\n" + "".join(f'{i},"a ""quoted"" name, {i}"\n' for i in range(3000)))
    broken.write_text('id,name\n1,"two\nlines"\n2,one\n')
    assert [tuple(r) for r in read_csv(spark, str(broken), schema, strict=True).collect()] == [(1, "two\nlines"), (2, "one")]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = read_csv(spark, str(flat), schema, strict=True)
        assert rows.rdd.getNumPartitions() > 3
        assert sorted(tuple(r) for r in rows.collect()) == [(i, f'a "quoted" name, {i}') for i in range(3000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_report_rows_are_numbered_where_they_lie(spark):
    rows = spark.range(0, 100, 1, 7).select(F.when(F.col("id") % 5 == 0, "small").otherwise("big").alias("_key"), F.lit("t").alias("_table"),
                                            F.lit("{}").alias("_row"))
    tagged = _in_parts(rows, 30)
    assert {(r["_key"], r["_part"]): r["count"] for r in tagged.groupBy("_key", "_part").count().collect()} == \
        {("small", 0): 20, ("big", 0): 30, ("big", 1): 30, ("big", 2): 20}
    shuffled = [line for line in tagged._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line and "partitioning" in line]
    assert not any("_row" in line for line in shuffled) and "SortMergeJoin [_key" not in tagged._jdf.queryExecution().executedPlan().toString()
