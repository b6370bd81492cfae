"""CSV exports of form responses or curated lists, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def has_line_breaks_in_values(spark: SparkSession, path: str) -> bool:
    """Whether any line of the files opens or closes a quoted value without its other quote."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType, strict: bool = False,
             timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]", null_value: str = "") -> DataFrame:
    """Read CSV files with a header row into ``schema``.

    Columns are matched by position and typed on read, never inferred.  With
    ``strict`` a malformed line fails the job; otherwise it is kept with its
    raw text in ``_corrupt_record`` and nulls elsewhere, so bad lines can be
    quarantined instead of silently dropped.  ``null_value`` is the text
    standing for a missing value; with the default, an empty field reads as null.

    Quoted values may hold line breaks, but Spark can only cut files between
    tasks where none do.  So the lines are looked through first, in parallel,
    and a file is read as a whole only if it must be.
    """
    read_schema = schema if strict else StructType([*schema.fields, StructField("_corrupt_record", StringType())])
    return (spark.read.schema(read_schema)
            .option("header", True)
            .option("multiLine", has_line_breaks_in_values(spark, path))
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", null_value)
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .option("timestampNTZFormat", timestamp_format)
            .csv(path))


def write_csv(df: DataFrame, path: str, null_value: str = "\\N") -> None:
    """Write ``df`` as CSV with a header row; missing values are written as ``null_value``."""
    df.write.option("header", True).option("escape", '"').option("nullValue", null_value) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").mode("errorifexists").csv(path)
