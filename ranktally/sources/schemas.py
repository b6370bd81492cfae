"""Declared schemas of the poll's raw tables.

Reading with a declared schema means a malformed export fails at the scan
instead of silently changing types further down.
"""

from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# Form columns holding the ordered picks, best first.
PICK_COLUMNS = tuple(f"pick_{i}" for i in range(1, 16))

BALLOTS = StructType(
    [
        StructField("response_id", LongType(), False),
        StructField("submitted_at", StringType(), True),
        StructField("ingested_at", TimestampNTZType(), False),
        StructField("username", StringType(), True),
        *[StructField(c, StringType(), True) for c in PICK_COLUMNS],
        StructField("comment", StringType(), True),
    ]
)

ALBUM_CATALOGUE = StructType(
    [
        StructField("row_id", LongType(), False),
        StructField("entry", StringType(), True),
        StructField("album", StringType(), False),
        StructField("genre", StringType(), True),
        StructField("origin", StringType(), True),
    ]
)

GENRE_FAMILIES = StructType(
    [
        StructField("genre", StringType(), False),
        StructField("family", StringType(), False),
    ]
)

POLL_SCHEMAS = {
    "ballots": BALLOTS,
    "album_catalogue": ALBUM_CATALOGUE,
    "genre_families": GENRE_FAMILIES,
}
