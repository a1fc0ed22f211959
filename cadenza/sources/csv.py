"""Triplet CSV files: header ``user,song,count``, every field text.

Writing keeps leading and trailing spaces, doubles quotes inside quoted fields and writes a null
as an unquoted empty field and an empty text as ``""``.  Reading uses an explicit all-text
schema and multi-line records, so commas, quotes, tabs and line breaks survive a round trip,
and null and empty text stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_COLUMNS = ("user", "song", "count")
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# A null is read from an unquoted empty field; this marker keeps a quoted empty field as "".
_NULL_MARKER = "\u0000"
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": _NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_triplets_csv(df: DataFrame, path: str, user: str = "user_id", song: str = "song_id",
                       count: str = "play_count", mode: str = "overwrite",
                       header: bool = True) -> None:
    """Write triplets as CSV with the header ``user,song,count`` (or without a header)."""
    out = df.select(df[user].cast("string").alias("user"), df[song].cast("string").alias("song"),
                    df[count].cast("string").alias("count"))
    options = dict(_WRITE_OPTIONS, header="true" if header else "false")
    out.write.mode(mode).options(**options).csv(path)


def read_triplets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read triplet CSV with an all-text schema as ``user_id, song_id, play_count``."""
    raw = spark.read.schema(CSV_SCHEMA).options(**_READ_OPTIONS).csv(path)
    return raw.select(raw["user"].alias("user_id"), raw["song"].alias("song_id"),
                      raw["count"].alias("play_count"))


