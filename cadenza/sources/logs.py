"""Raw tab-separated text files: listening logs and triplet dumps.

Lines are read with an explicit one-column schema, so nothing is inferred, no line is taken as
a header and quotes stay literal.  Each line gets ``line_no``, an id that increases in file order
(unique, not consecutive), so malformed lines can be reported and quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.ingest import parse_listen_lines, parse_triplet_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` for every line of the text files at ``path``."""
    raw = spark.read.schema("value string").text(path)
    return raw.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def read_plays(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Six-field listening-log lines as rows, and the malformed lines."""
    return parse_listen_lines(read_lines(spark, path))


def read_triplet_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Three-field triplet lines as text rows, and the rejected lines."""
    return parse_triplet_lines(read_lines(spark, path))
