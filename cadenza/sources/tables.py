"""Input tables and their declared schemas.

Tables are read with an explicit schema, so a file with missing or extra columns fails loudly
instead of being inferred.  ``with_row_identity`` adds the file name and row position of each
row, a stable identity for seeded sampling that does not depend on how Spark splits the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "listens": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
    ]),
    "listen_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "triplet_rows": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("play_count", T.StringType()),
    ]),
    "triplet_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "song_vectors": T.StructType([
        T.StructField("song_id", T.StringType()),
        T.StructField("factors", T.ArrayType(T.DoubleType())),
    ]),
    "song_requests": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]),
    "history_log": T.StructType([
        T.StructField("seed_id", T.StringType()),
        T.StructField("recommendations", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "fm_examples": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]),
    "fm_weights": T.StructType([
        T.StructField("feature", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]),
    "seed_songs": T.StructType([
        T.StructField("seed_no", T.IntegerType()),
        T.StructField("song_id", T.StringType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (file name and row position) to a Parquet-backed frame."""
    return df.withColumn("_file", F.col("_metadata.file_name")).withColumn(
        "_row", F.col("_metadata.row_index"))


def read_any(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
             schema: T.StructType | None = None) -> DataFrame:
    """Scan a table in any Spark data source format (``parquet``, ``json``, ``orc``, ...)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_any(df: DataFrame, path: str, mode: str, fmt: str = "parquet",
              options: dict | None = None) -> None:
    """Write a frame to an explicitly named target; ``mode`` is ``append`` or ``overwrite``."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    df.write.mode(mode).format(fmt).options(**(options or {})).save(path)
