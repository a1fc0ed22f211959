"""The song-factor model table: ``(id string, factors array<double>)``, replaced as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.vectors import first_k_usable

FACTOR_SCHEMA = "id string, factors array<double>"


def save_factors(df: DataFrame, path: str, id_col: str = "song_id",
                 factors_col: str = "factors") -> None:
    """Overwrite the factor table at ``path`` with ``(id, factors)``."""
    df.select(F.col(id_col).alias("id"), F.col(factors_col).alias("factors")) \
        .write.mode("overwrite").parquet(path)


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved factor table back as ``(song_id, factors)``."""
    raw = spark.read.schema(FACTOR_SCHEMA).parquet(path)
    return raw.select(raw["id"].alias("song_id"), raw["factors"])


def split_usable(vectors: DataFrame, k: int = 5, id_col: str = "song_id",
                 factors_col: str = "factors") -> tuple[DataFrame, DataFrame]:
    """Split stored vectors into usable ``(song_id, factors)`` cut to ``k`` values and the
    left-out songs with a ``reason`` (``null list``, ``too short`` or ``null value``)."""
    head = first_k_usable(factors_col, k)
    tagged = vectors.select(F.col(id_col).alias("song_id"), F.col(factors_col).alias("_raw"),
                            head.alias("factors"))
    usable = tagged.where(F.col("factors").isNotNull()).select("song_id", "factors")
    reason = (F.when(F.col("_raw").isNull(), F.lit("null list"))
              .when(F.size("_raw") < k, F.lit("too short"))
              .otherwise(F.lit("null value")))
    left_out = tagged.where(F.col("factors").isNull()).select("song_id", reason.alias("reason"))
    return usable, left_out
