"""Tables shared between the steps of an operator, and joins that check sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import run_folder

# Largest estimated size of a table that is sent whole to every executor.
BROADCAST_BYTES = 32 << 20

ASCII_SPACE = r"[\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder of this run and read it back.

    Later steps start from the files, so a lost executor costs no recomputation, and Spark knows
    the table's size when it plans a join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_stored(big: DataFrame, small: DataFrame, on, how: str, row_bytes: int = 64) -> DataFrame:
    """Join with a stored table, broadcast only if its rows fit :data:`BROADCAST_BYTES`.

    Beyond that size both sides are shuffled, and adaptive execution splits skewed keys.
    """
    if small.count() * row_bytes <= BROADCAST_BYTES:
        small = F.broadcast(small)
    return big.join(small, on, how)


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(c, UPPER, LOWER)


def text_key(text: str | Column = "text") -> Column:
    """A 64-bit key of a text; with the document id it names a document without a row number."""
    return F.xxhash64(F.col(text) if isinstance(text, str) else text)
