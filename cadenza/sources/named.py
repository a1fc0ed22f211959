"""Tables at a target that the caller names, replaced or appended to as a whole.

A target folder holds data folders and numbered lists of those that make up the table.  A write
first stores its data, then adds the next list; readers take the newest list.  So a run that
breaks off leaves the table as it was, and readers never see half a write.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, target: str):
    """The target's file system and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), lambda name: make(f"{target.rstrip('/')}/{name}")


def _newest(spark: SparkSession, target: str) -> tuple[int, dict]:
    """Number and content of the newest list; number 0 if there is no table yet."""
    fs, path = _files(spark, target)
    found = fs.globStatus(path("list-*.json")) or []
    number = max((int(f.getPath().getName()[5:-5]) for f in found), default=0)
    if not number:
        return 0, {"parts": [], "sources": []}
    text = spark.read.text(f"{target.rstrip('/')}/list-{number}.json").first()[0]
    return number, json.loads(text)


def write_named(df: DataFrame, target: str, mode: str = "overwrite", source: str | None = None) -> bool:
    """Replace (``overwrite``) or extend (``append``) the table at ``target``.

    ``source`` names what is written: a source that the table already has is not written again,
    and the result is False.  Two writers at once cannot both succeed; the later one fails.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    spark = df.sparkSession
    number, listed = _newest(spark, target)
    if source is not None and source in listed["sources"]:
        return False
    part = f"data-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{target.rstrip('/')}/{part}")
    sources = listed["sources"] + ([source] if source is not None else [])
    parts = (listed["parts"] if mode == "append" else []) + [part]
    fs, path = _files(spark, target)
    draft = path(f"draft-{part}.json")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps({"parts": parts, "sources": sources}).encode()))
    stream.close()
    final = path(f"list-{number + 1}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"{target} was changed by another writer")
    return True


def read_named(spark: SparkSession, target: str) -> DataFrame:
    """The table at ``target`` as of its newest complete write."""
    number, listed = _newest(spark, target)
    if not number:
        raise FileNotFoundError(f"no table at {target}")
    return spark.read.parquet(*[f"{target.rstrip('/')}/{part}" for part in listed["parts"]])


def has_table(spark: SparkSession, target: str) -> bool:
    """Whether a table was ever written to ``target``."""
    return _newest(spark, target)[0] > 0
