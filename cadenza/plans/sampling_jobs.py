"""Sampling, random splits and approximate statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import approx, ingest, sampling, validate
from cadenza.session import run_folder
from cadenza.sources.tables import read_table, write_any

IDENTITY = ["_content", "_copy"]
# Test parameters: sample fraction, number of seed songs, split count and the seed.
SAMPLE_FRACTION = 0.1
SEED_SONGS = 5
SPLITS = 10
SEED = 2024


def _content(rows: DataFrame) -> Column:
    """A hash of all values of a row."""
    return F.xxhash64(*[part for c in rows.columns for part in (F.col(c), F.col(c).isNull())])


def _with_identity(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Rows with a hash of their content and a number among equal rows.

    Both stay the same however the table's rows are laid out in files.
    """
    rows = read_table(spark, data_dir, name)
    return sampling.numbered_copies(rows, "_copy").withColumn("_content", _content(rows))


def sample_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded Bernoulli sample of triplet rows, overwriting the sample table."""
    rows = _with_identity(spark, data_dir, "triplet_rows")
    sample = sampling.bernoulli_sample(rows, SAMPLE_FRACTION, SEED, IDENTITY).drop(*IDENTITY)
    target = run_folder(spark, "triplet-sample")
    write_any(sample, target, "overwrite")
    return spark.read.parquet(target)


def sample_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """About five random songs of the factor table, for test requests."""
    rows = read_table(spark, data_dir, "song_vectors")
    return sampling.sample_ids(rows, SEED_SONGS, SEED, ["song_id"]).select("song_id")


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one percent of the listening log, uniformly without replacement."""
    rows = read_table(spark, data_dir, "listens")
    total = rows.count()
    return sampling.exact_rows(rows, _content(rows), total // 100, SEED, total)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_identity(spark, data_dir, "triplet_rows")
    return sampling.random_split(rows, SPLITS, SEED, IDENTITY).select(
        "split", "user_id", "song_id", "play_count")


def split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_totals(split_random(spark, data_dir), SPLITS)


def approx_catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.catalog_estimates(ingest.counted_plays(read_table(spark, data_dir, "listens")))


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.listeners_per_song(ingest.counted_plays(read_table(spark, data_dir, "listens")))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_songs(ingest.counted_plays(read_table(spark, data_dir, "listens")))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = validate.typed_triplets(read_table(spark, data_dir, "triplet_rows"))
    return approx.count_quantiles(typed.where(F.col("play_count").isNotNull()))
