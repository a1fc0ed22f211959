"""Catalogue jobs over the triplet table and the listening log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import catalog, ingest, validate
from cadenza.session import run_folder
from cadenza.sources.named import read_named, write_named
from cadenza.sources.tables import read_table

# Test pattern of the song search.
SEARCH_PATTERN = "copper"


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.typed_triplets(read_table(spark, data_dir, "triplet_rows"))


def song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.song_totals(_typed(spark, data_dir))


def popular_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.popular_songs(_typed(spark, data_dir))


def heavy_plays(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Heavy plays, appended to the table at ``out``; returns that table."""
    heavy = catalog.heavy_plays(_typed(spark, data_dir))
    target = out or run_folder(spark, "heavy-plays")
    write_named(heavy, target, "append")
    return read_named(spark, target)


def search_songs(spark: SparkSession, data_dir: str, pattern: str = SEARCH_PATTERN) -> DataFrame:
    return catalog.search_songs(read_table(spark, data_dir, "triplet_rows"), pattern)


def top_triplets(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return catalog.top_rows_as_text(read_table(spark, data_dir, "triplet_rows"), n)


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_stats(read_table(spark, data_dir, "triplet_rows"))


def listener_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.listener_counts(ingest.counted_plays(read_table(spark, data_dir, "listens")))
