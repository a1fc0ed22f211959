"""Factor-table and similarity jobs over the stored song vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import recommend
from cadenza.operators.joins import join_small
from cadenza.operators.neighbours import nearest_approximate
from cadenza.session import run_folder
from cadenza.sources.factors import read_factors, save_factors, split_usable
from cadenza.sources.tables import read_table, write_any


def usable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    usable, _ = split_usable(read_table(spark, data_dir, "song_vectors"), recommend.FACTOR_DIMS)
    return usable


def load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable song vectors cut to five values; left-out songs are reported with the reason."""
    usable, left_out = split_usable(read_table(spark, data_dir, "song_vectors"),
                                    recommend.FACTOR_DIMS)
    write_any(left_out, run_folder(spark, "left-out-vectors"), "overwrite")
    return usable


def factors_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the song-factor table with the usable vectors and read it back."""
    target = run_folder(spark, "song-factors")
    save_factors(usable_vectors(spark, data_dir), target)
    return read_factors(spark, target)


def lookup_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored vector of each seed song that has a usable one."""
    seeds = read_table(spark, data_dir, "seed_songs")
    return join_small(usable_vectors(spark, data_dir), seeds, "song_id", "inner").select(
        "seed_no", "song_id", "factors")


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = read_table(spark, data_dir, "seed_songs")
    return recommend.similar_songs(seeds, usable_vectors(spark, data_dir))


def similar_songs_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = read_table(spark, data_dir, "seed_songs")
    return recommend.similar_songs_cosine(seeds, usable_vectors(spark, data_dir))


def nearest_for_all_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.nearest_for_all(usable_vectors(spark, data_dir))


def approx_similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near neighbours of every song from a single grid pass: fast, may miss neighbours."""
    usable = usable_vectors(spark, data_dir)
    queries = usable.select(F.col("song_id").alias("seed_id"), "factors")
    return nearest_approximate(queries, usable, recommend.LIST_SIZE, recommend.FACTOR_DIMS) \
        .withColumnRenamed("score", "distance")
