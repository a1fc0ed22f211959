"""Song similarity and recommendation lists built on :mod:`cadenza.operators.neighbours`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import join_small
from cadenza.operators.neighbours import nearest, ranked_lists, usable_nonzero
from cadenza.session import cut_lineage
from cadenza.sources.history import latest_history

# Serving uses five factor values per song and returns twenty songs per seed.
FACTOR_DIMS = 5
LIST_SIZE = 20
COSINE_LIST_SIZE = 100


def seed_vectors(seeds: DataFrame, usable: DataFrame, seed_col: str = "song_id") -> DataFrame:
    """Distinct seed song ids that have a usable vector, as ``(seed_id, factors)``.

    Requests may name most songs of the catalogue, so the ids are not sent whole to every task.
    """
    distinct = seeds.select(F.col(seed_col).alias("song_id")).where(
        F.col("song_id").isNotNull()).distinct()
    return usable.join(distinct, "song_id", "left_semi").select(
        F.col("song_id").alias("seed_id"), "factors")


def similar_songs(seeds: DataFrame, usable: DataFrame, k: int = LIST_SIZE,
                  dims: int = FACTOR_DIMS) -> DataFrame:
    """The ``k`` nearest usable songs of each seed by squared Euclidean distance (seed
    included), as ``(seed_id, rank, song_id, distance)``."""
    found = nearest(seed_vectors(seeds, usable), usable, k, dims, "euclidean")
    return found.withColumnRenamed("score", "distance")


def similar_songs_cosine(seeds: DataFrame, usable: DataFrame, k: int = COSINE_LIST_SIZE,
                         dims: int = FACTOR_DIMS) -> DataFrame:
    """The ``k`` most cosine-similar songs of each seed; zero vectors take no part."""
    nonzero = usable_nonzero(usable, dims)
    found = nearest(seed_vectors(seeds, nonzero), nonzero, k, dims, "cosine")
    return found.withColumnRenamed("score", "similarity")


def nearest_for_all(usable: DataFrame, k: int = LIST_SIZE, dims: int = FACTOR_DIMS) -> DataFrame:
    """The ``k`` nearest songs of every usable song."""
    queries = usable.select(F.col("song_id").alias("seed_id"), "factors")
    return nearest(queries, usable, k, dims, "euclidean").withColumnRenamed("score", "distance")


def recommendation_lists(seeds: DataFrame, usable: DataFrame, k: int = LIST_SIZE,
                         dims: int = FACTOR_DIMS) -> DataFrame:
    """One ordered list of ``k`` song ids per seed with a usable vector, nearest first."""
    return ranked_lists(similar_songs(seeds, usable, k, dims))


def serve_from_history(seeds: DataFrame, history: DataFrame, usable: DataFrame,
                       k: int = LIST_SIZE, dims: int = FACTOR_DIMS) -> DataFrame:
    """Answer seeds from the latest stored list when there is one (source ``history``) and
    compute lists only for the others (source ``computed``)."""
    wanted = cut_lineage(seeds.select(F.col("song_id").alias("seed_id")).where(
        F.col("seed_id").isNotNull()).distinct())
    # Only the requested seeds' history rows reach the latest-row window; computed once.
    relevant = join_small(history, wanted, "seed_id", "left_semi")
    latest = cut_lineage(latest_history(relevant).select("seed_id", "recommendations"))
    hits = latest.select("seed_id", F.lit("history").alias("source"), "recommendations")
    misses = wanted.join(latest.select("seed_id"), "seed_id", "left_anti")
    computed = recommendation_lists(misses.select(F.col("seed_id").alias("song_id")), usable, k, dims)
    return hits.unionByName(computed.select("seed_id", F.lit("computed").alias("source"),
                                            "recommendations"))
