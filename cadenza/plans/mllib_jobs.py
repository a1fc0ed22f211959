"""Spark ML alternating least squares on integer-id ratings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import als, ids
from cadenza.session import checkpoint_root, run_folder
from cadenza.sources.tables import read_table, write_any

# Spark ML model settings: rank, iterations, regularization (scaled per rating count), seed.
MLLIB_RANK = 10
MLLIB_ITERATIONS = 10
MLLIB_REG = 0.01
MLLIB_SEED = 13


def save_model(model: ALSModel, path: str) -> None:
    """Overwrite the stored model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids of users and songs, kept as a two-way map table."""
    mapping = ids.encode_ids(read_table(spark, data_dir, "triplet_rows"))
    target = run_folder(spark, "id-map")
    write_any(mapping, target, "overwrite")
    return spark.read.parquet(target)


def to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "triplet_rows")
    return ids.to_ratings(rows, ids.encode_ids(rows))


def train_als_mllib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Spark ML's explicit ALS, report the training error, save the model (overwrite),
    reload it and score every rating row with the reloaded model."""
    rows = read_table(spark, data_dir, "triplet_rows")
    out = run_folder(spark, "mllib-als")
    write_any(ids.encode_ids(rows), f"{out}/id_map", "overwrite")
    mapping = spark.read.parquet(f"{out}/id_map")
    ratings = ids.to_ratings(rows, mapping, keep_names=True)
    write_any(ratings, f"{out}/ratings", "overwrite")
    ratings = spark.read.parquet(f"{out}/ratings")
    checkpoint_root(spark)
    model = ALS(rank=MLLIB_RANK, maxIter=MLLIB_ITERATIONS, regParam=MLLIB_REG, seed=MLLIB_SEED,
                implicitPrefs=False, userCol="user_idx", itemCol="song_idx",
                ratingCol="rating", checkpointInterval=5).fit(ratings)
    save_model(model, f"{out}/model")
    reloaded = load_model(f"{out}/model")
    scored = reloaded.transform(ratings).select(
        "user_id", "song_id", "rating", F.col("prediction").cast("double").alias("prediction"))
    write_any(als.mse(scored), f"{out}/training_mse", "overwrite")
    return scored
