"""Model jobs: the hand-written alternating least squares and its uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import parse_count
from cadenza.operators import als, ingest, recommend, validate
from cadenza.operators.neighbours import nearest
from cadenza.operators.ranking import global_row_number
from cadenza.plans.neighbour_jobs import usable_vectors
from cadenza.session import run_folder
from cadenza.sources.factors import save_factors
from cadenza.sources.tables import read_table, write_any

# Seed of the varied start.
VARIED_START_SEED = 11
# Number of most played songs used as seeds by the end-to-end recommendation job.
TOP_SEEDS = 5


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training observations from the triplet table; loaded rows whose count does not parse are
    reported in a table of their own."""
    obs, left_out = validate.observations(read_table(spark, data_dir, "triplet_rows"))
    write_any(left_out, run_folder(spark, "unparsed-observations"), "overwrite")
    return obs


def _constant_model(obs: DataFrame, trace: bool = False):
    users, songs, losses = als.train_constant(obs, trace_loss=trace)
    vectors = (als.as_vectors(users).select(F.lit("user").alias("side"), "id", "factors")
               .unionByName(als.as_vectors(songs).select(F.lit("song").alias("side"), "id",
                                                         "factors")))
    return users, songs, vectors, losses


def train_als_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from the constant start (k=5, reg=1, 3 iterations) and overwrite the song-factor
    table with the song vectors."""
    obs = _observations(spark, data_dir)
    _, songs, vectors, _ = _constant_model(obs)
    save_factors(als.as_vectors(songs), run_folder(spark, "song-factors"), id_col="id")
    return vectors


def als_loss_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regularized training loss after every half-step of the constant-start run."""
    obs = _observations(spark, data_dir)
    _, _, _, losses = _constant_model(obs, trace=True)
    schema = T.StructType([T.StructField("iteration", T.IntegerType()),
                           T.StructField("side", T.StringType()),
                           T.StructField("loss", T.DoubleType())])
    return spark.createDataFrame([(int(i), s, float(v)) for i, s, v in losses], schema)


def train_als_varied_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the same model from a seeded, varied start (full k-dimensional solves)."""
    obs = _observations(spark, data_dir)
    users, songs = als.train(obs, seed=VARIED_START_SEED)
    return (users.select(F.lit("user").alias("side"), "id", "factors")
            .unionByName(songs.select(F.lit("song").alias("side"), "id", "factors")))


def _fit_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    usable = usable_vectors(spark, data_dir).select(F.col("song_id").alias("id"), "factors")
    rows = read_table(spark, data_dir, "triplet_rows")
    parsed = rows.select("user_id", "song_id", parse_count("play_count").alias("play_count"))
    obs = (parsed.where(F.col("user_id").isNotNull() & F.col("play_count").isNotNull())
           .join(usable.select(F.col("id").alias("song_id")), "song_id", "left_semi")
           .withColumn("rating", F.col("play_count").cast("double")))
    return obs, usable


def fit_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's vector by regularized least squares against the stored song vectors."""
    obs, songs = _fit_inputs(spark, data_dir)
    return als.solve_side(obs, songs, "user").select(F.col("id").alias("user_id"), "factors")


def predict_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    obs, songs = _fit_inputs(spark, data_dir)
    users = als.solve_side(obs, songs, "user")
    return als.predict(obs, users, songs).select("user_id", "song_id", "play_count", "prediction")


def als_training_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    obs, songs = _fit_inputs(spark, data_dir)
    users = als.solve_side(obs, songs, "user")
    return als.mse(als.predict(obs, users, songs))


def recommend_for_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the listening log: triplets, the store's length limits, the constant-start model,
    then the twenty nearest songs of each of the five most played songs."""
    triplets = ingest.listens_to_triplets(read_table(spark, data_dir, "listens"))
    loaded = validate.valid_triplets(triplets.withColumn("play_count",
                                                         F.col("play_count").cast("string")))
    obs = loaded.select("user_id", "song_id", F.col("play_count").cast("double").alias("rating"))
    _, songs, _, _ = _constant_model(obs)
    vectors = als.as_vectors(songs).select(F.col("id").alias("song_id"), "factors")
    totals = obs.groupBy("song_id").agg(F.sum("rating").alias("_total"))
    order = [F.col("_total").desc(), F.col("song_id").asc()]
    top = global_row_number(totals.orderBy(*order).limit(TOP_SEEDS), order, "seed_rank")
    seeds = top.join(vectors, "song_id").select(F.col("song_id").alias("seed_id"), "factors",
                                                "seed_rank")
    found = nearest(seeds.select("seed_id", "factors"), vectors, recommend.LIST_SIZE,
                    recommend.FACTOR_DIMS)
    return found.join(seeds.select("seed_id", "seed_rank"), "seed_id").select(
        F.col("seed_rank").cast("int").alias("seed_rank"), "seed_id", "rank", "song_id",
        F.col("score").alias("distance"))
