"""Factorization-machine jobs over the labelled examples and the starting weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import fm
from cadenza.session import run_folder
from cadenza.sources.tables import read_table, write_any


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fm_examples"), read_table(spark, data_dir, "fm_weights")


def _score(spark: SparkSession, data_dir: str, formula: str) -> DataFrame:
    examples, weights = _inputs(spark, data_dir)
    scored, rejected = fm.score(examples, weights, formula=formula)
    write_any(rejected, run_folder(spark, "fm-rejected"), "overwrite")
    return scored.select("row_id", "phi", "p")


def fm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-interaction score and probability per example; rejected examples reported."""
    return _score(spark, data_dir, "published")


def fm_score_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score by the alternative formula 1/2 sum s (s - q), for parity with scores stored
    that way."""
    return _score(spark, data_dir, "as_written")


def fm_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    examples, weights = _inputs(spark, data_dir)
    scored, _ = fm.score(examples, weights)
    return fm.log_loss(scored)


def fm_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    examples, weights = _inputs(spark, data_dir)
    return fm.gradient(examples, weights)


def train_fm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel AdaGrad training; the trained weights and the training log loss are saved."""
    examples, weights = _inputs(spark, data_dir)
    trained = fm.train(examples, weights)
    out = run_folder(spark, "fm-model")
    write_any(trained, f"{out}/weights", "overwrite")
    stored = spark.read.parquet(f"{out}/weights")
    scored, _ = fm.score(examples, stored)
    write_any(fm.log_loss(scored), f"{out}/training_log_loss", "overwrite")
    return stored
