"""Samples that ignore the file layout, and limits at their edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cadenza.operators import approx
from cadenza.operators.ranking import first_n_by
from cadenza.plans import sampling_jobs


@pytest.fixture(scope="module")
def shuffled(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("layout")
    for table in ("triplet_rows", "song_vectors", "listens"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        rows.repartition(4, F.rand(5)).write.parquet(f"{root}/{table}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [sampling_jobs.sample_triplets, sampling_jobs.split_random,
                                 sampling_jobs.sample_seeds, sampling_jobs.sample_exact])
def test_samples_do_not_depend_on_the_file_layout(spark, sf0001, shuffled, job):
    one, other = (sorted(map(repr, job(spark, d).collect())) for d in (sf0001, shuffled))
    assert one == other and one


def test_no_rows_for_a_sample_of_none(spark):
    assert first_n_by(spark.range(60), F.col("id"), 0).count() == 0


def test_listener_estimates_stay_close_for_many_listeners(spark):
    plays = spark.range(60_000).select((F.col("id") % 3).cast("string").alias("song_id"),
                                       F.col("id").cast("string").alias("user_id"))
    assert all(abs(r["listeners"] / 20_000 - 1) < 0.05 for r in approx.listeners_per_song(plays).collect())
