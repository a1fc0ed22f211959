"""Sampling and approximate statistics: laws that hold for any seed and any partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.functions.hashing import row_hash
from cadenza.operators import ingest, sampling
from cadenza.plans import sampling_jobs
from cadenza.sources.tables import read_table


def _multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_exact_sample_size_subset_and_partitioning(spark, sf001):
    cols = ["user_id", "ts", "artist_id", "artist_name", "track_id", "track_name"]
    listens = read_table(spark, sf001, "listens")
    population = _multiset(listens, cols)
    sample = sampling_jobs.sample_exact(spark, sf001)
    got = _multiset(sample, cols)
    assert sum(got.values()) == listens.count() // 100
    assert all(population[row] >= n for row, n in got.items())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = _multiset(sampling_jobs.sample_exact(spark, sf001), cols)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert again == got


def test_copies_are_numbered_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPY_BLOCK", 4)
    rows = [("a", None)] * 9 + [(None, 1.0)] * 4 + [("b", 2.0)]
    got = sampling.numbered_copies(spark.createDataFrame(rows, "x string, y double"), "copy").collect()
    assert Counter(map(tuple, got)) == Counter(
        [("a", None, i) for i in range(1, 10)] + [(None, 1.0, i) for i in range(1, 5)] + [("b", 2.0, 1)])


@pytest.mark.parametrize("n", [0, 1, 7, 600, 1000, 2000])
def test_exact_sample_holds_the_smallest_hashes(spark, monkeypatch, n):
    monkeypatch.setattr(sampling, "POOL", 0.6)  # The first pool is too small.
    ids = spark.range(1000).withColumn("h", row_hash(3, "exact", ["id"]))
    got = {r["id"] for r in sampling.exact_sample(ids, n, 3, ["id"]).collect()}
    assert got == {r["id"] for r in sorted(ids.collect(), key=lambda r: r["h"])[:n]}


def test_bernoulli_sample_size_and_subset(spark, sf001):
    cols = ["user_id", "song_id", "play_count"]
    rows = read_table(spark, sf001, "triplet_rows")
    n = rows.count()
    got = _multiset(sampling_jobs.sample_triplets(spark, sf001), cols)
    population = _multiset(rows, cols)
    f = sampling_jobs.SAMPLE_FRACTION
    assert abs(sum(got.values()) - n * f) <= 5 * math.sqrt(n * f * (1 - f))
    assert all(population[row] >= k for row, k in got.items())


def test_seed_songs_are_distinct_catalogue_songs(spark, sf001):
    got = [r["song_id"] for r in sampling_jobs.sample_seeds(spark, sf001).collect()]
    catalogue = {r["song_id"] for r in read_table(spark, sf001, "song_vectors").collect()}
    assert len(got) == len(set(got))
    assert set(got) <= catalogue
    assert abs(len(got) - 5) <= 5 * math.sqrt(5)


def test_approximate_statistics_within_bounds(spark, sf001):
    plays = ingest.counted_plays(read_table(spark, sf001, "listens"))
    exact_users = plays.select("user_id").distinct().count()
    exact_songs = plays.select("song_id").distinct().count()
    stats = sampling_jobs.approx_catalog_stats(spark, sf001).first()
    assert stats["users"] == pytest.approx(exact_users, rel=0.05)
    assert stats["songs"] == pytest.approx(exact_songs, rel=0.05)
    assert stats["plays"] == plays.count()

    exact = {r["song_id"]: r["n"] for r in plays.groupBy("song_id").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    est = {r["song_id"]: r["listeners"] for r in
           sampling_jobs.approx_listeners_per_song(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= 0.05 * exact[s] and est[s] >= 1 for s in exact)

    total = plays.count()
    counts = {r["song_id"]: r["count"] for r in plays.groupBy("song_id").count().collect()}
    top = {r["song_id"]: r["share"] for r in sampling_jobs.approx_top_songs(spark, sf001).collect()}
    for song, c in counts.items():
        if c / total >= 0.01:
            assert song in top
        if c / total < 0.009:
            assert song not in top
    assert all(abs(top[s] - counts[s] / total) <= 0.001 for s in top)


@pytest.mark.parametrize("n", [0, 7, 30])
def test_exact_rows_when_different_rows_share_a_hash(spark, n):
    rows = spark.createDataFrame([(i % 10, None if i % 3 else "x") for i in range(30)], "a int, b string")
    drawn = sampling.exact_rows(rows, F.xxhash64(F.col("a") % 2), n, 5, 30)
    assert drawn.count() == n and drawn.exceptAll(rows).isEmpty()
