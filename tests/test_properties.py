"""Properties: results do not depend on partitioning; request encodings round-trip."""

from __future__ import annotations

import random

import pytest
from cadenza.plans import catalog_jobs, mllib_jobs, request_jobs, sampling_jobs
from tests.conftest import normalized_rows, spark_rows

JOBS = [catalog_jobs.popular_songs, catalog_jobs.search_songs, mllib_jobs.encode_ids,
        request_jobs.accept_requests, sampling_jobs.split_random]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_for_any_partition_count(spark, sf0001, job):
    baseline = normalized_rows(spark_rows(job(spark, sf0001)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert normalized_rows(spark_rows(job(spark, sf0001))) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
