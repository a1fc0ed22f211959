"""Generic table sources and sinks, the factor table and the triplet store targets."""

from __future__ import annotations

import os
import tempfile

import pytest

from cadenza.sources.factors import read_factors, save_factors, split_usable
from cadenza.sources.tables import SCHEMAS, read_any, write_any


@pytest.mark.parametrize("fmt", ["parquet", "json", "orc"])
def test_append_then_overwrite(spark, fmt):
    target = os.path.join(tempfile.mkdtemp(prefix="sink-"), "table")
    rows = spark.createDataFrame([("u", "s", "1"), (None, "t", "x")], SCHEMAS["triplet_rows"])
    write_any(rows, target, "append", fmt)
    write_any(rows, target, "append", fmt)
    assert read_any(spark, target, fmt, schema=SCHEMAS["triplet_rows"]).count() == 4
    write_any(rows.limit(1), target, "overwrite", fmt)
    assert read_any(spark, target, fmt, schema=SCHEMAS["triplet_rows"]).count() == 1
    with pytest.raises(ValueError):
        write_any(rows, target, "ignore", fmt)


def test_factor_table_round_trip_and_left_out_reasons(spark):
    vectors = spark.createDataFrame(
        [("a", [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]), ("b", None), ("c", [1.0, 2.0]),
         ("d", [1.0, None, 3.0, 4.0, 5.0]), ("e", [0.0] * 5)], SCHEMAS["song_vectors"])
    usable, left_out = split_usable(vectors, 5)
    assert {r["song_id"]: r["reason"] for r in left_out.collect()} == {
        "b": "null list", "c": "too short", "d": "null value"}
    target = os.path.join(tempfile.mkdtemp(prefix="factors-"), "model")
    save_factors(usable, target)
    save_factors(usable, target)
    back = {r["song_id"]: r["factors"] for r in read_factors(spark, target).collect()}
    assert back == {"a": [0.1, 0.2, 0.3, 0.4, 0.5], "e": [0.0] * 5}
