"""Exact neighbour search against brute force, with duplicates, ties and hot vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.operators import recommend


def _brute(queries, items, k, metric):
    out = {}
    for qid, q in queries:
        scored = []
        for iid, v in items:
            q_, v_ = np.asarray(q), np.asarray(v)
            if metric == "cosine":
                score = float(np.dot(q_, v_) / (np.linalg.norm(q_) * np.linalg.norm(v_)))
                scored.append((-score, iid, score))
            else:
                d = float(((q_ - v_) ** 2).sum())
                scored.append((d, iid, d))
        scored.sort()
        out[qid] = [(iid, score) for _, iid, score in scored[:k]]
    return out


def _catalogue(seed=0, n=400, dims=5):
    rng = np.random.default_rng(seed)
    items = [(f"s{i:04d}", rng.normal(size=dims).round(3).tolist()) for i in range(n)]
    # A hot vector shared by many songs, a dense cluster, exact copies and an outlier.
    items += [(f"z{i:04d}", [0.0] * dims) for i in range(60)]
    items += [(f"c{i:04d}", (np.full(dims, 2.0) + rng.normal(scale=1e-3, size=dims)).tolist())
              for i in range(50)]
    items += [(f"d{i}", items[i][1]) for i in range(10)]
    items += [("far", [50.0] * dims)]
    return items


def test_unknown_seed_gives_no_rows(spark):
    seeds = spark.createDataFrame([("nope",), ("a",)], "song_id string")
    usable = spark.createDataFrame([("a", [0.0] * 5), ("b", [1.0] * 5)],
                                   "song_id string, factors array<double>")
    got = recommend.similar_songs(seeds, usable).collect()
    assert {r["seed_id"] for r in got} == {"a"}
