"""Factorization machine: hand-computed values, both training paths and the loss law."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.operators import fm
from cadenza.sources.tables import SCHEMAS, read_table

WEIGHTS = [(0, [0.1, 0.2]), (1, [0.3, -0.1]), (2, [0.5, 0.4])]


def _example(spark):
    rows = [(1, 1.0, [0, 1, 2], [1.0, 2.0, 0.0]),
            (2, None, [], []),                      # no features: phi 0, p 0.5
            (3, -1.0, [0, 1], [1.0])]               # lists of different length: rejected
    return spark.createDataFrame(rows, SCHEMAS["fm_examples"])


def _weights(spark):
    return spark.createDataFrame(WEIGHTS, SCHEMAS["fm_weights"])


def test_published_and_as_written_scores(spark):
    published, rejected = fm.score(_example(spark), _weights(spark), k=2)
    got = {r["row_id"]: (r["phi"], r["p"]) for r in published.collect()}
    assert got[1] == pytest.approx((0.02, 0.505), abs=1e-6)
    assert got[2] == (0.0, 0.5)
    assert [r["row_id"] for r in rejected.collect()] == [3]
    written, _ = fm.score(_example(spark), _weights(spark), k=2, formula="as_written")
    row = {r["row_id"]: (r["phi"], r["p"]) for r in written.collect()}[1]
    assert row == pytest.approx((0.1155, 0.528843), abs=1e-6)


def test_log_loss_and_gradient(spark):
    scored, _ = fm.score(_example(spark), _weights(spark), k=2)
    loss = fm.log_loss(scored).first()
    assert loss["n_rows"] == 1
    assert loss["log_loss"] == pytest.approx(0.683197, abs=1e-6)
    grads = {r["feature"]: (r["n_rows"], r["gradient"])
             for r in fm.gradient(_example(spark), _weights(spark), k=2).collect()}
    assert set(grads) == {0, 1}
    assert grads[0][1] == pytest.approx([-0.297, 0.099], abs=1e-6)


def test_one_adagrad_step():
    weights = np.array([w for _, w in WEIGHTS])
    fm._adagrad_passes(weights, np.array([0, 1]), np.array([1.0, 2.0]), np.array([2]), np.array([1.0]),
                       1, 0.01, 0.0, np.random.default_rng(0))
    assert weights[0] == pytest.approx([0.102847, 0.199015], abs=1e-6)
    assert weights[2].tolist() == [0.5, 0.4]


def test_weights_do_not_depend_on_layout_or_on_how_the_model_travels(spark, sf0001, monkeypatch):
    examples = read_table(spark, sf0001, "fm_examples")
    start = read_table(spark, sf0001, "fm_weights")

    def trained(rows):
        got = fm.train(rows, start, rounds=2, shard_rows=50).orderBy("feature").collect()
        return [r["feature"] for r in got], np.array([r["weights"] for r in got])

    features, weights = trained(examples)
    monkeypatch.setattr(fm, "BROADCAST_MAX_ROWS", 0)
    others, joined = trained(examples.repartition(5, "label", "row_id"))
    assert features == others
    np.testing.assert_allclose(joined, weights, atol=1e-9)


def test_many_shards_still_learn(spark, sf001):
    examples = read_table(spark, sf001, "fm_examples")
    start = read_table(spark, sf001, "fm_weights")
    trained = fm.train(examples, start, rounds=3, shard_rows=-(-examples.count() // 25))
    assert fm.log_loss(fm.score(examples, trained)[0]).first()["log_loss"] < 0.682


def test_repeated_indices_add_up(spark):
    rows = [(1, 1.0, [0, 1, 1], [1.0, 1.5, 0.5])]
    once = [(1, 1.0, [0, 1], [1.0, 2.0])]
    a, _ = fm.score(spark.createDataFrame(rows, SCHEMAS["fm_examples"]), _weights(spark), k=2)
    b, _ = fm.score(spark.createDataFrame(once, SCHEMAS["fm_examples"]), _weights(spark), k=2)
    assert a.first()["phi"] == pytest.approx(b.first()["phi"])


@pytest.mark.parametrize("broadcast", [True, False])
def test_training_lowers_log_loss(spark, sf0001, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(fm, "BROADCAST_MAX_ROWS", 0)
    examples = read_table(spark, sf0001, "fm_examples")
    start = read_table(spark, sf0001, "fm_weights")
    trained = fm.train(examples, start, rounds=3, shard_rows=100)
    before = fm.log_loss(fm.score(examples, start)[0]).first()["log_loss"]
    after = fm.log_loss(fm.score(examples, trained)[0]).first()["log_loss"]
    assert after < before
    features = {r["feature"] for r in trained.collect()}
    assert {r["feature"] for r in start.collect()} <= features
    assert all(np.isfinite(w).all() for w in (r["weights"] for r in trained.collect()))


def test_short_weight_lists_read_as_zero(spark):
    short = spark.createDataFrame([(0, [0.1]), (1, [0.3, -0.1]), (2, [0.5, 0.4])],
                                  SCHEMAS["fm_weights"])
    padded = spark.createDataFrame([(0, [0.1, 0.0]), (1, [0.3, -0.1]), (2, [0.5, 0.4])],
                                   SCHEMAS["fm_weights"])
    a, _ = fm.score(_example(spark), short, k=2)
    b, _ = fm.score(_example(spark), padded, k=2)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_shards_trained_side_by_side_are_trained_as_if_alone():
    # Invented examples: shards of different length, one without examples, examples of different width.
    rng = np.random.default_rng(4)

    def shard(n, seed):
        sizes = rng.integers(0, 6, n)
        at = np.concatenate([np.zeros(0, int), *[rng.choice(30, s, replace=False) for s in sizes]]).astype(int)
        return rng.normal(size=(30, 4)), at, rng.normal(size=len(at)), sizes, rng.choice([-1.0, 1.0], n), seed
    shards = [shard(n, i) for i, n in enumerate([5, 40, 0, 17])]
    together, alone = [s[0].copy() for s in shards], [s[0].copy() for s in shards]
    fm._adagrad_together([(w, *s[1:5], np.random.default_rng(s[5])) for w, s in zip(together, shards)], 3, 0.1, 0.01)
    for weights, (_, at, xs, sizes, y, seed) in zip(alone, shards):
        fm._adagrad_passes(weights, at, xs, sizes, y, 3, 0.1, 0.01, np.random.default_rng(seed))
    for a, b, start in zip(together, alone, shards):
        np.testing.assert_allclose(a, b, atol=1e-12)
        assert (a == start[0]).all() == (not len(start[4]))
