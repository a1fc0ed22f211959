"""Factorization machine with pairwise interactions only (no bias, no linear term).

For an example with merged feature values x_i (repeated indices add up) and weight vectors v_i:

    s_f = sum_i x_i v_if,   q_f = sum_i x_i^2 v_if^2
    published  phi = 1/2 sum_f (s_f^2 - q_f)
    as written phi = 1/2 sum_f s_f (s_f - q_f)        (an alternative grouping, kept for parity)
    p = sigma(phi)
    gradient   g_if = -y sigma(-y phi) x_i (s_f - x_i v_if) + reg v_if,   y in {-1, +1}

Examples are exploded into ``(row_id, feature, x)`` rows once, after hashing the examples by
``row_id``; merging repeated indices, the per-example sums and the per-example windows of the
gradient all reuse that partitioning, so the only other shuffle is the per-feature gradient sum,
which is combined before the shuffle (a feature present in most examples stays cheap).  The
weight table (one row per feature) is broadcast only behind a row-count check.

Training (:func:`train`) is parallel SGD with parameter mixing: examples are split into shards of
bounded size; every round each shard runs ``epochs`` AdaGrad passes over its own examples in a
seeded order, and a feature's weights move by the mean change over the shards that hold it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.joins import BROADCAST_MAX_ROWS, join_small
from cadenza.session import cut_lineage

FACTORS = 4
CLIP = 1e-15
# Training defaults: rounds of parameter mixing, local passes, step, regularization.
ROUNDS = 50
EPOCHS = 5
STEP = 0.01
REG = 0.0
# Examples in a shard at most; small inputs are cut finer, into up to LEAST_SHARDS shards.
SHARD_ROWS = 20_000
MIN_SHARD_ROWS = 2_000
LEAST_SHARDS = 64
# Shards that one task trains side by side.
SHARDS_TOGETHER = 64


def split_examples(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted examples (index and value lists of equal length) and the rejected ones."""
    ok = F.size("indices") == F.size("values")
    return examples.where(ok), examples.where(~ok).select("row_id", "label", "indices", "values")


def merged_features(accepted: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``(row_id, label, feature, x)`` with repeated indices of an example added together.

    The examples are hash-partitioned by ``row_id`` first, so this aggregation and every later
    per-example step run without another shuffle.  With ``keep_empty`` an example without
    features keeps one row whose feature and value are null.
    """
    spread = accepted.repartition("row_id")
    explode = F.inline_outer if keep_empty else F.inline
    pairs = spread.select("row_id", "label", explode(F.arrays_zip(
        F.col("indices").alias("feature"), F.col("values").alias("x"))))
    return pairs.groupBy("row_id", "label", "feature").agg(F.sum("x").alias("x"))


def _weighted(features: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """Attach each feature's k weights (zeros for a feature without a row)."""
    # try_element_at: a list shorter than k reads as zero weights instead of failing.
    w = weights.select("feature", *[F.try_element_at("weights", F.lit(f + 1)).alias(f"_v{f}")
                                    for f in range(k)])
    joined = join_small(features, w, "feature", "left")
    return joined.select("row_id", "label", "feature", "x",
                         *[F.coalesce(F.col(f"_v{f}"), F.lit(0.0)).alias(f"_v{f}")
                           for f in range(k)])


def _phi(s: list, q: list, formula: str):
    if formula == "published":
        terms = [s[f] * s[f] - q[f] for f in range(len(s))]
    elif formula == "as_written":
        terms = [s[f] * (s[f] - q[f]) for f in range(len(s))]
    else:
        raise ValueError(f"unknown formula {formula!r}")
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.lit(0.5) * total


def _sigmoid(c):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def score(examples: DataFrame, weights: DataFrame, k: int = FACTORS,
          formula: str = "published") -> tuple[DataFrame, DataFrame]:
    """``(row_id, label, phi, p)`` for every accepted example, and the rejected examples.
    An example without features scores phi = 0 and p = 0.5."""
    accepted, rejected = split_examples(examples)
    terms = _weighted(merged_features(accepted, keep_empty=True), weights, k)
    zero = F.lit(0.0)
    sums = terms.groupBy("row_id", "label").agg(
        *[F.coalesce(F.sum(F.col("x") * F.col(f"_v{f}")), zero).alias(f"_s{f}")
          for f in range(k)],
        *[F.coalesce(F.sum(F.col("x") * F.col("x") * F.col(f"_v{f}") * F.col(f"_v{f}")), zero)
          .alias(f"_q{f}") for f in range(k)])
    phi = _phi([F.col(f"_s{f}") for f in range(k)], [F.col(f"_q{f}") for f in range(k)], formula)
    scored = sums.select("row_id", "label", phi.alias("phi")).withColumn(
        "p", _sigmoid(F.col("phi")))
    return scored, rejected


def log_loss(scored: DataFrame) -> DataFrame:
    """``(n_rows, log_loss)`` over scored examples with a label: y = 1 when the label is 1,
    else 0; p clipped to [1e-15, 1 - 1e-15]."""
    rows = scored.where(F.col("label").isNotNull())
    p = F.least(F.greatest(F.col("p"), F.lit(CLIP)), F.lit(1.0 - CLIP))
    y = F.when(F.col("label") == 1.0, F.lit(1.0)).otherwise(F.lit(0.0))
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(loss).alias("log_loss"))


def gradient(examples: DataFrame, weights: DataFrame, k: int = FACTORS,
             reg: float = REG) -> DataFrame:
    """Per feature: the number of labelled examples where it is non-zero and the sum of the
    logistic-loss gradient of its k weights over them."""
    accepted, _ = split_examples(examples)
    terms = _weighted(merged_features(accepted.where(F.col("label").isNotNull())), weights, k)
    per_example = Window.partitionBy("row_id")
    s = [F.sum(F.col("x") * F.col(f"_v{f}")).over(per_example) for f in range(k)]
    q = [F.sum(F.col("x") * F.col("x") * F.col(f"_v{f}") * F.col(f"_v{f}")).over(per_example)
         for f in range(k)]
    with_sums = terms.select("*", *[s[f].alias(f"_s{f}") for f in range(k)],
                             *[q[f].alias(f"_q{f}") for f in range(k)])
    phi = _phi([F.col(f"_s{f}") for f in range(k)], [F.col(f"_q{f}") for f in range(k)],
               "published")
    y = F.when(F.col("label") == 1.0, F.lit(1.0)).otherwise(F.lit(-1.0))
    scale = -y * _sigmoid(-y * phi)
    grads = [scale * F.col("x") * (F.col(f"_s{f}") - F.col("x") * F.col(f"_v{f}"))
             + F.lit(float(reg)) * F.col(f"_v{f}") for f in range(k)]
    rows = with_sums.where(F.col("x") != 0.0).select("feature", *[g.alias(f"_g{f}")
                                                                  for f, g in enumerate(grads)])
    return rows.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(*[F.sum(f"_g{f}") for f in range(k)]).alias("gradient"))


def _adagrad_passes(weights: np.ndarray, features: np.ndarray, xs: np.ndarray, sizes: np.ndarray, y: np.ndarray,
                    epochs: int, alpha: float, reg: float, rng: np.random.Generator) -> None:
    """AdaGrad in place on ``weights`` (features x k), over examples that lie one after another.

    Example i owns the next ``sizes[i]`` entries of ``features`` (rows of ``weights``) and ``xs``.
    Squared-gradient sums start at 1 for this call.
    """
    _adagrad_together([(weights, features, xs, sizes, y, rng)], epochs, alpha, reg)


def _adagrad_together(shards: list[tuple], epochs: int, alpha: float, reg: float) -> None:
    """:func:`_adagrad_passes` over several shards, one example of each at a time.

    The shards share no weights, so each is trained as if alone; NumPy's cost for a call is
    shared by all of them.
    """
    # Shards with most examples first, so those still at work are always the first ones.
    shards = sorted((s for s in shards if len(s[4])), key=lambda s: -len(s[4]))
    if not shards:
        return
    rows = np.cumsum([0] + [len(s[0]) for s in shards])
    # The last row belongs to no feature; it fills up examples with fewer features than others.
    spare = rows[-1]
    k = shards[0][0].shape[1]
    weights = np.concatenate([*[s[0] for s in shards], np.zeros((1, k))])
    # Weights and squared-gradient sums side by side, so both are looked up at once.
    state = np.concatenate([weights, np.ones_like(weights)], 1)
    sizes = np.concatenate([s[3] for s in shards]).astype(int)
    starts = np.cumsum(sizes) - sizes
    fill = int(sizes.max())
    at = np.concatenate([*[np.asarray(s[1]) + r for s, r in zip(shards, rows)], np.full(fill, spare)])
    xs = np.concatenate([*[s[2] for s in shards], np.zeros(fill)])
    signs = np.concatenate([s[4] for s in shards])
    counts = np.array([len(s[4]) for s in shards])
    turns = np.zeros((epochs * counts[0], len(shards)), int)
    for i, (shard, first) in enumerate(zip(shards, np.cumsum(counts) - counts)):
        for epoch in range(epochs):
            turns[epoch * counts[i]:(epoch + 1) * counts[i], i] = first + shard[5].permutation(counts[i])
    active = np.searchsorted(-epochs * counts, -np.arange(len(turns)), side="left")
    for turn, n in zip(turns, active):
        example = turn[:n]
        size = sizes[example]
        span = np.arange(size.max())
        entry, used = starts[example][:, None] + span, span < size[:, None]
        row = np.where(used, at.take(entry), spare)
        x = np.where(used, xs.take(entry), 0.0)
        sign = signs[example]
        both = state.take(row, axis=0)
        v, sums = both[:, :, :k], both[:, :, k:]
        a = x[:, :, None] * v
        s = np.einsum("nwk->nk", a)
        phi = 0.5 * (np.einsum("nk,nk->n", s, s) - np.einsum("nwk,nwk->n", a, a))
        scale = -sign / (1.0 + np.exp(np.minimum(sign * phi, 700.0)))
        grad = (scale[:, None] * x)[:, :, None] * (s[:, None] - a)
        if reg:
            grad += reg * v
        sums += grad * grad
        v -= alpha * grad / np.sqrt(sums)
        state[row] = both
    for shard, first, last in zip(shards, rows, rows[1:]):
        shard[0][:] = state[first:last, :k]


def _shard_changes(k: int, epochs: int, alpha: float, reg: float, seed: list[int], model=None):
    """Change of every feature's weights in each shard, for ``mapInPandas``.

    The weights come from the broadcast ``model`` (sorted features, weights) or, without one, from
    the shard's column ``start``, in the order of its distinct features.
    """
    def changes(rows: list[dict]) -> pd.DataFrame:
        starts, shards, names = [], [], []
        for row in rows:
            features, at = np.unique(row["features"], return_inverse=True)
            if model is None:
                start = np.reshape(row["start"], (-1, k))
            else:
                known, weights = model.value
                start = weights[np.searchsorted(known, features)]
            names.append(features)
            starts.append(start)
            shards.append((start.copy(), at, row["xs"], row["sizes"], row["y"], np.random.default_rng([*seed, row["shard"]])))
        _adagrad_together(shards, epochs, alpha, reg)
        moved = np.concatenate([shard[0] - start for shard, start in zip(shards, starts)])
        return pd.DataFrame({"feature": np.concatenate(names), **{f"d{f}": moved[:, f] for f in range(k)}})

    def run(batches):
        waiting = []
        for batch in batches:
            for row in batch.to_dict("records"):
                waiting.append(row)
                if len(waiting) == SHARDS_TOGETHER:
                    yield changes(waiting)
                    waiting = []
        if waiting:
            yield changes(waiting)
    return run


def _shards(examples: DataFrame, shard_rows: int | None) -> DataFrame:
    """One row per shard: its examples in order of ``row_id``, as flat arrays.

    The number of shards follows from the number of examples alone, and an example's shard from
    its ``row_id``, so neither the cluster nor the layout of the input changes the training.
    """
    accepted, _ = split_examples(examples)
    merged = merged_features(accepted.where(F.col("label").isNotNull()))
    per_example = cut_lineage(
        merged.where((F.col("x") != 0.0) & F.col("feature").isNotNull()).groupBy("row_id", "label")
        .agg(F.sort_array(F.collect_list(F.struct("feature", "x"))).alias("fx"))
        .select("row_id", F.when(F.col("label") == 1.0, 1.0).otherwise(-1.0).alias("y"), "fx"))
    n = per_example.count()
    shards = max(1, math.ceil(n / (shard_rows or SHARD_ROWS)),
                 0 if shard_rows else min(LEAST_SHARDS, math.ceil(n / MIN_SHARD_ROWS)))
    rows = (per_example.groupBy(F.pmod(F.xxhash64("row_id"), F.lit(shards)).alias("shard"))
            .agg(F.sort_array(F.collect_list(F.struct("row_id", "y", "fx"))).alias("e")))
    fx = F.flatten("e.fx")
    # A whole number of tasks for every core, each with as many shards as it trains side by side.
    cores = examples.sparkSession.sparkContext.defaultParallelism
    tasks = min(shards, cores * math.ceil(shards / (cores * SHARDS_TOGETHER)))
    return cut_lineage(rows.select("shard", fx["feature"].alias("features"), fx["x"].alias("xs"),
                                   F.transform("e.fx", F.size).alias("sizes"), F.col("e.y").alias("y"))
                       .repartitionByRange(tasks, "shard"))


def train(examples: DataFrame, weights: DataFrame, k: int = FACTORS, rounds: int = ROUNDS,
          epochs: int = EPOCHS, alpha: float = STEP, reg: float = REG, seed: int = 17,
          shard_rows: int | None = None) -> DataFrame:
    """Trained ``(feature, weights)`` for every feature in ``weights`` or in any example.

    A model within the broadcast bound is broadcast each round; of a larger one, each shard is
    joined with its own features' weights.  Both ways train the same weights.
    """
    spark = examples.sparkSession
    shards = _shards(examples, shard_rows)
    used = shards.select("shard", F.explode(F.array_distinct("features")).alias("feature"))
    features = weights.select("feature").unionByName(used.select("feature")).dropna().distinct()
    # Exactly k values per feature: missing features and missing values start at zero.
    current = cut_lineage(features.join(weights, "feature", "left").select(
        "feature", F.array(*[F.coalesce(F.try_element_at("weights", F.lit(f + 1)), F.lit(0.0))
                             for f in range(k)]).alias("weights")))
    schema = ", ".join(["feature int"] + [f"d{f} double" for f in range(k)])

    def mean_changes(rows: DataFrame, r: int, model=None) -> DataFrame:
        changes = rows.mapInPandas(_shard_changes(k, epochs, alpha, reg, [seed, r], model), schema)
        # Shards without a feature say nothing about it, so they don't count in its mean.
        return changes.groupBy("feature").agg(*[F.avg(f"d{f}").alias(f"d{f}") for f in range(k)])

    if current.count() <= BROADCAST_MAX_ROWS:
        rows = current.orderBy("feature").collect()
        known = np.array([row["feature"] for row in rows], np.int32)
        values = np.array([row["weights"] for row in rows], np.float64).reshape(-1, k)
        for r in range(rounds):
            model = spark.sparkContext.broadcast((known, values))
            change = mean_changes(shards, r, model).toArrow().to_pandas()
            values = values.copy()
            values[np.searchsorted(known, change["feature"])] += change.drop(columns="feature").to_numpy()
            model.unpersist()
        return spark.createDataFrame(list(zip(known.tolist(), values.tolist())),
                                     "feature int, weights array<double>")
    for r in range(rounds):
        start = (used.join(current, "feature").groupBy("shard")
                 .agg(F.sort_array(F.collect_list(F.struct("feature", "weights"))).alias("w"))
                 .select("shard", F.flatten("w.weights").alias("start")))
        change = mean_changes(shards.join(start, "shard"), r)
        current = cut_lineage(current.join(change, "feature", "left").select(
            "feature", F.array(*[F.col("weights")[f] + F.coalesce(f"d{f}", F.lit(0.0))
                                 for f in range(k)]).alias("weights")))
    return current
