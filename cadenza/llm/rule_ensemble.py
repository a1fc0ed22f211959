"""Quality scores from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.labelled import labelled_sample
from cadenza.llm.words import spaced_words

STATISTICS = ("n_words", "word_length", "symbol_share", "upper_share", "digit_share", "mark_share", "distinct_share",
              "top_word_share", "repeated_line_share", "words_a_line", "bar_share", "longest_word")
TRAINING_DOCUMENTS = 20_000
TREES, DEPTH, CUTS, SEED = 40, 3, 24, 11
PENALTY, STEPS = 2e-3, 600
_UPPER = bytes(range(65, 91))

Rule = tuple[tuple[int, bool, float], ...]


def statistics(raw: bytes | None) -> list[float]:
    """The numbers in :data:`STATISTICS` for one whole text; all 0 without words."""
    words = spaced_words(raw)
    if not words:
        return [0.0] * len(STATISTICS)

    def share(chars: bytes) -> float:
        return (len(raw) - len(raw.translate(None, chars))) / len(raw)

    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n = len(words)
    return [n, sum(map(len, words)) / n, share(b"#*$%&<>@~^"), share(_UPPER), share(b"0123456789"), share(b"!?"),
            len(counts) / n, max(counts.values()) / n, 1 - len(set(lines)) / len(lines), n / len(lines),
            share(b"|"), max(map(len, words))]


def grow_tree(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int, path: Rule = ()) -> list[Rule]:
    """Paths to every node of a regression tree; each split tries a random half of the statistics."""
    rules = [path] if path else []
    if depth == 0 or len(y) < 20 or y.min() == y.max():
        return rules
    best = (0.0, 0, 0.0)
    for f in rng.choice(x.shape[1], x.shape[1] // 2, replace=False):
        for cut in np.unique(np.quantile(x[:, f], np.linspace(0, 1, CUTS + 2)[1:-1])):
            low = x[:, f] <= cut
            n = low.sum()
            if 5 <= n <= len(y) - 5:
                gain = n * (len(y) - n) / len(y) * (y[low].mean() - y[~low].mean()) ** 2
                best = max(best, (gain, int(f), float(cut)))
    if best[0] > 0:
        low = x[:, best[1]] <= best[2]
        for side, rows in ((True, low), (False, ~low)):
            rules += grow_tree(x[rows], y[rows], rng, depth - 1, path + ((best[1], side, best[2]),))
    return rules


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, f] <= cut) == low for f, low, cut in rule])


def fit_rules(x: np.ndarray, y: np.ndarray) -> tuple[float, list[tuple[Rule, float]]]:
    """Offset and weighted rules: tree paths, then logistic regression with an L1 penalty."""
    if not len(y):
        return 0.0, []
    rng = np.random.default_rng(SEED)
    rules: dict[Rule, np.ndarray] = {}
    for _ in range(TREES):
        rows = rng.integers(0, len(y), min(len(y), 2000))
        for rule in grow_tree(x[rows], y[rows], rng, DEPTH):
            rules.setdefault(rule, holds(rule, x))
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    offset = float(np.log(share / (1 - share)))
    if not rules:
        return offset, []
    # Rules that hold for the same rows are one rule.
    distinct = {v.tobytes(): r for r, v in reversed(rules.items())}
    names = list(distinct.values())
    design = np.stack([rules[r] for r in names], 1).astype(np.float32)
    weights = np.zeros(len(names), np.float32)
    ahead, last, t = weights, weights, 1.0
    rate = float(4 * len(y) / np.linalg.norm(design.T @ design, 2))
    # All in single precision: one double would copy the whole design to doubles in every step.
    truth = y.astype(np.float32)
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-(design @ ahead + offset))) - truth
        moved = ahead - rate * (design.T @ error) / len(y)
        weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * PENALTY, 0)
        offset -= float(error.mean())
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, last = weights + (before - 1) / t * (weights - last), weights
    return offset, [(r, float(w)) for r, w in zip(names, weights) if w]


def compile_rules(offset: float, rules: list[tuple[Rule, float]]) -> Column:
    """The ensemble's probability as one expression over the columns of :data:`STATISTICS`."""
    def condition(rule: Rule) -> Column:
        parts = [F.col(STATISTICS[f]) <= cut if low else F.col(STATISTICS[f]) > cut for f, low, cut in rule]
        return reduce(Column.__and__, parts)

    total = reduce(Column.__add__, [F.when(condition(r), w).otherwise(0.0) for r, w in rules], F.lit(offset))
    return 1 / (1 + F.exp(-total))


def with_statistics(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the text statistics; other columns are not looked at."""
    measure = F.pandas_udf(lambda s: pd.DataFrame([statistics(raw) for raw in s], columns=list(STATISTICS)
                                                  ).astype("float64"), ", ".join(f"{c} double" for c in STATISTICS))
    return (documents.select(*keep, measure(F.col("text").cast("binary")).alias("_s")).select(*keep, "_s.*"))


def fit_quality(documents: DataFrame, labels: DataFrame, learn_on: Column | None = None,
                limit: int = TRAINING_DOCUMENTS) -> tuple[float, list[tuple[Rule, float]]]:
    """Offset and rules learnt from ``limit`` labelled documents at most."""
    sample = labelled_sample(documents.select("doc_id", "text"), labels, "quality", limit, learn_on)
    rows = with_statistics(sample, ("doc_id", "quality")).toArrow().to_pandas().sort_values("doc_id", kind="stable")
    return fit_rules(rows[list(STATISTICS)].to_numpy(np.float64), rows["quality"].to_numpy(np.float64))


def score_quality(documents: DataFrame, offset: float, rules: list[tuple[Rule, float]],
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``score`` (0 to 1) and the statistics of every document.

    A missing or empty text has statistics of 0 and the score that the rules give them.
    """
    return with_statistics(documents, keep).select(*keep, compile_rules(offset, rules).alias("score"), *STATISTICS)
