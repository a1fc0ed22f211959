"""Toxicity scores from a small convolutional network over hashed word embeddings."""

from __future__ import annotations

import zlib
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.llm.labelled import labelled_sample
from cadenza.llm.words import plain_words

BUCKETS, DIMS, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
STEM_BYTES = 5
TRAINING_DOCUMENTS = 12_000
# Characters of all training texts; a sample of very long texts has fewer documents.
TRAINING_CHARS = 60_000_000
# One document in so many sets the thresholds and trains nothing.
HELD_BACK = 5
EPOCHS, RATE, SEED = 6, 0.05, 7
# Buckets seen in fewer training documents share one embedding, so rare words are not memorised.
MIN_DOCUMENTS = 4


def word_ids(raw: bytes | None) -> np.ndarray:
    """Two buckets for each word: of the whole word and of its stem (2 x words)."""
    words = plain_words(raw)
    whole = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    stems = np.fromiter((zlib.crc32(w[:STEM_BYTES], 1) for w in words), np.uint32, len(words))
    return np.stack([whole, stems]) % BUCKETS


@dataclass
class Network:
    """Embeddings, one weight block for each filter width, and the output layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: float

    def pooled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest activation of every filter over the text, and where it is."""
        n = ids.shape[1]
        words = np.zeros((max(n, max(WIDTHS)), DIMS), np.float32)
        words[:n] = self.embeddings[ids[0]] + self.embeddings[ids[1]]
        best, places = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases):
            runs = len(words) - width + 1
            act = sum(words[j:j + runs] @ weights[j] for j in range(width)) + bias
            at = act.argmax(0)
            places.append(at)
            best.append(act[at, np.arange(FILTERS)])
        return np.maximum(np.concatenate(best), 0), np.concatenate(places)

    def score(self, raw: bytes | None) -> float:
        pooled, _ = self.pooled(word_ids(raw))
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.output + self.offset, -30, 30))))


def train(ids: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> Network:
    """Fit the network by AdaGrad; only the words at the pooled places get a gradient.

    The first embedding value starts at how much more often a bucket occurs in toxic documents
    than expected; the rest start at random.
    """
    rng = np.random.default_rng(SEED)
    seen, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for x, y in zip(ids, labels):
        used = np.unique(x)
        seen[used] += 1
        toxic[used] += y
    share = labels.mean() if len(labels) else 0.0
    lift = (toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    known = seen >= MIN_DOCUMENTS
    emb = np.where(known[:, None], rng.normal(0, 0.05, (BUCKETS, DIMS)), 0).astype(np.float32)
    emb[:, 0] = np.where(known, np.clip(lift / 5, -1, 2), 0)
    filters = [rng.normal(0, 0.1, (w, DIMS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for block in filters:
        block[:, 0] = np.abs(block[:, 0]) + 0.3
    size = FILTERS * len(WIDTHS)
    net = Network(emb, filters, [np.full(FILTERS, -0.3, np.float32) for _ in WIDTHS],
                  np.full(size, 0.1, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    sums = [np.full_like(a, 1e-2) for a in (emb, *filters, *net.biases, net.output)]
    offset_sum = 1e-2

    def step(a: np.ndarray, total: np.ndarray, at, grad: np.ndarray) -> None:
        total[at] += grad * grad
        a[at] -= RATE * grad / np.sqrt(total[at])

    for _ in range(epochs):
        for k in rng.permutation(len(ids)):
            pooled, places = net.pooled(ids[k])
            error = 1 / (1 + np.exp(-np.clip(pooled @ net.output + net.offset, -30, 30))) - labels[k]
            if abs(error) < 0.01:
                continue
            back = np.where(pooled > 0, error * net.output, 0).astype(np.float32)
            step(net.output, sums[-1], slice(None), error * pooled)
            offset_sum += error * error
            net.offset -= RATE * error / np.sqrt(offset_sum)
            for i, width in enumerate(WIDTHS):
                g, at = back[i * FILTERS:(i + 1) * FILTERS], places[i * FILTERS:(i + 1) * FILTERS]
                step(net.biases[i], sums[1 + len(WIDTHS) + i], slice(None), g)
                for j in range(width):
                    inside = at + j < ids[k].shape[1]
                    buckets = ids[k][:, (at + j)[inside]]
                    word = net.embeddings[buckets].sum(0)
                    grad = np.zeros((DIMS, FILTERS), np.float32)
                    grad[:, inside] = word.T * g[inside]
                    to_words = net.filters[i][j][:, inside].T * g[inside, None]
                    step(net.filters[i][j], sums[1 + i][j], slice(None), grad)
                    for row in buckets:
                        fit = known[row]
                        step(net.embeddings, sums[0], row[fit], to_words[fit])
    return net


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """Score from which calling a document toxic gives the best F1."""
    order = np.argsort(-scores)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(len(hits)) + 1 + labels.sum())
    return float(scores[order][f1.argmax()])


def fit_toxicity(documents: DataFrame, labels: DataFrame, learn_on: Column | None = None,
                 limit: int = TRAINING_DOCUMENTS) -> tuple[Network, dict[str | None, float]]:
    """Network and thresholds by language (key None: any other), from ``limit`` labelled documents at most.

    Thresholds come from documents that the network did not learn from.
    """
    ids = F.pandas_udf(lambda s: s.map(lambda raw: word_ids(raw).ravel().astype(np.int32)), "array<int>")
    # At most ``limit`` rows, so one task can add up their sizes.
    upto = F.sum(F.coalesce(F.length("text"), F.lit(0))).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "text"))
    rows = (labelled_sample(documents.select("doc_id", "text", "lang"), labels, "toxic", limit, learn_on)
            .withColumn("_upto", upto).where(F.col("_upto") <= TRAINING_CHARS)
            .select("doc_id", "lang", "toxic", ids(F.col("text").cast("binary")).alias("ids")).toArrow().to_pandas())
    rows = rows.sort_values("doc_id", kind="stable").reset_index(drop=True)
    features = [np.asarray(x, np.int64).reshape(2, -1) for x in rows["ids"]]
    truth = rows["toxic"].to_numpy(np.float64)
    back = np.array([zlib.crc32(b"%d" % i) % HELD_BACK == 0 for i in rows["doc_id"]], bool)
    net = train([x for x, held in zip(features, back) if not held], truth[~back])
    scores = np.array([1 / (1 + np.exp(-(net.pooled(x)[0] @ net.output + net.offset))) for x, held in zip(features, back) if held])
    truth, langs = truth[back], rows["lang"][back].reset_index(drop=True)
    thresholds = {None: best_threshold(scores, truth) if truth.any() else 0.5}
    for lang, at in langs.groupby(langs).groups.items():
        if truth[at].sum() >= 10:
            thresholds[lang] = best_threshold(scores[at], truth[at])
    return net, thresholds


def score_toxicity(documents: DataFrame, net: Network, thresholds: dict[str | None, float],
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``score`` (0 to 1) and ``toxic`` (score at its language's threshold or above).

    The score depends on the whole text alone, so repeated rows score alike; a missing text scores
    like an empty one.
    """
    # Plain arrays, which executors can read without this package.
    shared = documents.sparkSession.sparkContext.broadcast([getattr(net, f.name) for f in fields(net)])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        own = Network(*shared.value)
        return texts.map(own.score).astype("float64")

    limit = F.lit(thresholds[None])
    for lang, value in thresholds.items():
        if lang is not None:
            limit = F.when(F.col("lang") == lang, F.lit(value)).otherwise(limit)
    return (documents.select(*keep, score(F.col("text").cast("binary")).alias("score"), limit.alias("_limit"))
            .select(*keep, "score", (F.col("score") >= F.col("_limit")).alias("toxic")))
