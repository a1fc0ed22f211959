"""Quality rules: text statistics and a likelihood ratio between trusted and raw text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import join_stored, stored
from cadenza.llm.words import spaced_words

BUCKETS = 1 << 16
GRAM = 4
# A document is dropped if its mean log ratio for each gram is below this.
THRESHOLD = -0.35
SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "log_ratio double")


def grams(raw: bytes) -> np.ndarray:
    """Hash buckets of all runs of four bytes; shorter texts have none."""
    a = np.frombuffer(raw, np.uint8).astype(np.uint32)
    if len(a) < GRAM:
        return np.zeros(0, np.uint32)
    packed = a[:-3] | a[1:-2] << np.uint32(8) | a[2:-1] << np.uint32(16) | a[3:] << np.uint32(24)
    return (packed * np.uint32(2654435761)) >> np.uint32(16)


def gram_counts(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Occurrences of every hash bucket over all documents; a fixed number of sums."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for raw in batch["raw"]:
                if raw:
                    total += np.bincount(grams(raw), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = (documents.select(F.col(text).cast("binary").alias("raw")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of each bucket's share in the trusted text over that in the raw text, smoothed."""
    return (np.log((trusted + 1) / (trusted.sum() + BUCKETS))
            - np.log((raw + 1) / (raw.sum() + BUCKETS))).astype(np.float32)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that stand in the text twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words) + 3, bool)
    at = np.flatnonzero(np.fromiter((times[w] > 1 for w in windows), bool, len(windows)))
    for k in range(3):
        covered[at + k] = True
    return int(covered.sum())


def measure(raw: bytes | None, ratios: np.ndarray) -> tuple:
    raw = raw or b""
    words = spaced_words(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    found = grams(raw)
    # Code points: bytes in words, less the continuation bytes.
    chars = sum(map(len, words)) - len(raw) + len(raw.decode(errors="replace"))
    return (len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            float(ratios[found].mean()) if len(found) else 0.0)


def judge_quality(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` for every document.

    ``log_ratio`` is the mean over a text's hashed four-byte grams of the log of their share in
    ``trusted`` over that in all ``documents``.  A document fails the base rules with under 50
    words, or with over half of its words in repeated three-word windows; it is kept if it passes
    them and its ratio reaches ``threshold``.  A missing text counts as empty.
    """
    ratios = log_ratios(gram_counts(trusted, text), gram_counts(documents, text))

    @F.pandas_udf(STATISTICS)
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(raw, ratios) for raw in texts],
                            columns=[c.split()[0] for c in STATISTICS.split(", ")])

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (documents.select(*keep, statistics(F.col(text).cast("binary")).alias("_s")).select(*keep, "_s.*")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold)))


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents labelled as good."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return join_stored(documents, stored(good, "good-documents"), "doc_id", "left_semi", 16)
