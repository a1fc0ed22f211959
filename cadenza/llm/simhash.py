"""Near-duplicate documents by SimHash, with the generalised pigeonhole principle.

Two fingerprints within r bits, cut into parts with thresholds t_1 .. t_m that sum to r - m + 1,
agree within its threshold in at least one part.  Bits that vary together share a part, and
thresholds go where they are estimated to bring the fewest candidates.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.components import connected_components
from cadenza.llm.tables import join_stored, stored, text_key

BITS = 64
SHINGLE_WORDS, MAX_BITS = 3, 3
# Fingerprints compared at once in a task; fuller buckets are compared block by block.
BLOCK = 2048
# Cost of writing one probe key, in comparisons of two fingerprints.
KEY_COST = 50.0


def fingerprint(raw: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles (signed); 0 for a text without words."""
    words = raw.lower().split() if raw else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and how many have each pair of bits set (64 x 64 sums)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch["fp"].to_numpy()).astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    rows = prints.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for r in rows:
        cells[r["cell"]] = r["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the 64 bits into parts of nearly equal width, correlated bits together."""
    p = np.diag(both) / max(n, 1)
    sd = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    corr = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(sd, sd)
    free, out = set(range(BITS)), []
    for k in range(parts):
        group = [min(free)]
        free.remove(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            best = max(free, key=lambda b: (corr[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        out.append(sorted(group))
    return out


def allocate_thresholds(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts and their thresholds with the least estimated cost, by dynamic programming.

    A part of threshold t gets t + 1 of max_bits + 1 units; parts without a unit are not probed.
    """
    p = np.diag(both) / max(n, 1)
    differ = 2 * p * (1 - p)
    best = (np.inf, [])
    for parts in range(1, max_bits + 2):
        groups = correlated_parts(n, both, parts)
        plans = {0: (0.0, [])}
        for group in groups:
            distance = np.array([1.0])
            for b in group:
                distance = np.convolve(distance, [1 - differ[b], differ[b]])
            costs, keys = [0.0], 0
            for t in range(max_bits + 1):
                keys += math.comb(len(group), t)
                # Fingerprints whose keys meet lie within 2 t bits of each other in this part.
                costs.append(n * keys * KEY_COST + n * n / 2 * distance[:2 * t + 1].sum())
            plans = {u: min((plans[v][0] + costs[u - v], plans[v][1] + [u - v - 1]) for v in plans if v <= u)
                     for u in range(max_bits + 2)}
        cost, thresholds = plans[max_bits + 1]
        if cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0])
    return best[1]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join everything within ``max_bits`` as all such pairs would, one less than the rows at most."""
    # Unsigned: numpy counts the bits of a negative number's absolute value.
    links, left = [], prints.view(np.uint64)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue[-1]) <= max_bits
            at = queue.pop()
            links += zip([int(at.view(np.int64))] * near.sum(), left[near].view(np.int64).tolist())
            queue += list(left[near])
            left = left[~near]
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits."""
    n, both = bit_statistics(prints)
    masks = []
    for part, (group, threshold) in enumerate(allocate_thresholds(n, both, max_bits)):
        flips = [sum(1 << b for b in c) for t in range(threshold + 1) for c in itertools.combinations(group, t)]
        masks.append((part, np.array(sum(1 << b for b in group), "u8").view("i8"), np.array(flips, "u8").view("i8")))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy()
            for part, mask, flips in masks:
                for flip in flips:
                    yield pd.DataFrame({"part": part, "key": (fp ^ flip) & mask, "fp": fp})

    keys = prints.mapInPandas(probe, "part int, key long, fp long") if masks else None
    if keys is None:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    keys = stored(keys, "probe-keys")
    full = (keys.groupBy("part", "key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BLOCK)
            .select("part", "key", F.ceil(F.col("_n") / BLOCK).cast("int").alias("_blocks")))
    keys = join_stored(keys, stored(full, "full-buckets"), ["part", "key"], "left")
    blocks = F.coalesce("_blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    # Every two blocks of a bucket meet in one group of at most about two blocks' rows.
    pairs = (keys.select("part", "key", "fp", own.alias("_own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
             .groupBy("part", "key", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
             .agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def link(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.asarray(x, np.int64), max_bits)] for x in lists])

    return pairs.select(F.inline(link("fps"))).distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, text_key, fp, group, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links, itself included.  Texts without
    words share fingerprint 0 and are linked like any other.  Rows without an id belong to a
    component (``group``, one of its fingerprints) but never name it; other columns are not looked at.
    """
    finger = F.pandas_udf(lambda s: s.map(lambda raw: fingerprint(raw, shingle)).astype("int64"), "long")
    marked = stored(documents.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"),
                                     finger(F.col(text).cast("binary")).alias("fp")), "fingerprints")
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(close_links(prints.select("fp"), max_bits))
    named = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(named.join(least, "component").select("fp", F.col("component").alias("group"), "component_id"),
                    "fingerprint-groups")
    return join_stored(marked, labels, "fp", "inner", 32).select("doc_id", "text_key", "fp", "group",
                                                            "component_id")
