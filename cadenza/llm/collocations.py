"""Word sequences that occur together more often than their parts would suggest.

Frequent phrases are found in two passes.  The first summarises hashed phrases by the Misra-Gries
method: phrases are dealt over hash partitions, and each keeps more counters than its number of
occurrences divided by the threshold, so no frequent phrase can be lost.  The second pass counts
the phrases that survived exactly, from their text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.llm.tables import LOWER, UPPER, join_stored, stored

LONGEST, LEAST = 4, 30
PER_LANGUAGE = 2000
# A phrase goes if a longer one around it has at least this share, in percent, of its occurrences.
COVERED = 80
SCORE_UNIT = 2_000_000
# Counters that one hash partition keeps at most, on average.
COUNTERS = 1 << 17
# Words handled at a time when phrases are summarised, and when they are counted as text.
CHUNK_WORDS, TEXT_WORDS = 1 << 18, 1 << 16
# Largest size of the bit filter for phrases worth counting.
FILTER_BITS = 28

_BREAKS = ".,;:!?\n\x0b\x0c\r"
_PLAIN = str.maketrans(UPPER + _BREAKS + "\t", LOWER + "." * len(_BREAKS) + " ")
_PLAIN_BYTES = bytes(_PLAIN.get(i, i) for i in range(256))
_WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, computed once for most words; a piece's end has hash 0."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 18:
            self.clear()
        self[word] = value = 0 if word == b"." else xxhash.xxh64_intdigest(word, 3) | 1
        return value


def language_hash(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang.encode(), 5)


def chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[str, list[bytes]]]:
    """Lower-cased words of many texts of one language, with ``.`` wherever a piece ends."""
    waiting: dict[str, list[bytes]] = {}
    for batch in batches:
        for lang, raw in zip(batch["lang"].to_pylist(), batch["raw"]):
            words = waiting.setdefault(lang, [])
            words += raw.as_py().translate(_PLAIN_BYTES).replace(b".", b" . ").split()
            words.append(b".")
            if len(words) >= most:
                yield lang, waiting.pop(lang)
    yield from waiting.items()


def phrase_hashes(lang: str, words: list[bytes], known: WordHashes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each phrase length: where its phrases start, and their hashes."""
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    running, whole = np.full(len(hashes), language_hash(lang), np.uint64), np.ones(len(hashes), bool)
    for size in range(1, LONGEST + 1):
        n = len(hashes) - size + 1
        if n <= 0:
            return
        part = hashes[size - 1:]
        whole = whole[:n] & (part != 0)
        running = (running[:n] ^ part) * _MIX
        running ^= running >> np.uint64(29)
        at = np.flatnonzero(whole)
        yield size, at, running[at]


class Summary:
    """Misra-Gries counters: a count is too low by ``error`` at most."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting, self.size = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size >= max(self.capacity, 1 << 16):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self.waiting]])
        counts = np.concatenate([self.counts, *[c for _, c in self.waiting]]).astype(np.int64)
        self.waiting, self.size = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1)) if len(keys) else np.zeros(0, np.int64)
        keys, counts = keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts
        if len(keys) > self.capacity:  # Take the largest count without a counter from all others.
            cut = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.error += int(cut)
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts


def frequent_hashes(texts: DataFrame, parts: int, least: int) -> DataFrame:
    """``part, keys``: 32-bit keys of all phrases found ``least`` times or more, and of some others."""

    def counters(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=columns).astype({"part": "int64", "kind": "int32", "mass": "int64"}))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, mass = WordHashes(), np.zeros(parts, np.int64)
        for lang, words in chunks(batches, CHUNK_WORDS):
            hashes = np.sort(np.concatenate([np.zeros(0, np.uint64), *[h for _, _, h in phrase_hashes(lang, words, known)]]))
            starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
            counts = np.diff(starts, append=len(hashes)).astype(np.uint32)
            part = (hashes[starts] >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            keys, counts, part = hashes[starts][order].astype(np.uint32), counts[order], part[order]
            mass += np.bincount(part.astype(np.int64), counts, parts).astype(np.int64)
            ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            if len(keys):
                yield counters([(i, 1, 0, keys[a:b].tobytes(), counts[a:b].tobytes())
                                for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b])
        if mass.any():
            yield counters([(i, 0, int(m), b"", b"") for i, m in enumerate(mass) if m])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def survivors() -> pa.RecordBatch:
            summary.merge()
            keys = summary.keys[summary.counts + summary.error >= least]
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([keys.tobytes()])], names=["part", "keys"])

        for batch in batches:
            rows = zip(*[batch[c].to_pylist() for c in ("part", "kind", "mass")], batch["keys"], batch["counts"])
            for own, kind, more, keys, counts in rows:
                if own != part:
                    if summary:
                        yield survivors()
                    part, mass, summary = own, 0, None
                if kind == 0:
                    mass += more
                    continue
                # All masses of a partition come before its counters.
                summary = summary or Summary(mass // least + 1)
                summary.add(*(np.frombuffer(c.as_buffer(), np.uint32) for c in (keys, counts)))
        if summary:
            yield survivors()

    columns = ["part", "kind", "mass", "keys", "counts"]
    local = texts.mapInArrow(summarise, "part long, kind int, mass long, keys binary, counts binary")
    return (local.repartition(parts, "part").sortWithinPartitions("part", "kind")
            .mapInArrow(merged, "part long, keys binary"))


def bit_filter(found: DataFrame, bits: int) -> np.ndarray:
    """A bit for every hash partition and key; ``2 ** bits`` in all, whatever the number of keys."""
    width = min(bits, 20)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros(1 << bits - 3, np.uint8)
        for batch in batches:
            for part, keys in zip(batch["part"], batch["keys"]):
                at = filter_places(np.uint64(part), np.frombuffer(keys, np.uint32), bits)
                np.bitwise_or.at(own, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        blocks = own.reshape(-1, 1 << width - 3)
        yield pd.DataFrame([(i, b.tobytes()) for i, b in enumerate(blocks) if b.any()], columns=["block", "bits"])

    whole = np.zeros((1 << bits - width, 1 << width - 3), np.uint8)
    for row in found.mapInPandas(places, "block int, bits binary").toLocalIterator():
        whole[row["block"]] |= np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def filter_places(part: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    mixed = (keys.astype(np.uint64) + (part << np.uint64(32))) * _MIX
    return mixed >> np.uint64(64 - bits)


def count_phrases(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, phrase, n_words, a``: every phrase of up to four words found ``a >= least`` times."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("raw")
                             ).where("raw is not null")
    words = documents.agg(F.sum(F.regexp_count("text", F.lit(_WORD)))).first()[0] or 0
    parts = max(1, math.ceil(words * LONGEST / least / COUNTERS))
    found = stored(frequent_hashes(texts, parts, least), "frequent-hashes")
    n = found.agg(F.sum(F.length("keys") / 4)).first()[0] or 0
    bits = min(FILTER_BITS, max(16, math.ceil(math.log2(16 * n + 1))))
    wanted = documents.sparkSession.sparkContext.broadcast(bit_filter(found, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for lang, words in chunks(batches, TEXT_WORDS):
            for size, at, hashes in phrase_hashes(lang, words, known):
                place = filter_places((hashes >> np.uint64(32)) % np.uint64(parts), hashes.astype(np.uint32), bits)
                keep = wanted.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
                at = at[keep == 1].tolist()
                seen = Counter([words[i] for i in at] if size == 1 else [b" ".join(words[i:i + size]) for i in at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.binary()).cast(pa.string()),
                     pa.array([size] * len(seen), pa.int32()), pa.array(seen.values(), pa.int64())],
                    names=["lang", "phrase", "n_words", "a"])

    return (texts.mapInArrow(count, "lang string, phrase string, n_words int, a long")
            .groupBy("lang", "phrase", "n_words").agg(F.sum("a").alias("a")).where(F.col("a") >= least))


def collocations(documents: DataFrame, least: int = LEAST, top: int = PER_LANGUAGE) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the strongest phrases of two to four words by language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts do at its weakest
    cut, ``n`` how many words the language has.  A phrase mostly found inside a longer one is left
    out.  Missing texts count as empty, a missing language as ``und``; repeated rows count each time.
    """
    counts = stored(count_phrases(documents, least), "phrase-counts")
    sizes = documents.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(
        F.sum(F.regexp_count("text", F.lit(_WORD))).cast("long").alias("n"))
    words = F.split("phrase", " ")

    def part(start, size):
        return F.array_join(F.slice(words, start, size), " ")

    long = counts.where("n_words > 1")
    cuts = F.explode(F.transform(F.sequence(F.lit(1), F.col("n_words") - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("n_words") - k).alias("right")))).alias("cut")
    cut = long.select("lang", "phrase", "n_words", "a", cuts).select("lang", "phrase", "n_words", "a", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        of = counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
        cut = join_stored(cut, of, ["lang", side], "inner", 128)
    score = F.expr(f"(cast(a as decimal(20)) * {SCORE_UNIT}) div (cast(l as decimal(20)) + r)")
    weakest = cut.groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("n_words") - size + 1), lambda start: part(start, size))))).alias("phrase")
    around = (counts.where("n_words > 2").select("lang", "a", inner).groupBy("lang", "phrase")
              .agg(F.max("a").alias("_around")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(around, ["lang", "phrase"], "left")
            .where(F.col("_around").isNull() | (F.col("_around").cast("decimal(20)") * 100 < F.col("a").cast("decimal(20)") * COVERED))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
