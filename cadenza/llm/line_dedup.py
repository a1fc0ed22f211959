"""Removal of lines and passages that repeat an earlier one, exactly or but for one character.

Texts are cut into pieces at line ends and after punctuation.  A piece repeats another if their
letters agree, or if both are long and one inserted, deleted or replaced character turns one into
the other.  Such pairs are found by their deletion neighbourhoods: they become equal when at most
one character is left out of each.  White space and the case of A-Z do not count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.keys import KeyFilter, mixed, packed, passing, shared_keys, split_by
from cadenza.llm.tables import join_stored, stored, text_key

# Within a line, repeated text goes from so many words on; a line that is repeated whole always goes.
RUN_WORDS = 8
# One differing character is allowed in pieces of so many letters; digits always count.
LETTERS_PER_EDIT = 50
# Code points in a chunk, and in all the texts whose keys one task compares.
CHUNK, PART_CHARS = 1 << 19, 1 << 25
_BASE = 0x9E3779B97F4A7C15
_MARK, _CLOSER = (np.array([chr(i) in chars for i in range(129)]) for chars in (".!?,;:", "\"')]"))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row, dtype=np.uint64))
    return out[0], out[1]


class Pieces:
    """The pieces of some texts in order: place, words and hash of each, and of its variants."""

    def __init__(self, texts: list[str]):
        points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        solid = (points != 32) & (points - np.uint32(9) > 4)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], solid, [False]])))
        first, last = edges[::2], edges[1::2] - 1  # Of every word.
        newlines = np.flatnonzero(points == 10)
        starts = np.zeros(len(first) + 1, bool)
        starts[np.searchsorted(first, newlines)] = True
        kind, before = (np.minimum(points[at], 128) for at in (last, np.maximum(last - 1, 0)))
        starts[1:] |= _MARK[kind] | _CLOSER[kind] & _MARK[before]
        starts[0] = True
        word = np.flatnonzero(starts[:-1])
        letters_before = np.concatenate([[0], np.cumsum(last + 1 - first)])
        self.start, self.end = letters_before[word], letters_before[np.append(word[1:], len(first))[:len(word)]]
        self.words = np.diff(word, append=len(first))
        self.first_char = first[word]
        self.line = np.searchsorted(newlines, self.first_char)
        begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
        self.text = np.searchsorted(begins, self.first_char, "right") - 1
        self.number = np.arange(len(word)) - np.searchsorted(self.text, self.text)
        self.letters = points[solid]
        self.letters |= (self.letters - np.uint32(65) < 26).astype(np.uint32) << np.uint32(5)
        powers, self._inverse = _powers(1 << max(20, len(self.letters).bit_length()))
        terms = np.multiply(self.letters, powers[:len(self.letters)], dtype=np.uint64)
        self._upto = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=self._upto[1:])
        self.hash = self.between(self.start, self.end)

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hashes of the letters from ``a`` up to ``b``."""
        return mixed((self._upto[b] - self._upto[a]) * self._inverse[a], 2) & ~np.uint64(1)

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece, side and key of the halves of pieces.

        One edit leaves the first or the last letters as they are.  Their number changes with the
        length only in steps, where a piece also has keys of the shorter length.
        """
        out = []
        for less in (0, 1):
            n = self.end[rows] - self.start[rows] - less
            own = rows if not less else rows[n % 4 == 3]
            half = 2 * ((self.end[own] - self.start[own] - less) // 4)
            for side, a in enumerate((self.start[own], self.end[own] - half)):
                out.append((own, np.full(len(own), side), mixed(self.between(a, a + half) + half.astype(np.uint64), 3 + side)))
        return tuple(np.concatenate(c) for c in zip(*out))

    def variants(self, rows: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys and owners for every letter left out on the other side of a shared half, digits excepted.

        A key with the letter's place, which is odd, meets pieces with another letter there.  An even
        one, without the place, meets the whole piece that lacks the letter.  Owners are hashes of
        pieces, odd ones for a whole piece.
        """
        half = 2 * ((self.end[rows] - self.start[rows] - 1) // 4)
        low, high = np.where(sides == 0, self.start[rows] + half, self.start[rows]), np.where(sides == 0, self.end[rows], self.end[rows] - half)
        own = np.repeat(rows, high - low)
        at = np.arange(len(own)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
        kept = self.letters[at] - np.uint32(48) >= 10
        own, at = own[kept], at[kept]
        a, b = self.start[own], self.end[own]
        rest = (self._upto[b] - self._upto[at + 1]) * self._inverse[1]
        without = mixed((self._upto[at] - self._upto[a] + rest) * self._inverse[a], 2) & ~np.uint64(1)
        one, place = np.uint64(1), (at - a).astype(np.uint64) * np.uint64(_BASE)
        keys = [mixed(without + place, 5) | one, mixed(without, 6) & ~one, mixed(self.hash[rows], 6) & ~one]
        return np.concatenate(keys), np.concatenate([self.hash[own], self.hash[own], self.hash[rows] | one])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], Pieces, np.ndarray]]:
    """Documents ordered by id and key, their pieces, and which piece is the first of its kind in the chunk."""
    def made() -> tuple[list[tuple], Pieces, np.ndarray]:
        docs = sorted(waiting, key=lambda d: (d[0] is not None, d[0] or 0, d[1]))
        pieces = Pieces([waiting[d] for d in docs])
        return docs, pieces, np.sort(np.unique(pieces.hash, return_index=True)[1])

    waiting, size = {}, 0
    for batch in batches:
        for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["key"].to_pylist(), batch["text"]):
            if text.is_valid:
                waiting[doc_id, key] = text = text.as_py()
                size += len(text)
            if size >= CHUNK:
                yield made()
                waiting, size = {}, 0
    if waiting:
        yield made()


def owned(parts: int, keys: np.ndarray, owners: np.ndarray) -> list[tuple]:
    return list(split_by(keys % np.uint64(parts), parts, keys, owners))


def long_firsts(pieces: Pieces, firsts: np.ndarray) -> np.ndarray:
    return firsts[pieces.end[firsts] - pieces.start[firsts] >= LETTERS_PER_EDIT]


def owners(shared: DataFrame) -> DataFrame:
    """``variant, placed, piece, whole`` for every shared key and each of its owners."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, pieces in zip(batch["keys"], batch["owners"]):
                keys, pieces = (np.frombuffer(c.as_buffer(), np.int64) for c in (keys, pieces))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, keys & 1 == 1, pieces & ~1, pieces & 1 == 1)],
                                                 names=["variant", "placed", "piece", "whole"])

    return shared.mapInArrow(unpack, "variant long, placed boolean, piece long, whole boolean").distinct()


def settled(links: DataFrame) -> DataFrame:
    """``piece``: those of ``key, piece, first`` that are close to an earlier one that stays.

    Pieces with the same key are all close to each other, so the earliest that is left speaks for
    the rest.  Each round settles those that are earliest everywhere and those next to them.
    """
    order = F.struct("first", "piece")
    gone, left = [], links
    while not left.isEmpty():
        least = left.groupBy("key").agg(F.min(order).alias("least"))
        seen = left.join(least, "key").withColumn("leads", F.col("least.piece") == F.col("piece"))
        stays = stored(seen.groupBy("piece").agg(F.min("leads").alias("leads")).where("leads").select("piece"), "staying")
        beside = stored(seen.where("not leads").join(stays.select(F.col("piece").alias("_p")), F.col("least.piece") == F.col("_p"))
                        .select("piece").distinct(), "beside-staying")
        gone.append(beside)
        left = stored(left.join(stays.unionByName(beside), "piece", "left_anti"), "unsettled")
    found = links.select("piece").limit(0)
    for part in gone:
        found = found.unionByName(part)
    return found


def repeated_pieces(documents: DataFrame) -> DataFrame:
    """``id, key, dropped``: numbers of each document's pieces that repeat an earlier one that stays.

    Earlier means a smaller document id (missing ids first), then text key, then place.
    """
    docs = documents.select("doc_id", text_key().alias("key"), "text")
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / PART_CHARS))

    def exact_and_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, pieces, firsts in chunks(batches):
            # Pieces count as owned by their chunk, which its documents name, and halves by their text.
            names = np.array([(doc_id or 0, key) for doc_id, key in docs], np.int64).view(np.uint64)
            chunk = mixed(names[:, 0] + mixed(names[:, 1])).sum(dtype=np.uint64)
            rows, _, halves = pieces.halves(long_firsts(pieces, firsts))
            yield packed(owned(parts, np.concatenate([pieces.hash[firsts], halves]),
                               np.concatenate([np.full(len(firsts), chunk), pieces.hash[rows]])), "part", "keys", "owners")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, pieces, firsts in chunks(batches):
            rows, sides, keys = pieces.halves(long_firsts(pieces, firsts))
            hopeful = passing(shared.shared.value, keys)
            pairs = np.unique(rows[hopeful] * 2 + sides[hopeful])
            later = np.ones(len(pieces.hash), bool)
            later[firsts] = False
            asked = np.union1d(firsts[passing(shared.shared.value, pieces.hash[firsts])], pairs // 2)
            at = np.concatenate([np.flatnonzero(later), asked])
            names = [docs[t] for t in pieces.text[at]]
            near = packed(owned(parts, *pieces.variants(pairs // 2, pairs % 2)), "part", "keys", "owners")
            places = {"asked": pa.array(np.arange(len(at)) >= len(at) - len(asked)), "id": pa.array([n[0] for n in names], pa.int64()),
                      "key": pa.array([n[1] for n in names], pa.int64()), "no": pa.array(pieces.number[at].astype(np.int32)),
                      "piece": pa.array(pieces.hash[at].view(np.int64))}
            for columns in (places, dict(zip(near.schema.names, near.columns))):
                n = len(next(iter(columns.values())))
                yield pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in fields],
                                                 names=[f.name for f in fields])

    fields = [pa.field(name, kind) for name, kind in (
        ("asked", pa.bool_()), ("id", pa.int64()), ("key", pa.int64()), ("no", pa.int32()), ("piece", pa.int64()),
        ("part", pa.int64()), ("keys", pa.binary()), ("owners", pa.binary()))]
    packed_keys = "part long, keys binary, owners binary"
    shared = KeyFilter(stored(shared_keys(docs.mapInArrow(exact_and_halves, packed_keys), parts).select("keys"), "shared-keys"))
    found = stored(docs.mapInArrow(emit, f"asked boolean, id long, key long, no int, piece long, {packed_keys}"), "repeated-pieces")
    places = found.where("part is null").drop("part", "keys", "owners")
    place = F.struct("id", "key", "no")
    firsts = stored(places.where("asked").groupBy("piece").agg(F.min(place).alias("first"), F.max(place).alias("last")), "first-places")
    near = stored(owners(shared_keys(found.where("part is not null").select("part", "keys", "owners"), parts))
                  .join(firsts.select("piece", "first"), "piece"), "near-pieces")
    # A piece is close to all that have one letter more, but those need not be close to each other.
    whole = near.where("not placed and whole").select("variant", F.struct("piece", "first").alias("other"))
    pairs = near.where("not placed and not whole").join(whole, "variant").select(
        F.xxhash64("variant", "piece").alias("key"), F.explode(F.array(F.struct("piece", "first"), "other")).alias("one"))
    links = stored(near.where("placed").select(F.col("variant").alias("key"), "piece", "first")
                   .unionByName(pairs.select("key", "one.*")), "near-links")
    near = settled(links).withColumn("near", F.lit(True))
    losers = stored(firsts.join(near, "piece", "left").where("near or first < last").select("piece", "first", "near"), "losing-pieces")
    lost = (join_stored(places.where("asked").drop("asked"), losers, "piece", "inner", 64)
            .where(F.col("near") | (place > F.col("first"))))
    return (places.where("not asked").select("id", "key", "no").unionByName(lost.select("id", "key", "no"))
            .groupBy("id", "key").agg(F.collect_set("no").alias("dropped")))


def without_pieces(text: str, dropped: np.ndarray) -> tuple[str, int]:
    """A text without its repeated lines and passages, and how many lines went as a whole."""
    pieces, lines = Pieces([text]), text.split("\n")
    gone = np.zeros(len(pieces.start), bool)
    gone[dropped] = True
    run = np.cumsum(np.diff(gone, prepend=False) | (np.diff(pieces.line, prepend=-1) > 0)) - 1
    long = np.bincount(run, pieces.words, len(gone)) >= RUN_WORDS
    whole = np.bincount(pieces.line, ~gone, len(lines)) == 0
    gone &= long[run] | whole[pieces.line]
    lost = set(np.flatnonzero(np.bincount(pieces.line, gone, len(lines)) * whole).tolist())
    kept, begins = [], np.cumsum([0, *[len(line) + 1 for line in lines]])
    touched = set(pieces.line[gone].tolist())
    for number, line in enumerate(lines):
        if number in touched and number not in lost:
            a, b = np.searchsorted(pieces.line, [number, number + 1])
            cuts = [0, *(pieces.first_char[a + 1:b] - begins[number]).tolist(), len(line)]
            line = "".join(line[i:j] for i, j, out in zip(cuts, cuts[1:], gone[a:b]) if not out)
            line = line.rstrip() if gone[b - 1] else line
        if number not in lost:
            kept.append(line)
    return "\n".join(kept), len(lost)


def dedup_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines and passages that repeat an earlier one, and ``dropped_lines``.

    All columns stay as they are but for ``text`` and a column already named ``dropped_lines``,
    which counts the lines of which nothing is left.  Every document stays, with an empty text if
    all its lines went; a missing text stays missing.  Rows equal in id and text are one document
    and keep the same lines.
    """
    found = stored(repeated_pieces(documents), "dropped-pieces")
    own = documents.drop("dropped_lines")
    packed_rows = own.select(F.struct("*").alias("_row"), text_key().alias("_key"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("id")) & (F.col("_key") == F.col("key"))
    joined = join_stored(packed_rows, found, same, "left", 1024)

    @F.pandas_udf("text string, lines long")
    def cut(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if d is None else without_pieces(t, d) for t, d in zip(texts, dropped)],
                            columns=["text", "lines"])

    # Only texts that lose something are sent to Python.
    changed = F.when(F.col("dropped").isNotNull(), F.col("_row.text"))
    joined = joined.select("_row", "dropped", cut(changed, "dropped").alias("_cut"))
    text = F.when(F.col("dropped").isNull(), F.col("_row.text")).otherwise(F.col("_cut.text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in own.columns],
                         F.col("_cut.lines").alias("dropped_lines"))
