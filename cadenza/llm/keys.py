"""Finding which of very many 64-bit keys are shared, in packed arrays and bounded memory."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)
# Largest size of a bit filter, as a power of two, and the size of its blocks.
FILTER_BITS, BLOCK_BITS = 28, 20


def mixed(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well spread 64-bit values of the keys; another salt gives unrelated ones."""
    keys = (keys ^ np.uint64(salt * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)) * MIX
    keys ^= keys >> np.uint64(32)
    keys *= MIX
    return keys ^ keys >> np.uint64(29)


def split_by(part: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple]:
    """Each part that occurs, with the bytes of its share of the columns."""
    order = np.argsort(part, kind="stable")
    columns, ends = [c[order] for c in columns], np.searchsorted(part[order], np.arange(parts + 1, dtype=part.dtype))
    for i, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
        if a < b:
            yield (i, *[c[a:b].tobytes() for c in columns])


def packed(rows: list[tuple], *names: str) -> pa.RecordBatch:
    """Rows of a number and byte strings as a batch."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]], names=list(names))


def shared_keys(owned: DataFrame, parts: int) -> DataFrame:
    """Keys with two owners or more, each with every owner, from and to ``part, keys, owners`` (uint64 arrays)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting = None, []

        def found() -> pa.RecordBatch:
            keys, owners = (np.concatenate(c) for c in zip(*waiting))
            order = np.argsort(keys)
            keys, owners = keys[order], owners[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            several = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
            several = np.repeat(several, np.diff(starts, append=len(keys)))
            return packed([(part, keys[several].tobytes(), owners[several].tobytes())], "part", "keys", "owners")

        for batch in batches:
            for own, keys, owners in zip(batch["part"].to_pylist(), batch["keys"], batch["owners"]):
                if own != part and waiting:
                    yield found()
                    waiting = []
                part = own
                waiting.append((np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(owners.as_buffer(), np.uint64)))
        if waiting:
            yield found()

    return (owned.repartition(parts, "part").sortWithinPartitions("part")
            .mapInArrow(find, "part long, keys binary, owners binary"))


class KeyFilter:
    """A bit for every key, at most ``2 ** FILTER_BITS`` in all.  Few other keys pass, unless keys are very many."""

    def __init__(self, keys: DataFrame):
        n = keys.agg(F.sum(F.length("keys") / 8)).first()[0] or 0
        self.bits = bits = min(FILTER_BITS, max(BLOCK_BITS, math.ceil(math.log2(16 * n + 1))))
        blocks, low = 1 << bits - BLOCK_BITS, np.uint64((1 << BLOCK_BITS) - 1)

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys in batch["keys"]:
                    at = mixed(np.frombuffer(keys.as_buffer(), np.uint64), 9) >> np.uint64(64 - bits)
                    yield packed(list(split_by(at >> np.uint64(BLOCK_BITS), blocks, (at & low).astype(np.uint32))),
                                 "block", "places")

        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, at in zip(batch["block"].to_pylist(), batch["places"]):
                    own.setdefault(block, np.zeros(1 << BLOCK_BITS, bool))[np.frombuffer(at.as_buffer(), np.uint32)] = True
            yield packed([(block, np.packbits(b).tobytes()) for block, b in own.items()], "block", "bits")

        rows = (keys.mapInArrow(places, "block long, places binary").repartition(min(blocks, 64), "block")
                .mapInArrow(merged, "block long, bits binary").collect())  # Each block comes once.
        whole = np.zeros((blocks, 1 << BLOCK_BITS - 3), np.uint8)
        for row in rows:
            whole[row["block"]] = np.frombuffer(row["bits"], np.uint8)
        self.shared = keys.sparkSession.sparkContext.broadcast(whole.ravel())


def passing(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set in the array that a :class:`KeyFilter` shares."""
    at = mixed(keys, 9) >> np.uint64(64 - (len(bits).bit_length() + 2))
    return bits[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128 != 0
