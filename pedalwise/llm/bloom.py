"""A Bloom filter over 64-bit keys, to leave out rows before a shuffle.

The filter only ever saves work: rows that pass it by chance go on to an exact join. It grows
with the number of keys, so that about one unknown key in thirty passes, up to a size that every
task can still hold; with more keys than that, more rows reach the join.

A key's bits all lie in one block, so each block is built from its own keys alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pedalwise.llm.text_bytes import mix

BITS_PER_KEY = 8
LOG_BLOCK = 19
#: At most so many blocks, 128 MB together.
MOST_BLOCKS = 1 << 11
PROBES = 3


def _places(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The block of each key, and the places of its bits in there."""
    mixed = mix(keys.astype(np.int64).view(np.uint64))
    again = mix(mixed + np.uint64(1))
    inside = np.uint64((1 << LOG_BLOCK) - 1)
    return mixed % np.uint64(blocks), [(again >> np.uint64(LOG_BLOCK * k)) & inside for k in range(PROBES)]


def build_filter(keys: DataFrame) -> np.ndarray:
    """The filter over the only column of ``keys``, a long without nulls or repeated values."""
    wanted = keys.count() * BITS_PER_KEY >> LOG_BLOCK
    blocks = min(wanted + 1, MOST_BLOCKS)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, _ = _places(batch.column(0).to_numpy(zero_copy_only=False), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), batch.column(0)], ["block", "key"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One array of bits for each block of the task."""
        filled: dict[int, np.ndarray] = {}
        for batch in batches:
            block = batch.column("block").to_numpy()
            _, places = _places(batch.column("key").to_numpy(), blocks)
            order = np.argsort(block, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []:
                bits = filled.setdefault(int(block[part[0]]), np.zeros(1 << LOG_BLOCK, bool))
                for place in places:
                    bits[place[part]] = True
        for number, bits in filled.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(bits).tobytes()])], ["block", "bits"])

    out = np.zeros((blocks, (1 << LOG_BLOCK) // 8), np.uint8)
    for row in keys.mapInArrow(assign, "block int, key long").repartition("block").mapInArrow(fill, "block int, bits binary").collect():
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are certainly not in the filter."""
    block, places = _places(keys, len(bits))
    out = np.ones(len(keys), bool)
    for place in places:
        out &= (bits[block, place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return out
