"""Work on the UTF-8 bytes of many texts at once with numpy, inside Arrow tasks.

Texts arrive as Arrow columns. Batches are cut into groups of about a megabyte, so that memory
stays the same whatever a batch holds; only a single text longer than that takes more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20


def text_groups(batches: Iterator[pa.RecordBatch], column: str = "text",
                group_bytes: int = GROUP_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their texts: (rows, bytes, bounds).

    Text i is ``bytes[bounds[i]:bounds[i + 1]]``; null texts are empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(bounds, bounds[first] + group_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield batch.slice(first, last - first), data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
            first = last


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true positions; no run crosses from one text to the next."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    step = np.full(n, BASE, np.uint64)
    back = np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    step[0] = back[0] = 1
    return np.cumprod(step), np.cumprod(back)


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span of the bytes or code points."""
    size = 1 << max(len(data), GROUP_BYTES).bit_length()
    if data.dtype == np.uint8:
        value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[data]
    else:
        value = mix((data.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
    value *= _powers(size)[0][:len(data)]
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes have equal hashes wherever they stand."""
    size = 1 << max(len(sums) - 1, GROUP_BYTES).bit_length()
    return mix((sums[ends] - sums[starts]) * _powers(size)[1][starts] + (ends - starts).astype(np.uint64))


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """What ``span_hashes`` gives for the spans of one width at every position."""
    size = 1 << max(len(sums) - 1, GROUP_BYTES).bit_length()
    hashes = sums[width:] - sums[:-width]
    hashes *= _powers(size)[1][:len(hashes)]
    hashes += np.uint64(width)
    return mix(hashes)


def text_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of the text that holds each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
