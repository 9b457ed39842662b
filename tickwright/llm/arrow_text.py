"""Text columns as flat byte buffers, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Scans hold about 30 times a slice in temporary arrays.
BATCH_BYTES = 2 << 20
# ASCII digits and letters and all other characters from U+0080 make words; A-Z is lowered.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for slices of about ``batch_bytes``; null counts as empty.

    Row ``first + i`` is ``bytes[offsets[i]:offsets[i + 1]]``. A slice has one row at least,
    so a single text may exceed the size.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + batch_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowered bytes, and where words start and end; no word crosses a text boundary."""
    data = LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return data, starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """A 64-bit hash of every word; words longer than ``longest`` bytes get zero."""
    size = ends - starts
    hashes = size.astype(np.uint64)
    live = np.flatnonzero(size <= longest)
    hashes[size > longest] = 0
    for k in range(longest):
        live = live[size[live] > k]
        mixed = (hashes[live] ^ data[starts[live] + k]) * HASH_FACTOR
        hashes[live] = mixed ^ mixed >> np.uint64(29)
    return hashes
