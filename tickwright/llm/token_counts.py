"""Exact token counts of whole texts, without producing the tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrow_text import text_slices
from tickwright.llm.token_automaton import automaton, piece_starts


# A slice takes about forty times its size while the automaton runs. Longer texts go through it in
# parts of this size: the automaton carries its state on, and whether a piece starts at a character
# depends on the few characters around it.
SLICE_BYTES = 2 << 20
MARGIN_BYTES = 64


def _starts_within(data: np.ndarray, begins: np.ndarray, a: int, b: int) -> np.ndarray:
    """Which bytes from ``a`` to ``b`` start a piece; ``begins`` are the bytes where a text or stretch of text does."""
    def edge(at: int, step: int) -> int:
        while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
            at += step
        return min(max(at, 0), len(data))

    low, high = edge(a - MARGIN_BYTES, -1), edge(b + MARGIN_BYTES, 1)
    near = data[low:high]
    codes = np.frombuffer(near.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    characters = np.flatnonzero((near & 0xC0) != 0x80)
    inside = begins[(begins >= low) & (begins < high)] - low
    starts = np.zeros(len(near), bool)
    starts[characters] = piece_starts(codes, np.searchsorted(characters, inside))
    return starts[a - low:b - low]


def count_tokens(texts: pa.Array, vocabulary: str) -> np.ndarray:
    """Tokens of each text under a byte-level BPE vocabulary; null counts as empty."""
    machine = automaton(vocabulary)
    counts = np.zeros(len(texts), np.int64)
    for row, data, offsets in text_slices(texts, SLICE_BYTES):
        if not len(data):
            continue
        raw = data.tobytes()
        # The vocabulary's special strings are one token each, and split the text around them.
        special = []
        for word in (w.encode() for w in machine.special):
            at = raw.find(word)
            while at >= 0:
                if offsets[np.searchsorted(offsets, at, "right")] >= at + len(word):
                    special.append((at, at + len(word)))
                    at = raw.find(word, at + len(word))
                else:
                    at = raw.find(word, at + 1)
        begins = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], *map(np.array, special)]).astype(np.int64))
        special = np.array(sorted(special), np.int64).reshape(-1, 2)
        state = 0
        for a in range(0, len(data), SLICE_BYTES):
            b = min(a + SLICE_BYTES, len(data))
            states, emitted = machine.run(data[a:b], _starts_within(data, begins, a, b), state)
            state = int(states[-1])
            within = slice(np.searchsorted(special[:, 1], a, "right"), np.searchsorted(special[:, 0], b))
            for x, y in (special[within] - a).tolist():
                emitted[max(x, 0):y] = 0
                if x >= 0:
                    emitted[x] = 1
            total = np.concatenate([[0], np.cumsum(emitted, dtype=np.int64)])
            counts[row:row + len(offsets) - 1] += np.diff(total[np.clip(offsets, a, b) - a])
    return counts


def token_count(text: Column, vocabulary: str) -> Column:
    """Column of token counts; the vocabulary file must be readable on every executor."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts, vocabulary))

    return counted(text)


def with_token_counts(df: DataFrame, vocabulary: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) to each row.

    Nothing is shuffled and a text is read whole, however long. A null or empty text has no
    bytes and no tokens. Existing columns with those three names are replaced.
    """
    filled = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return (df.withColumn("n_tokens", token_count(filled, vocabulary))
            .withColumns({"n_bytes": F.octet_length(filled).cast("long"), "over_limit": F.col("n_tokens") > limit}))
