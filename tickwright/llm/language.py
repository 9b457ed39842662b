"""Language identification by prediction with partial matching (PPM).

Each language gets a tree of byte contexts up to a few bytes long. A byte is coded in the
longest context known to the language; where it was never seen there, an escape is paid and
the next shorter context tries. With the statistics frozen after training, the cost of a
byte depends on the few bytes before it alone. So the trees of all languages become sorted
tables of byte strings with one cost per language, and whole batches of text are scored by
lookups. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.arrow_text import text_slices
from tickwright.llm.samples import bounded_sample

UNKNOWN = "und"
PAD = 10  # texts begin as if after a line feed


def _strings(data: np.ndarray, offsets: np.ndarray, longest: int) -> np.ndarray:
    """For each byte, the last ``longest`` bytes of its text as one number, the newest lowest."""
    keys = data.astype(np.uint64)
    at = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, longest):
        earlier = np.full(len(data), PAD, np.uint64)
        earlier[back:] = data[:-back] if back < len(data) else data[:0]
        earlier[at < back] = PAD
        keys |= earlier << np.uint64(8 * back)
    return keys


class ContextTrees:
    """The frozen trees of several languages; ``order`` is the longest context in bytes."""

    def __init__(self, samples: dict[str, list[str]], order: int = 4):
        self.languages = sorted(samples)
        self.order = order
        count = len(self.languages)
        seen = []
        for language in self.languages:
            texts = pa.array([t.lower() for t in samples[language]], pa.large_string())
            parts = [_strings(data, offsets, order + 1) for _, data, offsets in text_slices(texts)]
            seen.append(np.concatenate([*parts, np.zeros(0, np.uint64)]))
        # Level k: byte strings of k context bytes and the coded byte, with their costs in bits;
        # contexts of k bytes, with the cost of an escape. A language without a context skips it for free.
        self.levels = []
        below = np.full((1, count), 8.0)
        for k in range(order + 1):
            keep = np.uint64((1 << 8 * (k + 1)) - 1)
            strings = np.unique(np.concatenate([*(np.unique(s & keep) for s in seen), np.zeros(0, np.uint64)]))
            contexts = np.unique(strings >> np.uint64(8))
            costs, escapes = np.zeros((len(strings), count)), np.zeros((len(contexts), count))
            at = np.searchsorted(contexts, strings >> np.uint64(8))
            for n, s in enumerate(seen):
                times = np.zeros(len(strings))
                own, many = np.unique(s & keep, return_counts=True)
                times[np.searchsorted(strings, own)] = many
                total = np.bincount(at, times, len(contexts))
                kinds = np.bincount(at, times > 0, len(contexts))
                known = total > 0
                escapes[known, n] = -np.log2(kinds[known] / (total + kinds)[known])
                with np.errstate(divide="ignore"):
                    costs[:, n] = -np.log2(times / np.maximum(1, total + kinds)[at])
            shorter = below if k == 0 else self._lower(strings, k - 1)
            costs = np.where(np.isinf(costs), escapes[at] + shorter, costs)
            self.levels.append((strings, costs.astype(np.float32), contexts, escapes.astype(np.float32)))

    def _lower(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Costs of the bytes in contexts of ``level`` bytes at most."""
        if level < 0:
            return np.full((len(keys), len(self.languages)), 8.0, np.float32)
        strings, costs, contexts, escapes = self.levels[level]
        keys = keys & np.uint64((1 << 8 * (level + 1)) - 1)
        at = np.minimum(np.searchsorted(strings, keys), len(strings) - 1)
        out = costs[at] if len(strings) else np.zeros((len(keys), len(self.languages)), np.float32)
        new = np.flatnonzero(strings[at] != keys) if len(strings) else np.arange(len(keys))
        if len(new):
            rest = self._lower(keys[new], level - 1)
            if len(contexts):
                context = keys[new] >> np.uint64(8)
                at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
                rest = rest + np.where((contexts[at] == context)[:, None], escapes[at], 0)
            out[new] = rest
        return out

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each whole text."""
        bits = np.zeros((len(texts), len(self.languages)))
        for row, data, offsets in text_slices(texts, 1 << 20):
            if len(data):
                # Equal byte strings cost the same, so each is looked up once in a slice.
                keys, where = np.unique(_strings(data, offsets, self.order + 1), return_inverse=True)
                costs = self._lower(keys, self.order)
                filled = np.flatnonzero(np.diff(offsets))
                for n in range(len(self.languages)):
                    bits[row + filled, n] = np.add.reduceat(costs[where, n], offsets[filled], dtype=np.float64)
        return bits


def train(rows: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", texts_per_language: int = 400,
          order: int = 4) -> ContextTrees:
    """Fit the trees on about ``texts_per_language`` whole texts of each language.

    That bound is what reaches the driver, however large the table. Rows without text or
    language teach nothing.
    """
    sample = bounded_sample(rows.where(F.length(F.col(text)) > 0), lang, key, texts_per_language)
    samples: dict[str, list[str]] = {}
    for r in sample.select(lang, text).toLocalIterator():
        samples.setdefault(r[0], []).append(r[1])
    return ContextTrees(samples, order)


def predicted_language(text: Column, trees: ContextTrees) -> Column:
    """Struct of lang and score (0 to 1): the language with the shortest code for the whole text.

    The score is the language's probability if all are equally likely beforehand. A text
    that is null or has no letter is ``und`` with score 0, as is any text when no language
    was learned. Letter case is ignored. Ties go to the first language in order.
    """
    frozen = SparkSession.active().sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = frozen.value
        for texts in batches:
            bits = model.code_lengths(texts)
            best = bits.argmin(axis=1) if model.languages else np.zeros(len(texts), np.int64)
            names = [model.languages[b] for b in best] if model.languages else [UNKNOWN] * len(texts)
            score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1) if model.languages else np.zeros(len(texts))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

    found = predict(F.lower(F.coalesce(text, F.lit(""))))
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(letters, found).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))
