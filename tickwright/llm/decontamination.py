"""Benchmark passages inside training documents.

Every task indexes its documents a shard at a time and searches the benchmark's windows in
the index. Only stretches made of benchmark words can hold a window, so the index leaves out
the rest; that changes its size, not what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrow_text import text_slices, word_hashes, words_of
from tickwright.llm.fm_index import FMIndex

FOUND = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: int, end: int>>>"


class Phrases:
    """The distinct windows of one block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.array([t for _, t in items], pa.large_string())
        self.items = [i for i, _ in items]
        data, offsets = next(((d, o) for _, d, o in text_slices(texts, 1 << 62)), (np.zeros(0, np.uint8), np.zeros(1, np.int64)))
        data, starts, ends = words_of(data, offsets)
        self.longest = int((ends - starts).max(initial=0))
        hashes = word_hashes(data, starts, ends, self.longest)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        rows: dict[tuple[int, ...], set[int]] = {}
        first = np.searchsorted(starts, offsets)
        for item, (a, b) in enumerate(zip(first, first[1:], strict=False)):
            words = (numbers[a:b] + 1).tolist()
            for k in range(max(1, len(words) - window + 1) if words else 0):
                rows.setdefault(tuple(words[k:k + window]), set()).add(item)
        self.owners = list(rows.values())
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.patterns = np.zeros((len(rows), window), np.int64)
        for i, r in enumerate(rows):
            self.patterns[i, :len(r)] = r

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, pattern) of every occurrence; ``texts`` is the text number of each word."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.lengths) or not len(starts):
            return none
        hashes = word_hashes(data, starts, ends, self.longest)
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        known = self.vocabulary[at] == hashes
        begins = known & np.concatenate([[True], ~known[:-1] | (texts[1:] != texts[:-1])])
        stretch = np.cumsum(begins)[known]
        sizes = np.bincount(stretch)
        word = np.flatnonzero(known)[sizes[stretch] >= self.lengths.min()]
        if not len(word):
            return none
        stretch = stretch[sizes[stretch] >= self.lengths.min()]
        # A zero closes each stretch.
        place = np.arange(len(word)) + np.concatenate([[0], np.cumsum(stretch[1:] != stretch[:-1])])
        text = np.zeros(place[-1] + 2, np.int64)
        text[place] = at[word] + 1
        origin = np.zeros(len(text), np.int64)
        origin[place] = word
        index = FMIndex(text)
        low, high = index.search(self.patterns, self.lengths)
        pattern = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(pattern)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[pattern]
        return origin[index.locate(rows)], pattern


def _search(texts: pa.Array, blocks: list[Phrases]) -> pa.Array:
    n_words, n_hit, items, spans = [], [], [], []
    for _, raw, offsets in text_slices(texts):
        data, starts, ends = words_of(raw, offsets)
        count = len(offsets) - 1
        owner = np.searchsorted(offsets, starts, "right") - 1
        marks = np.zeros(len(starts) + 1, np.int64)
        names: list[set[str]] = [set() for _ in range(count)]
        for block in blocks:
            first, pattern = block.find(data, starts, ends, owner)
            np.add.at(marks, first, 1)
            np.add.at(marks, first + block.lengths[pattern], -1)
            for text, p in set(zip(owner[first].tolist(), pattern.tolist(), strict=True)):
                names[text].update(block.items[i] for i in block.owners[p])
        hit = np.cumsum(marks[:-1]) > 0
        # Neighbouring hit words of one text make one span, in characters of the text.
        joined = hit & np.concatenate([[False], hit[:-1] & (owner[1:] == owner[:-1])]) if len(hit) else hit
        heads = np.flatnonzero(hit & ~joined)
        tails = np.flatnonzero(hit & ~np.concatenate([joined[1:], [False]])) if len(hit) else heads
        characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        found: list[list[dict[str, int]]] = [[] for _ in range(count)]
        for a, b in zip(heads, tails, strict=True):
            base = characters[offsets[owner[a]]]
            found[owner[a]].append({"start": int(characters[starts[a]] - base), "end": int(characters[ends[b]] - base)})
        n_words += np.bincount(owner, minlength=count).tolist()
        n_hit += np.bincount(owner[hit], minlength=count).tolist()
        items += [sorted(x) for x in names]
        spans += found
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(kind))],
        ["n_words", "n_hit", "items", "spans"])


def _blocks(benchmark: DataFrame, item: str, text: str, window: int, block_bytes: int) -> Iterator[Phrases]:
    rows, size = [], 0
    for r in benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        rows.append((r[0], r[1]))
        size += len(r[1])
        if size >= block_bytes:
            yield Phrases(rows, window)
            rows, size = [], 0
    if rows:
        yield Phrases(rows, window)


def benchmark_hits(text: Column, benchmark: DataFrame, item: str = "item_id", item_text: str = "text", window: int = 10,
                   block_bytes: int = 4 << 20) -> Column:
    """What a text shares with the benchmark: a struct of n_words, n_hit, items and spans.

    A window is ``window`` consecutive words of an item; a shorter item is one window. A word
    of the text is hit when any occurrence of a window covers it. ``items`` holds the ids of
    the items found, as sorted strings (an item without an id is the empty string), ``spans``
    the merged passages in characters. Null and empty texts have no words, an item without
    words matches nothing, and rows that repeat an id count as one item.

    The benchmark travels in blocks of about ``block_bytes`` each, so no single broadcast
    grows with it; each shard is searched for every block.
    """
    context = benchmark.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in _blocks(benchmark, item, item_text, window, block_bytes)]

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return _search(texts, [b.value for b in blocks])

    return search(F.coalesce(text, F.lit("")))


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the given character spans (sorted, apart from each other) cut out."""
    def kept(i: Column) -> Column:
        """What lies between span i - 1 and span i."""
        begin = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return text.substr(begin + 1, F.coalesce(F.get(spans, i)["start"], F.char_length(text)) - begin)

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), kept), "")


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10) -> DataFrame:
    """Cut benchmark passages out of the documents; all rows, columns and other text stay."""
    hits = documents.withColumn("_found", benchmark_hits(F.col(text), benchmark, window=window))
    spans = F.col("_found.spans")
    return hits.withColumn(text, F.when(F.size(spans) > 0, without_spans(F.col(text), spans)).otherwise(F.col(text))).drop("_found")
