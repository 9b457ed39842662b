"""Where the tokens of two tokenizers meet on the same text.

Both tokenizers cut the same bytes, so each text gives two sorted lists of token ends. Merging
the lists tells which tokens overlap, and a text falls into groups wherever both lists have an
end in common. The merge of all texts of a batch is one path through a grid; the path is divided
by diagonals, on which a binary search finds where it crosses. The pieces between are equally
long, whatever the texts look like, and run side by side in numpy. Each piece emits the overlaps
it finds, and groups that cross a boundary are stitched together from them.

Two tokens that end together are linked. One of them is then a suffix of the other, so the two
vocabularies alone decide which pairs can ever occur. That makes a table of modest size whose
counts every task can hold, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.running import checkpointed
from tickwright.llm.token_automaton import byte_level_encoding, byte_level_vocabulary

# Elements of the merge that one piece walks through.
PIECE_STEPS = 256
# Texts are aligned together up to about this many bytes.
BATCH_BYTES = 1 << 20
SEGMENT_CHARS = 1 << 16
SPACE = "▁"


class TokenPairs:
    """Two tokenizers of the same text: ``a`` byte-level BPE (``.json``), ``b`` sentencepiece (``.model``)."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece

        self._a = byte_level_encoding(a_path)
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        a_tokens = {i: t for t, i in byte_level_vocabulary(a_path)[0].items()}
        b_tokens = {}
        for i in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(i)
            if self._b.is_byte(i):
                b_tokens[i] = bytes([int(piece[3:-1], 16)])
            elif not (self._b.is_control(i) or self._b.is_unknown(i)):
                b_tokens[i] = piece.replace(SPACE, " ").encode()
        # Where no token has a blank after another character, a text may be cut before blanks.
        self._cuts = not any(SPACE in self._b.id_to_piece(i).lstrip(SPACE) for i in b_tokens)
        self.a_bytes = np.array([a_tokens.get(i, b"") for i in range(max(a_tokens) + 1)], object)
        self.b_bytes = np.array([b_tokens.get(i, b"") for i in range(self._b.get_piece_size())], object)
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        self.pairs = self._possible_pairs(a_tokens, b_tokens)
        # Ids as text with what follows them in a written group.
        most = max(len(self.a_bytes), len(self.b_bytes))
        self._written = np.array([f"{i}{mark}" for i in range(most) for mark in ",|;"], object)

    def _possible_pairs(self, a_tokens: dict[int, bytes], b_tokens: dict[int, bytes]) -> np.ndarray:
        """Sorted keys ``a * len(b) + b`` of all pairs in which one token is a suffix of the other."""
        by_text: dict[bytes, list[int]] = {}
        for i, t in b_tokens.items():
            by_text.setdefault(t, []).append(i)
        a_ids = {t: i for i, t in a_tokens.items()}
        found = {(i, j) for i, t in a_tokens.items() for k in range(len(t)) for j in by_text.get(t[k:], ())}
        found |= {(a_ids[t[k:]], j) for j, t in b_tokens.items() for k in range(len(t)) if t[k:] in a_ids}
        return np.sort(np.array([i * len(self.b_bytes) + j for i, j in found], np.int64))

    def _segments(self, text: str) -> Iterator[str]:
        """Stretches of a long text that the second tokenizer treats alike alone and in place.

        A stretch after the first leaves out one blank, which the tokenizer puts back.
        """
        at = 0
        while self._cuts and len(text) - at > SEGMENT_CHARS:
            end = text.find(" ", at + SEGMENT_CHARS)
            while end > 0 and text[end - 1] in (" ", SPACE):
                end = text.find(" ", end + 1)
            if end < 0 or end + 1 == len(text):
                break
            yield text[at:end]
            at = end + 1
        yield text[at:]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a blank and the text; none if one of them loses or changes a byte."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return none
        whole = b" " + text.encode()
        a = np.array(self._a.encode_ordinary(" " + text), np.int64)
        b = np.array([i for s in self._segments(text) for i in self._b.encode(s)], np.int64)
        same = b"".join(self.a_bytes[a]) == whole and b"".join(self.b_bytes[b]) == whole
        return (a, b) if same else none

    def numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place of each linked pair in ``pairs``."""
        return np.searchsorted(self.pairs, a * len(self.b_bytes) + b).astype(np.int32)

    def written(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """Groups as ``a1,a2|b1;a3|b2,b3``; the masks tell which tokens end a group."""
        a_group, b_group = (np.cumsum(last) - last for last in (a_last, b_last))
        parts = np.empty(len(a) + len(b), object)
        parts[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self._written[a * 3 + a_last]
        parts[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = self._written[b * 3 + 2 * b_last]
        return "".join(parts)[:-1]


@lru_cache(maxsize=1)
def token_pairs(a_path: str, b_path: str) -> TokenPairs:
    """One pair of tokenizers per process, so that later batches need not load them again."""
    return TokenPairs(a_path, b_path)


def crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many elements of ``a`` are among the first ``d`` of the merge, for every diagonal ``d``; ``a`` goes first in ties."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        # Is a[middle] among them? Then it comes before b[d - middle - 1].
        open_ = low < high
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low = np.where(taken, middle + 1, low)
        high = np.where(open_ & ~taken, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens that share bytes, in order: places in ``a`` and in ``b``, and whether both end there.

    ``a`` and ``b`` are rising token ends, and the last ones are equal.
    """
    total = len(a) + len(b)
    starts = np.arange(0, total, steps)
    i = crossings(a, b, starts)
    j = starts - i
    at_a, at_b = np.empty((steps, len(starts)), np.int64), np.empty((steps, len(starts)), np.int64)
    # Past the end of a list comes a value that no end reaches.
    far = np.iinfo(np.int64).max
    a, b = np.append(a, far), np.append(b, far)
    for k in range(steps):
        first = a[i] <= b[j]
        # A tie was emitted when its end in a came up; its end in b adds no overlap.
        fresh = (first | (b[j] != a[i - 1])) & (i + j < total)
        at_a[k], at_b[k] = np.where(fresh, i, -1), j
        i, j = np.minimum(i + first, len(a) - 1), np.minimum(j + ~first, len(b) - 1)
    at_a, at_b = at_a.T.ravel(), at_b.T.ravel()
    at_a, at_b = at_a[at_a >= 0], at_b[at_a >= 0]
    return at_a, at_b, a[at_a] == b[at_b]


def align_texts(texts: list[str | None], tokenizers: TokenPairs) -> list[tuple[int, int, int, bytes, str]]:
    """For each text: tokens of a and b, groups, linked pairs (their places as int32) and the groups in writing."""
    encoded = [tokenizers.encode(t) for t in texts]
    a, b = (np.concatenate(ids) for ids in zip(*encoded, strict=True))
    at_a, at_b, joint = overlaps(np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b]))
    at_a, at_b = at_a[joint], at_b[joint]
    a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_last[at_a], b_last[at_b] = True, True
    links = tokenizers.numbers(a[at_a], b[at_b])
    rows, i, j, k = [], 0, 0, 0
    for own_a, own_b in encoded:
        i_end, j_end = i + len(own_a), j + len(own_b)
        k_end = int(np.searchsorted(at_a, i_end))
        groups = tokenizers.written(own_a, own_b, a_last[i:i_end], b_last[j:j_end])
        rows.append((len(own_a), len(own_b), k_end - k, links[k:k_end].tobytes(), groups))
        i, j, k = i_end, j_end, k_end
    return rows


def align(documents: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of both tokenizers on every text.

    Columns: the key, n_a, n_b, n_groups, ``links`` (the linked token pairs in order, as int32 places
    in the table of possible pairs) and ``groups`` (``a1,a2|b1;a3|b2,b3``, ids of a before the bar).
    The first tokenizer reads a blank and the text, the second adds that blank itself; special strings
    in a text are plain text. A null or empty text has no tokens, nor has one that a tokenizer does not
    give back byte for byte. Repeated rows stay; other columns are ignored. Both files must be readable
    on every executor.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = token_pairs(a_path, b_path)
        for batch in batches:
            at, held, texts = 0, 0, []
            for i, text in enumerate(batch.column("text"), 1):
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held > BATCH_BYTES or i == len(batch):
                    columns = zip(*align_texts(texts, tokenizers), strict=True)
                    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
                    yield pa.RecordBatch.from_arrays([batch.column("key").slice(at, i - at), *map(pa.array, columns, types)],
                                                     ["key", "n_a", "n_b", "n_groups", "links", "groups"])
                    at, held, texts = i, 0, []

    schema = rows.select("key", *(F.lit(0).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups")), F.lit(b"").alias("links"), F.lit("").alias("groups")).schema
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def _places(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a column one after the other, and how many each row has."""
    listed = links.to_pylist()
    return np.frombuffer(b"".join(listed), np.int32), np.array([len(x) // 4 for x in listed], np.int64)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked: place (in the table of possible pairs) and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_places(batch.column("links"))[0], minlength=len(total))
            found[:len(total)] += total
            total = found
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    return aligned.select("links").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Replace ``links`` by n_links, n_best and count_sum, from counts over all rows.

    ``count_sum`` adds up how often each linked pair is linked anywhere, ``n_best`` counts the links
    whose pair is the most frequent one of its token of b (ties included). The counts held by the
    driver and the tasks have one number per possible pair, which the two vocabularies bound.
    """
    aligned = checkpointed(aligned)
    tokenizers = token_pairs(a_path, b_path)
    counts = np.zeros(len(tokenizers.pairs), np.int64)
    found = link_counts(aligned).toArrow()
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    b = tokenizers.pairs % len(tokenizers.b_bytes)
    highest = np.zeros(len(tokenizers.b_bytes), np.int64)
    np.maximum.at(highest, b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[b]))

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def summed(links: pa.Array) -> pa.Array:
        counts, best = shared.value
        places, sizes = _places(links)
        ends = np.cumsum(sizes)

        def per_row(values: np.ndarray) -> pa.Array:
            total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            return pa.array(total[ends] - total[ends - sizes])

        return pa.StructArray.from_arrays([pa.array(sizes), per_row(best[places]), per_row(counts[places])], ["n_links", "n_best", "count_sum"])

    found = aligned.withColumn("found", summed("links"))
    return found.select(*(c for c in aligned.columns if c != "links"), "found.*")
