"""Toxicity by the nearest labelled examples.

A text is compared with labelled example texts by the cosine of their TF-IDF vectors, and
the closest ones vote, weighted by similarity. Which terms count is learned from the labels:
only terms whose presence goes with a label beyond chance are kept, because most words of a
long text say nothing about it. Two more dimensions put single words in proportion: how many
toxic-leaning terms a text holds in all, and a constant. One such word by chance then leaves
a text near the clean examples, several different ones bring it near toxic examples even if
those use other words. The examples sit in an inverted index whose postings are cut
into blocks with the largest weight noted for each. A query first adds up those maxima,
which bounds every similarity in a block, and opens blocks from the highest bound down until
no other can hold a nearer example. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.arrow_text import text_slices, word_hashes, words_of
from tickwright.llm.samples import bounded_sample

# Words up to this length are hashed all at once, longer ones one by one.
USUAL_BYTES = 32
BLOCK = 64
# Term combinations whose votes a task keeps; the evidence takes about 5 kB each.
REMEMBERED = 5_000
HITS_WEIGHT, CONSTANT_WEIGHT = 10.0, 10.0
SCORED = "struct<score: double, examples: array<struct<id: string, label: int, similarity: double>>>"

EVIDENCE = pa.list_(pa.struct([("id", pa.string()), ("label", pa.int32()), ("similarity", pa.float64())]))
EMPTY = (np.zeros(0, np.int64),) * 3


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term of a slice of texts, and where the terms start.

    Terms are words. Chinese, Japanese, Thai and Lao put no blanks between words; there every
    two neighbouring characters are a term, or one that stands alone.
    """
    ahead = np.append(data[1:], 0)
    joined = (data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (ahead >= 0xB8) & (ahead <= 0xBB)
    at = np.flatnonzero(joined)
    others = data.copy()
    for byte in range(3):
        others[at + byte] = 0x20
    # U+3000 to U+303F are blanks and punctuation.
    at = at[(data[at] != 0xE3) | (data[at + 1] != 0x80)]
    others, starts, ends = words_of(others, offsets)
    next_to = (np.diff(at) == 3) & ~np.isin(at[1:], offsets)
    alone = ~(np.append(False, next_to) | np.append(next_to, False))[:len(at)]
    starts = np.concatenate([starts, at[:-1][next_to], at[alone]])
    ends = np.concatenate([ends, at[:-1][next_to] + 6, at[alone] + 3])
    lowered = np.where(others == 0x20, data, others)
    hashes = word_hashes(lowered, starts, ends, USUAL_BYTES)
    for i in np.flatnonzero(ends - starts > USUAL_BYTES):
        hashes[i] = xxhash.xxh64_intdigest(lowered[starts[i]:ends[i]].tobytes())
    return hashes, starts


def term_counts(texts: pa.Array, terms: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: (first row, row, term, count); terms are hashes, or places in a sorted list of them."""
    for first, data, offsets in text_slices(texts):
        hashes, starts = terms_of(data, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        if terms is not None:
            at = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
            known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
            rows, hashes = rows[known], at[known].astype(np.uint64)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])])) if len(rows) else np.zeros(0, np.int64)
        yield first, rows[new], hashes[new], np.diff(np.append(new, len(rows)))


def telling_terms(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, least_chi2: float = 40.0,
                  least_texts: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted terms whose presence in a text depends on its label (chi-squared test), and which lean toxic."""
    found, place = np.unique(terms, return_inverse=True)
    total, toxic = len(labels), int(labels.sum())
    a = np.bincount(place, labels[rows], len(found))
    n = np.bincount(place, minlength=len(found))
    with np.errstate(divide="ignore", invalid="ignore"):
        chi2 = total * (a * total - n * toxic) ** 2 / (n * (total - n) * float(toxic * (total - toxic)))
    kept = (n >= least_texts) & (np.nan_to_num(chi2) >= least_chi2)
    return found[kept], (a * total > n * toxic)[kept]


class Examples:
    """Labelled examples in a block-max inverted index."""

    def __init__(self, terms: np.ndarray, toxic: np.ndarray, idf: np.ndarray, ids: list[str], labels: np.ndarray, weights: np.ndarray,
                 counts: np.ndarray):
        self.terms, self.toxic, self.idf = terms, toxic, idf
        vectors = self._unit(counts)
        # Examples with the same strongest term lie together, which keeps most block maxima low.
        order = np.lexsort((-vectors.max(axis=1, initial=0), vectors.argmax(axis=1)))
        self.ids, self.labels, self.weights = [ids[i] for i in order], labels[order], weights[order]
        vectors = vectors[order]
        self.starts = np.arange(0, len(ids), BLOCK)
        self.postings = [(vectors[s:s + BLOCK].nonzero(), vectors[s:s + BLOCK][vectors[s:s + BLOCK].nonzero()]) for s in self.starts]
        self.maxima = np.array([vectors[s:s + BLOCK].max(axis=0) for s in self.starts]).reshape(len(self.starts), len(terms) + 2)
        self.empty = np.flatnonzero(~counts[order].any(axis=1))
        self.prior = float((self.labels * self.weights).sum() / self.weights.sum()) if len(ids) else 0.0

    def _unit(self, counts: np.ndarray) -> np.ndarray:
        hits = np.log1p(counts[:, self.toxic].sum(axis=1)) * HITS_WEIGHT
        weights = np.column_stack([np.log1p(counts) * self.idf, hits, np.full(len(counts), CONSTANT_WEIGHT)])
        return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)

    def nearest(self, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k most similar examples and their cosines; ties go to the earlier example."""
        query = self._unit(counts[None, :])[0]
        bounds = self.maxima @ query
        near, score = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(score) == k and bounds[block] < score[-1] - 1e-12:
                break
            (row, term), weight = self.postings[block]
            cosine = np.bincount(row, weight * query[term], minlength=1)
            own = np.flatnonzero(cosine > 0)
            near, score = np.concatenate([near, own + self.starts[block]]), np.concatenate([score, cosine[own]])
            best = np.lexsort((near, -score.round(12)))[:k]
            near, score = near[best], score[best]
        return near, score

    def vote(self, counts: np.ndarray, k: int) -> tuple[float, list[dict]]:
        """Score and evidence. A text without telling terms is as near to all examples without them."""
        if counts.any():
            near, similarity = self.nearest(counts, k)
        else:
            near, similarity = self.empty, np.ones(len(self.empty))
        weight = similarity * self.weights[near]
        # One vote at the overall rate keeps a few distant neighbours from deciding.
        score = (float((weight * self.labels[near]).sum()) + self.prior) / (float(weight.sum()) + 1)
        shown = zip(near[:k].tolist(), similarity[:k].tolist(), strict=True)
        return score, [{"id": self.ids[i], "label": int(self.labels[i]), "similarity": s} for i, s in shown]


def train(documents: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          examples_per_label: int = 3000) -> Examples:
    """Index about ``examples_per_label`` labelled texts of each label.

    ``labelled`` has the key and a 0/1 label; rows without one of them or without a text are left
    out, and equal texts count once. The sample is drawn from the labels alone and bounded, so
    it is broadcast to the documents and no text is shuffled. How common a term is comes
    from all rows of ``documents``.
    """
    drawn = bounded_sample(labelled.where(F.col(key).isNotNull()).select(key, label), label, key, examples_per_label)
    sample = documents.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(drawn), key)
    seen: dict[str, tuple[str, int, float]] = {}
    for r in sample.select(F.col(key).cast("string"), text, label, "_share").toLocalIterator():
        if r[1] not in seen or r[0] < seen[r[1]][0]:
            seen[r[1]] = (r[0], int(r[2]), 1 / r[3])
    seen = dict(sorted(seen.items(), key=lambda x: x[1]))
    texts = pa.array(list(seen), pa.large_string())
    ids, labels, weights = [v[0] for v in seen.values()], np.array([v[1] for v in seen.values()], np.int64), np.array([v[2] for v in seen.values()])
    parts = [(first + rows, terms) for first, rows, terms, _ in term_counts(texts)]
    terms, toxic = telling_terms(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), labels) if parts else (np.zeros(0, np.uint64), np.zeros(0, bool))
    vectors = np.zeros((len(ids), len(terms)))
    for first, rows, places, counts in term_counts(texts, terms):
        vectors[first + rows, places.astype(np.int64)] = counts

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, total = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            total += len(batch)
            for _, _, places, _ in term_counts(batch.column(0), terms):
                times += np.bincount(places.astype(np.int64), minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(terms)), -1], pa.int64()), pa.array([*times.tolist(), total], pa.int64())], ["term", "texts"])

    common = dict(documents.select(text).mapInArrow(holders, "term long, texts long").groupBy("term").agg(F.sum("texts")).collect())
    holding = np.array([common.get(i, 0) for i in range(len(terms))], float)
    return Examples(terms, toxic, np.log((1 + common.get(-1, 0)) / (1 + holding)) + 1e-3, ids, labels, weights, vectors)


def toxicity(text: Column, examples: Examples, k: int = 15) -> Column:
    """Struct of score (0 to 1) and the nearest labelled examples as evidence.

    Whole texts are scored, whatever their length. Null counts as empty, and a text without
    any telling term gets the rate of toxic examples among those without one. With no
    examples at all every score is 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(examples)

    @F.arrow_udf(SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = shared.value
        known: dict[bytes, tuple[float, list[dict]]] = {}
        for texts in batches:
            scores, evidence = [], []
            rows, places, counts = (np.concatenate(x) for x in zip(
                *((first + r, t.astype(np.int64), c) for first, r, t, c in term_counts(texts, index.terms)), strict=True)) if len(texts) else EMPTY
            cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
            for a, b in zip(cuts, cuts[1:], strict=False):
                # Many texts hold the same few terms; each combination is searched once.
                same = places[a:b].tobytes() + counts[a:b].tobytes()
                if same not in known:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    query = np.zeros(len(index.terms))
                    query[places[a:b]] = counts[a:b]
                    known[same] = index.vote(query, k) if index.ids else (0.0, [])
                scores.append(known[same][0])
                evidence.append(known[same][1])
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, EVIDENCE)], ["score", "examples"])

    return score(F.coalesce(text, F.lit("")))
