"""Secrets in texts: known patterns, and strings that look random.

Two character Markov models judge every long token: one of random strings, one of ordinary
words and identifiers. A token is reported when the first explains it so much better that
the log-likelihood ratio passes a threshold. Both learn from texts labelled by the known
patterns: what those match is a secret, other long tokens are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickwright.llm.samples import bounded_sample

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
KINDS = ("assign", "access", "hex", "random")
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODES = np.full(128, len(SYMBOLS))
CODES[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
SPANS = "array<struct<kind: string, start: int, end: int>>"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every match of the known patterns."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    # A run of hex digits is taken whole, so no match begins inside one.
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _steps(token: str) -> np.ndarray:
    """Numbers of the character pairs in a token, the start included."""
    codes = CODES[np.frombuffer(token.encode("ascii"), np.uint8)]
    return np.concatenate([[len(SYMBOLS)], codes[:-1]]) * len(SYMBOLS) + codes


def tokens_and_cover(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[re.Match, bool]]:
    """Every token of a text, and whether a known secret touches it.

    Tokens and secrets are walked together, so the time grows with the text alone.
    """
    spans = sorted((a, b) for a, _, b in known)
    i = reach = 0
    for m in TOKEN.finditer(text):
        while i < len(spans) and spans[i][0] < m.end():
            reach = max(reach, spans[i][1])
            i += 1
        yield m, m.start() < reach


def tokens_by_label(text: str) -> Iterator[tuple[str, bool]]:
    """Tokens of a text, and whether a known pattern covers them."""
    for m, covered in tokens_and_cover(text, known_secrets(text)):
        if not covered or re.search(r"\d", m[0]):
            yield m[0], covered


def train(rows: DataFrame, key: str = "doc_id", text: str = "text", sample_texts: int = 20_000) -> np.ndarray:
    """Log-likelihood ratio (random against ordinary) of each character pair.

    Fits on about ``sample_texts`` whole texts; the pairs are counted in the cluster. Half of
    the random model is the uniform string over all symbols, because the patterns know only
    some alphabets. Where the ordinary model has seen few pairs, it falls back on how common
    each character is.
    """
    sample = bounded_sample(rows.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(1).alias("all")), "all", "key", sample_texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((2, (len(SYMBOLS) + 1) * len(SYMBOLS)), np.int64)
        for batch in batches:
            for t in batch.column("text"):
                for token, secret in tokens_by_label(t.as_py() or ""):
                    np.add.at(pairs[int(secret)], _steps(token), 1)
        flat = pairs.ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["pair", "times"])

    counts = np.zeros(2 * (len(SYMBOLS) + 1) * len(SYMBOLS))
    for r in sample.select("text").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times")).collect():
        counts[r[0]] = r[1]
    ordinary, random = counts.reshape(2, len(SYMBOLS) + 1, len(SYMBOLS))
    common = (ordinary.sum(axis=0) + 1) / (ordinary.sum() + len(SYMBOLS))
    ordinary = (ordinary + 5 * common) / (ordinary.sum(axis=1, keepdims=True) + 5)
    uniform = 1 / len(SYMBOLS)
    random = (uniform + (random + uniform) / (random.sum(axis=1, keepdims=True) + 1)) / 2
    return np.log(random / ordinary).ravel()


def secret_spans(text: Column, ratios: np.ndarray, shortest: int = 16, threshold: float = 12.0) -> Column:
    """All secrets of a text: kind, start and end in characters, by start and then kind.

    Kinds are assign, access, hex and random; the last are tokens of ``shortest`` characters
    or more that no known pattern touches and whose log-likelihood ratio reaches
    ``threshold``. Texts are read whole; null counts as empty.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            found = known_secrets(t)
            found += [(m.start(), 3, m.end()) for m, covered in tokens_and_cover(t, found)
                      if not covered and m.end() - m.start() >= shortest and ratios[_steps(m[0])].sum() >= threshold]
            out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(F.coalesce(text, F.lit("")))


@F.arrow_udf(StringType())
def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text with each secret replaced by its kind in angle brackets."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        end = None
        for s in sorted(found or [], key=lambda s: (-s["end"], s["start"])):
            if end is None or s["end"] <= end:
                text, end = f"{text[:s['start']]}<{s['kind']}>{text[s['end']:]}", s["start"]
        out.append(text)
    return pa.array(out, pa.string())
