import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickwright.llm import token_counts
from tickwright.llm.packing import pack
from tickwright.llm.token_counts import count_tokens, with_token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def odd_texts():
    rng = random.Random(3)
    parts = ["'s", "'re", " ", "  ", "\n", "\t", "a", "the", "é", "漢字", "١", "²", "!", "'", "<|endoftext|>", "<|endof", "　",
             "12", "🙂", "\x00", "\x85", "\r\n", "Ⅷ", "'t's"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(2000)]
    return [*texts, None, "", "a" * 5000, "ab" * 3000, "漢字" * 2000, " " * 3000, "\n" * 700 + "x", "<|endoftext|>" * 5]


def test_counts_equal_the_tokenizer(vocabulary, encode):
    texts = odd_texts()
    assert count_tokens(pa.array(texts, pa.string()), vocabulary).tolist() == [len(encode(t)) for t in texts]


def test_long_texts_are_counted_in_parts(vocabulary, encode, monkeypatch):
    """Parts so small that every kind of boundary falls next to the end of one."""
    joined = "".join(t or "" for t in odd_texts()[:600])
    texts = [joined, None, "漢字" * 700, "a" * 5000, " " * 999 + "x", "<|endoftext|>" * 90, joined[::-1]]
    for size in (97, 130, 1000):
        monkeypatch.setattr(token_counts, "SLICE_BYTES", size)
        assert count_tokens(pa.array(texts), vocabulary).tolist() == [len(encode(t)) for t in texts]


def test_count_columns(spark, vocabulary):
    docs = spark.createDataFrame([(1, "é " * 600, 7), (2, None, 7)], "doc_id long, text string, n_tokens int")
    rows = {r["doc_id"]: r for r in with_token_counts(docs, vocabulary).collect()}
    assert (rows[1]["n_bytes"], rows[1]["over_limit"]) == (1800, True)
    assert (rows[2]["n_bytes"], rows[2]["n_tokens"], rows[2]["over_limit"]) == (0, 0, False)
    assert with_token_counts(docs.limit(0), vocabulary).count() == 0


def test_packing_keeps_every_token_and_the_mixture(spark, vocabulary, encode):
    rng = random.Random(5)
    texts = odd_texts()[-8:] + ["word " * rng.randrange(1, 900) for _ in range(300)]
    rows = [(i, t, "big" if i % 3 else ["small", None][i % 2], "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start string")
    size, window = 64, 32
    pieces = pack(docs, vocabulary, sequence_tokens=size, window_sequences=window).collect()
    stream, length = {}, {i: len(encode(t)) + 1 for i, t in enumerate(texts)}
    by_doc = {}
    for p in pieces:
        assert zlib.crc32(p["ids"]) == p["ids_crc32"] and p["doc_tokens"] == length[p["doc_id"]]
        assert p["offset"] + p["length"] <= size
        by_doc.setdefault(p["doc_id"], []).append((p["start"], p["ids"]))
        stream[p["sequence_id"] * size + p["offset"]] = p
    for i, t in enumerate(texts):
        ids = np.frombuffer(b"".join(x for _, x in sorted(by_doc[i])), "<u4").tolist()
        assert ids == [*encode(t), 0]
    at = 0
    sources = {i: r[2] for i, r in enumerate(rows)}
    sent, served = {}, []
    for start in sorted(stream):
        assert start == at  # no gaps: only the last sequence is short
        at += stream[start]["length"]
        source = sources[stream[start]["doc_id"]]
        sent[source] = sent.get(source, 0) + stream[start]["length"]
        served.append((at, dict(sent)))
    assert at == sum(length.values())
    for done, counts in served:
        for source, total in sent.items():
            # A queue is never further from its share than one window and one slice.
            assert abs(counts.get(source, 0) - done * total / at) <= size * window + size


def test_packing_an_empty_table_and_given_shares(spark, vocabulary):
    docs = spark.createDataFrame([(i, "a b c d " * 50, "xy"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    assert pack(docs.limit(0), vocabulary).count() == 0
    pieces = pack(docs, vocabulary, sequence_tokens=128, window_sequences=4, shares={"x": 0.8, "y": 0.2}).collect()
    assert sum(p["length"] for p in pieces) == 40 * pieces[0]["doc_tokens"]
    early = [p for p in pieces if p["sequence_id"] < 16]
    assert sum(p["length"] for p in early if p["doc_id"] % 2 == 0) > 0.7 * 16 * 128
