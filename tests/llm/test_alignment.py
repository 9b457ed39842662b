import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickwright.llm.token_alignment import align, overlaps, token_pairs, with_link_counts


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text, a_model, b_model):
    """Groups and links of one text, token by token."""
    if not text:
        return [], []
    alphabet = {c: i for i, c in enumerate(chr(b) if 33 <= b < 127 or 161 <= b < 173 or b > 173 else "" for b in range(256)) if c}
    alphabet |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in alphabet.values())}
    a = a_model.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)]
    b = [(i, bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
         for i in b_model.encode(text)]
    if any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
        return [], []
    ends = [dict(zip(accumulate(len(t) for _, t in side), (i for i, _ in side), strict=True)) for side in (a, b)]
    groups, links = [[[], []]], []
    for end in sorted(ends[0].keys() | ends[1].keys()):
        for own, ids in zip(ends, groups[-1], strict=True):
            ids.extend([own[end]] if end in own else [])
        if end in ends[0] and end in ends[1]:
            links.append((ends[0][end], ends[1][end]))
            groups.append([[], []])
    return groups[:-1], links


def test_overlaps_of_random_cuts():
    rng = random.Random(1)
    for steps in (1, 2, 3, 7, 256):
        for _ in range(60):
            size = rng.randrange(1, 40)
            a, b = (np.array([*sorted(rng.sample(range(1, size), rng.randrange(size))), size]) for _ in "ab")
            want = [(i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b))
                    if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(a[i], b[j])]
            assert list(zip(*overlaps(a, b, steps), strict=True)) == want


def test_alignment_equals_a_plain_one(spark, files):
    rng = random.Random(2)
    parts = ["the", " ", "  ", "Über", "漢字", "🙂", "\n", "'s", "<|endoftext|>", "</s>", "<0x41>", "▁", "ab", "12", "\t", "é", "ing ", "▁x", "\x00"]
    # The written-out blank sign cannot be given back, so only every fourth text may hold one.
    usual = [p for p in parts if "▁" not in p]
    texts = ["".join(rng.choice(usual if i % 4 else parts) for _ in range(rng.randrange(25))) for i in range(400)]
    texts += [None, "", " ", "   ", "same text", "same text", "long word " * 20_000 + "  ", "a" * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    got = {r["doc_id"]: r for r in with_link_counts(align(docs, *files), *files).collect()}
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    want = [plain_alignment(t, a_model, b_model) for t in texts]
    counts = Counter(pair for _, links in want for pair in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(got) == len(texts) and sum(bool(links) for _, links in want) > 200
    for i, (groups, links) in enumerate(want):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert got[i]["groups"] == written
        assert (got[i]["n_a"], got[i]["n_b"]) == tuple(sum(len(g[s]) for g in groups) for s in (0, 1))
        assert (got[i]["n_groups"], got[i]["n_links"]) == (len(groups), len(links))
        assert got[i]["n_best"] == sum(counts[p] == best[p[1]] for p in links)
        assert got[i]["count_sum"] == sum(counts[p] for p in links)


def test_an_empty_table_and_one_without_tokens(spark, files):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert with_link_counts(align(docs.limit(0), *files), *files).count() == 0
    assert [r["n_links"] for r in with_link_counts(align(docs, *files), *files).collect()] == [0, 0]


def test_every_possible_pair_is_listed_once(files):
    tokenizers = token_pairs(*files)
    assert len(np.unique(tokenizers.pairs)) == len(tokenizers.pairs) < 500_000
