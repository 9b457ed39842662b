import random
import re

import numpy as np

from tickwright.llm.decontamination import benchmark_hits, remove_benchmark_passages
from tickwright.llm.fm_index import FMIndex
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            part = w[k:k + window]
            for i in range(len(own) - len(part) + 1):
                if own[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(item)
    return len(own), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = random.Random(2)
    for size in (1, 5, 60, 500):
        text = np.array([rng.choice([0, 1, 2, 2, 3, 9]) for _ in range(size)] + [0])
        index = FMIndex(text)
        patterns = [[rng.choice([1, 2, 3, 9, 40]) for _ in range(rng.randrange(1, 5))] for _ in range(50)]
        rows = np.zeros((50, 5), np.int64)
        for i, p in enumerate(patterns):
            rows[i, :len(p)] = p
        low, high = index.search(rows, np.array([len(p) for p in patterns]))
        for p, a, b in zip(patterns, low, high):
            want = [i for i in range(len(text)) if text[i:i + len(p)].tolist() == p]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def test_hits_equal_a_direct_search(spark):
    rng = random.Random(4)
    letters = ["a", "B", "c", "É", "é", "7"]
    make = lambda n: "".join(rng.choice(letters) + rng.choice([" ", " ", ", ", "\n", "-"]) for _ in range(n))
    items = [(str(i), make(rng.randrange(0, 12))) for i in range(25)] + [("3", "zz"), ("x", "")]
    texts = [make(rng.randrange(0, 60)) for _ in range(150)] + [None, "", "zz", "zzz", "q" * 3000, items[5][1] * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (20, 1 << 20):
        got = docs.select("doc_id", benchmark_hits(F.col("text"), benchmark, window=4, block_bytes=block).alias("f")).collect()
        for r in got:
            f = r["f"]
            assert (f["n_words"], f["n_hit"], f["items"]) == brute(texts[r["doc_id"]], items, 4)
            assert sum(len(words(texts[r["doc_id"]][s["start"]:s["end"]])) for s in f["spans"]) == f["n_hit"]


def test_passages_are_cut_and_the_rest_stays(spark):
    passage = "One two three four, five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Ünder all. {passage.upper()}! Rest", 5), (2, "Clean text", 6), (3, None, 7), (4, passage, 8)],
                                 "doc_id long, text string, found int")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    clean = remove_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {1: "Ünder all. ! Rest", 2: "Clean text", 3: None, 4: ""}
    assert remove_benchmark_passages(docs, benchmark.limit(0)).where("text is not null").count() == 3
    assert remove_benchmark_passages(docs.limit(0), benchmark).count() == 0
