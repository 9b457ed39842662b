import random

import pytest

from tickwright.llm.components import connected_components
from tickwright.llm.near_duplicates import drop_near_duplicates, fingerprint, linked_fingerprints, near_duplicate_groups


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("distance", [2, 3])
def test_every_link_once(spark, distance):
    rng = random.Random(distance)
    prints = set()
    for _ in range(60):
        centre = rng.getrandbits(64)
        for k in (0, 1, 1, 2, 2, 3, 3, 3, 4, 5):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), k)))
    prints |= {0, 1, 3, 7, 15, (1 << 64) - 1, (1 << 63)}
    rows = sorted(prints)
    want = sorted((min(signed(a), signed(b)), max(signed(a), signed(b)))
                  for i, a in enumerate(rows) for b in rows[:i] if (a ^ b).bit_count() <= distance)
    got = linked_fingerprints(spark.createDataFrame([(signed(x),) for x in rows], "fingerprint long"), distance)
    assert sorted(map(tuple, got.collect())) == want


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    links = chain + [(100, x) for x in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (200, 200), (300, 300), (None, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(200, 203), 200)}


def test_fingerprint_rules():
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n\t") == 0
    assert fingerprint("One TWO") == fingerprint("one\t two ")
    assert fingerprint("É b") != fingerprint("é b")  # only A-Z is lowered
    from xxhash import xxh64_intdigest
    assert fingerprint("a b") == xxh64_intdigest(b"a b", 42)
    assert fingerprint("a a a a a") == xxh64_intdigest(b"a a a", 42)


def test_groups_and_removal_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, "x"), (3, text.upper(), None), (9, text + " end", "y"), (7, "something else entirely here", "z"),
            (1, None, None), (2, "", "q"), (8, " ", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    close = (fingerprint(text) ^ fingerprint(text + " end")).bit_count() <= 3
    assert groups == {5: 3, 3: 3, 9: 3 if close else 9, 7: 7, 1: 1, 2: 1, 8: 1}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0
