import random
import time

from pyspark.sql import functions as F

from tickwright.llm import language, secrets, toxicity
import numpy as np
import pyarrow as pa


def test_code_length_by_hand():
    trees = language.ContextTrees({"x": ["ab"], "y": ["b"]}, order=1)
    # x has seen LF a, a b; order 0: a and b once each, so 2 kinds in 2 bytes.
    # "aa" in x: a after LF costs 1 bit; a after a escapes (1 bit), then costs 2 bits at order 0.
    bits = trees.code_lengths(pa.array(["aa", "", None]))
    assert np.isclose(bits[0, 0], 4) and not bits[1:].any()
    # y knows no a: escape after LF and at order 0, then 8 bits; a as a context is unknown and free to skip.
    assert np.isclose(bits[0, 1], (1 + 1 + 8) + (1 + 8))


def test_language_on_held_out_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["ka", "lo", "mira", "tsu"], "bb": ["the", "wor", "ld", "ing"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(60) for lang in words] + [(999, None, "aa"), (998, "ka", None)]
    trees = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    test = [(i, text("aa" if i % 2 else "bb"), i % 2) for i in range(40)] + [(50, None, 0), (51, "", 0), (52, "12 !?", 0)]
    got = {r[0]: r[1] for r in spark.createDataFrame(test, "id int, text string, lang int")
           .select("id", language.predicted_language(F.col("text"), trees)).collect()}
    assert all(got[i]["lang"] == ("aa" if i % 2 else "bb") and 0.5 < got[i]["score"] <= 1 for i in range(40))
    assert all((got[i]["lang"], got[i]["score"]) == ("und", 0) for i in (50, 51, 52))
    nothing = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert spark.range(1).select(language.predicted_language(F.lit("abc"), nothing)).first()[0]["lang"] == "und"


def test_secrets_known_and_random(spark):
    rng = random.Random(2)
    plain = ["configuration_manager", "understandable", "internationalization", "some-long-identifier-name", "requirements"]
    # The credentials below are made up for this test.
    hex_key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, " ".join(rng.choice(plain) for _ in range(20)) + (f' token = "{hex_key}"' if i % 3 == 0 else "")) for i in range(60)]
    ratios = secrets.train(spark.createDataFrame(rows, "doc_id long, text string"))
    key = "Zq7Xk2Lw9Vb4Tn8Rc1Yf"
    texts = {1: f"é Password: abcdefghijkl and AKIAABCDEFGHIJKLMN", 2: f"use {key} or {' '.join(plain)}", 3: "secret=short", 4: None, 5: "", 6: "0" * 20}
    got = {r[0]: [tuple(s) for s in r[1]] for r in spark.createDataFrame(list(texts.items()), "id int, text string")
           .select("id", secrets.secret_spans(F.col("text"), ratios)).collect()}
    assert got == {1: [("assign", 2, 24), ("access", 29, 47)], 2: [("random", 4, 24)], 3: [], 4: [], 5: [], 6: [("hex", 0, 20)]}
    hidden = spark.createDataFrame([("a " + key + " b",)], "t string").select(secrets.masked("t", secrets.secret_spans(F.col("t"), ratios))).first()[0]
    assert hidden == "a <random> b"


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(3)
    counts = rng.poisson(0.3, (700, 12))
    index = toxicity.Examples(np.arange(12).astype(np.uint64), np.arange(12) < 6, rng.random(12) + 1, [str(i) for i in range(700)],
                              rng.integers(0, 2, 700), np.ones(700), counts)
    vectors = {i: v for i, v in zip(map(str, range(700)), index._unit(counts))}
    for query in rng.poisson(0.4, (40, 12)):
        near, score = index.nearest(query, 9)
        unit = index._unit(query[None, :])[0]
        assert np.allclose(sorted((v @ unit for v in vectors.values()), reverse=True)[:9], score)
        assert np.allclose([vectors[index.ids[i]] @ unit for i in near], score)


def test_toxicity_learns_words_and_ignores_chance(spark):
    rng = random.Random(4)
    common, bad = [f"w{i}" for i in range(300)], ["vile", "nasty", "awful", "rotten"]
    def text(toxic):
        words = [rng.choice(common) for _ in range(60)]
        return " ".join(words + rng.sample(bad, 3)) if toxic else " ".join(words)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0), "x") for i in range(400)] + [(900, None, 1, "x"), (901, "w1", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    examples = toxicity.train(docs, docs)
    test = [(i, text(i % 2)) for i in range(40)] + [(50, None), (51, ""), (52, "vile nasty " + "w3 " * 30_000)]
    got = {r[0]: r[1] for r in spark.createDataFrame(test, "id int, text string").select("id", toxicity.toxicity(F.col("text"), examples)).collect()}
    assert all((got[i]["score"] >= 0.5) == bool(i % 2) for i in range(40))
    assert got[50] == got[51] and got[50]["score"] < 0.5 and got[52]["score"] > 0.5
    assert all(x["label"] == 1 for x in got[1]["examples"][:3])
    none = toxicity.train(docs.limit(0), docs.limit(0))
    assert spark.range(1).select(toxicity.toxicity(F.lit("vile"), none)["score"]).first()[0] == 0


def test_terms_without_blanks_and_long_ones():
    texts = ["漢字仮名。名前", "漢 字A漢", "x漢字", "ไทย", "LONG" * 20, "long" * 20, "long" * 21]
    parts = [t.encode() for t in texts]
    hashes, starts = toxicity.terms_of(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    rows = np.searchsorted(np.cumsum([len(p) for p in parts]), starts, "right")
    terms = [set(hashes[rows == i]) for i in range(len(texts))]
    assert [len(t) for t in terms] == [4, 3, 2, 2, 1, 1, 1]
    assert terms[0] & terms[2] and terms[4] == terms[5] and not terms[5] & terms[6]


def test_toxicity_in_a_script_without_blanks(spark):
    """The characters are drawn at random; two fixed pairs stand for toxic words."""
    rng = random.Random(7)
    rows = []
    for i in range(300):
        text = "".join(chr(rng.randrange(0x5000, 0x5100)) for _ in range(50))
        rows.append((i, text[:20] + "毒舌" + text[20:30] + "罵倒" + text[30:] if i % 3 == 0 else text, int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    examples = toxicity.train(docs.where("doc_id < 240"), docs.where("doc_id < 240"))
    found = docs.where("doc_id >= 240").select("toxic", toxicity.toxicity(F.col("text"), examples)["score"].alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in found)


def test_secrets_touched_by_known_ones_take_linear_time():
    rng = random.Random(8)
    # Made-up strings that look like credentials, some of them overlapping.
    parts = ["".join(rng.choices("0123456789abcdef", k=rng.randrange(10, 30))) for _ in range(300)] + ["password=", "AKIA" + "Z" * 16, "plain_words_here", " "]
    for _ in range(50):
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(40))
        known = secrets.known_secrets(text)
        for m, covered in secrets.tokens_and_cover(text, known):
            assert covered == any(a < m.end() and m.start() < b for a, _, b in known)
    text = " ".join(rng.choices(parts, k=400_000))
    began = time.monotonic()
    assert sum(covered for _, covered in secrets.tokens_and_cover(text, secrets.known_secrets(text))) > 100_000
    assert time.monotonic() - began < 60
