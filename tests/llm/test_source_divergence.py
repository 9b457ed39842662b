import random
import re
from collections import Counter, defaultdict

from tickwright.llm import source_divergence as module
from tickwright.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value int"


def plain_audit(rows, least, top):
    """The audit by its definition, term by term."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for own, s in counts if own == lang]

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((own[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                result |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(items)[:most], 1)}
    return result


def test_audit_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(6)
    words = [*(f"w{chr(97 + i)}" for i in range(26)), "Ähre", "ähre", "漢字", "x\x00y", "ONE", "one", "1two2"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "B", "é", None]), 0) for i in range(400)]
    rows += [(900, None, "en", "silent", 0), (901, "rare words only", "xx", "a", 0), (902, "", "xx", "b", 0), (903, "alone " * 5, "yy", "one", 0)]
    rows += rows[:50]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    # Small blocks and buffers take every path that large tables take.
    monkeypatch.setattr(module, "CELLS", 12)
    monkeypatch.setattr(module, "HELD_COUNTS", 30)
    got = [tuple(r) for r in source_divergence(docs, top_terms=5).collect()]
    want = plain_audit(rows, 3, 5)
    assert len(got) == len(want) and set(got) == want


def test_pieces_cut_no_term(monkeypatch):
    monkeypatch.setattr(module, "PIECE_BYTES", 7)
    text = "One two, three four-and-twenty é漢字漢字 a " * 9
    assert b"".join(module._pieces(text.encode())) == text.encode().lower()
    assert [t for p in module._pieces(text.encode()) for t in module.TERM.findall(p)] == module.TERM.findall(text.encode().lower())


def test_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
