import math
import random
import time
from collections import defaultdict

from pyspark.sql import functions as F

from tickwright.llm.boilerplate_lines import needed_sites, without_shared_lines
from tickwright.llm.page_text import common_lines, main_text, text_lines


def test_common_lines_are_longest():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        places = common_lines(a, b)
        assert len(places) == table[-1][-1] and places == sorted(set(places))
        rest = iter(b)
        assert all(any(a[p] == y for y in rest) for p in places)


def test_article_markup():
    html = ("<html><head><title>T</title><style>p{}</style></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>Head &amp; all</h1>"
            "<p><b>One\n two<br><p>Th&eacute; three <i>in</i>line</p><aside>more</aside><div id=comments><p>first!</p></div></article>"
            "<footer>&copy;</footer><script>var t='</p>';</script></body>")
    assert [x for _, x in text_lines(html)] == ["Head & all", "One two", "Thé three inline"]
    assert text_lines(None) == text_lines("") == []
    assert [x for _, x in text_lines("</div>a < b &am<p>c")] == ["a < b &am", "c"]


def test_implied_end_tags_and_whole_class_names():
    def lines(html):
        return [x for _, x in text_lines(html)]

    assert lines("<article><p class='ad'>Buy<p>Real text one<p>Real two</article>") == ["Real text one", "Real two"]
    assert lines("<article><ul><li class=ad>Buy<ul><li>more</ul><li>Item</ul><table><tr><td class=promo>x<td>cell<tr><td>next</table>") == ["Item", "cell", "next"]
    assert lines("<div class='notice-period'>Four weeks</div><div class='search-results wide'>Found</div><div class='cookie-notice-box'>OK?</div>") == ["Four weeks", "Found"]
    assert lines("<article><p>Text</p><article class='comment'>First!</article></article>") == ["Text"]
    assert lines("<div class=ad><b>Buy<p>now</div><i>Kept<p>too") == ["Kept", "too"]


def test_unclosed_tags_take_linear_time():
    began = time.monotonic()
    assert len(text_lines("<div><p>one <b>two</i> three" * 60_000)) == 60_000
    assert time.monotonic() - began < 60


def page(own, extra=""):
    return f"<body><div>Site name</div><div>Use of data</div><p>{own}</p><div>All rights</div>{extra}</body>"


def test_template_lines_go(spark):
    rows = [(i, f"https://big.example/a/{i:03}", page(f"Story {i}")) for i in range(600)]
    rows += [(1000, "https://other.example/a", page("Alone")), (1001, None, page("No address")), (1002, "https://x.example/", None),
             (1003, "https://copy.example/1", page("Copy")), (1004, "http://copy.example/1", page("Copy")),
             (1005, "https://big.example/a/0005", "<article>Use of data</article>"), (7, "https://big.example/a/007", page("Story 7"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = main_text(pages)
    assert got.columns == [*pages.columns, "text"]
    texts = {(r["page_id"]): r["text"] for r in got.collect()}
    assert got.count() == len(rows)
    assert all(texts[i] == f"Story {i}" for i in range(600) if i not in (4, 5, 6, 7))
    whole = "Site name\nUse of data\n{}\nAll rights"
    assert texts[1000] == whole.format("Alone") and texts[1001] == whole.format("No address") and texts[1002] == ""
    assert texts[1003] == whole.format("Copy") and texts[1005] == "Use of data"
    assert main_text(pages.limit(0)).count() == 0


def test_copies_do_not_hide_the_template(spark):
    def story(name, edited=None):
        paragraphs = [f"Paragraph {k} of {name}, long enough to be a sentence of an article{' (edited)' * (k == edited)}." for k in range(8)]
        return "\n".join(paragraphs)

    def html(text):
        lines = ["Site name", "This site keeps cookies to remember what its visitors have read before.", *text.split("\n"), "All rights"]
        return "<body>" + "".join(f"<div>{x}</div>" for x in lines) + "</body>"

    # 600 copies fill more than two whole blocks; the pages with other stories stand at the end of the host.
    texts = {i: story("A") for i in range(600)} | {600 + i: story("B", i) for i in range(8)} | {700: story("C"), 701: story("D")}
    rows = [(i, f"https://copies.example/{i:04}", html(text)) for i, text in texts.items()]
    alone = {800 + i: story("E", i) for i in range(2)}
    rows += [(i, f"https://alone.example/{i}", html(text)) for i, text in alone.items()]
    rows += [(900 + i, f"https://short.example/{i}", page(f"Story {i}")) for i in range(3)] + [(903, "https://short.example/3", "<p>Unlike the others")]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: got[i] for i in texts} == texts
    assert all(text in got[i] for i, text in alone.items())
    assert [got[900 + i] for i in range(4)] == ["Story 0", "Story 1", "Story 2", "Unlike the others"]


def test_shared_lines(spark):
    note = "This note stands on every site."
    rows = [(i, f"Own text of document number {i}\n  {note} \nshort\n", f"s{i % 7}", "x") for i in range(30)]
    rows += [(50 + i, "A line on five sites, no more than that", f"s{i % 5}", "x") for i in range(20)]
    rows += [(90, None, "s1", "x"), (91, "", None, "x"), (92, note + "\n" + note, None, "x"), (93, "one\n\n two", "s2", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _at string")
    got = without_shared_lines(docs, min_sites=6, removed="gone")
    assert got.columns == [*docs.columns, "gone"]
    found = {r["doc_id"]: (r["text"], r["gone"]) for r in got.collect()}
    assert found[0] == (rows[0][1], 0)
    assert all(found[i] == (f"Own text of document number {i}\nshort\n", 1) for i in range(1, 30))
    assert all(found[50 + i] == (rows[30 + i][1], 0) for i in range(20))
    assert found[90] == (None, 0) and found[91] == ("", 0) and found[92] == ("", 2) and found[93] == ("one\n\n two", 0)
    assert without_shared_lines(docs.limit(0)).count() == 0


def test_long_passages_of_few_sites_go(spark):
    # Made-up passages, each in 10 to 20 documents; one site holds a third of them and few others the rest.
    passages = {n: " ".join(f"word{n}x{i}" for i in range(50)) for n in range(10, 21)}
    unspaced = "".join(chr(0x4E00 + i) for i in range(60))
    short, rare = "A short line that ten sites share", "A short line that nine sites share"
    rows = [(100 * n + i, f"Own {n} {i}\n{text}", "large" if i % 3 == 0 else f"s{i % 4}") for n, text in passages.items() for i in range(n)]
    rows += [(3000 + i, unspaced, f"s{i}") for i in range(3)] + [(4000 + i, passages[10][:-1] + "!", f"s{i % 2}") for i in range(12)]
    rows += [(5000 + i, short, f"s{i}") for i in range(10)] + [(6000 + i, rare, f"s{i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    gone = {r["doc_id"] for r in without_shared_lines(docs, removed="gone").where("gone = 1").collect()}
    assert gone == {100 * n + i for n in passages for i in range(1, n)} | {3001, 3002} | {5000 + i for i in range(1, 10)}


def test_needed_sites_fall_steadily(spark):
    needed = [r[0] for r in spark.range(400).select(needed_sites(F.col("id"), 10)).collect()]
    assert needed[0] is None and needed[27] == 10 and needed[-1] == 3
    assert needed[1:] == sorted(needed[1:], reverse=True)
    # No length at which the rule jumps: one byte more lowers it by a sixth at most, or by one site.
    assert all(a - b <= max(1, a / 6) for a, b in zip(needed[10:], needed[11:]))


def test_shared_lines_equal_brute_force(spark):
    rng = random.Random(5)
    pool = ["Yes.", "}", "---", "", "Read on", "À bientôt !", "這是一個很短的句子", "A sentence of a common length.", "x" * 70, "One more " * 12]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.3 else f"Line {rng.random()}" for _ in range(rng.randrange(6))), f"s{rng.randrange(80)}")
            for i in range(900)]
    sites, first = defaultdict(set), {}
    for i, text, site in rows:
        for at, line in enumerate(text.split("\n")):
            sites[line].add(site)
            first.setdefault(line, (i, at))

    def gone(line):
        size = len("".join(c for c in line if c.isalnum()).encode())
        return size > 0 and len(sites[line]) >= max(3, math.ceil(10 * (27 / size) ** 1.5))

    expected = {i: "\n".join(line for at, line in enumerate(text.split("\n")) if not gone(line) or first[line] == (i, at)) for i, text, _ in rows}
    got = without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected
    assert {line for line in pool if gone(line)} >= {"A sentence of a common length.", "x" * 70} and not gone("Yes.") and not gone("}")
