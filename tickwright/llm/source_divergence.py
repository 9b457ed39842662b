"""How far the vocabularies of a corpus's sources diverge, within each language.

Most terms are rare, so across sources the same counts come up again and again. The
vocabulary is therefore reordered: terms with the same counts in every source become one
entry with a length, and sorting brings similar entries together. A source's column of
counts then is a short list of runs. Two sources are compared by cutting both columns at
the run boundaries of either, with one term of the sum per stretch times its length.

The vocabulary is dealt out over the tasks in blocks. Each block adds up its part of every
pair, so a large language is no harder than many small ones.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwright.llm.running import checkpointed

SCALE = 10**9
# Letters of ASCII and every character beyond it; on UTF-8 bytes the classes are the same.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
BETWEEN_TERMS = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
# A task passes its counts on once it holds this many, and reads long texts in pieces.
HELD_COUNTS = 400_000
PIECE_BYTES = 1 << 20
# Cells of the table of counts that a task unfolds at a time.
CELLS = 1 << 20


def _pieces(text: bytes) -> Iterator[bytes]:
    """Lower-cased stretches of a text that cut no term unless it fills a whole piece by itself."""
    at = 0
    while at < len(text):
        end = at + PIECE_BYTES
        if end < len(text):
            gap = BETWEEN_TERMS.search(text, end)
            end = gap.start() if gap else len(text)
        yield text[at:end].lower()
        at = end


def term_counts(documents: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """Partial counts: lang, source, term, n (occurrences) and docs (documents with the term)."""
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in held.items():
                columns = [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), pa.array(list(n), pa.binary()).cast(pa.string()),
                           pa.array(list(n.values()), pa.int64()), pa.array([docs[t] for t in n], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            held.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
                n, docs = held[lang, source]
                own: set[bytes] = set()
                for piece in _pieces(text.as_py()):
                    terms = TERM.findall(piece)
                    n.update(terms)
                    own.update(terms)
                docs.update(own)
            if sum(len(n) for n, _ in held.values()) > HELD_COUNTS:
                yield from passed_on()
        yield from passed_on()

    return rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def smoothed_share(n: np.ndarray, size: int) -> np.ndarray:
    """``1 + floor(10**9 * (n + 1) / size)``, exact for any count that a long can hold divided by 10**5."""
    whole, rest = np.divmod(n + 1, size)
    for digits in (10**5, 10**4):
        more, rest = np.divmod(rest * digits, size)
        whole = whole * digits + more
    return whole + 1


def _pair_sums(counts: np.ndarray, lengths: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Divergence of every source (row) from every other (column) over one block of the vocabulary.

    ``counts`` has one row per entry and one column per source, ``lengths`` the terms of each entry.
    """
    ends = np.concatenate([[0], np.cumsum(lengths)])
    changed = np.ones(counts.shape, bool)
    changed[1:] = counts[1:] != counts[:-1]
    starts = [np.flatnonzero(changed[:, s]) for s in range(len(sizes))]
    shares = [smoothed_share(counts[at, s], sizes[s]) for s, at in enumerate(starts)]
    sums = np.zeros((len(sizes), len(sizes)), np.int64)
    for a in range(len(sizes)):
        for b in range(a):
            cuts = np.flatnonzero(changed[:, a] | changed[:, b])
            length = np.diff(ends[np.append(cuts, len(counts))])
            p = shares[a][np.searchsorted(starts[a], cuts, "right") - 1]
            q = shares[b][np.searchsorted(starts[b], cuts, "right") - 1]
            square = (p - q) ** 2
            sums[a, b] = (square // q * length).sum()
            sums[b, a] = (square // p * length).sum()
    return sums


def pair_divergence(kept: DataFrame, groups: dict[str, dict[str, int]]) -> DataFrame:
    """Sum over the vocabulary for every ordered pair of sources: lang, source, item, value.

    ``kept`` has lang and counts (sorted array of source and n) per term. ``groups`` gives each
    language's sources with their smoothed size.
    """
    entries = kept.groupBy("lang", "counts").agg(F.count("*").alias("length")).sortWithinPartitions("lang", "counts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            at = 0
            while at < len(batch):
                lang, sources = langs[at], groups[langs[at]]
                end = at + 1
                while end < min(len(batch), at + max(CELLS // len(sources), 1)) and langs[end] == lang:
                    end += 1
                listed = batch.column("counts").slice(at, end - at)
                flat = listed.flatten()
                source = pc.index_in(flat.field("source"), pa.array(list(sources), pa.string())).to_numpy(zero_copy_only=False)
                counts = np.zeros((end - at, len(sources)), np.int64)
                counts[np.repeat(np.arange(end - at), pc.list_value_length(listed).to_numpy()), source] = flat.field("n").to_numpy()
                lengths = batch.column("length").slice(at, end - at).to_numpy()
                sums[lang] = sums.get(lang, 0) + _pair_sums(counts, lengths, list(sources.values()))
                at = end
        for lang, found in sums.items():
            names = pa.array(list(groups[lang]), pa.string())
            row, column = np.nonzero(found)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(row)), names.take(pa.array(row)), names.take(pa.array(column)),
                                              pa.array(found[row, column])], ["lang", "source", "item", "value"])

    parts = entries.mapInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _share(n: Column, size: Column) -> Column:
    """``smoothed_share`` as a Spark expression."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return F.call_function("div", scaled, size.cast("decimal(20,0)")) + 1


def source_divergence(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank, for each source of each language, the sources and terms that set it apart.

    Columns: lang, source, part, item, value, rank. With part ``pair`` the items are the
    language's other sources, all of them, by how far the source diverges from each. With part
    ``term`` they are the ``top_terms`` terms that it uses more than the language as a whole.
    A language's vocabulary is the terms in ``least_documents`` of its documents or more.
    Shares are smoothed by one occurrence and held as billionths, so all sums are exact.

    A null language, source or text counts as empty, and sources without any term take part.
    Ties are ordered by item. Other columns are ignored; an empty table gives no rows. Tasks
    hold one number per source of a language, which is less than the pairs returned for it.
    """
    counted = term_counts(documents, lang, source, text).repartition("lang", "term")
    kept = (counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where(F.col("docs") >= least_documents).drop("docs"))
    kept = checkpointed(kept)
    terms = kept.select("lang", "term", F.inline("counts"))
    sources = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source")))).distinct()
    sizes = (sources.join(terms.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
             .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0, ["n", "terms"])
             .select("lang", "source", (F.col("n") + F.col("terms")).alias("size"), "n", "terms"))
    sizes = checkpointed(sizes)
    groups: dict[str, dict[str, int]] = defaultdict(dict)
    for row in sizes.orderBy("lang", "source").collect():
        groups[row["lang"]][row["source"]] = row["size"]

    pairs = (sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(pair_divergence(kept, dict(groups)), ["lang", "source", "item"], "left").na.fill(0, ["value"]))

    whole = sizes.groupBy("lang").agg((F.sum("n") + F.max("terms")).alias("lang_size"))
    used = F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + c["n"])
    own = (kept.select("lang", "term", used.alias("lang_n"), F.inline("counts"))
           .join(F.broadcast(sizes.select("lang", "source", "size")), ["lang", "source"]).join(F.broadcast(whole), "lang")
           .select("lang", "source", F.col("term").alias("item"), _share(F.col("n"), F.col("size")).alias("p"), _share(F.col("lang_n"), F.col("lang_size")).alias("q"))
           .where("p > q").selectExpr("lang", "source", "item", "(p - q) * (p - q) div q AS value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).unionByName(ranked)
            .select("lang", "source", "part", "item", "value", "rank"))
