"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints within distance r meet in the middle: some point lies within r/2 of both.
So every fingerprint emits the ball of that radius, equal points shuffle together, and the
fingerprints that meet there are compared. An odd radius leaves half a bit over. It is paid
by hiding a block of bits: for one of the blocks, hiding it removes a differing bit, and the
rest is an even distance apart. For 3 bits that makes 3 * (1 + 43) points a fingerprint,
where a full ball of radius 2 has 2,081.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.components import connected_components
from tickwright.llm.running import checkpointed

HASH_SEED = 42
BITS = 64
ALL_BITS = (1 << BITS) - 1


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles: a bit is set where over half of the hashes set it.

    Letters A-Z are lowered and words are split at ASCII white space. Each shingle counts as
    often as it occurs. A text of fewer words is one shingle; one without words gives zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams], "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.array(values.view(np.int64))

    return run


def _long(value: int) -> Column:
    return F.lit(value - (1 << BITS) if value >> BITS - 1 else value).cast("long")


def _blocks(distance: int) -> list[int]:
    """Masks of the bits hidden in turn: none for an even distance, three blocks for an odd one."""
    if distance % 2 == 0:
        return [0]
    cuts = [0, 22, 43, BITS]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _tag(number: int, mask: int) -> int:
    """The hidden bits of a point hold the number of their block."""
    return number * (mask & -mask)


def _points(distance: int) -> Column:
    """All (seen, change) pairs: a point is the seen bits of a fingerprint with the change applied."""
    pairs = []
    for n, mask in enumerate(_blocks(distance)):
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        flips = [sum(c) for k in range(distance // 2 + 1) for c in combinations(free, k)]
        pairs += [F.struct(_long(ALL_BITS ^ mask).alias("seen"), _long(x ^ _tag(n, mask)).alias("change")) for x in flips]
    return F.array(*pairs)


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Every pair of different fingerprints (columns a, b) at most ``distance`` bits apart.

    ``fingerprints`` has one distinct long column, fingerprint. A pair meets at several
    points; it is taken at one of them: in the first block that leaves an even distance,
    half-way along the lowest differing bits. Beside its point, a row carries only the way
    back to its fingerprint, which is mostly zero bits and so takes little room in a shuffle.
    """
    spark = fingerprints.sparkSession
    table = F.broadcast(spark.range(1).select(F.inline(_points(distance))))
    point = F.col("fingerprint").bitwiseAND(F.col("seen")).bitwiseXOR(F.col("change"))
    # Each fingerprint becomes many rows, so the few partitions that hold them are dealt out first.
    dealt = fingerprints.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    points = dealt.crossJoin(table).select(point.alias("point"), F.col("fingerprint").bitwiseXOR(point).alias("back"))
    a, b = points.alias("a"), points.alias("b")
    first, second = (F.col(f"{side}.point").bitwiseXOR(F.col(f"{side}.back")) for side in "ab")
    x = F.col("a.back").bitwiseXOR(F.col("b.back"))
    chosen = taken = F.lit(False)
    for n, mask in enumerate(_blocks(distance)):
        left = rest = x.bitwiseAND(_long(ALL_BITS ^ mask))
        fits = F.bit_count(left) <= distance // 2 * 2
        middle = first.bitwiseAND(_long(ALL_BITS ^ mask)).bitwiseXOR(_long(_tag(n, mask)))
        for step in range(distance // 2):
            lowest = rest.bitwiseAND(-rest)
            # Half of the remaining bits are flipped, rounded down.
            middle = F.when(F.bit_count(left) >= 2 * (step + 1), middle.bitwiseXOR(lowest)).otherwise(middle)
            rest = rest.bitwiseXOR(lowest)
        chosen = chosen | (~taken & fits & (F.col("a.point") == middle))
        taken = taken | fits
    # Points of different blocks can be equal by chance, so a link may still come twice.
    return (a.join(b, (F.col("a.point") == F.col("b.point")) & (first < second) & (F.bit_count(x) <= distance) & chosen)
            .select(first.alias("a"), second.alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          distance: int = 3) -> DataFrame:
    """One row per document: the key, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``distance`` bits, and
    component_id is the least key that links can reach, the document's own included. Equal
    fingerprints are compared once, however many documents share them. Texts without words
    (null or empty ones too) have fingerprint zero and are linked like any other. Rows that
    repeat a key are treated alike; only the key and text columns are read.
    """
    docs = checkpointed(documents.select(F.col(key).alias("key"), _fingerprints(shingle_words)(F.col(text)).alias("fingerprint")))
    distinct = checkpointed(docs.groupBy("fingerprint").agg(F.min("key").alias("first")))
    links = linked_fingerprints(distinct.select("fingerprint"), distance)
    first = distinct.select("fingerprint", "first")
    named = (links.join(first.select(F.col("fingerprint").alias("a"), F.col("first").alias("x")), "a")
             .join(first.select(F.col("fingerprint").alias("b"), F.col("first").alias("y")), "b"))
    components = connected_components(named.select("x", "y"), "x", "y")
    labels = (distinct.join(components, distinct["first"] == components["node"], "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return (docs.join(labels, "fingerprint")
            .select(F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         distance: int = 3) -> DataFrame:
    """Keep the document with the least key of each near-duplicate group, with all its columns."""
    groups = near_duplicate_groups(documents, key, text, shingle_words, distance)
    extra = groups.where(F.col(key) != F.col("component_id")).select(key)
    return documents.join(extra, key, "left_anti")
