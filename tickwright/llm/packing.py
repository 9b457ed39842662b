"""Packing token streams into training sequences with a controlled source mixture.

Documents queue up by source. Deficit round-robin serves the queues: each round gives every
queue a quantum of tokens, its share of one mixture window, and a queue sends its next
slice as soon as its saved-up quanta cover it. What a queue could not spend is its deficit
and counts in the next round, so proportions hold over any stretch of windows.

Served one after the other, that would be a single long loop. But a queue's balance after
``r`` rounds is just ``r * quantum - sent``, so the round in which a slice leaves follows
from its position in its queue: ``ceil(end / quantum)``. Two running totals, one inside the
queues and one over the rounds, place every slice without any sequential pass, and deficits
carry over partitions as they do over windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.running import checkpointed, running_total
from tickwright.llm.token_automaton import byte_level_encoding

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@lru_cache(maxsize=2)
def _encoding(vocabulary: str):
    return byte_level_encoding(vocabulary)


def encode(text: str | None, vocabulary: str, end_id: int) -> np.ndarray:
    """Token ids of a whole text, followed by ``end_id``; special strings become their tokens."""
    ids = _encoding(vocabulary).encode(text or "", allowed_special="all")
    return np.array([*ids, end_id], np.uint32)


def tokenized(documents: DataFrame, vocabulary: str, end_id: int, key: str, text: str, source: str) -> DataFrame:
    """One row per document: _row (unique), key, source, n_tokens and the ids as binary."""
    rows = documents.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("key"),
                            F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encode(t.as_py(), vocabulary, end_id) for t in part.column("text")]
                columns = [part.column(c) for c in ("_row", "key", "source")]
                # Two bytes an id where all fit.
                columns += [pa.array([len(x) for x in ids], pa.int64()),
                            pa.array([(x if x.max() > 0xFFFF else x.astype(np.uint16)).tobytes() for x in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["_row", "key", "source", "n_tokens", "ids"])

    schema = rows.select("_row", "key", "source", F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids")).schema
    return rows.mapInArrow(run, schema)


def schedule(lengths: DataFrame, sequence_tokens: int, window_sequences: int,
             shares: dict[str, float] | None = None) -> DataFrame:
    """Place every slice of every document in one token stream by deficit round-robin.

    ``lengths`` has _row, source and n_tokens. The result has _row, start (of the slice in
    its document), length and position (in the stream). ``shares`` gives target proportions;
    sources it does not name get what is left in proportion to their size, and with no
    shares every source gets its part of the whole, so that all queues end together.
    """
    queued = running_total(lengths, ["source", "_row"], "n_tokens", "_before")
    sizes = queued.groupBy("source").agg(F.sum("n_tokens").alias("_size"), F.min("_before").alias("_base"))
    if shares:
        given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("source")]
        others = sizes.where(given.isNull()).agg(F.sum("_size").alias("_others"))
        left = max(0.0, 1 - sum(shares.values())) or 1e-6
        sizes = sizes.crossJoin(F.broadcast(others)).withColumn(
            "_share", F.coalesce(given, F.lit(left) * F.col("_size") / F.col("_others")))
    else:
        total = sizes.agg(F.sum("_size").alias("_total"))
        sizes = sizes.crossJoin(F.broadcast(total)).withColumn("_share", F.col("_size") / F.col("_total"))
    quantum = F.col("_share") * (sequence_tokens * window_sequences)
    slices = (queued.join(sizes.select("source", "_base", quantum.alias("_quantum")), "source")
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(sequence_tokens).cast("long"))))
              .withColumn("length", F.least(F.lit(sequence_tokens).cast("long"), F.col("n_tokens") - F.col("start")))
              .withColumn("_sent", F.col("_before") - F.col("_base") + F.col("start"))
              .select("_row", "source", "start", "length", "_sent",
                      F.ceil((F.col("_sent") + F.col("length")) / F.col("_quantum")).alias("_round")))
    return (running_total(slices, ["_round", "source", "_sent"], "length", "position")
            .select("_row", "start", "length", "position"))


def pack(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", source: str = "source",
         sequence_tokens: int = 1024, window_sequences: int = 64, end_id: int = 0,
         shares: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents into sequences of ``sequence_tokens`` tokens, mixed by source.

    Each document is tokenized whole and ends with ``end_id``. Every sequence but the last is
    full. Returns one row per piece: the key, start (tokens of the document before it),
    length, ids_crc32 (CRC-32 of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (in the sequence) and ids (binary, the same numbers).

    A null or empty text is the end token alone; a null source is a queue like any other.
    Rows that repeat a key are packed like different documents. An empty table gives no
    pieces. Only the key, text and source columns are read, so others may have any name.
    """
    docs = checkpointed(tokenized(documents, vocabulary, end_id, key, text, source))
    slices = schedule(docs.select("_row", "source", "n_tokens"), sequence_tokens, window_sequences, shares)
    placed = slices.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "position"))).alias("slices"))
    joined = docs.select("_row", "key", "n_tokens", "ids").join(placed, "_row").select("key", "n_tokens", "ids", "slices")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 512):
                yield _pieces(batch.slice(i, 512), key, sequence_tokens)

    schema = joined.select(F.col("key").alias(key)).schema
    for part in PIECES.split(", "):
        schema = schema.add(*part.split(" "))
    return joined.mapInArrow(cut, schema.add("ids", "binary"))


def _pieces(batch: pa.RecordBatch, key: str, sequence_tokens: int) -> pa.RecordBatch:
    """Cut each document's slices where a sequence ends."""
    owner, columns, ids = [], [[] for _ in range(6)], []
    for i, (n, raw, slices) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("n_tokens", "ids", "slices")), strict=True)):
        values = np.frombuffer(raw, np.uint16 if len(raw) == 2 * n else np.uint32).astype("<u4")
        for s in slices:
            start, end, at = s["start"], s["start"] + s["length"], s["position"]
            while start < end:
                sequence, offset = divmod(at, sequence_tokens)
                length = min(end - start, sequence_tokens - offset)
                piece = values[start:start + length].tobytes()
                owner.append(i)
                ids.append(piece)
                for column, value in zip(columns, (start, length, zlib.crc32(piece), n, sequence, offset), strict=True):
                    column.append(value)
                start, at = start + length, at + length
    names = [key, *(p.split(" ")[0] for p in PIECES.split(", ")), "ids"]
    return pa.RecordBatch.from_arrays(
        [batch.column("key").take(pa.array(owner, pa.int64())), *(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())], names)
