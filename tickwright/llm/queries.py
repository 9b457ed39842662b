"""The corpus operators with production settings, over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import language, secrets, toxicity
from tickwright.llm.boilerplate_lines import without_shared_lines
from tickwright.llm.chat_format import format_conversations, learned_text, turns_of
from tickwright.llm.decontamination import benchmark_hits
from tickwright.llm.exact_duplicates import deduplicate_table
from tickwright.llm.near_duplicates import near_duplicate_groups
from tickwright.llm.packing import pack
from tickwright.llm.page_text import main_text
from tickwright.llm.source_divergence import source_divergence
from tickwright.llm.token_alignment import align, with_link_counts
from tickwright.llm.token_counts import with_token_counts
from tickwright.streaming.sources import response_stream


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, sources mixed in proportion."""
    return pack(_table(spark, data_dir, "documents"), vocabulary()).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = with_token_counts(_table(spark, data_dir, "documents"), vocabulary())
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 3 bits apart."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, distance=3)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group size and surviving row of every document, texts compared without regard to A-Z case."""
    documents = _table(spark, data_dir, "documents")
    stream = response_stream(spark, data_dir, "documents")
    return deduplicate_table(spark, documents, stream).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_COPIES_SQL = """
WITH d AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM d
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark found in every document, by windows of ten words."""
    found = F.col("found")
    return (_table(spark, data_dir, "documents")
            .select("doc_id", benchmark_hits(F.col("text"), _table(spark, data_dir, "benchmark")).alias("found"))
            .select("doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"), F.size(found["items"]).cast("long").alias("n_items"),
                    F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"), (found["n_hit"] > 0).alias("contaminated")))


def _held_out() -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    trees = language.train(documents.where(~_held_out()))
    found = language.predicted_language(F.col("text"), trees)
    return (documents.select("doc_id", _held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known patterns, and all spans found."""
    documents = _table(spark, data_dir, "documents")
    found = documents.select("doc_id", secrets.secret_spans(F.col("text"), secrets.train(documents)).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def many(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", many("assign").alias("n_assign"), many("access").alias("n_access"), many("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxic_examples(spark: SparkSession, documents: DataFrame, data_dir: str) -> toxicity.Examples:
    """Labelled examples among the given documents, without the held-out fifth."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.train(documents, labels.where(~_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples."""
    documents = _table(spark, data_dir, "documents")
    found = toxicity.toxicity(F.col("text"), toxic_examples(spark, documents, data_dir))
    return (documents.select("doc_id", _held_out().alias("held_out"), found["score"].alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share, the fewer the longer the line, and how many it lost."""
    return without_shared_lines(_table(spark, data_dir, "documents"), removed="n_removed").select("doc_id", "text", "n_removed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document, and how typical their links are."""
    files = vocabulary(), vocabulary("piece_bpe_32k.model")
    written = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align(_table(spark, data_dir, "documents"), *files).withColumn("groups_sha256", written).drop("groups")
    return with_link_counts(aligned, *files)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every source of every language, its distance to the other sources and its 200 most typical terms."""
    return source_divergence(_table(spark, data_dir, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and sum up what the result says when it is read back."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (format_conversations(conversations).withColumn("turns", turns_of(F.col("formatted"))).withColumn("learned", learned_text(F.col("parts")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
