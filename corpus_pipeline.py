"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and writes its result, so a
stopped run can go on from the last finished stage. All stages but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import queries
from tickwright.llm.boilerplate_lines import without_shared_lines
from tickwright.llm.decontamination import remove_benchmark_passages
from tickwright.llm.near_duplicates import drop_near_duplicates
from tickwright.llm.packing import pack
from tickwright.llm.toxicity import toxicity
from tickwright.session import new_run_dir


def _counted(docs: DataFrame) -> DataFrame:
    """n_chars brought in line with a text that lost passages."""
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not closer to toxic examples than to clean ones."""
    examples = queries.toxic_examples(spark, docs, sf_dir)
    return docs.withColumn("_toxicity", toxicity(F.col("text"), examples)["score"]).where("_toxicity < 0.5").drop("_toxicity")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return _counted(without_shared_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same text."""
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _counted(remove_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of 1024-token sequences, with their token ids."""
    return pack(docs, queries.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("shared_lines", drop_shared_lines),
    ("near_duplicates", drop_near_copies),
    ("benchmark", cut_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
