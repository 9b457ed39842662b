"""Exact duplicate texts, found by a stream that never forgets a text.

A streaming aggregation keeps one entry per content digest: how many rows had it, which row
stays (the largest key) and which file holds that row's text. The entries live in RocksDB on
disk and have no watermark, so a copy is recognised however late it arrives, and a restart
goes on from the checkpoint. Equal digests are only a hit: before a row counts as a copy,
the full texts behind the digest are compared.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.session import new_run_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Without this, every store reserves megabytes ahead, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lowered and everything else as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def update_contents(stream: DataFrame, folder: str, key: str, text: str,
                    digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Feed new rows of a file stream to the state under ``folder``; return all contents so far.

    The result has one row per digest: digest, keep_id, file (the one that holds the row that
    stays) and group_size. Call it again with the same folder, and the next rows join the
    contents seen before; files already read are not read again.
    """
    spark = stream.sparkSession
    rows = stream.select(digest(ascii_lower(F.col(text))).alias("digest"), F.col(key).alias("key"),
                         F.col("_metadata.file_name").alias("file"))
    contents = rows.groupBy("digest").agg(F.max(F.struct("key", "file")).alias("last"), F.count("*").alias("group_size"))
    table = f"{folder}/contents"

    def write(batch: DataFrame, number: int) -> None:
        # A batch that runs again after a failure replaces its own folder.
        batch.write.mode("overwrite").parquet(f"{table}/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        query = (contents.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    batches = spark.read.schema(contents.schema.add("batch", "long")).option("basePath", table)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], contents.schema).select("digest", F.col("last.key").alias("keep_id"), F.col("last.file").alias("file"), "group_size")
    # Both values only grow, so the largest over all batches is the newest.
    newest = batches.parquet(table).groupBy("digest").agg(F.max("last").alias("last"), F.max("group_size").alias("group_size"))
    return newest.select("digest", F.col("last.key").alias("keep_id"), F.col("last.file").alias("file"), "group_size")


def exact_duplicates(documents: DataFrame, contents: DataFrame, key: str, text: str,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: the key, keep_id, group_size, kept and digest.

    ``contents`` comes from ``update_contents`` over the same rows. Texts are equal when they
    are the same bytes after lowering A-Z; the row with the largest key stays. Null counts as
    empty text. Rows that repeat the largest key are all marked as kept. The least and the
    greatest text of a digest are compared in full; where they differ, the digest is shared by
    different texts, and its rows are grouped by the texts themselves.
    """
    value = ascii_lower(F.col(text))
    rows = documents.select(F.col(key).alias("_key"), digest(value).alias("digest"))
    texts = documents.select(digest(value).alias("digest"), value.alias("text"))
    # One copy of a text at most leaves each task, so large groups are not gathered anywhere.
    shared = (texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
              .where(F.col("least") != F.col("greatest")).select("digest"))
    found = rows.join(contents.select("digest", "keep_id", "group_size"), "digest")
    if not shared.isEmpty():
        full = documents.select(F.col(key).alias("_key"), digest(value).alias("digest"), value.alias("text")).join(shared, "digest")
        groups = full.groupBy("digest", "text").agg(F.max("_key").alias("keep_id"), F.count("*").alias("group_size"))
        found = (found.join(shared, "digest", "left_anti")
                 .unionByName(full.join(groups, ["digest", "text"]).drop("text")))
    return found.select(F.col("_key").alias(key), "keep_id", "group_size", (F.col("_key") == F.col("keep_id")).alias("kept"), "digest")


def deduplicate_table(spark: SparkSession, documents: DataFrame, stream: DataFrame, key: str = "doc_id", text: str = "text",
                      digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``exact_duplicates`` of a whole table, its state kept in a new folder of the shared storage."""
    contents = update_contents(stream, new_run_dir(spark, "contents"), key, text, digest)
    return exact_duplicates(documents, contents, key, text, digest)
