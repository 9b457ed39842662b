"""Response tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Files count however late they arrive: a backfill may be older than the newest file by years.
OLDEST_FILE = "36500d"


def _status(spark: SparkSession, path: str):
    """The Hadoop file status of a path, or None where nothing exists."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def response_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream one response table of ``folder``.

    ``<name>.parquet`` may be a folder of files (each new file is picked up by a later
    micro-batch) or a single file, which then is the whole table. Only where neither exists,
    the files named ``<name>*.parquet`` directly in ``folder`` are streamed.
    """
    folder = folder.rstrip("/")
    status = _status(spark, f"{folder}/{name}.parquet")
    files = f"{name}*.parquet" if status is None else f"{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(f"{folder}/{files}").schema).option("maxFileAge", OLDEST_FILE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if status is not None and status.isDirectory():
        return reader.parquet(f"{folder}/{files}")
    return reader.option("pathGlobFilter", files).parquet(folder)


COMPANY_COLUMNS = ("response_id", "request_symbol", "http_status", "fetched_at", "body")


def all_responses_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The three response tables as one stream, tagged with their endpoint."""
    price = response_stream(spark, folder, "price_responses", files_per_batch).select(
        F.lit("price").alias("endpoint"), *COMPANY_COLUMNS, "output_size")
    parts = [price]
    for endpoint, name in (("overview", "overview_responses"), ("profile", "profile_responses")):
        parts.append(response_stream(spark, folder, name, files_per_batch).select(
            F.lit(endpoint).alias("endpoint"), *COMPANY_COLUMNS, F.lit(None).cast("string").alias("output_size")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
