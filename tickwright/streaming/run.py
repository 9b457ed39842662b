"""Starting the streaming jobs.

Every job is ``readStream`` -> ``foreachBatch`` with a checkpoint in the store's folder.
``availableNow`` processes what has landed and stops; a scheduler (or a continuous
trigger) runs it again as new files land. Restarting with the same store and checkpoint
resumes after the last committed batch and replays an uncommitted one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwright.plans.state import TableStore
from tickwright.schemas import FACT_COLUMNS
from tickwright.streaming import jobs
from tickwright.streaming.sources import all_responses_stream, response_stream


def run_stream(stream: DataFrame, body: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True) -> None:
    """Run a foreachBatch job to completion (availableNow) and surface its failure."""
    writer = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming batch failed: {query.exception()}")


def checkpoint_of(store: TableStore, job: str) -> str:
    return f"{store.root}/_checkpoints/{job}"


def stage_payloads_stream(spark: SparkSession, folder: str, store: TableStore,
                          files_per_batch: int | None = None) -> DataFrame:
    """Stage daily-price responses as they land; returns the staged payload view."""
    stream = response_stream(spark, folder, "price_responses", files_per_batch)
    run_stream(stream, lambda df, e: jobs.stage_batch(store, df, jobs.batch_label(e)),
               checkpoint_of(store, "stage"))
    return jobs.staged_view(store)


def latest_bars_stream(spark: SparkSession, folder: str, store: TableStore,
                       files_per_batch: int | None = None) -> DataFrame:
    """Maintain the latest bar per symbol and day as responses land; returns the table."""
    stream = response_stream(spark, folder, "price_responses", files_per_batch)
    run_stream(stream, lambda df, e: jobs.latest_batch(store, df, e), checkpoint_of(store, "latest"))
    return jobs.latest_view(store)


def refresh_stream(spark: SparkSession, folder: str, store: TableStore, files_per_batch: int | None = None,
                   on_batch: Callable[[int], None] | None = None) -> DataFrame:
    """The daily refresh over the three response streams; returns landing with symbol.

    ``on_batch`` is called with each batch id before the batch's writes (for monitoring).
    """
    stream = all_responses_stream(spark, folder, files_per_batch)

    def body(df: DataFrame, epoch_id: int) -> None:
        if on_batch is not None:
            on_batch(epoch_id)
        jobs.refresh_batch(store, df, epoch_id)

    run_stream(stream, body, checkpoint_of(store, "refresh"))
    return jobs.landing_view(store).select("symbol", *FACT_COLUMNS)
