"""Running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.session import shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable copy in the session's shared checkpoint folder."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


def running_total(df: DataFrame, order_by: list[str], value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before each row, in ``order_by`` order.

    The rows are dealt out by range, so each partition holds a stretch of the order. Only one
    sum per partition reaches the driver. Rows that tie on every order column keep an
    arbitrary but fixed order. ``value`` is a long without nulls.
    """
    sorted_rows = checkpointed(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by))
    sums = (sorted_rows.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(value).alias("n")).orderBy("part").collect())
    ends = np.cumsum([r["n"] for r in sums])
    before = {r["part"]: int(e) - r["n"] for r, e in zip(sums, ends, strict=True)}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = before.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            values = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = start + np.cumsum(values)
            yield batch.append_column(out, pa.array(ends - values, pa.int64()))
            start = int(ends[-1]) if len(ends) else start

    schema = sorted_rows.select("*", F.lit(0).cast("long").alias(out)).schema
    return sorted_rows.mapInArrow(add, schema)
