"""Surrogate keys and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.session import shared_root


def dense_sequence(df: DataFrame, order_by: list[str], start: int, out: str) -> DataFrame:
    """Number the rows start, start+1, ... in ``order_by`` order, without one-task sorting.

    The rows are range-partitioned on the order columns; the driver receives only one
    count per shuffle partition, turns them into offsets, and each
    partition numbers its own rows. Equal inputs give equal numbers, whatever the
    partition boundaries turned out to be.
    """
    # The partition number is materialised (reliable checkpoint in the shared folder) so the
    # counts and the numbering see the same assignment of rows to partitions.
    shared_root(df.sparkSession)
    ranged = (df.repartitionByRange(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count("*").alias("n")).collect())
    offsets, running = [], start
    for part, n in counts:
        offsets.append((part, running))
        running += n
    pairs = F.array(*[F.struct(F.lit(p).cast("int").alias("_part"), F.lit(o).cast("bigint").alias("_offset"))
                      for p, o in (offsets or [(0, start)])])
    offset_df = df.sparkSession.range(1).select(F.inline(pairs))
    numbered = ranged.join(F.broadcast(offset_df), "_part")
    within = Window.partitionBy("_part").orderBy(*order_by)
    return (numbered.withColumn(out, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_part", "_offset"))


def duplicate_key_count(df: DataFrame, keys: list[str]) -> int:
    """Rows whose non-NULL key value occurs more than once."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    dup = df.where(cond).groupBy(*keys).count().where("count > 1")
    return dup.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail loudly when a key that must be unique repeats."""
    n = duplicate_key_count(df, keys)
    if n:
        raise ValueError(f"{what}: {n} rows share a value of ({', '.join(keys)})")
