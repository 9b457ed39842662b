"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, with the column _share that was drawn of it.

    A row is in or out by the hash of its key, so the same rows come back each time. Labels
    must be few: the driver gets one count for each. Rows with a null label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    shares = [(r[0], min(1.0, per_label / r[1])) for r in rows.groupBy(label).count().collect()]
    if not shares:
        return rows.withColumn("_share", F.lit(1.0))
    share = F.create_map(*[F.lit(x) for pair in shares for x in pair])[F.col(label)]
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.withColumn("_share", share).where(draw < F.col("_share"))
