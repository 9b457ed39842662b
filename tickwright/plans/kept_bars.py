"""Latest bars kept between runs, so that a load computes only what it changes.

The kept table has the latest bar of every symbol and day, what decided that it is the latest,
and its position in the symbol's series, counted from 1. Averages and returns look back over a
few bars only. From the first day that a load adds or restates, a symbol is therefore computed
again from that day on, with just the bars before it that the windows reach; positions find
those without sorting the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators.bars import enrich

DECIDING = ("payload_time", "source_response_id", "entry_pos")
VALUES = ("open_price", "high_price", "low_price", "close_price", "trade_volume")
KEPT_COLUMNS = ("symbol", "date", *DECIDING, *VALUES, "position")


def numbered(bars: DataFrame, window: int) -> DataFrame:
    """Whole series with metrics, windows and positions."""
    series = Window.partitionBy("symbol").orderBy("date")
    return enrich(bars, window).withColumn("position", F.row_number().over(series))


def merged(kept: DataFrame, fresh: DataFrame) -> DataFrame:
    """Kept bars and a load's latest bars in one table.

    ``changed`` marks days that are new or whose values differ; a bar that was only delivered
    again is not changed, though it now counts as coming from the later delivery.
    """
    def bars(rows: DataFrame, name: str) -> DataFrame:
        position = ["position"] if "position" in rows.columns else []
        return rows.select("symbol", "date", *position, F.struct(*DECIDING, *VALUES).alias(name))

    def values(name: str):
        return F.struct(*(F.col(f"{name}.{v}") for v in VALUES))

    both = (bars(kept, "old").join(bars(fresh, "new"), ["symbol", "date"], "full")
            .withColumn("bar", F.greatest("old", "new")))
    return both.select("symbol", "date", "bar.*", "position",
                       (F.col("old").isNull() | ~values("old").eqNullSafe(values("bar"))).alias("changed"))


def first_changes(bars: DataFrame, new_stocks: DataFrame) -> DataFrame:
    """Per symbol, the day from which it must be computed again; symbols without changes are absent.

    New stocks start at their first bar: what they had before the dimension knew them never landed.
    """
    stocks = bars.join(new_stocks, "symbol", "left_semi").select("symbol", "date")
    return bars.where("changed").select("symbol", "date").union(stocks).groupBy("symbol").agg(F.min("date").alias("start"))


def recomputed(bars: DataFrame, starts: DataFrame, window: int) -> DataFrame:
    """Bars from each symbol's start on, with metrics, windows and positions."""
    dated = bars.drop("changed").join(starts, "symbol")
    earlier = dated.where("date < start").groupBy("symbol").agg(F.max("position").alias("earlier"))
    reached = (dated.join(earlier, "symbol", "left").withColumn("earlier", F.coalesce("earlier", F.lit(0)))
               .where((F.col("date") >= F.col("start")) | (F.col("position") > F.col("earlier") - window)))
    skipped = F.greatest(F.col("earlier") - window, F.lit(0))
    return (numbered(reached.drop("position"), window).withColumn("position", F.col("position") + skipped)
            .where("date >= start").drop("start", "earlier"))


def unchanged(bars: DataFrame, starts: DataFrame) -> DataFrame:
    """Kept bars that stay as they are: before their symbol's start, or of a symbol without one."""
    return bars.join(starts, "symbol", "left").where("start IS NULL OR date < start").drop("start")
