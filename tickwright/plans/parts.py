"""A landing table split by symbol, in which an upsert replaces only the parts it touches.

Each write is a folder of its own with one subfolder per part: ``piece=<version>/part=<n>``.
A part is read from the newest finished write that holds it. An upsert therefore leaves the
files of all other parts alone, and one that stops half-way changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.plans.state import TableStore, version_label


@dataclass
class SymbolParts:
    """Rows by symbol, in a fixed number of parts; choose it so that a part is some 100 MB."""

    store: TableStore
    name: str = "landing_parts"
    parts: int = 64

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("symbol"), F.lit(self.parts)).cast("int")

    def current(self) -> dict[int, str]:
        """The folder that holds each part now."""
        folders = {}
        for piece in self.store.complete(self.name, "piece="):
            for part in self.store.folder_sizes(f"{self.name}/{piece}", "part="):
                folders[int(part.removeprefix("part="))] = f"{self.store.path(self.name)}/{piece}/{part}"
        return folders

    def read(self, parts: set[int] | None = None) -> DataFrame | None:
        """All rows, or those of some parts; None where there are none."""
        folders = [folder for part, folder in sorted(self.current().items()) if parts is None or part in parts]
        return self.store.spark.read.parquet(*folders) if folders else None

    def upsert(self, rows: DataFrame, symbols: DataFrame) -> None:
        """Replace all rows of the given symbols by ``rows`` and keep every other row.

        Only the numbers of the touched parts reach the driver. A symbol that had rows must
        still have some, which holds for bars: later deliveries change them or add more.
        """
        touched = {r[0] for r in symbols.select(self._part()).distinct().collect()}
        kept = self.read(touched)
        if kept is not None:
            rows = kept.join(symbols.select("symbol"), "symbol", "left_anti").select(*rows.columns).unionByName(rows)
        (rows.withColumn("part", self._part()).hint("rebalance", "part").write.partitionBy("part")
         .parquet(f"{self.store.path(self.name)}/piece={version_label()}"))
