"""Facts stored by calendar year, with the small pieces of daily loads merged.

Each append is a piece of its own, split by year inside: ``piece=<label>/year=<year>``. A
merge writes the rows of many small pieces as one new piece and first notes what it replaces.
The note counts once the new piece is complete, so a merge that stops half-way changes
nothing, and readers never see a row twice. Replaced files stay until an administrator
removes them, since a reader may still be using them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.plans.state import TableStore, unit_label

# Pieces of a year below this size are merged, into files of about this size.
PIECE_BYTES = 128 << 20


@dataclass
class YearlyFacts:
    """The fact table of a store, by year."""

    store: TableStore
    name: str = "facts_by_year"

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def append(self, facts: DataFrame, label: str | None = None) -> None:
        """Store rows under the year of their ``date_id``; the same label again replaces the piece."""
        year = F.floor(F.col("date_id") / 10_000).cast("int")
        # Rebalancing gathers a year's rows into few files, and splits a year that is large.
        (facts.withColumn("year", year).hint("rebalance", "year").write.mode("overwrite").partitionBy("year")
         .parquet(self._folder(label or unit_label())))

    def _folder(self, piece: str) -> str:
        return f"{self.store.path(self.name)}/piece={piece}"

    def pieces(self) -> dict[tuple[str, str], int]:
        """Bytes of every (piece, year folder) that holds current rows."""
        whole = self.store.complete(self.name, "piece=")
        notes = self.store.read(f"{self.name}_merged")
        replaced = set() if notes is None else {
            (r["replaced"], r["year"]) for r in notes.where(F.col("piece").isin(whole)).collect()}
        sizes = {(piece, year): size for piece in whole for year, size in self.store.folder_sizes(f"{self.name}/{piece}", "year=").items()}
        return {at: size for at, size in sizes.items() if at not in replaced}

    def _read(self, pieces: list[tuple[str, str]]) -> DataFrame:
        base = self.store.path(self.name)
        rows = self.spark.read.option("basePath", base).parquet(*(f"{base}/{piece}/{year}" for piece, year in pieces)).drop("piece")
        return rows.select("year", *(c for c in rows.columns if c != "year"))

    def read(self) -> DataFrame | None:
        """All facts with their year in front, or None before the first row. A filter on ``year`` prunes folders."""
        current = sorted(self.pieces())
        return self._read(current) if current else None

    def merge(self, piece_bytes: int = PIECE_BYTES) -> int:
        """Merge the small pieces of every year that has more than one; returns how many were replaced.

        Large pieces are left alone, so the work follows what was loaded since the last merge.
        """
        small: dict[str, list[str]] = {}
        sizes = self.pieces()
        for (piece, year), size in sizes.items():
            if size < piece_bytes:
                small.setdefault(year, []).append(piece)
        chosen = sorted((piece, year) for year, pieces in small.items() if len(pieces) > 1 for piece in pieces)
        if not chosen:
            return 0
        label = unit_label()
        self.store.append(f"{self.name}_merged", self.spark.createDataFrame(
            [(f"piece={label}", piece, year) for piece, year in chosen], "piece string, replaced string, year string"))
        files = sum(sizes[at] for at in chosen) // piece_bytes + len({year for _, year in chosen})
        (self._read(chosen).repartitionByRange(files, "year", "stock_id").sortWithinPartitions("year", "stock_id", "date_id")
         .write.partitionBy("year").parquet(self._folder(label)))
        return len(chosen)
