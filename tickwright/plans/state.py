"""Where a refresh keeps its tables, and how it reads and appends them.

A table is a *base* DataFrame (for the warehouse: the stock dimension and facts loaded
before, read in place and never rewritten) plus *units* appended by runs. Each append
goes to its own folder ``<table>/unit=<label>`` with a label unique to the write, so a
write never touches rows written before it. Loads are insert-if-absent on natural keys,
so repeating a write after a failure (or a retried streaming batch) adds only what is
missing: files of a failed attempt are either uncommitted (ignored by readers) or
committed rows whose keys the retry then skips.

The landing table is different by design: each run replaces it as a whole, as a new
version that readers switch to once it is complete.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


# Errors of reading a folder that is missing or holds no files yet.
NO_FILES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def unit_label() -> str:
    """A new, unique label for one append (non-numeric, so it is read back as text)."""
    return "u" + uuid.uuid4().hex


def version_label() -> str:
    """A new version label; labels sort in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class TableStore:
    """Base DataFrames plus appended units under one root folder."""

    spark: SparkSession
    root: str
    bases: dict[str, DataFrame] = field(default_factory=dict)
    schemas: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def appended(self, name: str, columns: list[str] | None = None, exclude: str | None = None) -> DataFrame | None:
        """Rows appended to a table by earlier writes (all units but ``exclude``), or None."""
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException as e:
            if e.getCondition() not in NO_FILES:
                raise
            return None
        if exclude is not None:
            df = df.where(F.col("unit") != exclude)
        df = df.drop("unit")
        return df.select(*columns) if columns else df

    def read(self, name: str, exclude: str | None = None) -> DataFrame | None:
        """The table: its base (if any) plus every appended unit except ``exclude``."""
        base = self.bases.get(name)
        whole = self.complete(f"{name}_whole", "v=")
        if whole:
            return self._since(name, whole[-1], exclude)
        extra = self.appended(name, base.columns if base is not None else None, exclude)
        if base is None:
            return extra
        if extra is None:
            return base
        return base.unionByName(extra)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace base and units of an appended table; later appends add to the new rows.

        The units that the new version covers are noted first. The note counts only once the
        version is complete, so a stopped replacement leaves the table as it was.
        """
        version = version_label()
        covered = [(version, unit) for unit in self.units(name)]
        self.append(f"{name}_covered", self.spark.createDataFrame(covered, "version string, covered string"))
        rows.write.parquet(f"{self.path(name)}_whole/v={version}")

    def _since(self, name: str, version: str, exclude: str | None) -> DataFrame:
        """A replaced table: its newest whole version and the units appended after it."""
        whole = self.spark.read.parquet(f"{self.path(name)}_whole/{version}")
        notes = self.read(f"{name}_covered").where(F.col("version") == version.removeprefix("v="))
        later = self.read_units(name, self.units(name) - {r["covered"] for r in notes.collect()} - {exclude})
        return whole if later is None else whole.unionByName(later.select(*whole.columns))

    def append(self, name: str, rows: DataFrame, label: str | None = None) -> str:
        """Append rows as a unit; returns its label.

        A fixed ``label`` (such as a streaming batch id) makes the write repeatable: writing
        the same unit again replaces it, so a retried batch cannot leave duplicates.
        """
        label = label or unit_label()
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/unit={label}")
        self.schemas[(name, label)] = rows.schema
        return label

    def read_unit(self, name: str, label: str) -> DataFrame:
        """The rows one append wrote (an empty frame when it wrote none)."""
        try:
            return self.spark.read.parquet(f"{self.path(name)}/unit={label}")
        except AnalysisException as e:
            schema = self.schemas.get((name, label))
            if schema is None or e.getCondition() not in NO_FILES:
                raise
            return self.spark.createDataFrame([], schema)

    def overwrite(self, name: str, rows: DataFrame, version: str | None = None) -> None:
        """Replace a whole table (the landing table) by writing a new complete version.

        Versions are folders ``<table>/v=<label>`` with time-ordered labels; readers take the
        newest version whose write finished, so a reader never sees a half-written table and
        a run can read the previous version while writing the next.
        """
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/v={version or version_label()}")

    def units(self, name: str) -> set[str]:
        """Labels of the appends that finished."""
        return {folder.removeprefix("unit=") for folder in self.complete(name, "unit=")}

    def read_units(self, name: str, labels: set[str]) -> DataFrame | None:
        """The rows of several appends, or None when there are none."""
        rows = [self.read_unit(name, label) for label in sorted(labels)]
        return reduce(DataFrame.unionByName, rows) if rows else None

    def newest_version(self, name: str) -> str | None:
        """Label of the newest complete version of a table written with ``overwrite``."""
        versions = self.complete(name, "v=")
        return versions[-1].removeprefix("v=") if versions else None

    def complete(self, name: str, prefix: str) -> list[str]:
        """Folders of a table that start with ``prefix`` and whose write finished, sorted."""
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return []
        done = []
        for status in fs.listStatus(base):
            folder = status.getPath()
            if folder.getName().startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
                done.append(folder.getName())
        return sorted(done)

    def folder_sizes(self, name: str, prefix: str) -> dict[str, int]:
        """Bytes of each folder inside a table's folder whose name starts with ``prefix``."""
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = [status.getPath() for status in fs.listStatus(base)]
        return {f.getName(): fs.getContentSummary(f).getLength() for f in folders if f.getName().startswith(prefix)}

    def read_version(self, name: str, version: str | None) -> DataFrame | None:
        """One version of a table written with ``overwrite``, or None unless its write finished."""
        if version is None or f"v={version}" not in self.complete(name, "v="):
            return None
        return self.spark.read.parquet(f"{self.path(name)}/v={version}")

    def read_whole(self, name: str) -> DataFrame | None:
        """The newest complete version of a table written with ``overwrite``."""
        versions = self.complete(name, "v=")
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/{versions[-1]}")
