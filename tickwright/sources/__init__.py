"""Sources and sinks: Parquet tables, JDBC, the vendor fetch job and table writers."""

from tickwright.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
