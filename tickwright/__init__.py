"""tickwright: a Spark-native engine for daily market-price ELT and analytics.

The library turns raw vendor responses (daily price payloads, company overviews and
company profiles) into a star schema (stock dimension, calendar dimension, daily price
facts) with repeatable, insert-only loads, integrity checks and dashboard analytics.
Every step is a DataFrame transformation that Catalyst plans and Spark distributes.

Modules:
    functions   column expressions: numeral parsing, JSON canonical form, metrics, calendar parts
    sources     table readers, JDBC source and sink, the vendor fetch job, table writers
    operators   DataFrame -> DataFrame steps: payload parsing, windows, loads, checks, analytics
    plans       the composed jobs: transform, daily refresh, warehouse load, rebuilds
    streaming   the same jobs driven by Structured Streaming micro-batches
    jobs        one function per named query, taking (spark, data_dir)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs", "session", "schemas"]
