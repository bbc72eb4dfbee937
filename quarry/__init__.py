"""quarry: turn raw exports and message streams into clean, queryable results on Spark.

The package is a set of plain functions over ``DataFrame`` and ``Column``:

* ``quarry.sources``   readers and writers: CSV exports, catalog tables, JDBC tables.
* ``quarry.functions`` column expressions: lenient casts, score and date parsing,
  exact rounding, JSON and CSV codecs.
* ``quarry.operators`` reusable relational, data-quality and sketch operators.
* ``quarry.plans``     the analyses and whole jobs, one module per dataset.
* ``quarry.streaming`` topic transports and Structured Streaming ingest stages.

Everything stays lazy: analyses return DataFrames and callers choose the sink.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
