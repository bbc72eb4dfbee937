"""Structured Streaming stages.

* ``topic``   topic transports (Kafka, or Parquet files with the same envelope).
* ``shows``   the show ingest: CSV drop to topic, decoding, rejects, first record per
  id, outcome counts, appending new shows to staging, and the end-to-end chain.
* ``ratings`` running per-movie rating counts and means.
* ``runs``    runs of those stages over a folder of Parquet tables.
"""
