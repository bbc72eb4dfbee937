"""Every version of each show that its topic brought, with the time for which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.files import read_parquet_table
from quarry.streaming.shows import SHOW_COLUMNS, decode_show_messages

#: What makes a version; a new row number alone does not.
_FACTS = [c for c in SHOW_COLUMNS if c not in ("rowid", "id")]


def show_version_history(messages: DataFrame) -> DataFrame:
    """One row per version of a show, from the valid messages in order of their timestamps.

    A message starts a version when any field but the row number differs from the message
    before it, NULLs being equal. ``valid_to`` is the start of the next version, NULL for the
    latest. Messages of one show meet in one task, sorted with spilling, so a show that is
    resent very often costs time but no memory.
    """
    valid = decode_show_messages(messages, "timestamp").where("status = 'valid'")
    order = Window.partitionBy("id").orderBy("timestamp", "topic", "partition", "offset")
    facts = F.struct(*_FACTS)
    versions = valid.withColumn("before", F.lag(facts).over(order)).where(F.col("before").isNull() | ~facts.eqNullSafe(F.col("before")))
    return versions.select(
        "id", F.row_number().over(order).alias("version"), *_FACTS,
        F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(order).alias("valid_to"),
    )


def show_version_history_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return show_version_history(read_parquet_table(spark, folder, "show_messages"))
