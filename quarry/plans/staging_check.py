"""Staging reconciliation: which shows of the topic are missing or outdated in staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import read_parquet_table
from quarry.streaming.shows import SHOW_COLUMNS, decode_show_messages, staging_rows

_COMPARED = [c for c in SHOW_COLUMNS if c not in ("rowid", "id")]


def staging_reconciliation(staging: DataFrame, messages: DataFrame) -> DataFrame:
    """Each staged row, and each id that only messages have, with its status.

    ``current`` rows equal the newest valid message of their id, ``outdated`` ones differ in
    the columns that ``changed`` lists, ``never_sent`` ids have no valid message and
    ``not_staged`` ones no staged row. The newest message has the latest timestamp, then the
    highest topic, partition and offset. Values are compared in the staging table's layout.
    """
    place = ["timestamp", "topic", "partition", "offset"]
    valid = decode_show_messages(messages, "timestamp").where("status = 'valid'")
    newest = staging_rows(valid, *place).groupBy("id").agg(F.max(F.struct(*place, *_COMPARED)).alias("sent"))
    staged = staging.select("id", F.struct("rowid", *_COMPARED).alias("staged"))
    both = staged.join(newest, "id", "full")
    differs = [F.when(~F.col(f"staged.{c}").eqNullSafe(F.col(f"sent.{c}")), F.lit(c)) for c in _COMPARED]
    changed = F.concat_ws(",", *differs)
    status = F.when(F.col("sent").isNull(), "never_sent").when(F.col("staged").isNull(), "not_staged").when(changed != "", "outdated").otherwise("current")
    return both.select(
        F.col("staged.rowid").cast("long").alias("rowid"), F.col("id").cast("long").alias("id"), status.alias("status"),
        F.when(status == "outdated", changed).alias("changed"),
    )


def staging_reconciliation_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return staging_reconciliation(*(read_parquet_table(spark, folder, name) for name in ("show_staging", "show_messages")))
