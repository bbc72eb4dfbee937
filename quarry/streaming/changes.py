"""Folders of changed rows, left by streams in update mode and folded from time to time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changes_writer(output: str, fold: Callable[[DataFrame], DataFrame], every: int = 100):
    """A foreachBatch sink that writes each micro-batch's changed rows to its own folder.

    One batch in ``every`` also takes in all rows written before, reduced by ``fold``, and
    starts a new generation, so readers never open more than ``every`` folders. A replayed
    batch rewrites its folder; earlier generations stay as they are.
    """
    root = output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        generation, place = divmod(batch_id, every)
        if generation and not place:
            earlier = batch.sparkSession.read.parquet(f"{root}/generation={generation - 1}").drop("batch")
            batch = fold(earlier.unionByName(batch))
        batch.write.mode("overwrite").parquet(f"{root}/generation={generation}/batch={batch_id}")

    return write


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """The changed rows of the newest generation, which holds all that is still current."""
    changes = spark.read.parquet(output)
    newest = changes.agg(F.max("generation")).first()[0]
    return changes.where(F.col("generation") == newest).drop("generation", "batch")
