"""Running per-movie rating counts and means over a stream of ratings.

The streaming aggregate keeps, per movie, the number of rating rows and the sum of
ratings; nothing expires, so late rows and re-ratings count like any other. In update
mode each micro-batch emits only the movies whose figures changed, written to that
batch's folder; :func:`read_running_movie_averages` takes the latest row per movie, so
the sink never rewrites the whole result and a replayed batch overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.streaming.changes import changes_writer, read_changes


def running_movie_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    )


def _latest_totals(changes: DataFrame) -> DataFrame:
    """Each movie's totals as the last micro-batch that changed them left them."""
    totals = F.struct("rating_count", "rating_sum", "rated", "batch_id")
    latest = F.max_by(totals, F.col("batch_id")).alias("latest")
    return changes.groupBy("movie_id").agg(latest).select("movie_id", "latest.*")


def stream_movie_avg_ratings(
    ratings: DataFrame, output: str, checkpoint: str, available_now: bool = True, fold_every: int = 100
):
    """Start the running aggregate over a streaming ratings frame; returns the query."""
    sink = changes_writer(output, _latest_totals, fold_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    writer = (
        running_movie_totals(ratings)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_running_movie_averages(spark: SparkSession, output: str) -> DataFrame:
    """Current count and mean rating per movie from the stream's output folders."""
    return _latest_totals(read_changes(spark, output)).select(
        "movie_id", "rating_count", F.try_divide(F.col("rating_sum"), F.col("rated")).alias("avg_rating")
    )
