"""Weekly movie charts: the most rated movies of every week, kept up to date by a stream.

A micro-batch files who rated what in which week, once each, and ranks the weeks again that it
touched, however old they are. Weeks without news are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.temporal import utc_date_from_epoch
from quarry.plans.movies import MOVIE_RATINGS_SCHEMA
from quarry.session import scratch_path
from quarry.sources.files import read_parquet_table, stream_parquet_table


def weekly_raters(ratings: DataFrame) -> DataFrame:
    """Who rated which movie in which UTC week (its Monday), once each."""
    week = F.date_trunc("week", utc_date_from_epoch("rated_at").cast("timestamp_ntz")).cast("date")
    return ratings.select(week.alias("week_start"), "movie_id", "user_id").dropna().distinct()


def rank_weeks(raters: DataFrame, k: int) -> DataFrame:
    """The ``k`` movies with the most raters of every week, ties to the smaller movie_id."""
    counts = raters.groupBy("week_start", "movie_id").agg(F.count_distinct("user_id").alias("raters"))
    order = Window.partitionBy("week_start").orderBy(F.desc("raters"), "movie_id")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def stream_weekly_charts(ratings: DataFrame, output: str, checkpoint: str, k: int = 10, available_now: bool = True):
    """Keep the charts under ``output`` while the stream of ratings runs.

    Each micro-batch has folders of its own, so one that is replayed writes the same again.
    """
    seen, charts = f"{output.rstrip('/')}/raters", f"{output.rstrip('/')}/charts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = f"{seen}/batch={batch_id}"
        weekly_raters(batch).repartition("week_start", F.pmod(F.xxhash64("user_id"), F.lit(16))).write.mode("overwrite").partitionBy("week_start").parquet(own)
        raters = spark.read.schema("movie_id long, user_id long, batch long, week_start date").parquet(seen)
        weeks = [r[0] for r in raters.where(F.col("batch") == batch_id).select("week_start").distinct().collect()]
        known = raters.where((F.col("batch") <= batch_id) & F.col("week_start").isin(weeks))
        rank_weeks(known, k).write.mode("overwrite").parquet(f"{charts}/batch={batch_id}")

    writer = ratings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_weekly_charts(spark: SparkSession, output: str, movies: DataFrame) -> DataFrame:
    """The newest chart of every week, with titles and each movie's rank in the week before.

    ``title`` is NULL for a movie missing in ``movies``, ``previous_rank`` for one that was
    not in the chart of the calendar week just before.
    """
    charts = spark.read.schema("week_start date, movie_id long, raters long, rank int, batch long").parquet(f"{output.rstrip('/')}/charts")
    newest = charts.groupBy("week_start").agg(F.max("batch").alias("batch"))
    current = charts.join(newest, ["week_start", "batch"]).drop("batch")
    before = current.select(F.date_add("week_start", 7).alias("week_start"), "movie_id", F.col("rank").alias("previous_rank"))
    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    joined = current.join(before, ["week_start", "movie_id"], "left").join(titles, "movie_id", "left")
    return joined.select("week_start", "rank", "movie_id", "title", "raters", "previous_rank")


def weekly_movie_charts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all rating files through the charts; a second run resumes and adds nothing."""
    output, checkpoint = scratch_path(spark, "charts"), scratch_path(spark, "ckpt-charts")
    ratings = stream_parquet_table(spark, folder, "movie_ratings", MOVIE_RATINGS_SCHEMA)
    for _ in range(2):
        query = stream_weekly_charts(ratings, output, checkpoint)
        query.awaitTermination()
    return read_weekly_charts(spark, output, read_parquet_table(spark, folder, "movies"))
