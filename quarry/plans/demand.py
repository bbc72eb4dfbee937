"""Product demand: units expected per product and day, from the weekdays of recent weeks."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.temporal import utc_date
from quarry.plans.sales import order_time
from quarry.session import scratch_path, stored
from quarry.sources.files import read_parquet_table


def daily_demand(order_lines: DataFrame) -> DataFrame:
    """Units per product and UTC day with lines; lines without product, quantity or valid date are skipped."""
    lines = order_lines.select("product", utc_date(order_time()).alias("day"), F.col("quantity").cast("long").alias("units"))
    return lines.dropna().groupBy("product", "day").agg(F.sum("units").alias("units"))


def _each_day(first: dt.date, days: int) -> list[dt.date]:
    return [first + dt.timedelta(i) for i in range(days)]


def forecast_demand(demand: DataFrame, start: dt.date, *, horizon: int = 28, weeks: int = 12, prior: float = 12.0) -> DataFrame:
    """Predicted units of every product for ``horizon`` days from ``start``, learned from the days before.

    A day gets the product's mean demand on that weekday over the last ``weeks`` weeks, pulled
    towards its mean over all those days as if ``prior`` more such days had shown that mean.
    Days without lines count as zero demand. Predictions are never negative.
    """
    known = demand.where(F.col("day") < F.lit(start))
    first = known.agg(F.min("day")).first()[0]
    window = 0 if first is None else min((start - first).days, 7 * weeks)
    recent = F.col("day") >= F.lit(start - dt.timedelta(window))
    counts = [0] * 7
    for day in _each_day(start - dt.timedelta(window), window):
        counts[day.weekday()] += 1

    def units(weekday: int | None) -> Column:
        wanted = recent if weekday is None else recent & (F.weekday("day") == weekday)
        return F.coalesce(F.sum(F.when(wanted, F.col("units"))), F.lit(0))

    mean = units(None) / max(window, 1)
    expected = F.array(*[F.greatest((units(w) + prior * mean) / (n + prior), F.lit(0.0)) for w, n in enumerate(counts)])
    days = F.explode(F.array(*[F.lit(day) for day in _each_day(start, horizon)]))
    products = known.groupBy("product").agg(expected.alias("expected")).select("product", "expected", days.alias("day"))
    return products.select("product", "day", F.get("expected", F.weekday("day")).alias("predicted_units"))


def withheld_demand_errors(demand: DataFrame, end: dt.date, *, days: int = 28) -> DataFrame:
    """One row: root mean square errors over the ``days`` before ``end``, withheld from learning,
    of the forecast and of repeating each weekday of the last week before them."""
    start = end - dt.timedelta(days)
    past = demand.where(F.col("day") < F.lit(end))
    grid = past.select("product").distinct().select("product", F.explode(F.array(*[F.lit(d) for d in _each_day(start, days)])).alias("day"))
    weekday = F.weekday("day").alias("weekday")
    last_week = past.where((F.col("day") < F.lit(start)) & (F.col("day") >= F.lit(start - dt.timedelta(7)))).select("product", weekday, F.col("units").alias("repeated"))
    known = grid.withColumn("weekday", weekday).join(past, ["product", "day"], "left").join(last_week, ["product", "weekday"], "left")
    known = known.join(forecast_demand(past, start, horizon=days), ["product", "day"], "left")
    errors = [F.sqrt(F.avg((F.coalesce("units", F.lit(0)) - F.coalesce(c, F.lit(0))) ** 2)) for c in ("predicted_units", "repeated")]
    return known.agg(errors[0].alias("forecast_error"), errors[1].alias("repeated_week_error"))


@dataclass
class DemandForecast:
    forecast: DataFrame
    errors: DataFrame


def demand_forecast_job(order_lines: DataFrame, path: str) -> DemandForecast:
    """Forecast 28 days from the last day in the data, which may be cut short and isn't learned from.

    The errors on the 28 days before it are stored under ``path`` beside the forecast.
    """
    spark = order_lines.sparkSession
    demand = stored(daily_demand(order_lines), "daily-demand")
    last = demand.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    withheld_demand_errors(demand, last).write.parquet(f"{path}/errors")
    forecast_demand(demand, last).write.parquet(f"{path}/forecast")
    return DemandForecast(spark.read.parquet(f"{path}/forecast"), spark.read.parquet(f"{path}/errors"))


def product_demand_forecast_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return demand_forecast_job(read_parquet_table(spark, folder, "order_lines"), scratch_path(spark, "demand")).forecast
