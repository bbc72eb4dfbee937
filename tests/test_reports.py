"""Backlog, reconciliation, fair rankings, forecasts and charts, against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import compare_with_sql, data_dir
from quarry.plans import demand, fair_ranking, order_backlog, sales, sales_load
from quarry.plans.movies import MOVIE_RATINGS_SCHEMA
from quarry.session import scratch_path, scratch_table_name
from quarry.sources.files import read_parquet_table, write_csv
from quarry.streaming import charts


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sales_report_and_load(spark, scale):
    folder = data_dir(scale)
    export = scratch_path(spark, "order_lines")
    write_csv(read_parquet_table(spark, folder, "order_lines"), export)
    report = sales.sales_report_job(spark, export, scratch_table_name(spark, "amounts"))
    assert compare_with_sql(report.totals, folder, sales.SALES_REPORT_SQL) == []
    assert compare_with_sql(report.amounts, folder, sales.ORDER_AMOUNT_STATS_SQL) == []
    assert compare_with_sql(report.top_products, folder, sales.TOP_PRODUCTS_BY_REVENUE_SQL, ordered=True) == []

    tables = [scratch_table_name(spark, name) for name in ("lines", "bad_lines")]
    for _ in range(2):  # loading again changes nothing
        loaded = sales_load.order_lines_load_job(spark, export, *tables)
        assert compare_with_sql(loaded.lines, folder, sales_load.ORDER_LINES_LOAD_SQL) == []
        distinct = read_parquet_table(spark, folder, "order_lines").dropna("all").distinct().count()
        assert loaded.lines.count() + loaded.rejected.count() == distinct


def test_product_spellings_and_reasons(spark):
    day = "05/01/19 10:00"
    rows = [(1, day, "Dryer", 1, 2.0, "a"), (2, day, "Dryer ", 1, 2.0, "a"), (3, day, "dryer", 1, 2.0, "a"), (3, day, "dryer", 1, 2.0, "a"),
            (None, "never", "Dryer", None, 2.0, "a"), (4, "02/30/19 10:00", "dryer", 1, 2.0, "a"), (None,) * 6]
    checked = sales_load.check_order_lines(spark.createDataFrame(rows, sales.ORDER_LINES_SCHEMA))
    assert Counter(r.reason for r in checked.collect()) == {None: 3, "order_number": 1, "order_date": 1}
    assert {r["product"] for r in sales_load.unify_products(checked.where("reason is null")).collect()} == {"Dryer"}


def _when(text):
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "")) if text else None
    except ValueError:
        return None


def _backlog(orders):
    """The same counts day by day and order by order."""
    kept = []
    for o in orders:
        times = [_when(o[c]) for c in ("purchased_at", "approved_at", "delivered_carrier_at", "delivered_customer_at")]
        status = (o["order_status"] or "").strip(" ").lower()
        if times[0] and status not in ("canceled", "unavailable") and not (status == "delivered" and not times[3]):
            kept.append(times)
    first, last = (f(t[0] for t in kept).date() for f in (min, max))
    out = []
    for i in range((last - first).days + 1):
        midnight = dt.datetime.combine(first + dt.timedelta(i + 1), dt.time())
        counts = [0, 0, 0, 0]
        for times in kept:
            if times[0] < midnight:
                counts[max(step for step, t in enumerate(times) if t and t < midnight)] += 1
        out.append((first + dt.timedelta(i), *counts[:3]))
    return out


def test_open_order_backlog(spark):
    columns = ["order_id", "order_status", "purchased_at", "approved_at", "delivered_carrier_at", "delivered_customer_at"]
    rows = [
        ("a", "delivered", "2020-05-01 10:00:00", "2020-05-01 11:00:00", "2020-05-03 00:00:00", "2020-05-05 09:00:00"),
        ("b", "shipped", "2020-05-02 10:00:00", None, "2020-04-01 00:00:00", None),
        ("c", " Canceled", "2020-04-02 10:00:00", None, None, None),
        ("d", "delivered", "2020-04-02 10:00:00", None, None, "soon"),
        ("e", "created", "2020-05-08 23:59:59", "2020-05-09 00:00:00", None, None),
        ("f", "delivered", "2020-05-04 10:00:00", "2020-05-07 11:00:00", None, "2020-05-06 09:00:00"),
    ]
    own = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    got = sorted(map(tuple, order_backlog.open_order_backlog(own).collect()))
    assert got == _backlog(own.collect()) and len(got) == 8
    odd = read_parquet_table(spark, data_dir("odd"), "shop_orders").select([F.col(c).cast("string") for c in columns])
    assert sorted(map(tuple, order_backlog.open_order_backlog(odd).collect())) == _backlog(odd.collect())
    assert order_backlog.open_order_backlog(own.limit(0)).collect() == []


def test_fair_movie_ranking(spark):
    movies = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "movie_id long, title string")
    pair = spark.createDataFrame([(1, 1, 5.0, 0), (2, 2, 3.0, 0), (2, 2, 3.0, 0), (2, 9, 1.0, 0)], "user_id long, movie_id long, rating double, rated_at long")
    got = fair_ranking.fair_movie_ranking(movies, pair).collect()
    assert [(r.title, r.rating_count, round(r.adjusted_rating, 4)) for r in got] == [("A", 1, 4.1429), ("B", 1, 3.8571)]
    assert fair_ranking.fair_movie_ranking(movies, pair.limit(0)).collect() == []

    tables = [read_parquet_table(spark, data_dir("odd"), name) for name in ("movies", "movie_ratings")]
    known = {r.movie_id for r in tables[0].collect()}
    latest = {}
    for r in tables[1].collect():
        if r.movie_id in known:
            latest[r.user_id, r.movie_id] = max(latest.get((r.user_id, r.movie_id), (-1, -1)), (r.rated_at, r.rating))
    users, items = ({x: i for i, x in enumerate(sorted({k[side] for k in latest}))} for side in (0, 1))
    matrix, y = np.zeros((len(latest), len(users) + len(items))), np.array([v[1] for v in latest.values()], float)
    for row, (user, movie) in enumerate(latest):
        matrix[row, users[user]] = matrix[row, len(users) + items[movie]] = 1
    exact = np.linalg.solve(matrix.T @ matrix + 5 * np.eye(matrix.shape[1]), matrix.T @ (y - y.mean()))[len(users):] + y.mean()
    got = fair_ranking.fair_movie_ranking(*tables).collect()
    assert {r.movie_id for r in got} == set(items)
    assert all(abs(r.adjusted_rating - exact[items[r.movie_id]]) < 1e-5 for r in got)
    # Rounding must not keep the steps from ending, and the result is the same over many tiles.
    fine = fair_ranking.fair_movie_ranking(*tables, tolerance=1e-10, tile_links=50).collect()
    assert all(abs(r.adjusted_rating - exact[items[r.movie_id]]) < 1e-9 for r in fine) and len(fine) == len(got)


def test_demand_forecast(spark, scratch):
    lines = read_parquet_table(spark, data_dir("sf0.01"), "order_lines")
    result = demand.demand_forecast_job(lines, scratch)
    errors = result.errors.first()
    assert errors.forecast_error <= 0.9 * errors.repeated_week_error
    units = demand.daily_demand(lines)
    last = units.agg(F.max("day")).first()[0]
    rows = result.forecast.collect()
    products = {r["product"] for r in units.where(F.col("day") < F.lit(last)).collect()}
    assert sorted((r["product"], r.day) for r in rows) == sorted((p, last + dt.timedelta(i)) for p in products for i in range(28))
    assert all(r.predicted_units >= 0 for r in rows)
    assert demand.demand_forecast_job(lines.limit(0), f"{scratch}-empty").forecast.collect() == []


def test_weekly_charts_take_late_ratings_and_resume(spark, scratch):
    folder = data_dir("odd")
    ratings, movies = (read_parquet_table(spark, folder, name) for name in ("movie_ratings", "movies"))
    stream_of = f"{scratch}/ratings"
    parts = ratings.randomSplit([1.0, 1.0], seed=3)
    parts[0].repartition(2).write.parquet(stream_of)
    stream = spark.readStream.schema(MOVIE_RATINGS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(stream_of)

    def charts_now():
        for _ in range(2):  # the second run finds nothing new
            charts.stream_weekly_charts(stream, f"{scratch}/out", f"{scratch}/ckpt", k=3).awaitTermination()
        return sorted(map(tuple, charts.read_weekly_charts(spark, f"{scratch}/out", movies).collect()))

    charts_now()
    parts[1].coalesce(1).write.mode("append").parquet(stream_of)
    raters, titles = defaultdict(set), {r.movie_id: r.title for r in movies.collect()}
    for r in ratings.collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(r.rated_at // 86_400)
        raters[day - dt.timedelta(day.weekday()), r.movie_id].add(r.user_id)
    weeks = defaultdict(list)
    for (week, movie), who in raters.items():
        weeks[week].append((-len(who), movie))
    places = {(week, movie): i + 1 for week, rows in weeks.items() for i, (_, movie) in enumerate(sorted(rows)[:3])}
    want = [(week, rank, movie, titles.get(movie), len(raters[week, movie]), places.get((week - dt.timedelta(7), movie))) for (week, movie), rank in places.items()]
    assert charts_now() == sorted(want)
