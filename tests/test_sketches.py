"""Estimates against exact answers computed by brute force on the same rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from quarry.plans import movies, shop
from quarry.sources.files import read_parquet_table


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_estimates_within_five_percent(spark, scale):
    folder = data_dir(scale)
    m = read_parquet_table(spark, folder, "movies")
    r = read_parquet_table(spark, folder, "movie_ratings")
    est = movies.approx_movie_user_counts(m, r).first()
    exact_movies = m.where("movie_id is not null").select("movie_id").distinct().count()
    exact_users = r.where("user_id is not null").select("user_id").distinct().count()
    assert abs(est.movie_count_estimate - exact_movies) <= 0.05 * exact_movies
    assert abs(est.user_count_estimate - exact_users) <= 0.05 * exact_users
    customers = read_parquet_table(spark, folder, "shop_customers")
    people = customers.where("customer_unique_id is not null").select("customer_unique_id").distinct().count()
    got = shop.approx_customer_count(customers).first().customer_count_estimate
    assert abs(got - people) <= 0.05 * people


def test_distinct_estimates_of_empty_input(spark):
    m = spark.createDataFrame([], "movie_id long, title string, genres string")
    r = spark.createDataFrame([], "user_id long, movie_id long, rating double, rated_at long")
    assert tuple(movies.approx_movie_user_counts(m, r).first()) == (0.0, 0.0)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_raters_per_movie(spark, scale):
    r = read_parquet_table(spark, data_dir(scale), "movie_ratings")
    got = {row.movie_id: (row.rating_count, row.distinct_users_estimate) for row in movies.approx_raters_per_movie(r).collect()}
    exact = {}
    for row in r.select("movie_id", "user_id").collect():
        rows, users = exact.setdefault(row.movie_id, [0, set()])
        exact[row.movie_id][0] += 1
        if row.user_id is not None:
            users.add(row.user_id)
    assert set(got) == set(exact)
    for movie, (rows, users) in exact.items():
        assert got[movie][0] == rows
        assert abs(got[movie][1] - len(users)) <= 0.05 * len(users)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_latency_quantiles_within_rank_error(spark, scale):
    orders = read_parquet_table(spark, data_dir(scale), "shop_orders")
    values = sorted(r.latency_seconds for r in shop.approval_latency(orders).where("latency_seconds is not null").collect())
    n = len(values)
    got = shop.approx_latency_quantiles(orders).first()
    assert got.n == n
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_latency_quantiles_of_no_latency(spark):
    orders = spark.createDataFrame([("o", "c", "s", "2017-01-01 00:00:00", None)], "order_id string, customer_id string, order_status string, purchased_at string, approved_at string")
    assert tuple(shop.approx_latency_quantiles(orders).first()) == (0, None, None, None)


def test_sketch_is_a_partial_aggregate(spark):
    r = read_parquet_table(spark, data_dir("odd"), "movie_ratings")
    plan = r.agg(F.approx_count_distinct("user_id", 0.01))._jdf.queryExecution().executedPlan().toString()
    assert "partial_approx_count_distinct" in plan


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_late_delivery_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    orders, customers = (read_parquet_table(spark, folder, n) for n in ("shop_orders", "shop_customers"))
    by_state = {}
    joined = shop.with_customers(orders, customers)
    days = joined.select(
        "customer_state",
        (shop.seconds_between(shop._ts(joined, "estimated_delivery_at"), shop._ts(joined, "delivered_customer_at")) / 86400.0).alias("d"),
    ).where("d is not null")
    for r in days.collect():
        by_state.setdefault(r.customer_state, []).append(r.d)
    got = {r.customer_state: r for r in shop.late_delivery_quantiles(orders, customers).collect()}
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state].delivered_count == n
        for q, value in ((0.5, got[state].p50_days), (0.9, got[state].p90_days)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - math.ceil(q * n)) for rank in ranks) <= max(1, 0.01 * n)
