"""Physical plans: pruned and filtered scans, fused top-k, no Python in batch analyses,
one scan per single-pass statistic, no forced broadcasts."""

from __future__ import annotations

import re

import pytest

from helpers import data_dir
from quarry.plans import books, matches, movies, sales
from quarry.sources.files import read_parquet_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet", plan))


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = _plan(books.books_after_year(read_parquet_table(spark, folder, "books")))
    assert "PushedFilters: [IsNotNull(year), GreaterThan(year,2000)]" in plan
    assert "ReadSchema: struct<title:string,author:string,year:int>" in plan
    plan = _plan(sales.product_pair_counts_from_tables(spark, folder))
    assert "ReadSchema: struct<order_number:bigint,product:string>" in plan


def test_top_k_is_fused(spark, folder):
    lines = read_parquet_table(spark, folder, "order_lines")
    assert "TakeOrderedAndProject" in _plan(sales.top_products_by_revenue(lines))
    assert "TakeOrderedAndProject" in _plan(matches.top_grounds_from_tables(spark, folder))


def test_single_pass_statistics(spark, folder):
    for run in (matches.team_ground_performance_from_tables, matches.opponent_counts_from_tables, matches.head_to_head_records_from_tables):
        plan = _plan(run(spark, folder))
        assert "Join" not in plan.replace("BroadcastExchange", "")
    lines = read_parquet_table(spark, folder, "order_lines")
    assert _scans(_plan(sales.order_amount_stats(lines))) == 1


def test_aggregate_before_dimension_join(spark, folder):
    plan = _plan(movies.genre_avg_ratings(read_parquet_table(spark, folder, "movies"), read_parquet_table(spark, folder, "movie_ratings")))
    # The ratings side is aggregated per movie (a partial aggregate below the join).
    join_at = plan.find("Join")
    assert join_at > 0 and "HashAggregate" in plan[join_at:]


def test_no_broadcast_is_forced(spark, folder):
    m = read_parquet_table(spark, folder, "movies")
    r = read_parquet_table(spark, folder, "movie_ratings")
    logical = movies.top_rated_movies(m, r)._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in logical and "GlobalLimit 10" in logical


def test_user_rating_streaks(spark):
    from quarry.plans.movies import user_rating_streaks

    day = 86_400
    first = 1_577_664_000  # 30 December 2019, 00:00 UTC
    times = [first, first + day, first + 2 * day - 1, first + 2 * day, first + 6 * day]
    rows = [(1, t) for t in times] + [(2, first + 5)]
    found = user_rating_streaks(spark.createDataFrame(rows, "user_id long, rated_at long")).collect()
    assert {r.user_id: r.streak_days for r in found} == {1: 3, 2: 1}


def test_amounts_keep_every_decimal(spark):
    from quarry.functions.numeric import exact_amount, rounded_double

    row = spark.createDataFrame([(1, 1.0049999)], "q int, p double").select(rounded_double(exact_amount("q", "p"))).first()
    assert row[0] == 1.0


def test_genre_ratings_are_dealt_by_user(spark, monkeypatch):
    monkeypatch.setattr(movies, "_PART_ROWS", 50)
    catalogue = spark.createDataFrame([(1, "A", "a|b"), (2, "B", "b|b"), (3, "C", None)], "movie_id long, title string, genres string")
    rows = [(u % 40, 1 + u % 3, float(u % 5), 0) for u in range(390)] + [(None, 1, None, 0)] * 10
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    found = movies.genre_ratings_per_year(catalogue, ratings)
    assert "hashpartitioning(user_id" in (plan := found._jdf.queryExecution().toString()) and ", 8), REPARTITION_BY_NUM" in plan
    tokens = {1: ["a", "b"], 2: ["b", "b"], 3: []}
    for row in found.collect():
        own = [(u, r) for u, m, r, _ in rows for g in tokens[m] if g == row.genre]
        rated = [r for _, r in own if r is not None]
        assert (row.year, row.rating_count, row.user_count) == (1970, len(own), len({u for u, _ in own} - {None}))
        assert abs(row.avg_rating - sum(rated) / len(rated)) < 1e-12
