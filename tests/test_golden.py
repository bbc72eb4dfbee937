"""Small worked cases of each analysis, built in the test, with their exact answers."""

from __future__ import annotations

import pytest

from quarry.plans import books, matches, movies, sales, shop, shows

MATCH_SCHEMA = "scorecard string, team_1 string, team_2 string, winner string, margin string, ground string, match_date string"


@pytest.fixture()
def abc_matches(spark):
    rows = [
        ("ODI # 1", "A", "B", "A", "5 runs", "X", "Jan 5, 2001"),
        ("ODI # 2", "B", "A", "B", "3 wickets", "X", "Jan 6, 2001"),
        ("ODI # 3", "A", "C", "A", "1 run", "X", "Jan 7, 2002"),
        ("ODI # 4", "A", "B", "no result", None, "X", "Jan 8, 2002"),
    ]
    return matches.prepare_matches(spark.createDataFrame(rows, MATCH_SCHEMA))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_prepare_drops_missing_margin_and_reads_year(spark):
    rows = [
        ("1", "A", "B", "A", "", "G", "Jan 5-6, 1999"),
        ("2", "A", "B", "A", None, "G", "Jan 5, 1999"),
        ("3", "A", "B", "A", "1 run", "G", "unknown"),
        ("3", "A", "B", "A", "1 run", "G", "unknown"),
    ]
    got = _rows(matches.prepare_matches(spark.createDataFrame(rows, MATCH_SCHEMA)).select("scorecard", "year"))
    assert sorted(got) == [("1", 1999), ("3", None), ("3", None)]


def test_team_win_loss(abc_matches):
    assert _rows(matches.team_win_loss(abc_matches, "A")) == [("A", 3, 2, 66.67, 33.33)]
    # By default the most frequent first-side team is used: A.
    assert _rows(matches.team_win_loss(abc_matches)) == [("A", 3, 2, 66.67, 33.33)]
    assert _rows(matches.team_win_loss(abc_matches, "Z")) == [("Z", 0, 0, None, None)]


def test_opponent_counts(abc_matches):
    assert _rows(matches.opponent_counts(abc_matches, "A")) == [("B", 2)]
    both = sorted(_rows(matches.opponent_counts(abc_matches, "A", both_sides_only=False)))
    assert both == [("B", 2), ("C", 1)]


def test_team_ground_performance(abc_matches):
    got = sorted(_rows(matches.team_ground_performance(abc_matches)))
    assert got == [("A", "X", 3, 2, 66.67), ("B", "X", 2, 1, 50.0)]


def test_team_season_and_head_to_head(spark, abc_matches):
    seasons = sorted(_rows(matches.team_season_records(abc_matches)))
    assert seasons == [
        ("A", 2001, 2, 1, 50.0), ("A", 2002, 1, 1, 100.0), ("B", 2001, 2, 1, 50.0), ("C", 2002, 1, 0, 0.0)
    ]
    h2h = sorted(_rows(matches.head_to_head_records(abc_matches)))
    assert h2h == [("A", "B", 2, 1, 1), ("A", "C", 1, 1, 0)]
    same_side = spark.createDataFrame([("9", "A", "A", "A", "1 run", "X", "Jan 1, 2000")], MATCH_SCHEMA)
    assert _rows(matches.team_season_records(matches.prepare_matches(same_side))) == [("A", 2000, 1, 1, 100.0)]


def test_top_grounds_and_years(spark, abc_matches):
    assert _rows(matches.top_grounds(abc_matches)) == [("X", 3)]
    assert _rows(matches.matches_per_year(abc_matches)) == [(2002, 1), (2001, 2)]


def test_books_after_year(spark):
    df = spark.createDataFrame([("t1", "a", 2000), ("t2", None, 2001), ("t3", "c", None)], "title string, author string, year int")
    assert _rows(books.books_after_year(df)) == [("t2", None)]


def test_best_books(spark):
    b = spark.createDataFrame(
        [("1", "T", "a", 1990, "p"), ("2", "T", "a", 1995, "p"), ("3", "T", "a", 0, "p"), ("4", "U", "a", 2000, "p")],
        "isbn string, title string, author string, year int, publisher string",
    )
    r = spark.createDataFrame([(1, "1", 10), (1, "2", 0), (1, "3", 8), (2, "4", 7)], "user_id long, isbn string, rating int")
    u = spark.createDataFrame([(1, "x", "20")], "user_id long, location string, age string")
    assert _rows(books.best_books(b, r, u)) == [("T", 5.0, 1995)]


def test_user_age_segments_and_missing_counts(spark):
    ages = ["17", "18", "65", "66", "n/a", "NULL", None, " 33 ", "34.7"]
    users = spark.createDataFrame([(i, "L", a) for i, a in enumerate(ages)], "user_id long, location string, age string")
    got = _rows(books.user_age_segments(users).orderBy("user_id").select("customer_age", "customer_category"))
    assert got == [
        (17, "Minor"), (18, "Adult"), (65, "Adult"), (66, "Senior"), (None, "Senior"), (33, "Adult"), (34, "Adult")
    ]
    assert _rows(books.user_age_missing_counts(users)) == [(9, 1, 1, 1)]


def test_rating_summaries(spark):
    users = spark.createDataFrame([(1, "L", "20"), (2, "L", "70")], "user_id long, location string, age string")
    ratings = spark.createDataFrame(
        [(1, "a", 8), (1, "a", 8), (1, "b", 0), (2, "zz", 4), (3, "a", 9)], "user_id long, isbn string, rating int"
    )
    seg = sorted(_rows(books.book_rating_by_age_segment(users, ratings)))
    assert seg == [("Adult", 2, 1, 8.0), ("Senior", 1, 1, 4.0)]
    b = spark.createDataFrame([("a", "t", "x", 2000, "P"), ("b", "u", "x", 2000, None)], "isbn string, title string, author string, year int, publisher string")
    pub = sorted(_rows(books.publisher_rating_summary(b, ratings)), key=str)
    assert pub == sorted([("P", 3, 3, 25 / 3), (None, 1, 0, None)], key=str)


def test_order_amount_stats_and_revenue(spark):
    lines = spark.createDataFrame(
        [(1, "01/02/19 10:00", "p", 2, 3.5), (1, "01/02/19 10:00", "q", 1, 10.0), (None, "x", "p", 1, 1.0), (2, "13/45/19 10:00", "p", None, 1.0)],
        "order_number long, order_date string, product string, quantity int, price double",
    )
    assert sorted(_rows(sales.order_amount_stats(lines))) == [(1, 17.0, 7.0, 10.0), (2, None, None, None)]
    assert _rows(sales.top_products_by_revenue(lines)) == [("q", 10.0), ("p", 8.0)]
    assert sorted(_rows(sales.monthly_product_revenue(lines))) == [("2019-01", "p", 2, 7.0), ("2019-01", "q", 1, 10.0)]


def test_product_pairs_count_each_order_once(spark):
    lines = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "b"), (1, "c"), (2, "b"), (2, "a"), (3, "a"), (None, "a")], "order_number long, product string"
    )
    assert sorted(_rows(sales.product_pair_counts(lines))) == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


def test_movies(spark):
    m = spark.createDataFrame([(1, "M1", "a|b"), (2, "M2", "a"), (3, "M3", None)], "movie_id long, title string, genres string")
    r = spark.createDataFrame(
        [(1, 1, 5.0, 10), (2, 1, 5.0, 20), (2, 2, 1.0, 30), (2, 2, 1.0, 30), (2, 2, 1.0, 40), (9, 7, 4.0, 1)],
        "user_id long, movie_id long, rating double, rated_at long",
    )
    assert sorted(_rows(movies.genre_avg_ratings(m, r.where("movie_id != 2").union(spark.createDataFrame([(3, 2, 2.0, 1)], r.schema))))) == [("a", 4.0), ("b", 5.0)]
    activity = _rows(movies.user_rating_activity(r.where("user_id in (1, 2) and movie_id = 2 or user_id = 1")))
    assert activity == [(1, 5.0, 1), (2, 3.0, 3)]
    assert _rows(movies.top_rated_movies(m, r)) == [("M1", 5.0), ("M2", 1.0)]
    assert sorted(_rows(movies.latest_movie_ratings(r))) == [(1, 1, 5.0, 10), (2, 1, 5.0, 20), (2, 2, 1.0, 40), (9, 7, 4.0, 1)]
    assert _rows(movies.movie_genre_pairs(m.where("movie_id = 1"))) == [(1, "M1", 1, "a"), (1, "M1", 2, "b")]
    assert _rows(movies.movie_and_user_counts(m, r)) == [(3, 3)]


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "user_id long")
    m = spark.createDataFrame([(1, "x", None)], "movie_id long, title string, genres string")
    assert _rows(movies.movie_and_user_counts(m, df)) == [(1, 2)]


def test_approval_latency(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", "2017-01-01 00:00:00", "2017-01-02 01:01:01"),
            ("o2", "c1", "Delivered", "2017-01-01 00:00:00", "2016-12-31 22:58:20"),
            ("o3", "c2", "delivered", "2017-01-01 00:00:00", None),
        ],
        "order_id string, customer_id string, order_status string, purchased_at string, approved_at string",
    )
    lat = {r.order_id: r.latency_seconds for r in shop.approval_latency(orders).collect()}
    assert lat == {"o1": 90061, "o2": -3700, "o3": None}
    avg = _rows(shop.avg_approval_latency(orders))
    assert avg == [(2, 43180, "0 days, 11 hours, 59 minutes, 40 seconds")]
    assert sorted(_rows(shop.order_status_distribution(orders))) == [("Delivered", 1), ("delivered", 2)]


def test_clean_shows(spark):
    staging = spark.createDataFrame(
        [
            (1, 2, "A", 2000, "7+", "8.5/10", "87.9/100", 2, 0, 1),
            (2, 3, "B", 2001, "", "", "50/100", 1, 1, 1),
            (3, 4, "C", 2002, "", "78/100", "", 0, 0, 0),
            (4, 5_000_000_000, "D", 2003, "", "7/10", "", 1, 1, 1),
        ],
        "rowid long, id long, title string, year int, age string, imdb string, rottentomatoes string, isnetflix int, ishulu int, isprimevideo int",
    )
    clean = shows.clean_shows(staging)
    assert clean.schema == shows.CLEAN_SCHEMA
    assert _rows(clean) == [
        (1, 2, "A", 2000, "7+", 8.5, 87, True, False, True),
        (4, None, "D", 2003, "", 7.0, None, True, True, True),
    ]
    report = {r.column_name: (r.expected_type, r.actual_type, r.lost_values) for r in shows.staging_schema_check(staging).collect()}
    assert report == {
        "rowid": ("int", "bigint", 0),
        "id": ("int", "bigint", 1),
        "rottentomatoes": ("int", "double", 0),
        "isnetflix": ("boolean", "int", 0),
        "ishulu": ("boolean", "int", 0),
        "isprimevideo": ("boolean", "int", 0),
    }
    assert _rows(shows.top_shows_on_all_platforms(clean)) == [("D", 7.0, 2003)]
    assert sorted(_rows(shows.platform_counts(clean)), key=str) == [(True, 2)]


def test_latency_by_group_and_unknown_band(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "a", "2017-01-01 00:00:00", "2017-01-01 00:01:00"),
            ("o2", "c1", "a", "2017-01-01 00:00:00", "2017-01-01 00:03:00"),
            ("o3", "c2", "b", "2017-01-01 00:00:00", None),
        ],
        "order_id string, customer_id string, order_status string, purchased_at string, approved_at string",
    )
    got = sorted(_rows(shop.avg_approval_latency(orders, by=("order_status",))))
    assert got == [("a", 2, 120, "0 days, 0 hours, 2 minutes, 0 seconds"), ("b", 0, None, None)]
    users = spark.createDataFrame([(1, "L", "n/a"), (2, "L", "70")], "user_id long, location string, age string")
    bands = _rows(books.user_age_segments(users, unknown_label="Unknown").orderBy("user_id").select("customer_category"))
    assert bands == [("Unknown",), ("Senior",)]


def test_wins_per_team(abc_matches):
    # The match without a margin was dropped before.
    assert sorted(_rows(matches.wins_per_team(abc_matches))) == [("A", 2), ("B", 1)]


def test_movie_figures(spark):
    m = spark.createDataFrame([(1, "M1", "a"), (2, "M2", "a")], "movie_id long, title string, genres string")
    new_year_2001 = 978307200
    r = spark.createDataFrame(
        [(1, 1, 4.0, new_year_2001 - 1), (2, 1, 5.0, new_year_2001), (1, 2, 5.0, new_year_2001), (1, 2, 5.0, new_year_2001)],
        "user_id long, movie_id long, rating double, rated_at long",
    )
    assert sorted(_rows(movies.movie_avg_ratings(r).select("movie_id", "avg_rating"))) == [(1, 4.5), (2, 5.0)]
    years = {row[0]: row[1] for row in movies.ratings_per_year(r).collect()}
    assert years == {2000: 1, 2001: 3}


def test_places_with_most_orders(spark):
    orders = spark.createDataFrame(
        [(f"o{i}", c, "delivered", None, None) for i, c in enumerate(["c1", "c2", "c3", "c3", "gone"])],
        "order_id string, customer_id string, order_status string, purchased_at string, approved_at string",
    )
    customers = spark.createDataFrame(
        [("c1", "u1", "Y", "S1"), ("c2", "u2", "X", "S1"), ("c3", "u3", "Z", "S2")],
        "customer_id string, customer_unique_id string, customer_city string, customer_state string",
    )
    assert _rows(shop.top_cities(orders, customers)) == [("Z", 2), ("X", 1), ("Y", 1)]
    assert _rows(shop.top_state(orders, customers)) == [("S1", 2)]


def test_show_rankings_job_writes_six_outputs(spark, scratch):
    rows = [
        (1, 1, "All", 2000, "7+", 7.0, 50, True, True, True),
        (2, 2, "Netflix", 2000, "7+", 9.0, None, True, False, False),
        (3, 3, "Hulu", 2001, "", 8.0, 70, False, True, False),
        (4, 4, "Prime", 2001, None, 6.5, 10, False, False, True),
    ]
    name = f"clean_{abs(hash(scratch)) % 10**8}"
    spark.createDataFrame(rows, shows.CLEAN_SCHEMA).write.saveAsTable(name)
    assert sorted(_rows(shows.show_rankings_job(spark, name, scratch))) == [(2000, 2), (2001, 2)]
    stored = {
        "top_shows": [("Netflix", 9.0, 2000, "7+"), ("Hulu", 8.0, 2001, ""), ("All", 7.0, 2000, "7+"), ("Prime", 6.5, 2001, None)],
        "platform_counts": [(True, 2), (False, 2)],
        "top_shows_on_all_platforms": [("All", 7.0, 2000)],
        "top_shows_on_isnetflix": [("Netflix", 9.0, 2000), ("All", 7.0, 2000)],
        "top_shows_on_ishulu": [("Hulu", 8.0, 2001), ("All", 7.0, 2000)],
        "top_shows_on_isprimevideo": [("All", 7.0, 2000), ("Prime", 6.5, 2001)],
    }
    for output, want in stored.items():
        assert sorted(_rows(spark.read.parquet(f"{scratch}/{output}")), key=str) == sorted(want, key=str), output


def test_product_price_range(spark):
    lines = spark.createDataFrame([("a", 1.5), ("a", 2.0), ("a", 2.0), ("b", None), (None, 3.0)], "product string, price double")
    got = sorted(_rows(sales.product_price_range(lines)), key=str)
    assert got == sorted([("a", 3, 2, 1.5, 2.0), ("b", 1, 0, None, None), (None, 1, 1, 3.0, 3.0)], key=str)
