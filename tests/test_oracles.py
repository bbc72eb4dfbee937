"""Each batch analysis against its DuckDB reference SQL, on the small tables and the
table copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from helpers import compare_with_sql, data_dir
from quarry.plans import books, matches, movies, profiles, sales, shop, shows
from quarry.sources.files import read_parquet_table


def _t(spark, folder, name):
    return read_parquet_table(spark, folder, name)


CASES = {
    "books_after_year": (lambda s, f: books.books_after_year(_t(s, f, "books")), books.BOOKS_AFTER_YEAR_SQL),
    "best_books": (
        lambda s, f: books.best_books(_t(s, f, "books"), _t(s, f, "book_ratings"), _t(s, f, "book_users")),
        books.BEST_BOOKS_SQL,
    ),
    "user_age_segments": (lambda s, f: books.user_age_segments(_t(s, f, "book_users")), books.USER_AGE_SEGMENTS_SQL),
    "user_age_missing_counts": (books.user_age_missing_counts_from_tables, books.USER_AGE_MISSING_COUNTS_SQL),
    "book_rating_by_age_segment": (books.book_rating_by_age_segment_from_tables, books.BOOK_RATING_BY_AGE_SEGMENT_SQL),
    "publisher_rating_summary": (books.publisher_rating_summary_from_tables, books.PUBLISHER_RATING_SUMMARY_SQL),
    "top_products_by_revenue": (
        lambda s, f: sales.top_products_by_revenue(_t(s, f, "order_lines")),
        sales.TOP_PRODUCTS_BY_REVENUE_SQL,
    ),
    "order_amount_stats": (lambda s, f: sales.order_amount_stats(_t(s, f, "order_lines")), sales.ORDER_AMOUNT_STATS_SQL),
    "monthly_product_revenue": (sales.monthly_product_revenue_from_tables, sales.MONTHLY_PRODUCT_REVENUE_SQL),
    "product_pair_counts": (sales.product_pair_counts_from_tables, sales.PRODUCT_PAIR_COUNTS_SQL),
    "prepare_matches": (matches.prepare_matches_from_tables, matches.PREPARE_MATCHES_SQL),
    "wins_per_team": (matches.wins_per_team_from_tables, matches.WINS_PER_TEAM_SQL),
    "team_win_loss": (matches.team_win_loss_from_tables, matches.TEAM_WIN_LOSS_SQL),
    "opponent_counts": (matches.opponent_counts_from_tables, matches.OPPONENT_COUNTS_SQL),
    "top_grounds": (matches.top_grounds_from_tables, matches.TOP_GROUNDS_SQL),
    "team_ground_performance": (matches.team_ground_performance_from_tables, matches.TEAM_GROUND_PERFORMANCE_SQL),
    "matches_per_year": (matches.matches_per_year_from_tables, matches.MATCHES_PER_YEAR_SQL),
    "team_season_records": (matches.team_season_records_from_tables, matches.TEAM_SEASON_RECORDS_SQL),
    "head_to_head_records": (matches.head_to_head_records_from_tables, matches.HEAD_TO_HEAD_RECORDS_SQL),
    "movie_and_user_counts": (movies.movie_and_user_counts_from_tables, movies.MOVIE_AND_USER_COUNTS_SQL),
    "movie_avg_ratings": (lambda s, f: movies.movie_avg_ratings(_t(s, f, "movie_ratings")), movies.MOVIE_AVG_RATINGS_SQL),
    "top_rated_movies": (
        lambda s, f: movies.top_rated_movies(_t(s, f, "movies"), _t(s, f, "movie_ratings")),
        movies.TOP_RATED_MOVIES_SQL,
    ),
    "user_rating_activity": (
        lambda s, f: movies.user_rating_activity(_t(s, f, "movie_ratings")),
        movies.USER_RATING_ACTIVITY_SQL,
    ),
    "genre_avg_ratings": (
        lambda s, f: movies.genre_avg_ratings(_t(s, f, "movies"), _t(s, f, "movie_ratings")),
        movies.GENRE_AVG_RATINGS_SQL,
    ),
    "movie_genre_pairs": (movies.movie_genre_pairs_from_tables, movies.MOVIE_GENRE_PAIRS_SQL),
    "top_rated_movies_min_votes": (movies.top_rated_movies_min_votes_from_tables, movies.TOP_RATED_MOVIES_MIN_VOTES_SQL),
    "latest_movie_ratings": (movies.latest_movie_ratings_from_tables, movies.LATEST_MOVIE_RATINGS_SQL),
    "ratings_per_year": (movies.ratings_per_year_from_tables, movies.RATINGS_PER_YEAR_SQL),
    "describe_movie_ratings": (movies.describe_movie_ratings_from_tables, movies.DESCRIBE_MOVIE_RATINGS_SQL),
    "order_and_customer_counts": (shop.order_and_customer_counts_from_tables, shop.ORDER_AND_CUSTOMER_COUNTS_SQL),
    "order_status_distribution": (
        lambda s, f: shop.order_status_distribution(_t(s, f, "shop_orders")),
        shop.ORDER_STATUS_DISTRIBUTION_SQL,
    ),
    "approval_latency": (shop.approval_latency_from_tables, shop.APPROVAL_LATENCY_SQL),
    "avg_approval_latency": (
        lambda s, f: shop.avg_approval_latency_from_tables(s, f).select("order_count", "avg_seconds"),
        shop.AVG_APPROVAL_LATENCY_SQL,
    ),
    "top_cities": (lambda s, f: shop.top_cities(_t(s, f, "shop_orders"), _t(s, f, "shop_customers")), shop.TOP_CITIES_SQL),
    "top_state": (lambda s, f: shop.top_state(_t(s, f, "shop_orders"), _t(s, f, "shop_customers")), shop.TOP_STATE_SQL),
    "state_approval_latency": (shop.state_approval_latency_from_tables, shop.STATE_APPROVAL_LATENCY_SQL),
    "delivery_time_by_state": (shop.delivery_time_by_state_from_tables, shop.DELIVERY_TIME_BY_STATE_SQL),
    "repeat_customers": (shop.repeat_customers_from_tables, shop.REPEAT_CUSTOMERS_SQL),
    "clean_shows": (shows.clean_from_tables, shows.CLEAN_SHOWS_SQL),
    "shows_per_year": (shows.shows_per_year_from_tables, shows.SHOWS_PER_YEAR_SQL),
    "top_shows": (shows.top_shows_from_tables, shows.TOP_SHOWS_SQL),
    "platform_counts": (shows.platform_counts_from_tables, shows.PLATFORM_COUNTS_SQL),
    "top_shows_on_platform": (shows.top_shows_on_platform_from_tables, shows.TOP_SHOWS_ON_PLATFORM_SQL),
    "top_shows_on_all_platforms": (shows.top_shows_on_all_platforms_from_tables, shows.TOP_SHOWS_ON_ALL_PLATFORMS_SQL),
    "platform_overlap_counts": (shows.platform_overlap_counts_from_tables, shows.PLATFORM_OVERLAP_COUNTS_SQL),
    "revenue_by_city": (sales.revenue_by_city_from_tables, sales.REVENUE_BY_CITY_SQL),
    "hourly_order_counts": (sales.hourly_order_counts_from_tables, sales.HOURLY_ORDER_COUNTS_SQL),
    "rating_distribution": (movies.rating_distribution_from_tables, movies.RATING_DISTRIBUTION_SQL),
    "monthly_orders": (shop.monthly_orders_from_tables, shop.MONTHLY_ORDERS_SQL),
    "genre_ratings_per_year": (movies.genre_ratings_per_year_from_tables, movies.GENRE_RATINGS_PER_YEAR_SQL),
    "publisher_year_ratings": (books.publisher_year_ratings_from_tables, books.PUBLISHER_YEAR_RATINGS_SQL),
    "show_score_agreement": (shows.show_score_agreement_from_tables, shows.SHOW_SCORE_AGREEMENT_SQL),
    "customer_cohort_retention": (shop.customer_cohort_retention_from_tables, shop.CUSTOMER_COHORT_RETENTION_SQL),
    "rater_genre_affinity": (movies.rater_genre_affinity_from_tables, movies.RATER_GENRE_AFFINITY_SQL),
    "order_basket_sizes": (sales.order_basket_sizes_from_tables, sales.ORDER_BASKET_SIZES_SQL),
    "movie_release_years": (movies.movie_release_years_from_tables, movies.MOVIE_RELEASE_YEARS_SQL),
    "book_title_duplicates": (books.book_title_duplicates_from_tables, books.BOOK_TITLE_DUPLICATES_SQL),
    "rating_time_of_day": (movies.rating_time_of_day_from_tables, movies.RATING_TIME_OF_DAY_SQL),
    "state_monthly_order_share": (shop.state_monthly_order_share_from_tables, shop.STATE_MONTHLY_ORDER_SHARE_SQL),
    "broken_link_counts": (profiles.broken_link_counts_from_tables, profiles.BROKEN_LINK_COUNTS_SQL),
    "publisher_author_counts": (books.publisher_author_counts_from_tables, books.PUBLISHER_AUTHOR_COUNTS_SQL),
}

ORDERED = {"top_products_by_revenue", "top_grounds", "top_rated_movies", "top_rated_movies_min_votes", "top_cities"}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    run, sql = CASES[name]
    folder = data_dir(scale)
    problems = compare_with_sql(run(spark, folder), folder, sql, ordered=name in ORDERED)
    assert not problems, problems


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rankings_are_ordered(spark, scale):
    folder = data_dir(scale)
    activity = [r.rating_sum for r in movies.user_rating_activity(_t(spark, folder, "movie_ratings")).collect()]
    assert activity == sorted(activity, reverse=True)
    years = [r.year for r in matches.matches_per_year_from_tables(spark, folder).collect()]
    known = [y for y in years if y is not None]
    assert known == sorted(known, reverse=True) and (None not in years or years[-1] is None)
    ranked = [r.imdb for r in shows.top_shows_from_tables(spark, folder).collect()]
    assert ranked == sorted(ranked, reverse=True)
    best = [(r.avg_rating, r.latest_year) for r in books.best_books(
        _t(spark, folder, "books"), _t(spark, folder, "book_ratings"), _t(spark, folder, "book_users")).collect()]
    assert best == sorted(best, key=lambda x: (-x[0], x[1]))
