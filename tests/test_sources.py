"""Readers and sinks: CSV round trips, catalog tables written twice, ORC partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir
from quarry.plans import books, matches, movies, sales, shop, shows
from quarry.sources import (
    CatalogTable,
    ensure_database,
    overwrite_table,
    read_csv_text,
    read_csv_typed,
    read_parquet_table,
    read_table,
    sql_over_views,
    write_csv,
    write_table,
)


def test_csv_round_trip_keeps_spaces_empty_and_null(spark, scratch):
    df = spark.createDataFrame(
        [(" padded ", "", None, 1), ("a;b", "x", "NULL", 2)], "a string, b string, c string, n int"
    )
    write_csv(df, f"{scratch}/csv", sep=";")
    back = read_csv_typed(spark, f"{scratch}/csv", "a string, b string, c string, n int", sep=";")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    text = read_csv_text(spark, f"{scratch}/csv", sep=";")
    assert dict(text.dtypes) == {"a": "string", "b": "string", "c": "string", "n": "string"}


def test_csv_sink_refuses_to_overwrite(spark, scratch):
    df = spark.range(3)
    write_csv(df, f"{scratch}/once")
    try:
        write_csv(df, f"{scratch}/once")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)
    else:
        raise AssertionError("the second write should fail")


def test_book_jobs_from_exports(spark, scratch):
    folder = data_dir("odd")
    for name in ("books", "book_users", "book_ratings"):
        write_csv(read_parquet_table(spark, folder, name), f"{scratch}/{name}", sep=";")
    after = books.books_after_year_job(spark, f"{scratch}/books")
    direct = books.books_after_year(read_parquet_table(spark, folder, "books"))
    assert sorted(map(tuple, after.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    best = books.best_books_job(spark, f"{scratch}/books", f"{scratch}/book_ratings", f"{scratch}/book_users")
    direct = books.best_books(*(read_parquet_table(spark, folder, n) for n in ("books", "book_ratings", "book_users")))
    assert best.collect() == direct.collect()
    ensure_database(spark, "seg_db", f"{scratch}/seg_db")
    for _ in range(2):  # overwriting twice leaves one copy
        result = books.user_age_segments_job(spark, f"{scratch}/book_users", "seg_db.segments")
    segments = result.segments
    assert segments.columns == ["user_id", "customer_location", "customer_age", "customer_category"]
    assert segments.count() == books.user_age_segments(read_parquet_table(spark, folder, "book_users")).count()
    plan = segments.where(F.col("customer_category") == "Minor")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "customer_category" in plan
    assert result.missing_counts.first().total_rows == read_parquet_table(spark, folder, "book_users").count()


def test_order_amounts_table_written_twice(spark, scratch):
    folder = data_dir("odd")
    write_csv(read_parquet_table(spark, folder, "order_lines"), f"{scratch}/lines")
    for _ in range(2):
        result = sales.order_amount_job(spark, f"{scratch}/lines", "order_amounts_twice")
    expected = sales.order_amount_stats(read_parquet_table(spark, folder, "order_lines"))
    assert result.stats.count() == expected.count()
    assert result.line_count.first()[0] == read_parquet_table(spark, folder, "order_lines").count()


def test_match_and_movie_reports(spark, scratch):
    folder = data_dir("odd")
    write_csv(read_parquet_table(spark, folder, "odi_matches"), f"{scratch}/matches")
    years = matches.match_report_job(spark, f"{scratch}/matches", f"{scratch}/match_out")
    assert years.collect() == matches.matches_per_year_from_tables(spark, folder).collect()
    for out in ("raw_null_profile", "raw_description", "wins_per_team", "team_win_loss", "opponent_counts", "top_grounds", "team_ground_performance"):
        assert spark.read.parquet(f"{scratch}/match_out/{out}").count() > 0
    for out, direct in (
        ("wins_per_team", matches.wins_per_team_from_tables),
        ("top_grounds", matches.top_grounds_from_tables),
        ("opponent_counts", matches.opponent_counts_from_tables),
        ("team_ground_performance", matches.team_ground_performance_from_tables),
    ):
        written = sorted(map(tuple, spark.read.parquet(f"{scratch}/match_out/{out}").collect()), key=str)
        assert written == sorted(map(tuple, direct(spark, folder).collect()), key=str), out
    write_csv(read_parquet_table(spark, folder, "movies"), f"{scratch}/movies")
    write_csv(read_parquet_table(spark, folder, "movie_ratings"), f"{scratch}/ratings")
    counts = movies.movie_report_job(spark, f"{scratch}/movies", f"{scratch}/ratings", f"{scratch}/movie_out")
    assert counts.collect() == movies.movie_and_user_counts_from_tables(spark, folder).collect()
    m, r = read_parquet_table(spark, folder, "movies"), read_parquet_table(spark, folder, "movie_ratings")
    for out, schema, direct in (
        ("movie_avg_ratings", "movie_id long, avg_rating double", movies.movie_avg_ratings(r)),
        ("top_rated_movies", "title string, avg_rating double", movies.top_rated_movies(m, r)),
        ("user_rating_activity", "user_id long, rating_sum double, rating_count long", movies.user_rating_activity(r)),
        ("genre_avg_ratings", "genre string, avg_rating double", movies.genre_avg_ratings(m, r)),
    ):
        back = read_csv_typed(spark, f"{scratch}/movie_out/{out}", schema)
        got = sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in back.collect()), key=str)
        want = sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in direct.collect()), key=str)
        assert got == want, out


def test_shop_report_inferred_types(spark, scratch):
    folder = data_dir("odd")
    write_csv(read_parquet_table(spark, folder, "shop_orders"), f"{scratch}/orders")
    write_csv(read_parquet_table(spark, folder, "shop_customers"), f"{scratch}/customers")
    ensure_database(spark, "shop_db", f"{scratch}/shop_db")
    report = shop.shop_report_job(spark, f"{scratch}/orders", f"{scratch}/customers", "shop_db")
    row = report.summary.first()
    direct_counts = shop.order_and_customer_counts_from_tables(spark, folder).first()
    direct_latency = shop.avg_approval_latency_from_tables(spark, folder).first()
    assert (row.order_count, row.customer_count) == (direct_counts.order_count, direct_counts.customer_count)
    assert (row.avg_seconds, row.readable) == (direct_latency.avg_seconds, direct_latency.readable)
    orders, customers = (read_parquet_table(spark, folder, n) for n in ("shop_orders", "shop_customers"))
    for table, direct in (
        (report.cities_table, shop.top_cities(orders, customers)),
        (report.state_table, shop.top_state(orders, customers)),
        (report.status_table, shop.order_status_distribution(orders)),
    ):
        assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_clean_job_keeps_definition(spark, scratch):
    folder = data_dir("odd")
    read_parquet_table(spark, folder, "show_staging").write.saveAsTable("staging_for_clean")
    target = CatalogTable("clean_for_clean")
    shows.clean_from_tables(spark, folder).limit(1).write.saveAsTable(target.name)
    spark.sql("ALTER TABLE clean_for_clean SET TBLPROPERTIES ('owner_team' = 'catalogue')")
    for _ in range(2):
        result = shows.clean_shows_job(spark, CatalogTable("staging_for_clean"), target)
    assert result.clean.schema == shows.CLEAN_SCHEMA
    assert result.clean.count() == shows.clean_from_tables(spark, folder).count()
    assert {r.column_name for r in result.type_report.collect()} == {"rowid", "id", "rottentomatoes", "isnetflix", "ishulu", "isprimevideo"}
    years = shows.show_rankings_job(spark, target, f"{scratch}/rank")
    assert years.count() == shows.shows_per_year_from_tables(spark, folder).count()
    overwrite_table(shows.clean_from_tables(spark, folder).limit(3), target)
    assert read_table(spark, target).count() == 3
    assert spark.sql("SHOW TBLPROPERTIES clean_for_clean ('owner_team')").first()["value"] == "catalogue"


def test_sql_over_views(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0)], "`Order Number` int, `Product Price` double")
    out = sql_over_views(spark, "SELECT `Order Number`, SUM(`Product Price`) AS total FROM lines GROUP BY 1", lines=df)
    assert [tuple(r) for r in out.collect()] == [(1, 5.0)]


def test_write_table_partitioned_orc(spark, scratch):
    ensure_database(spark, "orc_db", f"{scratch}/orc_db")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, band string")
    write_table(df, "orc_db.t", format="orc", partition_by=["band"])
    assert spark.table("orc_db.t").columns == ["n", "band"]
