"""Command-line entry points for the whole jobs: ``python -m quarry <job> ...``.

Each job reads its inputs from the paths or tables given, writes its outputs, and
prints a short summary. Run under ``spark-submit`` to use a cluster; the session gets
the settings of :data:`quarry.session.RECOMMENDED_CONF`.
"""

from __future__ import annotations

import argparse
import os

from quarry.session import build_session


def _topic(args):
    from quarry.streaming.topic import FileTopic, KafkaTopic

    if args.bootstrap_servers:
        return KafkaTopic(bootstrap_servers=args.bootstrap_servers, name=args.topic)
    return FileTopic(path=args.topic_path, name=args.topic)


def _table(name: str, url: str | None, user: str | None, password_env: str | None, buckets: int | None = None):
    from quarry.sources.tables import BucketedTable, CatalogTable, JdbcTable

    if not url:
        return BucketedTable(name, buckets=buckets) if buckets else CatalogTable(name)
    props = {}
    if user:
        props["user"] = user
    if password_env:
        props["password"] = os.environ[password_env]
    return JdbcTable(url=url, table=name, properties=props)


def _ensure_database_of(spark, table: str) -> None:
    from quarry.sources.tables import ensure_database

    if "." in table:
        ensure_database(spark, table.split(".")[0])


def _run(args) -> None:
    spark = build_session(f"quarry-{args.job}")
    if args.job == "matches":
        from quarry.plans.matches import match_report_job

        match_report_job(spark, args.input, args.output).show()
    elif args.job == "books-after-year":
        from quarry.plans.books import books_after_year_job

        books_after_year_job(spark, args.books, args.year).write.mode("errorifexists").parquet(args.output)
    elif args.job == "best-books":
        from quarry.plans.books import best_books_job

        best_books_job(spark, args.books, args.ratings, args.users).write.mode("errorifexists").parquet(args.output)
    elif args.job == "reader-segments":
        from quarry.plans.books import user_age_segments_job

        _ensure_database_of(spark, args.table)
        user_age_segments_job(spark, args.users, args.table).missing_counts.show()
    elif args.job == "product-revenue":
        from quarry.plans.sales import revenue_ranking_job

        revenue_ranking_job(spark, args.input, args.k).show(truncate=False)
    elif args.job == "order-amounts":
        from quarry.plans.sales import order_amount_job

        _ensure_database_of(spark, args.table)
        order_amount_job(spark, args.input, args.table).line_count.show()
    elif args.job == "movies":
        from quarry.plans.movies import movie_report_job

        movie_report_job(spark, args.movies, args.ratings, args.output).show()
    elif args.job == "shop":
        from quarry.plans.shop import shop_report_job
        from quarry.sources.tables import ensure_database

        ensure_database(spark, args.database)
        shop_report_job(spark, args.orders, args.customers, args.database).summary.show(truncate=False)
    elif args.job == "publish-shows":
        from quarry.streaming.shows import publish_show_drop

        query = publish_show_drop(spark, args.drop, _topic(args), args.checkpoint, available_now=not args.continuous)
        query.awaitTermination()
    elif args.job == "ingest-shows":
        from quarry.streaming.shows import stream_topic_to_staging

        target = _table(args.target, args.jdbc_url, args.jdbc_user, args.jdbc_password_env, args.buckets)
        query = stream_topic_to_staging(
            spark, _topic(args), target, args.rejects, args.checkpoint, available_now=not args.continuous
        )
        query.awaitTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    jobs = p.add_subparsers(dest="job", required=True)

    j = jobs.add_parser("matches", help="match statistics from the raw match CSV export")
    j.add_argument("--input", required=True)
    j.add_argument("--output", required=True, help="folder for the prepared table and every statistic")

    j = jobs.add_parser("books-after-year", help="books published after a year, from the semicolon export")
    j.add_argument("--books", required=True)
    j.add_argument("--year", type=int, default=2000)
    j.add_argument("--output", required=True)

    j = jobs.add_parser("best-books", help="titles by mean rating, from the three semicolon exports")
    for name in ("books", "ratings", "users", "output"):
        j.add_argument(f"--{name}", required=True)

    j = jobs.add_parser("reader-segments", help="reader age bands stored as a partitioned ORC table")
    j.add_argument("--users", required=True)
    j.add_argument("--table", required=True, help="database.table to overwrite")

    j = jobs.add_parser("product-revenue", help="products ranked by revenue, from the sales export")
    j.add_argument("--input", required=True)
    j.add_argument("--k", type=int, default=10)

    j = jobs.add_parser("order-amounts", help="per-order amounts stored as a catalog table")
    j.add_argument("--input", required=True)
    j.add_argument("--table", required=True)

    j = jobs.add_parser("movies", help="movie means, top movies, rater activity and genre means as CSV")
    for name in ("movies", "ratings", "output"):
        j.add_argument(f"--{name}", required=True)

    j = jobs.add_parser("shop", help="order counts, status mix, approval latency and top places")
    for name in ("orders", "customers", "database"):
        j.add_argument(f"--{name}", required=True)

    for name, help_text in (
        ("publish-shows", "stream a folder of show CSV files into the topic"),
        ("ingest-shows", "stream the topic into the staging table"),
    ):
        j = jobs.add_parser(name, help=help_text)
        j.add_argument("--topic", default="shows")
        j.add_argument("--topic-path", help="folder of a file topic")
        j.add_argument("--bootstrap-servers", help="Kafka servers; the topic is then a Kafka topic")
        j.add_argument("--checkpoint", required=True)
        j.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
        if name == "publish-shows":
            j.add_argument("--drop", required=True, help="folder the CSV files arrive in")
        else:
            j.add_argument("--target", required=True, help="staging table name")
            j.add_argument("--buckets", type=int, help="buckets by id of the staging table, so that a late message rewrites one")
            j.add_argument("--rejects", required=True, help="folder for rejected messages")
            j.add_argument("--jdbc-url")
            j.add_argument("--jdbc-user")
            j.add_argument("--jdbc-password-env", help="environment variable holding the password")
    return p


def main(argv: list[str] | None = None) -> None:
    _run(parser().parse_args(argv))
