"""Books, readers and ratings: filters, best titles, reader age bands and rating summaries.

Inputs (semicolon-separated exports): ``books`` (isbn, title, author, year, publisher),
``book_users`` (user_id, location, age as text) and ``book_ratings`` (user_id, isbn,
rating 0..10, 0 meaning an implicit rating). ISBNs are matched as exact text.

Ratings are the large table. Every analysis shrinks them with a grouped aggregate
(partial aggregation on the map side) before joining the book or reader dimension, so
the dimension joins see one row per ISBN or reader instead of one per rating, and a hot
ISBN costs one partial row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quarry.functions.text import truncated_int_from_text
from quarry.operators.quality import age_bands
from quarry.session import stored
from quarry.sources.files import read_csv_typed, read_parquet_table
from quarry.sources.tables import write_table

BOOKS_SCHEMA = StructType(
    [
        StructField("isbn", StringType()),
        StructField("title", StringType()),
        StructField("author", StringType()),
        StructField("year", IntegerType()),
        StructField("publisher", StringType()),
    ]
)
BOOK_USERS_SCHEMA = StructType(
    [StructField("user_id", LongType()), StructField("location", StringType()), StructField("age", StringType())]
)
BOOK_RATINGS_SCHEMA = StructType(
    [StructField("user_id", LongType()), StructField("isbn", StringType()), StructField("rating", IntegerType())]
)

#: The placeholder text some exports use for a missing age.
MISSING_AGE_TEXT = "NULL"


def books_after_year(books: DataFrame, year: int = 2000) -> DataFrame:
    """Title and author of every book published strictly after ``year``.

    A NULL year never passes; repeated titles and rows stay.
    """
    return books.where(F.col("year") > F.lit(year)).select("title", "author")


def best_books(books: DataFrame, ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Mean rating and latest year per title, over ratings by known readers of books
    with a known year (not 0, not NULL), best first.

    Equivalent to inner-joining ratings with books on isbn and with readers on user_id,
    then grouping by exact title text; ratings of 0 count. The readers are joined as they
    are, so Spark can split the ratings of a very active one over several tasks.
    """
    per_isbn = (
        ratings.join(users.select("user_id"), on="user_id", how="inner")
        .groupBy("isbn")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("rating").cast("long")).alias("total"),
        )
    )
    dated = books.where(F.col("year").isNotNull() & (F.col("year") != 0)).select("isbn", "title", "year")
    per_title = (
        per_isbn.join(dated, on="isbn", how="inner")
        .groupBy("title")
        .agg(
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
            F.max("year").alias("latest_year"),
        )
    )
    return per_title.orderBy(
        F.col("avg_rating").desc(), F.col("latest_year").asc(), F.col("title").asc_nulls_last()
    )


def reader_age(age) -> F.Column:
    """A reader's age read leniently: trimmed decimal text truncated toward zero."""
    return truncated_int_from_text(age)


def user_age_segments(users: DataFrame, unknown_label: str | None = None) -> DataFrame:
    """Readers with a cleaned age and an age band.

    Rows whose age is NULL or exactly the text 'NULL' are dropped. customer_age is the
    lenient reading of age; an unreadable age such as 'n/a' is NULL and so falls into
    'Senior', like any age over 65, unless ``unknown_label`` names a band of its own.
    """
    kept = users.where(F.col("age").isNotNull() & (F.col("age") != F.lit(MISSING_AGE_TEXT)))
    age = reader_age(F.col("age"))
    return kept.select(
        F.col("user_id"),
        F.col("location").alias("customer_location"),
        age.alias("customer_age"),
        age_bands(age, unknown_label=unknown_label).alias("customer_category"),
    )


def user_age_missing_counts(users: DataFrame) -> DataFrame:
    """Counts of the three forms of missing age in one pass."""
    age = F.col("age")
    present = age.isNotNull() & (age != F.lit(MISSING_AGE_TEXT))
    return users.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(age.isNull()).alias("null_ages"),
        F.count_if(age == F.lit(MISSING_AGE_TEXT)).alias("null_text_ages"),
        F.count_if(present & reader_age(age).isNull()).alias("unreadable_ages"),
    )


def book_rating_by_age_segment(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Explicit ratings (rating > 0) per reader age band: ratings, distinct raters, mean.

    Ratings are summed per reader before the join with the banded readers, which is one
    row per reader; books are not consulted.
    """
    per_user = (
        ratings.where(F.col("rating") > 0)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("long")).alias("total"))
    )
    bands = user_age_segments(users).select("user_id", "customer_category")
    return (
        per_user.join(bands, on="user_id", how="inner")
        .groupBy("customer_category")
        .agg(
            F.sum("n").alias("rating_count"),
            F.count_distinct("user_id").alias("user_count"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
    )


def publisher_rating_summary(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per publisher: ratings of its books, how many are explicit, mean explicit rating."""
    explicit = F.col("rating") > 0
    per_isbn = ratings.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(explicit).alias("e"),
        F.sum(F.when(explicit, F.col("rating").cast("long"))).alias("total"),
    )
    return (
        per_isbn.join(books.select("isbn", "publisher"), on="isbn", how="inner")
        .groupBy("publisher")
        .agg(
            F.sum("n").alias("rating_count"),
            F.sum("e").alias("explicit_count"),
            F.try_divide(F.sum("total"), F.sum("e")).cast("double").alias("avg_explicit_rating"),
        )
    )


def book_title_duplicates(books: DataFrame) -> DataFrame:
    """Titles that name several books once surrounding spaces are trimmed and case is
    folded: title_key, how many distinct ISBNs share it, and how many distinct spellings."""
    keyed = books.where(F.col("title").isNotNull()).select(
        F.lower(F.trim(F.col("title"))).alias("title_key"), "isbn", "title"
    )
    return (
        keyed.groupBy("title_key")
        .agg(F.count_distinct("isbn").alias("isbn_count"), F.count_distinct("title").alias("spelling_count"))
        .where(F.col("isbn_count") >= 2)
    )


def publisher_author_counts(books: DataFrame) -> DataFrame:
    """Per publisher (exact text; NULL is its own row), over books with a known year (not
    0): distinct authors and distinct ISBNs."""
    dated = books.where(F.col("year").isNotNull() & (F.col("year") != 0))
    return dated.groupBy("publisher").agg(
        F.count_distinct("author").alias("author_count"), F.count_distinct("isbn").alias("book_count")
    )


def publisher_year_ratings(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per publisher and publication year (books with a known year, not 0): explicit
    ratings (rating > 0) of its books and their mean. Ratings are summed per ISBN before
    the join with the books."""
    per_isbn = (
        ratings.where(F.col("rating") > 0)
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("long")).alias("total"))
    )
    dated = books.where(F.col("year").isNotNull() & (F.col("year") != 0)).select("isbn", "publisher", "year")
    return (
        per_isbn.join(dated, on="isbn", how="inner")
        .groupBy("publisher", "year")
        .agg(F.sum("n").alias("explicit_count"), (F.sum("total") / F.sum("n")).alias("avg_explicit_rating"))
    )


# -- whole jobs --------------------------------------------------------------------------


def read_books(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_typed(spark, path, BOOKS_SCHEMA, sep=";")


def read_users(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_typed(spark, path, BOOK_USERS_SCHEMA, sep=";")


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_typed(spark, path, BOOK_RATINGS_SCHEMA, sep=";")


def books_after_year_job(spark: SparkSession, books_path: str, year: int = 2000) -> DataFrame:
    """Read the semicolon book export and list books published after ``year``."""
    return books_after_year(read_books(spark, books_path), year)


def best_books_job(spark: SparkSession, books_path: str, ratings_path: str, users_path: str) -> DataFrame:
    """Read the three semicolon exports and rank titles by mean rating."""
    return best_books(read_books(spark, books_path), read_ratings(spark, ratings_path), read_users(spark, users_path))


@dataclass
class AgeSegmentResult:
    missing_counts: DataFrame
    segments: DataFrame


def user_age_segments_job(spark: SparkSession, users_path: str, table: str) -> AgeSegmentResult:
    """Read the reader export, count missing ages, and store banded readers as an ORC
    table partitioned by band (``table`` may be ``database.table``; it is overwritten)."""
    users = read_users(spark, users_path)
    missing_counts = stored(user_age_missing_counts(users), "missing_ages")
    write_table(user_age_segments(users), table, format="orc", partition_by=["customer_category"])
    return AgeSegmentResult(missing_counts=missing_counts, segments=spark.table(table))


def match_ratings(books: DataFrame, users: DataFrame, ratings: DataFrame) -> DataFrame:
    """The ratings with ``book``, the ISBN under which the catalogue has theirs, and a reason to reject them.

    An exact ISBN wins. Otherwise spaces, hyphens and case are ignored, and of several books
    the smallest ISBN is taken. Every distinct ISBN is looked up once. ``reason`` is NULL for
    ratings whose book and reader are known.
    """
    plain = F.upper(F.regexp_replace("isbn", "[ -]", ""))
    exact = books.select("isbn", F.col("isbn").alias("exact")).distinct()
    repaired = books.where(plain != "").groupBy(plain.alias("plain")).agg(F.min("isbn").alias("repaired"))
    found = ratings.select("isbn").distinct().withColumn("plain", plain).join(exact, "isbn", "left").join(repaired, "plain", "left")
    found = found.select("isbn", F.coalesce("exact", "repaired").alias("book"))
    readers = users.select("user_id").distinct().withColumn("reader", F.lit(True))
    reason = F.when(F.col("book").isNull(), "unknown_book").when(F.col("reader").isNull(), "unknown_user")
    return ratings.join(found, "isbn", "left").join(readers, "user_id", "left").select("user_id", "isbn", "rating", "book", reason.alias("reason"))


@dataclass
class BookRatingsLoad:
    ratings: DataFrame
    rejected: DataFrame


def book_ratings_load_job(
    spark: SparkSession, books_path: str, users_path: str, ratings_path: str, table: str, quarantine: str
) -> BookRatingsLoad:
    """Load the three semicolon exports: ratings of known books and readers go to ``table``,
    under the catalogue's ISBN, the others unchanged to ``quarantine`` with a reason. Both
    tables are overwritten and returned."""
    matched = match_ratings(read_books(spark, books_path), read_users(spark, users_path), read_ratings(spark, ratings_path))
    matched = stored(matched, "matched-ratings")
    write_table(matched.where("reason is null").select("user_id", F.col("book").alias("isbn"), "rating"), table)
    write_table(matched.where("reason is not null").select("user_id", "isbn", "rating", "reason"), quarantine)
    return BookRatingsLoad(spark.table(table), spark.table(quarantine))


# -- runs over a folder of Parquet tables --------------------------------------------------


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_table(spark, folder, name)


def user_age_missing_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_age_missing_counts(_t(spark, folder, "book_users"))


def book_rating_by_age_segment_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return book_rating_by_age_segment(_t(spark, folder, "book_users"), _t(spark, folder, "book_ratings"))


def publisher_rating_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publisher_rating_summary(_t(spark, folder, "books"), _t(spark, folder, "book_ratings"))


def publisher_year_ratings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publisher_year_ratings(_t(spark, folder, "books"), _t(spark, folder, "book_ratings"))


def book_title_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return book_title_duplicates(_t(spark, folder, "books"))


def publisher_author_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publisher_author_counts(_t(spark, folder, "books"))


# -- reference SQL (DuckDB, over views named after the tables) ---------------------------

#: Lenient reading of a reader's age: trimmed decimal text truncated toward zero.
_AGE_SQL = """CASE WHEN regexp_full_match(regexp_replace(age, '^\\s+|\\s+$', '', 'g'),
                         '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
          THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END"""

_SEGMENTS_SQL = f"""
SELECT user_id, location AS customer_location, a AS customer_age,
       CASE WHEN a < 18 THEN 'Minor' WHEN a <= 65 THEN 'Adult' ELSE 'Senior' END AS customer_category
FROM (SELECT *, {_AGE_SQL} AS a FROM book_users WHERE age IS NOT NULL AND age <> 'NULL')
"""

#: Books published after 2000.
BOOKS_AFTER_YEAR_SQL = "SELECT title, author FROM books WHERE year > 2000"

#: Mean rating and latest year per title.
BEST_BOOKS_SQL = """
SELECT b.title, AVG(r.rating) AS avg_rating, MAX(b.year) AS latest_year
FROM book_ratings r JOIN books b ON r.isbn = b.isbn JOIN book_users u ON r.user_id = u.user_id
WHERE b.year <> 0 AND b.year IS NOT NULL
GROUP BY b.title
ORDER BY avg_rating DESC, latest_year ASC
"""

#: Readers with cleaned ages and bands.
USER_AGE_SEGMENTS_SQL = _SEGMENTS_SQL

#: The three forms of missing age.
USER_AGE_MISSING_COUNTS_SQL = f"""
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE age IS NULL) AS null_ages,
       COUNT(*) FILTER (WHERE age = 'NULL') AS null_text_ages,
       COUNT(*) FILTER (WHERE age IS NOT NULL AND age <> 'NULL' AND ({_AGE_SQL}) IS NULL) AS unreadable_ages
FROM book_users
"""

#: Explicit ratings per age band.
BOOK_RATING_BY_AGE_SEGMENT_SQL = f"""
WITH s AS ({_SEGMENTS_SQL})
SELECT s.customer_category, COUNT(*) AS rating_count, COUNT(DISTINCT r.user_id) AS user_count,
       AVG(r.rating) AS avg_rating
FROM s JOIN book_ratings r ON s.user_id = r.user_id
WHERE r.rating > 0
GROUP BY s.customer_category
"""

#: Ratings, explicit ratings and mean explicit rating per publisher.
PUBLISHER_RATING_SUMMARY_SQL = """
SELECT b.publisher, COUNT(*) AS rating_count,
       COUNT(*) FILTER (WHERE r.rating > 0) AS explicit_count,
       AVG(r.rating) FILTER (WHERE r.rating > 0) AS avg_explicit_rating
FROM book_ratings r JOIN books b ON r.isbn = b.isbn
GROUP BY b.publisher
"""

#: Explicit ratings and their mean per publisher and publication year.
PUBLISHER_YEAR_RATINGS_SQL = """
SELECT b.publisher, b.year, COUNT(*) AS explicit_count, AVG(r.rating) AS avg_explicit_rating
FROM book_ratings r JOIN books b ON r.isbn = b.isbn
WHERE r.rating > 0 AND b.year IS NOT NULL AND b.year <> 0
GROUP BY b.publisher, b.year
"""

#: Titles shared by several ISBNs after trimming spaces and folding case.
BOOK_TITLE_DUPLICATES_SQL = """
SELECT lower(trim(title)) AS title_key, COUNT(DISTINCT isbn) AS isbn_count, COUNT(DISTINCT title) AS spelling_count
FROM books WHERE title IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT isbn) >= 2
"""

#: Distinct authors and ISBNs per publisher, over books with a known year.
PUBLISHER_AUTHOR_COUNTS_SQL = """
SELECT publisher, COUNT(DISTINCT author) AS author_count, COUNT(DISTINCT isbn) AS book_count
FROM books WHERE year IS NOT NULL AND year <> 0 GROUP BY publisher
"""

#: Ratings stored under the catalogue's ISBN.
BOOK_RATINGS_LOAD_SQL = """
WITH b AS (SELECT isbn, upper(replace(replace(isbn, ' ', ''), '-', '')) AS plain FROM books),
p AS (SELECT plain, MIN(isbn) AS isbn FROM b WHERE plain <> '' GROUP BY plain),
r AS (SELECT *, upper(replace(replace(isbn, ' ', ''), '-', '')) AS plain FROM book_ratings)
SELECT r.user_id, COALESCE(e.isbn, p.isbn) AS isbn, r.rating
FROM r LEFT JOIN (SELECT DISTINCT isbn FROM books) e ON e.isbn = r.isbn LEFT JOIN p ON p.plain = r.plain
WHERE COALESCE(e.isbn, p.isbn) IS NOT NULL AND r.user_id IN (SELECT user_id FROM book_users)
"""
