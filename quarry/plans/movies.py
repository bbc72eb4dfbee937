"""Movie catalogue and ratings: counts, means, rankings, genres, activity and profiles.

Inputs: ``movies`` (movie_id, title, genres as 'a|b|c') and ``movie_ratings`` (user_id,
movie_id, rating in half steps, rated_at in epoch seconds). One movie holds a large share
of all ratings, so every per-movie figure is a grouped aggregate with map-side partial
aggregation (each task sends one partial row for the hot movie), and ratings are reduced
to one row per movie before any join with the catalogue or any genre explode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quarry.functions.temporal import utc_year_from_epoch
from quarry.functions.text import split_tokens
from quarry.operators.quality import describe_columns
from quarry.operators.relational import distinct_count_expr, top_k_lookup
from quarry.operators.sketches import approx_distinct
from quarry.session import scratch_path
from quarry.sources.files import read_csv_typed, read_parquet_table, write_csv

MOVIES_SCHEMA = StructType(
    [StructField("movie_id", LongType()), StructField("title", StringType()), StructField("genres", StringType())]
)
MOVIE_RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_at", LongType()),
    ]
)

#: Ratings of one part when they are dealt by user, and slices of a movie's ratings in a join.
_PART_ROWS, _SLICES = 1_000_000, 16


def movie_and_user_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct movie ids in the catalogue and distinct raters; NULL counts as a value."""
    users = ratings.agg(F.coalesce(distinct_count_expr("user_id"), F.lit(0)).cast("long")).scalar()
    return movies.agg(F.coalesce(distinct_count_expr("movie_id"), F.lit(0)).cast("long").alias("movie_count")).select(
        "movie_count", users.alias("user_count")
    )


def movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: number of ratings, sum and number of non-NULL ratings."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    )


def movie_avg_ratings(ratings: DataFrame) -> DataFrame:
    """Mean rating per rated movie id, every rating row counted, no minimum."""
    return ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))


def averages_from_totals(totals: DataFrame) -> DataFrame:
    """Per-movie means from :func:`movie_rating_totals`."""
    return totals.select("movie_id", F.try_divide(F.col("rating_sum"), F.col("rated")).alias("avg_rating"))


def top_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Titles of the ``k`` movies with the highest mean rating, no minimum vote count.

    The ranking (mean descending, NULL last, then movie_id) is cut to ``k`` before titles
    are attached, so ranked ids missing from the catalogue leave fewer than ``k`` rows.
    """
    return top_rated_from_averages(movies, movie_avg_ratings(ratings), k)


def top_rated_from_averages(movies: DataFrame, averages: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_rated_movies` over per-movie means already computed."""
    order = [F.col("avg_rating").desc_nulls_last(), F.col("movie_id").asc()]
    ranked = top_k_lookup(averages, order, k, movies.select("movie_id", "title"), "movie_id")
    return ranked.orderBy(*order).select("title", "avg_rating")


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per user: the sum of their ratings and the number of rating rows, biggest sum first."""
    return (
        ratings.groupBy("user_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
        .orderBy(F.col("rating_sum").desc_nulls_last(), F.col("user_id").asc_nulls_last())
    )


def user_rating_streaks(ratings: DataFrame) -> DataFrame:
    """Per user, the longest run of consecutive UTC days with at least one rating.

    Days that follow each other keep the same distance to their rank, which names the run.
    """
    day = F.floor(F.col("rated_at") / 86_400)
    days = ratings.select("user_id", day.alias("day")).where("day is not null").distinct()
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    runs = days.select("user_id", (F.col("day") - rank).alias("run")).groupBy("user_id", "run").agg(F.count("*").alias("days"))
    return runs.groupBy("user_id").agg(F.max("days").alias("streak_days"))


def genre_avg_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per genre token, each rating counted once per token of its movie.

    Tokens are split at every '|' exactly as written; NULL genres give none. The mean is
    (sum of rating sums) / (sum of counts) over the movies carrying the token, which equals
    averaging the exploded individual ratings.
    """
    return genre_avg_from_totals(movies, movie_rating_totals(ratings))


def genre_avg_from_totals(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """:func:`genre_avg_ratings` over per-movie totals already computed."""
    tokens = movies.select("movie_id", F.explode(split_tokens("genres", "|")).alias("genre"))
    return (
        totals.join(tokens, on="movie_id", how="inner")
        .groupBy("genre")
        .agg(F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"))
    )


def movie_genre_pairs(movies: DataFrame) -> DataFrame:
    """One row per movie and genre token, with the token's 1-based position."""
    return movies.select(
        "movie_id", "title", F.posexplode(split_tokens("genres", "|")).alias("pos", "genre")
    ).select("movie_id", "title", (F.col("pos") + 1).alias("position"), "genre")


def top_rated_movies_min_votes(
    movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 50
) -> DataFrame:
    """The ``k`` catalogue movies with the best mean among those with enough ratings."""
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")
    )
    qualified = stats.where(F.col("rating_count") >= min_ratings).join(
        movies.select("movie_id", "title"), on="movie_id", how="inner"
    )
    order = [F.col("avg_rating").desc_nulls_last(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    return qualified.orderBy(*order).limit(k).select("movie_id", "title", "rating_count", "avg_rating")


def latest_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: the row with the latest rated_at, the
    larger rating on a tie. One aggregate over (user, movie) with a max of a struct, so no
    window sort is needed and repeated rows collapse."""
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    return ratings.groupBy("user_id", "movie_id").agg(latest).select(
        "user_id", "movie_id", F.col("latest.rating").alias("rating"), F.col("latest.rated_at").alias("rated_at")
    )


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar year of rated_at: ratings, distinct raters and mean rating."""
    return (
        ratings.withColumn("year", utc_year_from_epoch("rated_at"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def describe_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of every ratings column, as doubles."""
    return describe_columns(ratings, ["user_id", "movie_id", "rating", "rated_at"])


def approx_movie_user_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Sketch estimates of distinct catalogue movies and distinct raters (within 5%)."""
    users = ratings.agg(approx_distinct("user_id")).scalar()
    return movies.agg(approx_distinct("movie_id").alias("movie_count_estimate")).select(
        "movie_count_estimate", users.alias("user_count_estimate")
    )


def approx_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie: exact rating count and an estimate of distinct raters within 5%.

    The estimate is computed exactly, with two chained grouped aggregates: rows are
    counted per (movie, user) pair map-side and shuffled by the pair, then pairs and
    their rows are summed per movie, which also gives the exact rating count. For
    a per-group count this is the cheaper plan: a HyperLogLog++ sketch precise enough
    for a 5% bound holds 2^14 registers (~13 KB) per group in every task, which for a
    catalogue where most movies have a handful of ratings is far more than the pairs
    themselves. The hot movie is spread over many tasks because the first shuffle is
    keyed by the pair, and its final count is a partial aggregate.
    """
    pairs = ratings.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("movie_id").agg(
        F.sum("n").alias("rating_count"),
        F.count("user_id").cast("double").alias("distinct_users_estimate"),
    )


def genre_ratings_per_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre token and UTC rating year: ratings, distinct raters and mean rating.

    Each rating counts once per token of its movie (inner join with the catalogue). Ratings
    meet their movie's tokens in slices by user, so a movie with a large share of them is
    spread, and are then dealt by user into parts of about ``_PART_ROWS``. A user's ratings
    are in one part, which keeps distinct raters exact and a task's memory the same for any
    number of ratings. The merge join keeps the sliced catalogue out of every task's memory.
    """
    parts = -(-max(ratings.count(), 1) // _PART_ROWS)
    tokens = movies.select("movie_id", split_tokens("genres", "|").alias("genres"), F.explode(F.sequence(F.lit(0), F.lit(_SLICES - 1))).alias("slice"))
    sliced = ratings.select(
        "user_id", "movie_id", "rating", utc_year_from_epoch("rated_at").alias("year"), F.pmod(F.hash("user_id"), F.lit(_SLICES)).alias("slice")
    )
    dealt = sliced.join(tokens.hint("merge"), on=["movie_id", "slice"], how="inner").select("user_id", "year", "rating", "genres").repartition(parts, "user_id")
    per_rater = dealt.withColumn("genre", F.explode("genres")).groupBy("genre", "year", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("rated")
    )
    return per_rater.groupBy("genre", "year").agg(
        F.sum("n").alias("rating_count"),
        F.count("user_id").alias("user_count"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_rating"),
    )


def rater_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user: the genre token they rated most (ties to the smaller genre text), how many
    of their ratings carry it, and its share of all their rating rows.

    Users whose rated movies carry no genre token have no row. Ratings are reduced to
    (user, movie) counts before meeting the genre tokens, and the favourite is picked with
    a ``min_by`` aggregate, so no group is ever sorted or collected.
    """
    per_movie = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_movie.groupBy("user_id").agg(F.sum("n").alias("rating_count"))
    tokens = movies.select("movie_id", F.explode(split_tokens("genres", "|")).alias("genre"))
    per_genre = per_movie.join(tokens, on="movie_id", how="inner").groupBy("user_id", "genre").agg(
        F.sum("n").alias("genre_count")
    )
    best = per_genre.groupBy("user_id").agg(
        F.min_by(F.struct("genre", "genre_count"), F.struct((-F.col("genre_count")).alias("k"), "genre")).alias("b")
    )
    return best.join(totals, on="user_id", how="inner").select(
        "user_id",
        F.col("b.genre").alias("genre"),
        F.col("b.genre_count").alias("genre_count"),
        (F.col("b.genre_count") / F.col("rating_count")).alias("share"),
    )


def movie_release_years(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release year read from the '(YYYY)' ending of the title (NULL when a title has
    none): catalogue movies, their rating rows and the mean of those ratings.

    Ratings are totalled per movie before the join with the catalogue.
    """
    year = F.regexp_extract(F.col("title"), r"\(([0-9]{4})\)\s*\z", 1)
    catalogue = movies.select("movie_id", F.when(year != "", year.cast("int")).alias("year"))
    totals = movie_rating_totals(ratings)
    return (
        catalogue.join(totals, on="movie_id", how="left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.coalesce(F.sum("rating_rows"), F.lit(0)).cast("long").alias("rating_count"),
            F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        )
    )


def rating_time_of_day(ratings: DataFrame) -> DataFrame:
    """Ratings and mean rating per UTC hour of the day (0-23) of rated_at."""
    hour = F.call_function("div", F.pmod(F.col("rated_at"), F.lit(86400)), F.lit(3600)).cast("int")
    return ratings.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """How ratings spread over the scale: rows and distinct raters per rating value, and
    each value's share of all rating rows (the total is a scalar subquery)."""
    total = ratings.agg(F.count(F.lit(1))).scalar()
    return ratings.groupBy("rating").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"),
    ).withColumn("share", F.col("rating_count") / total)


# -- whole job ---------------------------------------------------------------------------


def rating_totals_by_movie_and_user(ratings: DataFrame) -> DataFrame:
    """Rating rows, rating sum and non-NULL ratings per movie and per user, from one scan
    and one shuffle (a grouping-sets aggregate); ``by`` is 'movie' or 'user'."""
    grouped = ratings.groupingSets([["movie_id"], ["user_id"]], "movie_id", "user_id")
    totals = grouped.agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
        F.grouping_id().alias("gid"),
    )
    by = F.when(F.col("gid") == 1, F.lit("movie")).otherwise(F.lit("user"))
    return totals.select(by.alias("by"), "movie_id", "user_id", "rating_rows", "rating_sum", "rated")


def movie_report_job(spark: SparkSession, movies_path: str, ratings_path: str, output_dir: str) -> DataFrame:
    """Whole movie job over the two comma-separated exports.

    Writes movie means, the top ten, rater activity and genre means as four CSV folders
    with a header under ``output_dir`` (failing if a folder exists) and returns the
    distinct movie and rater counts.

    The ratings export is parsed once, straight into per-movie and per-user totals
    (:func:`rating_totals_by_movie_and_user`), which are written under
    ``output_dir/_work`` (hidden from readers of the output folder). Every output reads
    those totals and the catalogue, so the large export is scanned once and a lost
    executor never sends a stage back to it.
    """
    out = output_dir.rstrip("/")
    work = f"{out}/_work"
    read_csv_typed(spark, movies_path, MOVIES_SCHEMA, sep=",").write.mode("errorifexists").parquet(f"{work}/movies")
    ratings = read_csv_typed(spark, ratings_path, MOVIE_RATINGS_SCHEMA, sep=",")
    rating_totals_by_movie_and_user(ratings).write.mode("errorifexists").parquet(f"{work}/totals")
    movies = spark.read.parquet(f"{work}/movies")
    totals = spark.read.parquet(f"{work}/totals")
    per_movie = totals.where(F.col("by") == "movie").select("movie_id", "rating_rows", "rating_sum", "rated")
    per_user = totals.where(F.col("by") == "user")
    averages = averages_from_totals(per_movie)
    write_csv(averages, f"{out}/movie_avg_ratings")
    write_csv(top_rated_from_averages(movies, averages), f"{out}/top_rated_movies")
    activity = per_user.select("user_id", "rating_sum", F.col("rating_rows").alias("rating_count")).orderBy(
        F.col("rating_sum").desc_nulls_last(), F.col("user_id").asc_nulls_last()
    )
    write_csv(activity, f"{out}/user_rating_activity")
    write_csv(genre_avg_from_totals(movies, per_movie), f"{out}/genre_avg_ratings")
    users = per_user.agg(F.count(F.lit(1))).scalar()
    return movies.agg(F.coalesce(distinct_count_expr("movie_id"), F.lit(0)).cast("long").alias("movie_count")).select(
        "movie_count", users.alias("user_count")
    )


# -- runs over a folder of Parquet tables --------------------------------------------------


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "movies")


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "movie_ratings")


def movie_and_user_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movie_and_user_counts(_movies(spark, folder), _ratings(spark, folder))


def movie_genre_pairs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movie_genre_pairs(_movies(spark, folder))


def top_rated_movies_min_votes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_movies_min_votes(_movies(spark, folder), _ratings(spark, folder))


def latest_movie_ratings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return latest_movie_ratings(_ratings(spark, folder))


def ratings_per_year_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_per_year(_ratings(spark, folder))


def describe_movie_ratings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return describe_movie_ratings(_ratings(spark, folder))


def approx_movie_user_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_movie_user_counts(_movies(spark, folder), _ratings(spark, folder))


def approx_raters_per_movie_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_raters_per_movie(_ratings(spark, folder))


def rating_distribution_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rating_distribution(_ratings(spark, folder))


def genre_ratings_per_year_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return genre_ratings_per_year(_movies(spark, folder), _ratings(spark, folder))


def rater_genre_affinity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rater_genre_affinity(_movies(spark, folder), _ratings(spark, folder))


def movie_release_years_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movie_release_years(_movies(spark, folder), _ratings(spark, folder))


def rating_time_of_day_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rating_time_of_day(_ratings(spark, folder))


def user_rating_streaks_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_rating_streaks(_ratings(spark, folder))


def _saved(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as a CSV folder under the session's checkpoint root; return what was stored."""
    path = scratch_path(spark, name)
    write_csv(df, path)
    return read_csv_typed(spark, path, df.schema)


def movie_avg_ratings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(movie_avg_ratings(_ratings(spark, folder)), spark, "movie_avg_ratings")


def top_rated_movies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    best = top_rated_movies(_movies(spark, folder), _ratings(spark, folder))
    return _saved(best.coalesce(1), spark, "top_rated_movies")  # one file keeps the ranking


def user_rating_activity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    saved = _saved(user_rating_activity(_ratings(spark, folder)), spark, "user_rating_activity")
    return saved.orderBy(F.col("rating_sum").desc_nulls_last(), F.col("user_id").asc_nulls_last())


def genre_avg_ratings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(genre_avg_ratings(_movies(spark, folder), _ratings(spark, folder)), spark, "genre_avg_ratings")


# -- reference SQL (DuckDB, over views named after the tables) ---------------------------

#: Distinct catalogue movies and distinct raters (NULL counts as a value).
MOVIE_AND_USER_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT movie_id FROM movies)) AS movie_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id FROM movie_ratings)) AS user_count
"""

#: Mean rating per rated movie.
MOVIE_AVG_RATINGS_SQL = "SELECT movie_id, AVG(rating) AS avg_rating FROM movie_ratings GROUP BY movie_id"

#: Ten best means, limited before titles are attached.
TOP_RATED_MOVIES_SQL = """
WITH a AS (SELECT movie_id, AVG(rating) AS avg_rating FROM movie_ratings GROUP BY movie_id
           ORDER BY avg_rating DESC NULLS LAST, movie_id LIMIT 10)
SELECT m.title, a.avg_rating FROM a JOIN movies m ON a.movie_id = m.movie_id
ORDER BY a.avg_rating DESC NULLS LAST, a.movie_id
"""

#: Rating sum and count per user.
USER_RATING_ACTIVITY_SQL = """
SELECT user_id, SUM(rating) AS rating_sum, COUNT(*) AS rating_count FROM movie_ratings
GROUP BY user_id ORDER BY rating_sum DESC NULLS LAST, user_id
"""

#: Mean rating per genre token.
GENRE_AVG_RATINGS_SQL = """
SELECT g.genre, AVG(r.rating) AS avg_rating
FROM movie_ratings r
JOIN (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL) g
  ON r.movie_id = g.movie_id
GROUP BY g.genre
"""

#: Movie and genre token pairs with positions.
MOVIE_GENRE_PAIRS_SQL = """
SELECT movie_id, title, CAST(generate_subscripts(string_split(genres, '|'), 1) AS INTEGER) AS position,
       unnest(string_split(genres, '|')) AS genre
FROM movies WHERE genres IS NOT NULL
"""

#: Ten best catalogue movies with at least fifty ratings.
TOP_RATED_MOVIES_MIN_VOTES_SQL = """
SELECT m.movie_id, m.title, COUNT(*) AS rating_count, AVG(r.rating) AS avg_rating
FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id
GROUP BY m.movie_id, m.title HAVING COUNT(*) >= 50
ORDER BY avg_rating DESC NULLS LAST, rating_count DESC, m.movie_id LIMIT 10
"""

#: Each user's latest rating of each movie.
LATEST_MOVIE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM movie_ratings) WHERE rn = 1
"""

#: Ratings, raters and mean per UTC year.
RATINGS_PER_YEAR_SQL = """
SELECT CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS year, COUNT(*) AS rating_count,
       COUNT(DISTINCT user_id) AS user_count, AVG(rating) AS avg_rating
FROM movie_ratings GROUP BY 1
"""

#: Summary statistics of each ratings column.
DESCRIBE_MOVIE_RATINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG(CAST({c} AS DOUBLE)) AS mean,
       STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min,
       CAST(MAX({c}) AS DOUBLE) AS max FROM movie_ratings"""
    for c in ("user_id", "movie_id", "rating", "rated_at")
)

#: The whole report returns the distinct counts.
MOVIE_RATINGS_REPORT_SQL = MOVIE_AND_USER_COUNTS_SQL

#: Ratings, raters and mean rating per genre token and UTC rating year.
GENRE_RATINGS_PER_YEAR_SQL = """
SELECT g.genre, CAST(year(make_timestamp(r.rated_at * 1000000)) AS INTEGER) AS year, COUNT(*) AS rating_count,
       COUNT(DISTINCT r.user_id) AS user_count, AVG(r.rating) AS avg_rating
FROM movie_ratings r
JOIN (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL) g
  ON r.movie_id = g.movie_id
GROUP BY 1, 2
"""

#: Each user's most-rated genre token, its rating count and share of the user's ratings.
RATER_GENRE_AFFINITY_SQL = """
WITH g AS (
  SELECT r.user_id, t.genre, COUNT(*) AS genre_count
  FROM movie_ratings r
  JOIN (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL) t
    ON r.movie_id = t.movie_id
  GROUP BY r.user_id, t.genre),
b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY genre_count DESC, genre) AS rn FROM g),
u AS (SELECT user_id, COUNT(*) AS rating_count FROM movie_ratings GROUP BY user_id)
SELECT b.user_id, b.genre, b.genre_count, b.genre_count / u.rating_count AS share
FROM b JOIN u ON b.user_id = u.user_id WHERE b.rn = 1
"""

#: Rows, raters and share of all rows per rating value.
RATING_DISTRIBUTION_SQL = """
SELECT rating, COUNT(*) AS rating_count, COUNT(DISTINCT user_id) AS user_count,
       COUNT(*) / (SELECT COUNT(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY rating
"""

#: Catalogue movies, rating rows and mean rating per release year from the title.
MOVIE_RELEASE_YEARS_SQL = """
WITH m AS (
  SELECT movie_id, TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)\\s*$', 1), '') AS INTEGER) AS year
  FROM movies),
t AS (SELECT movie_id, COUNT(*) AS n, SUM(rating) AS s, COUNT(rating) AS k FROM movie_ratings GROUP BY movie_id)
SELECT m.year, COUNT(*) AS movie_count, CAST(COALESCE(SUM(t.n), 0) AS BIGINT) AS rating_count,
       SUM(t.s) / NULLIF(SUM(t.k), 0) AS avg_rating
FROM m LEFT JOIN t ON m.movie_id = t.movie_id
GROUP BY m.year
"""

#: Ratings and mean rating per UTC hour of the day.
RATING_TIME_OF_DAY_SQL = """
SELECT CAST(((rated_at % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour, COUNT(*) AS rating_count,
       AVG(rating) AS avg_rating
FROM movie_ratings GROUP BY 1
"""
