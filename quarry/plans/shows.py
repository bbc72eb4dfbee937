"""TV shows: clean the staging table, check its schema, and rank the clean shows.

The staging table holds shows as they arrived (scores as text such as '8.5/10' and
'87/100', platform flags as integers). :func:`clean_shows` parses the scores, drops
shows without an IMDb score and conforms the columns to :data:`CLEAN_SCHEMA`. The
analyses read the clean table. Tables are addressed by :class:`CatalogTable` or
:class:`JdbcTable`, so the jobs run against the Spark catalog or a database.

Run the cleaning job on its own with::

    spark-submit --py-files quarry.zip quarry/plans/shows.py clean --source staging_db.shows --target clean_db.shows
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from quarry.functions.text import parse_score
from quarry.operators.quality import conform_schema, null_profile, validate_schema
from quarry.operators.relational import filter_all_flags
from quarry.session import scratch_path, stored
from quarry.sources.files import read_parquet_table
from quarry.sources.tables import CatalogTable, JdbcTable, overwrite_table, read_table

#: The clean show schema, in column order.
CLEAN_SCHEMA = StructType(
    [
        StructField("rowid", IntegerType()),
        StructField("id", IntegerType()),
        StructField("title", StringType()),
        StructField("year", IntegerType()),
        StructField("age", StringType()),
        StructField("imdb", DoubleType()),
        StructField("rottentomatoes", IntegerType()),
        StructField("isnetflix", BooleanType()),
        StructField("ishulu", BooleanType()),
        StructField("isprimevideo", BooleanType()),
    ]
)

PLATFORM_FLAGS = ("isnetflix", "ishulu", "isprimevideo")


def parse_show_scores(staging: DataFrame) -> DataFrame:
    """Parse both scores and drop shows without an IMDb score, before any other cast.

    imdb loses a final '/10' and rottentomatoes a final '/100'; the rest is read as a
    decimal number (double). An imdb of '78/100' or '' becomes NULL and the row drops.
    """
    parsed = staging.withColumns(
        {
            "imdb": parse_score(F.col("imdb").cast("string"), "/10"),
            "rottentomatoes": parse_score(F.col("rottentomatoes").cast("string"), "/100"),
        }
    )
    return parsed.where(F.col("imdb").isNotNull())


def staging_schema_check(staging: DataFrame) -> DataFrame:
    """Parsed staging columns that are missing or differ from :data:`CLEAN_SCHEMA`, with
    the number of non-NULL values the conforming cast would turn NULL."""
    return validate_schema(parse_show_scores(staging), CLEAN_SCHEMA)


def clean_shows(staging: DataFrame) -> DataFrame:
    """Parsed, filtered and conformed shows, in :data:`CLEAN_SCHEMA` column order.

    rowid, id and year become int (NULL outside 32 bits), rottentomatoes is truncated
    toward zero to int, flags become true when non-zero.
    """
    conformed = conform_schema(parse_show_scores(staging), CLEAN_SCHEMA)
    return conformed.select(*CLEAN_SCHEMA.fieldNames())


def shows_per_year(shows: DataFrame) -> DataFrame:
    """Clean shows with a title per release year (NULL year is its own row)."""
    return shows.groupBy("year").agg(F.count("title").alias("show_count"))


def top_shows(shows: DataFrame, k: int | None = None) -> DataFrame:
    """All clean shows (or the first ``k``) by IMDb score, best first."""
    ranked = shows.orderBy(F.col("imdb").desc_nulls_last(), F.col("rowid").asc_nulls_last())
    if k is not None:
        ranked = ranked.limit(k)
    return ranked.select("title", "imdb", "year", "age")


def platform_counts(shows: DataFrame, flag: str = "isnetflix") -> DataFrame:
    """Clean shows with a title, on and off one platform (NULL flag its own row)."""
    return shows.groupBy(F.col(flag).alias("on_platform")).agg(F.count("title").alias("show_count"))


def top_shows_on_platform(shows: DataFrame, flag: str = "isnetflix", k: int | None = None) -> DataFrame:
    """Clean shows on one platform by IMDb score, best first."""
    ranked = filter_all_flags(shows, [flag]).orderBy(F.col("imdb").desc_nulls_last(), F.col("rowid").asc_nulls_last())
    if k is not None:
        ranked = ranked.limit(k)
    return ranked.select("title", "imdb", "year")


def top_shows_on_all_platforms(shows: DataFrame, k: int | None = None) -> DataFrame:
    """Clean shows on all three platforms by IMDb score, best first."""
    ranked = filter_all_flags(shows, PLATFORM_FLAGS).orderBy(
        F.col("imdb").desc_nulls_last(), F.col("rowid").asc_nulls_last()
    )
    if k is not None:
        ranked = ranked.limit(k)
    return ranked.select("title", "imdb", "year")


def platform_overlap_counts(shows: DataFrame) -> DataFrame:
    """Clean shows per combination of the three platform flags present."""
    return shows.groupBy(*PLATFORM_FLAGS).agg(F.count(F.lit(1)).alias("show_count"))


def show_score_agreement(shows: DataFrame) -> DataFrame:
    """Per platform: clean shows on it with both scores, and the Pearson correlation of
    their IMDb and Rotten Tomatoes scores (NULL below two shows or without spread).

    Each show is unfolded into one row per platform it is on, inside the scan's stage,
    and all three platforms are aggregated in one pass.
    """
    scored = shows.where(F.col("imdb").isNotNull() & F.col("rottentomatoes").isNotNull())
    on = F.array(
        *[F.struct(F.lit(flag).alias("platform"), F.coalesce(F.col(flag), F.lit(False)).alias("on")) for flag in PLATFORM_FLAGS]
    )
    unfolded = scored.select("imdb", "rottentomatoes", F.inline(on)).where(F.col("on"))
    return unfolded.groupBy("platform").agg(
        F.count(F.lit(1)).alias("show_count"),
        F.corr("imdb", F.col("rottentomatoes").cast("double")).alias("correlation"),
    )


# -- whole jobs --------------------------------------------------------------------------


@dataclass
class CleanResult:
    null_counts: DataFrame
    type_report: DataFrame
    clean: DataFrame


def clean_shows_job(
    spark: SparkSession, source: CatalogTable | JdbcTable | str, target: CatalogTable | JdbcTable | str
) -> CleanResult:
    """Read the staging table, profile it, conform it and overwrite the clean table.

    The clean table keeps its definition (a JDBC target is truncated, a catalog target is
    overwritten in place). Returns NULL counts after score parsing, the type report and
    the clean table as read back.
    """
    staging = read_table(spark, source)
    parsed = parse_show_scores(staging)
    null_counts = stored(null_profile(parsed), "staging_nulls")
    type_report = stored(validate_schema(parsed, CLEAN_SCHEMA), "staging_types")
    overwrite_table(clean_shows(staging), target)
    return CleanResult(
        null_counts=null_counts,
        type_report=type_report,
        clean=read_table(spark, target),
    )


def show_rankings_job(spark: SparkSession, clean: CatalogTable | JdbcTable | str, output_dir: str) -> DataFrame:
    """Whole show analysis over the clean table.

    Writes the overall ranking, the Netflix on/off counts, the ranking on each platform
    and on all three as Parquet folders under ``output_dir``; returns shows per year.
    """
    out = output_dir.rstrip("/")
    shows = read_table(spark, clean)
    outputs = {
        "top_shows": top_shows(shows),
        "platform_counts": platform_counts(shows, "isnetflix"),
        "top_shows_on_all_platforms": top_shows_on_all_platforms(shows),
    }
    for flag in ("isnetflix", "isprimevideo", "ishulu"):
        outputs[f"top_shows_on_{flag}"] = top_shows_on_platform(shows, flag)
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return shows_per_year(shows)


# -- runs over a folder of Parquet tables --------------------------------------------------


def clean_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return clean_shows(read_parquet_table(spark, folder, "show_staging"))


def staging_schema_check_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return staging_schema_check(read_parquet_table(spark, folder, "show_staging"))


def shows_per_year_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return shows_per_year(clean_from_tables(spark, folder))


def top_shows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_shows(clean_from_tables(spark, folder))


def platform_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return platform_counts(clean_from_tables(spark, folder))


def top_shows_on_platform_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_shows_on_platform(clean_from_tables(spark, folder))


def top_shows_on_all_platforms_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_shows_on_all_platforms(clean_from_tables(spark, folder))


def platform_overlap_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return platform_overlap_counts(clean_from_tables(spark, folder))


def show_score_agreement_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return show_score_agreement(clean_from_tables(spark, folder))


def show_rankings_report_from_clean(spark: SparkSession, clean: CatalogTable | JdbcTable | str) -> DataFrame:
    return show_rankings_job(spark, clean, scratch_path(spark, "show-rankings"))


# -- reference SQL (DuckDB, over views named after the tables) ---------------------------

_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

#: Clean shows: both scores parsed, no IMDb score dropped, columns conformed.
CLEAN_SHOWS_SQL = f"""
SELECT TRY_CAST(rowid AS INTEGER) AS rowid, TRY_CAST(id AS INTEGER) AS id, title,
       TRY_CAST(year AS INTEGER) AS year, age, i AS imdb, TRY_CAST(trunc(r) AS INTEGER) AS rottentomatoes,
       isnetflix <> 0 AS isnetflix, ishulu <> 0 AS ishulu, isprimevideo <> 0 AS isprimevideo
FROM (SELECT *,
        CASE WHEN regexp_full_match(trim(regexp_replace(imdb, '/10$', '')), {_DECIMAL})
             THEN TRY_CAST(trim(regexp_replace(imdb, '/10$', '')) AS DOUBLE) END AS i,
        CASE WHEN regexp_full_match(trim(regexp_replace(rottentomatoes, '/100$', '')), {_DECIMAL})
             THEN TRY_CAST(trim(regexp_replace(rottentomatoes, '/100$', '')) AS DOUBLE) END AS r
      FROM show_staging)
WHERE i IS NOT NULL
"""

_C = f"WITH s AS ({CLEAN_SHOWS_SQL})"

#: Clean shows with a title per year.
SHOWS_PER_YEAR_SQL = f"{_C} SELECT year, COUNT(title) AS show_count FROM s GROUP BY year"

#: All clean shows by IMDb score.
TOP_SHOWS_SQL = f"{_C} SELECT title, imdb, year, age FROM s ORDER BY imdb DESC"

#: Shows on and off Netflix.
PLATFORM_COUNTS_SQL = f"{_C} SELECT isnetflix AS on_platform, COUNT(title) AS show_count FROM s GROUP BY isnetflix"

#: Netflix shows by IMDb score.
TOP_SHOWS_ON_PLATFORM_SQL = f"{_C} SELECT title, imdb, year FROM s WHERE isnetflix ORDER BY imdb DESC"

#: Shows on all three platforms by IMDb score.
TOP_SHOWS_ON_ALL_PLATFORMS_SQL = (
    f"{_C} SELECT title, imdb, year FROM s WHERE isnetflix AND ishulu AND isprimevideo ORDER BY imdb DESC"
)

#: Shows per combination of platform flags.
PLATFORM_OVERLAP_COUNTS_SQL = (
    f"{_C} SELECT isnetflix, ishulu, isprimevideo, COUNT(*) AS show_count FROM s GROUP BY ALL"
)

#: Shows with both scores and the correlation of the scores, per platform.
SHOW_SCORE_AGREEMENT_SQL = f"""{_C},
u AS (SELECT 'isnetflix' AS platform, imdb, rottentomatoes FROM s WHERE isnetflix
      UNION ALL SELECT 'ishulu', imdb, rottentomatoes FROM s WHERE ishulu
      UNION ALL SELECT 'isprimevideo', imdb, rottentomatoes FROM s WHERE isprimevideo)
SELECT platform, COUNT(*) AS show_count, corr(imdb, CAST(rottentomatoes AS DOUBLE)) AS correlation
FROM u WHERE rottentomatoes IS NOT NULL GROUP BY platform
"""

#: The whole ranking job returns shows per year.
SHOW_RANKINGS_REPORT_SQL = SHOWS_PER_YEAR_SQL


# -- command line ------------------------------------------------------------------------


def _table_ref(name: str, url: str | None, user: str | None, password_env: str | None):
    if not url:
        return CatalogTable(name)
    import os

    props = {}
    if user:
        props["user"] = user
    if password_env:
        props["password"] = os.environ[password_env]
    return JdbcTable(url=url, table=name, properties=props)


def main(argv: list[str] | None = None) -> None:
    """Standalone entry point: ``clean`` cleans staging into the clean table, ``rank``
    writes the rankings. Tables are catalog names unless ``--jdbc-url`` is given."""
    from quarry.session import build_session

    parser = argparse.ArgumentParser(prog="quarry.plans.shows")
    parser.add_argument("command", choices=["clean", "rank"])
    parser.add_argument("--source", required=True, help="staging table (clean) or clean table (rank)")
    parser.add_argument("--target", help="clean table (clean) or output folder (rank)")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", help="environment variable holding the password")
    args = parser.parse_args(argv)
    spark = build_session("quarry-shows")
    source = _table_ref(args.source, args.jdbc_url, args.jdbc_user, args.jdbc_password_env)
    if args.command == "clean":
        target = _table_ref(args.target, args.jdbc_url, args.jdbc_user, args.jdbc_password_env)
        result = clean_shows_job(spark, source, target)
        result.type_report.show(truncate=False)
        result.null_counts.show(truncate=False)
    else:
        show_rankings_job(spark, source, args.target).show()


if __name__ == "__main__":
    main()
