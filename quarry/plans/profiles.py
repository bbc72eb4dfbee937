"""Profiles of the input tables: their columns, and the links between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import null_profile
from quarry.sources.files import read_parquet_table


def column_null_profile(table: DataFrame) -> DataFrame:
    """One row per column: name, Spark SQL type name and number of NULL values."""
    return null_profile(table)


def broken_links(rows: DataFrame, column: str, target: DataFrame, link: str) -> DataFrame:
    """One row: how many rows an inner join with ``target`` on ``column`` would lose.

    The rows are counted per distinct value before the two tables meet, so a value that many
    rows share costs one row per task. A NULL is broken but is not counted as a key.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("n"))
    found = target.select(column).distinct().withColumn("found", F.lit(True))
    missing = F.col("found").isNull()
    return counts.join(found, column, "left").agg(
        F.lit(link).alias("link"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("broken_rows"), F.count(F.when(missing, F.col(column))).alias("broken_keys"),
    )


#: Links between the tables: table and column, and the table whose column of that name it points to.
LINKS = [
    ("book_ratings", "user_id", "book_users"),
    ("book_ratings", "isbn", "books"),
    ("movie_ratings", "movie_id", "movies"),
    ("shop_orders", "customer_id", "shop_customers"),
]


def broken_link_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and keys that the inner joins of the analyses would lose, for each link."""
    found = [
        broken_links(read_parquet_table(spark, folder, table), column, read_parquet_table(spark, folder, target), f"{table}.{column}")
        for table, column, target in LINKS
    ]
    return reduce(DataFrame.unionByName, found)


#: The same from plain anti-joins.
BROKEN_LINK_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS link, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE NOT found) AS broken_rows,
       COUNT(DISTINCT {column}) FILTER (WHERE NOT found) AS broken_keys
FROM (SELECT {column}, EXISTS (SELECT 1 FROM {target} t WHERE t.{column} = s.{column}) AS found FROM {table} s)"""
    for table, column, target in LINKS
)


def column_null_profile_from_tables(spark: SparkSession, folder: str, table: str = "odi_matches") -> DataFrame:
    return column_null_profile(read_parquet_table(spark, folder, table))
