"""Sales load: each line of the export once, products under one spelling, stored by month.

Lines that can't be used go to a quarantine table, unchanged and with a reason, so stored and
quarantined lines add up to the distinct lines of the export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.temporal import utc_date
from quarry.plans.sales import ORDER_LINES_SCHEMA, order_time
from quarry.session import stored
from quarry.sources.files import read_csv_typed
from quarry.sources.tables import read_table, write_table


def check_order_lines(order_lines: DataFrame) -> DataFrame:
    """The distinct lines with ``ordered_at`` and, for those that can't be used, a ``reason``.

    The reason names the first of order_number, product, quantity, price and order_date that is
    missing; a date that isn't valid counts as missing. Rows without any value are skipped.
    """
    columns = ORDER_LINES_SCHEMA.names
    lines = order_lines.select(*columns).dropna("all").distinct().withColumn("ordered_at", order_time())
    needed = {**{c: c for c in ("order_number", "product", "quantity", "price")}, "order_date": "ordered_at"}
    return lines.withColumn("reason", F.coalesce(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in needed.items()]))


def unify_products(lines: DataFrame) -> DataFrame:
    """Give products that differ only in case and surrounding spaces their most used spelling.

    Spellings are compared without surrounding spaces; ties go to the smallest text.
    """
    spelled = lines.withColumn("product", F.trim("product"))
    key = F.lower("product").alias("product_key")
    counts = spelled.groupBy(key, "product").agg(F.count("*").alias("lines"))
    best = counts.groupBy("product_key").agg(F.min(F.struct(-F.col("lines"), "product")).alias("best"))
    joined = spelled.withColumn("product_key", F.lower("product")).join(best, "product_key")
    return joined.withColumn("product", F.col("best.product")).select(*lines.columns)


@dataclass
class SalesLoad:
    lines: DataFrame
    rejected: DataFrame


def order_lines_load_job(spark: SparkSession, export_path: str, table: str, quarantine: str) -> SalesLoad:
    """Load the comma-separated export into a table partitioned by month ('YYYY-MM', UTC).

    Both tables are overwritten, so loading an export again changes nothing.
    """
    checked = stored(check_order_lines(read_csv_typed(spark, export_path, ORDER_LINES_SCHEMA, sep=",")), "checked-lines")
    good = unify_products(checked.where("reason is null")).select(
        "order_number", "ordered_at", "product", "quantity", "price", "purchase_address",
        F.substring(utc_date("ordered_at").cast("string"), 1, 7).alias("month"),
    )
    # A month's lines are dealt to several tasks, so a strong month doesn't end in one of them.
    write_table(good.repartition("month", F.pmod(F.xxhash64("order_number"), F.lit(16))), table, partition_by=["month"])
    write_table(checked.where("reason is not null").select(*ORDER_LINES_SCHEMA.names, "reason"), quarantine)
    return SalesLoad(read_table(spark, table), read_table(spark, quarantine))


#: Distinct usable lines with their product's most used spelling.
ORDER_LINES_LOAD_SQL = """
WITH good AS (
  SELECT DISTINCT *, try_strptime(order_date, '%m/%d/%y %H:%M') AS t FROM order_lines
  WHERE order_number IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    AND try_strptime(order_date, '%m/%d/%y %H:%M') IS NOT NULL),
spelled AS (
  SELECT lower(trim(product)) AS k, trim(product) AS spelling,
         row_number() OVER (PARTITION BY lower(trim(product)) ORDER BY COUNT(*) DESC, trim(product)) AS place
  FROM good GROUP BY 1, 2)
SELECT order_number, t AS ordered_at, spelling AS product, quantity, price, purchase_address, strftime(t, '%Y-%m') AS month
FROM good JOIN spelled ON lower(trim(product)) = k AND place = 1
"""
