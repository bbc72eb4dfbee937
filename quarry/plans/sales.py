"""Sales lines: product revenue ranking, per-order amounts, monthly revenue, product pairs.

Input ``order_lines``: order_number, order_date ('MM/DD/YY HH:MM'), product, quantity,
price (unit price), purchase_address. Line amounts are exact decimals (see
:mod:`quarry.functions.numeric`), so totals do not depend on how partitions combine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from quarry.functions.numeric import exact_amount, rounded_double
from quarry.operators.relational import row_count, top_k
from quarry.session import stored
from quarry.sources.files import read_csv_typed, read_parquet_table
from quarry.sources.tables import sql_over_views, write_table

#: Column layout of the sales export.
ORDER_LINES_SCHEMA = StructType(
    [
        StructField("order_number", LongType()),
        StructField("order_date", StringType()),
        StructField("product", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("purchase_address", StringType()),
    ]
)

ORDER_DATE_FORMAT = "MM/dd/yy HH:mm"


def line_amount():
    return exact_amount("quantity", "price")


def top_products_by_revenue(order_lines: DataFrame, k: int | None = 10) -> DataFrame:
    """Products by total revenue (quantity × unit price), largest first.

    Products are compared as exact text; a NULL product is a group. total_revenue is the
    exact sum of known line revenues rounded half-up to cents, NULL if none is known.
    Ties go to the smaller product text; ``k=None`` returns every product.
    """
    totals = order_lines.groupBy("product").agg(F.sum(line_amount()).alias("total"))
    ranked = totals.select("product", rounded_double("total").alias("total_revenue"))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product").asc_nulls_last()]
    return top_k(ranked, order, k)


#: Lines, distinct known unit prices and their range, per product.
PRODUCT_PRICE_RANGE_SQL = """
SELECT product, COUNT(*) AS line_count, COUNT(DISTINCT price) AS price_count,
       MIN(price) AS lowest_price, MAX(price) AS highest_price
FROM order_lines GROUP BY product
"""

#: Totals of the sales export, whose rows also carry their exact ``amount``.
SALES_TOTALS_SQL = """
SELECT COALESCE(SUM(line_count), 0) AS line_count, COUNT(order_number) AS order_count,
       AVG(CASE WHEN order_number IS NOT NULL THEN CAST(amount AS DOUBLE) END) AS avg_order_amount
FROM (SELECT order_number, COUNT(*) AS line_count, SUM(amount) AS amount FROM order_lines GROUP BY order_number)
"""


def product_price_range(order_lines: DataFrame) -> DataFrame:
    """How unit prices vary per product, in SQL over a view; a NULL product is a group."""
    return sql_over_views(order_lines.sparkSession, PRODUCT_PRICE_RANGE_SQL, order_lines=order_lines)


def order_amount_stats(order_lines: DataFrame) -> DataFrame:
    """Per order: total amount and smallest and largest line amount, rounded to cents.

    Repeated lines count each time; orders without a number are dropped; all three are
    NULL when no line amount of the order is known.
    """
    amount = line_amount()
    return (
        order_lines.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            rounded_double(F.sum(amount)).alias("total_amount"),
            rounded_double(F.min(amount)).alias("min_line_amount"),
            rounded_double(F.max(amount)).alias("max_line_amount"),
        )
    )


def order_time() -> Column:
    """The order time read as UTC, whatever the session's zone; NULL if it isn't valid."""
    return F.try_to_timestamp(F.concat("order_date", F.lit(" +0000")), F.lit(f"{ORDER_DATE_FORMAT} Z"))


def monthly_product_revenue(order_lines: DataFrame) -> DataFrame:
    """Units and revenue per product and calendar month ('YYYY-MM') of the order date.

    Lines missing product, quantity, price or a valid 'MM/DD/YY HH:MM' date are skipped.
    """
    ts = order_time()
    valid = order_lines.where(
        F.col("product").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("price").isNotNull()
        & ts.isNotNull()
    )
    return (
        valid.withColumn("month", F.substring(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86_400).cast("int")).cast("string"), 1, 7))
        .groupBy("month", "product")
        .agg(
            F.sum(F.col("quantity").cast("long")).alias("units"),
            rounded_double(F.sum(line_amount())).alias("revenue"),
        )
    )


def product_pair_counts(order_lines: DataFrame) -> DataFrame:
    """For every two different products sharing an order, the number of such orders.

    Lines are first reduced to distinct (order, product), so an order counts once per
    pair however many lines it repeats. The pairs of an order are produced by a self-join
    on the order number restricted to product_a < product_b: each unordered pair once.
    The join shuffles by order number alone, so AQE's skew-join handling can split an
    order that is far larger than the rest across tasks.
    """
    items = (
        order_lines.where(F.col("order_number").isNotNull() & F.col("product").isNotNull())
        .select("order_number", "product")
        .distinct()
    )
    a, b = items.alias("a"), items.alias("b")
    same_order = F.col("a.order_number") == F.col("b.order_number")
    pairs = a.join(b, same_order & (F.col("a.product") < F.col("b.product"))).select(
        F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b")
    )
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def order_basket_sizes(order_lines: DataFrame) -> DataFrame:
    """How many orders hold 0, 1, 2, ... distinct products (exact text, NULL not counted);
    lines without an order number are left out."""
    baskets = (
        order_lines.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.count_distinct("product").alias("basket_size"))
    )
    return baskets.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))


def _address_piece(i: int):
    return F.trim(F.get(F.split(F.col("purchase_address"), ","), i))


def revenue_by_city(order_lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per delivery city and state.

    The address reads 'street, city, ST zip': city is the trimmed second piece and state
    the first word of the third. Lines without a readable city and state, or without
    quantity and price, are skipped; orders counts distinct order numbers.
    """
    city = _address_piece(1)
    state = F.regexp_extract(_address_piece(2), r"^(\S+)", 1)
    located = order_lines.select(
        city.alias("city"),
        state.alias("state"),
        "order_number",
        "quantity",
        line_amount().alias("amount"),
    ).where((F.col("city") != "") & (F.col("state") != "") & F.col("amount").isNotNull())
    return located.groupBy("city", "state").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        rounded_double(F.sum("amount")).alias("revenue"),
    )


def hourly_order_counts(order_lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per hour of the day of the order time (0-23).

    Only lines with a valid 'MM/DD/YY HH:MM' time and known quantity and price count.
    """
    ts = order_time()
    timed = order_lines.select(
        F.pmod(F.floor(F.unix_seconds(ts) / 3_600), F.lit(24)).cast("int").alias("hour"), "order_number", "quantity", line_amount().alias("amount")
    ).where(F.col("hour").isNotNull() & F.col("amount").isNotNull())
    return timed.groupBy("hour").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        rounded_double(F.sum("amount")).alias("revenue"),
    )


# -- whole jobs --------------------------------------------------------------------------


@dataclass
class OrderAmountResult:
    line_count: DataFrame
    stats: DataFrame


@dataclass
class SalesReport:
    totals: DataFrame
    amounts: DataFrame
    top_products: DataFrame


def sales_report_job(spark: SparkSession, export_path: str, table: str) -> SalesReport:
    """Read the sales export, store per-order amounts as ``table``, rank products and sum up.

    ``totals`` is one row: all lines, distinct order numbers, and the mean order amount over
    orders with a known amount, from SQL over the export under the name ``order_lines``.
    """
    lines = read_csv_typed(spark, export_path, ORDER_LINES_SCHEMA, sep=",")
    write_table(order_amount_stats(lines), table)
    totals = sql_over_views(spark, SALES_TOTALS_SQL, order_lines=lines.withColumn("amount", line_amount()))
    return SalesReport(totals=totals, amounts=spark.table(table), top_products=stored(top_products_by_revenue(lines), "top_products"))


def revenue_ranking_job(spark: SparkSession, export_path: str, k: int | None = 10) -> DataFrame:
    """Read the comma-separated sales export and rank products by revenue."""
    lines = read_csv_typed(spark, export_path, ORDER_LINES_SCHEMA, sep=",")
    return top_products_by_revenue(lines, k)


def order_amount_job(spark: SparkSession, export_path: str, table: str) -> OrderAmountResult:
    """Read the sales export, count its lines, and store per-order amounts as a table.

    The table is overwritten in the session's default format; the returned ``stats``
    reads it back.
    """
    lines = read_csv_typed(spark, export_path, ORDER_LINES_SCHEMA, sep=",")
    write_table(order_amount_stats(lines), table)
    line_count = stored(row_count(lines, "line_count"), "order_line_count")
    return OrderAmountResult(line_count=line_count, stats=spark.table(table))


# -- runs over a folder of Parquet tables --------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "order_lines")


def monthly_product_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_product_revenue(_lines(spark, folder))


def product_pair_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_pair_counts(_lines(spark, folder))


def revenue_by_city_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_city(_lines(spark, folder))


def hourly_order_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_order_counts(_lines(spark, folder))


def product_price_range_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_price_range(_lines(spark, folder))


def order_basket_sizes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return order_basket_sizes(_lines(spark, folder))


# -- reference SQL (DuckDB, over views named after the tables) ---------------------------

#: Revenue ranking with exact decimal arithmetic.
TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT product, CAST(ROUND(SUM(quantity * CAST(price AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_revenue
FROM order_lines GROUP BY product
ORDER BY total_revenue DESC NULLS LAST, product ASC NULLS LAST LIMIT 10
"""

#: Per-order total, smallest and largest line amount.
ORDER_AMOUNT_STATS_SQL = """
SELECT order_number,
       CAST(ROUND(SUM(quantity * CAST(price AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_amount,
       CAST(ROUND(MIN(quantity * CAST(price AS DECIMAL(28,10))), 2) AS DOUBLE) AS min_line_amount,
       CAST(ROUND(MAX(quantity * CAST(price AS DECIMAL(28,10))), 2) AS DOUBLE) AS max_line_amount
FROM order_lines WHERE order_number IS NOT NULL GROUP BY order_number
"""

#: Units and revenue per calendar month and product.
MONTHLY_PRODUCT_REVENUE_SQL = """
SELECT strftime(try_strptime(order_date, '%m/%d/%y %H:%M'), '%Y-%m') AS month, product,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(quantity * CAST(price AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue
FROM order_lines
WHERE product IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
  AND try_strptime(order_date, '%m/%d/%y %H:%M') IS NOT NULL
GROUP BY 1, 2
"""

#: Orders holding each pair of different products.
PRODUCT_PAIR_COUNTS_SQL = """
WITH items AS (
  SELECT DISTINCT order_number, product FROM order_lines
  WHERE order_number IS NOT NULL AND product IS NOT NULL)
SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS orders
FROM items a JOIN items b ON a.order_number = b.order_number AND a.product < b.product
GROUP BY 1, 2
"""

#: Orders, units and revenue per delivery city and state.
REVENUE_BY_CITY_SQL = """
WITH l AS (
  SELECT trim(string_split(purchase_address, ',')[2]) AS city,
         regexp_extract(trim(string_split(purchase_address, ',')[3]), '^(\\S+)', 1) AS state,
         order_number, quantity, quantity * CAST(price AS DECIMAL(28,10)) AS amount
  FROM order_lines)
SELECT city, state, COUNT(DISTINCT order_number) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS revenue
FROM l WHERE city <> '' AND state <> '' AND amount IS NOT NULL
GROUP BY city, state
"""

#: Orders, units and revenue per hour of the day.
HOURLY_ORDER_COUNTS_SQL = """
WITH l AS (
  SELECT CAST(hour(try_strptime(order_date, '%m/%d/%y %H:%M')) AS INTEGER) AS hour,
         order_number, quantity, quantity * CAST(price AS DECIMAL(28,10)) AS amount
  FROM order_lines)
SELECT hour, COUNT(DISTINCT order_number) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS revenue
FROM l WHERE hour IS NOT NULL AND amount IS NOT NULL
GROUP BY hour
"""

#: Orders per number of distinct products.
ORDER_BASKET_SIZES_SQL = """
SELECT basket_size, COUNT(*) AS orders FROM (
  SELECT order_number, COUNT(DISTINCT product) AS basket_size FROM order_lines
  WHERE order_number IS NOT NULL GROUP BY order_number)
GROUP BY basket_size
"""

#: Lines, orders and the mean order amount.
SALES_REPORT_SQL = """
SELECT COUNT(*) AS line_count, COUNT(DISTINCT order_number) AS order_count,
       (SELECT AVG(total) FROM (
          SELECT CAST(SUM(quantity * CAST(price AS DECIMAL(28,10))) AS DOUBLE) AS total
          FROM order_lines WHERE order_number IS NOT NULL GROUP BY order_number)) AS avg_order_amount
FROM order_lines
"""
