"""Marketplace orders and customers: counts, status mix, approval latency, geography.

Inputs: ``shop_orders`` (order_id, customer_id, order_status and five time columns as
text 'YYYY-MM-DD HH:MM:SS' UTC, or timestamps when a reader inferred them) and
``shop_customers`` (customer_id, customer_unique_id, zip prefix, city, state). Times are
read as UTC instants by :func:`quarry.functions.temporal.as_utc_timestamp`, which accepts
either representation, so the same analyses run on typed and on text inputs.

Orders join customers on customer_id. Both sides grow with the data, so Spark plans a
shuffle join (broadcast only when AQE measures a side under the threshold); grouping by
city or state afterwards is a partial aggregate, which absorbs the city that holds a
fifth of all customers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.temporal import as_utc_timestamp, format_duration, seconds_between, utc_date
from quarry.operators.relational import distinct_count_expr, most_frequent, top_k
from quarry.operators.sketches import approx_distinct, approx_quantiles
from quarry.session import scratch_path, scratch_table_name
from quarry.sources.files import read_csv_typed, read_parquet_table
from quarry.sources.tables import write_table


def _ts(df: DataFrame, name: str) -> Column:
    return as_utc_timestamp(F.col(name), df.schema[name].dataType)


def with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders inner-joined to their customer row; orders of unknown customers drop."""
    return orders.join(customers, on="customer_id", how="inner")


def order_and_customer_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Number of orders, and distinct customer_unique_id values (NULL counts as one).

    The tables are not joined; the customer count is a scalar subquery.
    """
    people = customers.agg(F.coalesce(distinct_count_expr("customer_unique_id"), F.lit(0)).cast("long")).scalar()
    return orders.agg(F.count(F.lit(1)).alias("order_count")).select("order_count", people.alias("customer_count"))


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per exact status text (NULL is its own status), counting non-NULL order ids."""
    return orders.groupBy("order_status").agg(F.count("order_id").alias("order_count"))


def approval_latency(orders: DataFrame) -> DataFrame:
    """Per order: approval and purchase instants and the whole seconds between them."""
    purchased = _ts(orders, "purchased_at")
    approved = _ts(orders, "approved_at")
    return orders.select(
        "order_id",
        approved.alias("approved_at"),
        purchased.alias("purchased_at"),
        seconds_between(purchased, approved).alias("latency_seconds"),
    )


def latency_mean_seconds(latency: Column) -> Column:
    """Mean of the non-NULL latencies, truncated toward zero; the sum is an exact decimal."""
    n = F.count(latency)
    total = F.sum(latency.cast("decimal(38,0)"))
    return F.when(n > 0, F.call_function("div", total, n)).cast("long")


def latency_summary(latency: Column) -> list[Column]:
    """order_count (orders with a known latency) and avg_seconds."""
    return [F.count(latency).alias("order_count"), latency_mean_seconds(latency).alias("avg_seconds")]


def avg_approval_latency(orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean purchase-to-approval latency over orders where it is known, in whole seconds
    (truncated toward zero; the sum is exact) and as 'D days, H hours, M minutes, S seconds'.

    With ``by`` (columns of ``orders``) there is one row per group instead of one overall.
    """
    latency = seconds_between(_ts(orders, "purchased_at"), _ts(orders, "approved_at"))
    summary = orders.groupBy(*by).agg(*latency_summary(latency))
    return summary.withColumn("readable", format_duration("avg_seconds"))


def top_cities(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer cities (exact text) with most orders; ties by city, NULL last."""
    counts = with_customers(orders, customers).groupBy("customer_city").agg(F.count("order_id").alias("order_count"))
    return top_k(counts, [F.col("order_count").desc(), F.col("customer_city").asc_nulls_last()], k)


def top_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer state with most orders; ties by state text, NULL last."""
    return most_frequent(with_customers(orders, customers), "customer_state", "order_id", "order_count")


def state_approval_latency(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: joined orders, orders with a known latency, mean latency."""
    joined = with_customers(orders, customers)
    latency = seconds_between(_ts(joined, "purchased_at"), _ts(joined, "approved_at"))
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count(latency).alias("approved_count"),
        F.avg(latency).alias("avg_latency_seconds"),
    )


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state, over orders with readable purchase and delivery times: deliveries,
    mean days from purchase to delivery, and deliveries after the estimated date."""
    joined = with_customers(orders, customers)
    purchased = _ts(joined, "purchased_at")
    delivered = _ts(joined, "delivered_customer_at")
    estimated = _ts(joined, "estimated_delivery_at")
    done = joined.where(purchased.isNotNull() & delivered.isNotNull()).select(
        "customer_state",
        (seconds_between(purchased, delivered) / F.lit(86400.0)).alias("days"),
        F.coalesce(delivered > estimated, F.lit(False)).alias("late"),
    )
    return done.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_count"),
        F.avg("days").alias("avg_delivery_days"),
        F.count_if("late").alias("late_count"),
    )


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People (customer_unique_id) with two or more distinct orders, with first and last
    purchase instants."""
    joined = with_customers(orders, customers)
    purchased = _ts(joined, "purchased_at")
    return (
        joined.groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.min(purchased).alias("first_purchase"),
            F.max(purchased).alias("last_purchase"),
        )
        .where(F.col("order_count") >= 2)
    )


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Per UTC calendar month of purchase ('YYYY-MM'): orders placed, orders approved,
    orders delivered to the customer, and deliveries later than the estimate.

    Orders without a readable purchase time are left out.
    """
    purchased = _ts(orders, "purchased_at")
    delivered = _ts(orders, "delivered_customer_at")
    dated = orders.where(purchased.isNotNull()).select(
        F.date_format(utc_date(purchased), "yyyy-MM").alias("month"),
        _ts(orders, "approved_at").isNotNull().alias("approved"),
        delivered.isNotNull().alias("delivered"),
        F.coalesce(delivered > _ts(orders, "estimated_delivery_at"), F.lit(False)).alias("late"),
    )
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("approved").alias("approved"),
        F.count_if("delivered").alias("delivered"),
        F.count_if("late").alias("late"),
    )


def late_delivery_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders with a readable estimate, and the approximate
    median and 90th percentile of days delivered after the estimate (negative when early),
    each within n / 1000 ranks of the exact one (a quantile summary per state and task)."""
    joined = with_customers(orders, customers)
    delivered = _ts(joined, "delivered_customer_at")
    estimated = _ts(joined, "estimated_delivery_at")
    late_days = (seconds_between(estimated, delivered) / F.lit(86400.0)).alias("late_days")
    known = joined.select("customer_state", late_days).where(F.col("late_days").isNotNull())
    q = approx_quantiles("late_days", [0.5, 0.9])
    return known.groupBy("customer_state").agg(F.count(F.lit(1)).alias("delivered_count"), q.alias("q")).select(
        "customer_state", "delivered_count", F.get("q", 0).alias("p50_days"), F.get("q", 1).alias("p90_days")
    )


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People (customer_unique_id) by the UTC month of their first purchase, and how many
    of them ordered in each later month: cohort_month, months_after (0 is the cohort
    itself), people. Orders without a readable purchase time are left out.

    Orders are reduced to distinct (person, month) first, the first month per person is
    one more aggregate of those, and the two are joined on the person, so no step holds
    more than one row per person and month.
    """
    joined = with_customers(orders, customers)
    purchased = _ts(joined, "purchased_at")
    month_start = F.trunc(utc_date(purchased), "month")
    active = joined.where(purchased.isNotNull()).select("customer_unique_id", month_start.alias("month")).distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    return (
        active.join(first, on="customer_unique_id", how="inner")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("people"))
        .select(
            F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
            F.months_between("month", "cohort").cast("int").alias("months_after"),
            "people",
        )
    )


def state_monthly_order_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state and UTC purchase month: joined orders and their share of all
    joined orders of that month. Orders without a readable purchase time are left out.

    The month totals come from a window over the (state, month) counts, which hold one
    row per state and month, so no window ever sees individual orders.
    """
    joined = with_customers(orders, customers)
    purchased = _ts(joined, "purchased_at")
    counts = (
        joined.where(purchased.isNotNull())
        .groupBy("customer_state", F.date_format(utc_date(purchased), "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("orders") / month_total)


def approx_customer_count(customers: DataFrame) -> DataFrame:
    """Sketch estimate of distinct customer_unique_id values (within 5%)."""
    return customers.agg(approx_distinct("customer_unique_id").alias("customer_count_estimate"))


def approx_latency_quantiles(orders: DataFrame) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of known latencies
    (rank error at most n / 1000)."""
    latency = approval_latency(orders).where(F.col("latency_seconds").isNotNull())
    q = approx_quantiles("latency_seconds", [0.5, 0.9, 0.99])
    stats = latency.agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return stats.select(
        "n",
        F.get("q", 0).cast("long").alias("p50"),
        F.get("q", 1).cast("long").alias("p90"),
        F.get("q", 2).cast("long").alias("p99"),
    )


# -- whole job ---------------------------------------------------------------------------


@dataclass
class ShopReport:
    summary: DataFrame
    status_table: str
    cities_table: str
    state_table: str


def shop_report_job(
    spark: SparkSession,
    orders_path: str,
    customers_path: str,
    database: str,
    suffix: str = "",
    work_dir: str | None = None,
) -> ShopReport:
    """Whole marketplace job over the two comma-separated exports (types inferred).

    Stores the status distribution, the top cities and the top state as ORC tables in
    ``database`` (overwritten) and returns one row: order and customer counts, and the
    mean approval latency in seconds and as text.

    The exports are parsed once into Parquet under ``work_dir`` (by default a fresh
    folder under the checkpoint root); every output then reads that columnar copy.
    """
    work = (work_dir or scratch_path(spark, "shop-report")).rstrip("/")
    read_csv_typed(spark, orders_path, None, sep=",").write.mode("errorifexists").parquet(f"{work}/orders")
    read_csv_typed(spark, customers_path, None, sep=",").write.mode("errorifexists").parquet(f"{work}/customers")
    orders = spark.read.parquet(f"{work}/orders")
    customers = spark.read.parquet(f"{work}/customers")
    # One join serves both geographic outputs: orders per (city, state), kept as a table.
    with_customers(orders, customers).groupBy("customer_city", "customer_state").agg(
        F.count("order_id").alias("order_count")
    ).write.mode("errorifexists").parquet(f"{work}/place_counts")
    places = spark.read.parquet(f"{work}/place_counts")
    names = {k: f"{database}.{k}{suffix}" for k in ("order_status_distribution", "top_cities", "top_state")}
    write_table(order_status_distribution(orders), names["order_status_distribution"], format="orc")
    city_counts = places.groupBy("customer_city").agg(F.sum("order_count").alias("order_count"))
    write_table(top_k(city_counts, [F.col("order_count").desc(), F.col("customer_city").asc_nulls_last()], 10),
                names["top_cities"], format="orc")
    state_counts = places.groupBy("customer_state").agg(F.sum("order_count").alias("order_count"))
    write_table(top_k(state_counts, [F.col("order_count").desc(), F.col("customer_state").asc_nulls_last()], 1),
                names["top_state"], format="orc")
    people = customers.agg(F.coalesce(distinct_count_expr("customer_unique_id"), F.lit(0)).cast("long")).scalar()
    latency = seconds_between(_ts(orders, "purchased_at"), _ts(orders, "approved_at"))
    summary = orders.agg(
        F.count(F.lit(1)).alias("order_count"), latency_mean_seconds(latency).alias("avg_seconds")
    ).select("order_count", people.alias("customer_count"), "avg_seconds", format_duration("avg_seconds").alias("readable"))
    return ShopReport(summary, names["order_status_distribution"], names["top_cities"], names["top_state"])


def save_as_orc_table(df: DataFrame, name: str) -> DataFrame:
    """Overwrite ORC table ``name`` (``database.table``) with ``df``; return the table."""
    write_table(df, name, format="orc")
    return df.sparkSession.table(name)


# -- runs over a folder of Parquet tables --------------------------------------------------


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "shop_orders")


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "shop_customers")


def order_and_customer_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return order_and_customer_counts(_orders(spark, folder), _customers(spark, folder))


def approval_latency_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approval_latency(_orders(spark, folder))


def avg_approval_latency_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return avg_approval_latency(_orders(spark, folder))


def state_approval_latency_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return state_approval_latency(_orders(spark, folder), _customers(spark, folder))


def delivery_time_by_state_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_time_by_state(_orders(spark, folder), _customers(spark, folder))


def repeat_customers_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_customers(_orders(spark, folder), _customers(spark, folder))


def approx_customer_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_customer_count(_customers(spark, folder))


def approx_latency_quantiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_latency_quantiles(_orders(spark, folder))


def monthly_orders_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_orders(_orders(spark, folder))


def late_delivery_quantiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery_quantiles(_orders(spark, folder), _customers(spark, folder))


def customer_cohort_retention_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohort_retention(_orders(spark, folder), _customers(spark, folder))


def state_monthly_order_share_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return state_monthly_order_share(_orders(spark, folder), _customers(spark, folder))


def order_status_distribution_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Status distribution stored as an ORC table in the scratch database."""
    df = order_status_distribution(_orders(spark, folder))
    return save_as_orc_table(df, scratch_table_name(spark, "order_status_distribution"))


def top_cities_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten cities stored as an ORC table in the scratch database (returned ordered)."""
    df = top_cities(_orders(spark, folder), _customers(spark, folder))
    saved = save_as_orc_table(df, scratch_table_name(spark, "top_cities"))
    return saved.orderBy(F.col("order_count").desc(), F.col("customer_city").asc_nulls_last())


def top_state_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Top state stored as an ORC table in the scratch database."""
    df = top_state(_orders(spark, folder), _customers(spark, folder))
    return save_as_orc_table(df, scratch_table_name(spark, "top_state"))


# -- reference SQL (DuckDB, over views named after the tables) ---------------------------


def _ts_sql(col: str) -> str:
    """Text time as a UTC timestamp: space or ISO 'T' form with optional 'Z', or a date."""
    return (
        f"COALESCE(try_strptime({col}, '%Y-%m-%d %H:%M:%S'), try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ'), "
        f"try_strptime({col}, '%Y-%m-%dT%H:%M:%S'), CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d') END)"
    )


_LATENCY_SQL = f"""
SELECT order_id, {_ts_sql('approved_at')} AS approved_at, {_ts_sql('purchased_at')} AS purchased_at,
       CAST(epoch({_ts_sql('approved_at')}) AS BIGINT) - CAST(epoch({_ts_sql('purchased_at')}) AS BIGINT)
         AS latency_seconds
FROM shop_orders
"""

#: Orders, and distinct people (NULL counts as a value).
ORDER_AND_CUSTOMER_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM shop_orders) AS order_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT customer_unique_id FROM shop_customers)) AS customer_count
"""

#: Orders per status text.
ORDER_STATUS_DISTRIBUTION_SQL = (
    "SELECT order_status, COUNT(order_id) AS order_count FROM shop_orders GROUP BY order_status"
)

#: Purchase-to-approval latency per order.
APPROVAL_LATENCY_SQL = _LATENCY_SQL

#: Mean latency truncated to whole seconds (the readable text is checked in tests).
AVG_APPROVAL_LATENCY_SQL = f"""
SELECT COUNT(latency_seconds) AS order_count,
       CAST(trunc(SUM(CAST(latency_seconds AS HUGEINT)) / COUNT(latency_seconds)) AS BIGINT) AS avg_seconds
FROM ({_LATENCY_SQL})
"""

#: Ten cities with most orders.
TOP_CITIES_SQL = """
SELECT c.customer_city, COUNT(o.order_id) AS order_count
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_city ORDER BY order_count DESC, c.customer_city ASC NULLS LAST LIMIT 10
"""

#: The state with most orders.
TOP_STATE_SQL = """
SELECT c.customer_state, COUNT(o.order_id) AS order_count
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state ORDER BY order_count DESC, c.customer_state ASC NULLS LAST LIMIT 1
"""

#: Orders, approved orders and mean latency per state.
STATE_APPROVAL_LATENCY_SQL = f"""
SELECT c.customer_state, COUNT(*) AS order_count, COUNT(l.latency_seconds) AS approved_count,
       AVG(l.latency_seconds) AS avg_latency_seconds
FROM ({_LATENCY_SQL}) l JOIN shop_orders o ON l.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state
"""

#: Deliveries, mean delivery days and late deliveries per state.
DELIVERY_TIME_BY_STATE_SQL = f"""
WITH d AS (
  SELECT c.customer_state, {_ts_sql('o.purchased_at')} AS p, {_ts_sql('o.delivered_customer_at')} AS d,
         {_ts_sql('o.estimated_delivery_at')} AS e
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id)
SELECT customer_state, COUNT(*) AS delivered_count,
       AVG((CAST(epoch(d) AS BIGINT) - CAST(epoch(p) AS BIGINT)) / 86400.0) AS avg_delivery_days,
       COUNT(*) FILTER (WHERE d > e) AS late_count
FROM d WHERE p IS NOT NULL AND d IS NOT NULL GROUP BY customer_state
"""

#: Orders placed, approved, delivered and late per purchase month.
MONTHLY_ORDERS_SQL = f"""
WITH o AS (
  SELECT strftime({_ts_sql('purchased_at')}, '%Y-%m') AS month,
         {_ts_sql('approved_at')} IS NOT NULL AS approved,
         {_ts_sql('delivered_customer_at')} AS d, {_ts_sql('estimated_delivery_at')} AS e
  FROM shop_orders WHERE {_ts_sql('purchased_at')} IS NOT NULL)
SELECT month, COUNT(*) AS orders, COUNT(*) FILTER (WHERE approved) AS approved,
       COUNT(*) FILTER (WHERE d IS NOT NULL) AS delivered, COUNT(*) FILTER (WHERE d > e) AS late
FROM o GROUP BY month
"""

#: People active in each month after the month of their first purchase.
CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', {_ts_sql('o.purchased_at')}) AS month
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE {_ts_sql('o.purchased_at')} IS NOT NULL),
f AS (SELECT person, MIN(month) AS cohort FROM a GROUP BY person)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month,
       CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_after, COUNT(*) AS people
FROM a JOIN f ON a.person = f.person
GROUP BY f.cohort, a.month
"""

#: People with two or more orders.
REPEAT_CUSTOMERS_SQL = f"""
SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS order_count,
       MIN({_ts_sql('o.purchased_at')}) AS first_purchase, MAX({_ts_sql('o.purchased_at')}) AS last_purchase
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id HAVING COUNT(DISTINCT o.order_id) >= 2
"""

#: Orders per state and purchase month, with the share of the month's orders.
STATE_MONTHLY_ORDER_SHARE_SQL = f"""
WITH c AS (
  SELECT s.customer_state, strftime({_ts_sql('o.purchased_at')}, '%Y-%m') AS month, COUNT(*) AS orders
  FROM shop_orders o JOIN shop_customers s ON o.customer_id = s.customer_id
  WHERE {_ts_sql('o.purchased_at')} IS NOT NULL
  GROUP BY 1, 2)
SELECT customer_state, month, orders, orders / SUM(orders) OVER (PARTITION BY month) AS share FROM c
"""
