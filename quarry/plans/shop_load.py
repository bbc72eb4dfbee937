"""Marketplace load: typed orders with their customers, stored by purchase month.

Bad orders go to a quarantine table with a reason. A load replaces the months that its input
holds and nothing else, so an export can be loaded again, or month by month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.temporal import utc_timestamp_from_text
from quarry.session import stored
from quarry.sources.files import read_csv_text
from quarry.sources.tables import read_table, replace_partitions, write_table

_TIMES = ["purchased_at", "approved_at", "delivered_carrier_at", "delivered_customer_at", "estimated_delivery_at"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status", *_TIMES]


def check_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The orders, as text and unchanged, with their typed form in ``loaded`` or a ``reason``.

    A customer row that is repeated counts once. ``purchase_month`` is the UTC month of the
    purchase, also of orders that are rejected for another reason.
    """
    place = F.struct("customer_unique_id", "customer_city", "customer_state")
    known = customers.groupBy("customer_id").agg(F.min(place).alias("customer"))
    times = {c: utc_timestamp_from_text(c).alias(c) for c in _TIMES}
    loaded = F.struct(
        "order_id", "customer.customer_unique_id", F.lower(F.trim("customer.customer_city")).alias("customer_city"),
        "customer.customer_state", F.lower(F.trim("order_status")).alias("order_status"), *times.values(),
    )
    reason = F.when(F.col("customer").isNull(), "unknown_customer").when(times["purchased_at"].isNull(), "bad_purchase_time")
    month = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), times["purchased_at"].cast("timestamp_ntz")), "yyyy-MM")
    return orders.join(known, "customer_id", "left").select(
        F.struct(*ORDER_COLUMNS).alias("order"), F.when(reason.isNull(), loaded).alias("loaded"), reason.alias("reason"), month.alias("purchase_month"),
    )


@dataclass
class ShopLoad:
    orders: DataFrame
    rejected: DataFrame


def shop_orders_load_job(spark: SparkSession, orders_path: str, customers_path: str, table: str, quarantine: str) -> ShopLoad:
    """Load the two comma-separated exports into an ORC table partitioned by purchase month.

    Months that the input holds are replaced, others stay. The quarantine table keeps earlier
    rejects except those of orders that the input holds again. Returns both tables.
    """
    checked = stored(check_orders(read_csv_text(spark, orders_path), read_csv_text(spark, customers_path)), "checked-orders")
    months = [row[0] for row in checked.where("purchase_month is not null").select("purchase_month").distinct().collect()]
    good = checked.where("reason is null").select("loaded.*", "purchase_month")
    replace_partitions(good.repartition("purchase_month", F.pmod(F.xxhash64("order_id"), F.lit(16))), table, "purchase_month", months, format="orc")

    rejects = checked.where("reason is not null").select("order.*", "reason")
    if spark.catalog.tableExists(quarantine):
        earlier = read_table(spark, quarantine).join(checked.select("order.order_id"), "order_id", "left_anti")
        rejects = stored(earlier.select(*rejects.columns).unionByName(rejects), "rejected-orders")
    write_table(rejects, quarantine)
    return ShopLoad(read_table(spark, table), read_table(spark, quarantine))
