"""Order backlog: how many orders wait at each step at the end of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.temporal import utc_date, utc_timestamp_from_text
from quarry.sources.files import read_parquet_table

STEPS = ["awaiting_approval", "awaiting_dispatch", "in_transit"]


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Open orders per UTC day and step, from the first to the last purchase, without gaps.

    An order waits at the furthest step that it reached by the end of the day; steps may be
    missing or out of order. Left out are orders without a readable purchase time and those
    that ended at an unknown time: canceled, unavailable, or delivered without a delivery time.

    An order only says on which days it enters and leaves a step, so the work doesn't grow
    with the time that orders stay open.
    """
    day = {c: utc_date(utc_timestamp_from_text(c)) for c in ("purchased_at", "approved_at", "delivered_carrier_at", "delivered_customer_at")}
    status = F.coalesce(F.lower(F.trim("order_status")), F.lit(""))
    dated = orders.select(
        day["purchased_at"].alias("bought"), status.alias("status"),
        # Nothing counts before the purchase.
        *[F.when(day[c].isNotNull(), F.greatest(day[c], day["purchased_at"])).alias(name) for c, name in
          (("approved_at", "approved"), ("delivered_carrier_at", "sent"), ("delivered_customer_at", "delivered"))],
    ).where("bought is not null and status not in ('canceled', 'unavailable') and not (status = 'delivered' and delivered is null)")

    until = {"awaiting_approval": ("approved", "sent", "delivered"), "awaiting_dispatch": ("sent", "delivered"), "in_transit": ("delivered",)}
    moves = []
    for step, start in zip(STEPS, ("bought", "approved", "sent"), strict=True):
        end = F.array_min(F.array(*[F.col(c) for c in until[step]]))
        waits = F.col(start).isNotNull() & (end.isNull() | (F.col(start) < end))
        for at, change in ((F.col(start), 1), (end, -1)):
            moves.append(F.struct(F.when(waits, at).alias("day"), *[F.lit(change if s == step else 0).alias(s) for s in STEPS]))
    # The day of purchase always gets a row, also if the order was delivered on it.
    moves.append(F.struct(F.col("bought").alias("day"), *[F.lit(0).alias(s) for s in STEPS]))
    changes = dated.select(F.explode(F.array(*moves)).alias("move")).select("move.*").where("day is not null")
    changes = changes.groupBy("day").agg(*[F.sum(s).alias(s) for s in STEPS])

    span = dated.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per day: the running sum needs no partitions.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").select("day", *[F.sum(F.coalesce(s, F.lit(0))).over(so_far).cast("long").alias(s) for s in STEPS])


def open_order_backlog_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return open_order_backlog(read_parquet_table(spark, folder, "shop_orders"))
