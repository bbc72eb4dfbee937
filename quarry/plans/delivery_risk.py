"""Late deliveries: the probability, known at the purchase, that an order misses its estimate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.temporal import as_utc_timestamp, seconds_between, utc_timestamp_from_text
from quarry.session import scratch_path, stored
from quarry.sources.files import read_parquet_table

CUTOFF = "2018-06-01 00:00:00"
#: Days of promised time where the risk may change its slope.
_BENDS = [0, 10, 15, 20, 25, 30, 35]


def orders_at_purchase(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """What is known of each order when it is placed, with ``late`` (NULL until delivered).

    Orders without a readable purchase time or estimate are left out. A customer row that is
    repeated counts once; the place of unknown customers is `unknown`.
    """
    places = customers.groupBy("customer_id").agg(F.min("customer_state").alias("state"))
    times = {c: as_utc_timestamp(F.col(c), orders.schema[c].dataType) for c in ("purchased_at", "delivered_customer_at", "estimated_delivery_at")}
    known = orders.select("order_id", "customer_id", *[t.alias(c) for c, t in times.items()]).where(
        "purchased_at is not null and estimated_delivery_at is not null").join(places, "customer_id", "left")
    promised = seconds_between("purchased_at", "estimated_delivery_at") / 86_400
    days = F.floor(F.unix_seconds("purchased_at") / 86_400)
    return known.select(
        "order_id", "purchased_at", "delivered_customer_at", F.coalesce(F.nullif("state", F.lit("")), F.lit("unknown")).alias("state"),
        F.pmod(days, F.lit(7)).cast("string").alias("weekday"),
        *[F.greatest(F.least(promised, F.lit(90.0)) - bend, F.lit(0.0)).alias(f"over_{bend}_days") for bend in _BENDS],
        (F.col("delivered_customer_at") > F.col("estimated_delivery_at")).cast("double").alias("late"),
    )


def fit_delivery_risk(known: DataFrame, cutoff: str = CUTOFF) -> PipelineModel:
    """A logistic regression on orders that were delivered before ``cutoff`` (UTC)."""
    before = F.col("delivered_customer_at") < utc_timestamp_from_text(F.lit(cutoff))
    past = stored(known.where(before).drop("purchased_at", "delivered_customer_at"), "past-deliveries")
    if past.isEmpty():
        raise ValueError(f"no order was delivered before {cutoff}")
    names = ["state", "weekday"]
    return Pipeline(stages=[
        StringIndexer(inputCols=names, outputCols=[f"{n}_index" for n in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{n}_index" for n in names], outputCols=[f"{n}_vector" for n in names]),
        VectorAssembler(inputCols=[*[f"over_{bend}_days" for bend in _BENDS], *[f"{n}_vector" for n in names]], outputCol="features"),
        LogisticRegression(labelCol="late", regParam=0.001, maxIter=50),
    ]).fit(past)


def late_delivery_risk(known: DataFrame, model: PipelineModel, cutoff: str = CUTOFF) -> DataFrame:
    """The late_probability of each order placed at or after ``cutoff``, and ``late`` where it is known."""
    newer = known.where(F.col("purchased_at") >= utc_timestamp_from_text(F.lit(cutoff)))
    return model.transform(newer).select("order_id", vector_to_array("probability")[1].alias("late_probability"), "late")


def risk_quality(scored: DataFrame) -> DataFrame:
    """One row: orders delivered since, how often a late one has the higher probability than a
    punctual one (NULL without both), the mean probability and the share of late orders."""
    delivered = scored.where("late is not null")
    both = delivered.agg(F.count_distinct("late")).first()[0] == 2
    ranked = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="late").evaluate(delivered) if both else None
    return delivered.agg(
        F.count("*").alias("delivered"), F.lit(ranked).cast("double").alias("ranked_right"),
        F.avg("late_probability").alias("mean_probability"), F.avg("late").alias("late_share"),
    )


@dataclass
class DeliveryRisk:
    orders: DataFrame
    quality: DataFrame
    model_path: str


def late_delivery_risk_job(orders: DataFrame, customers: DataFrame, path: str, cutoff: str = CUTOFF) -> DeliveryRisk:
    """Learn from deliveries before ``cutoff`` and score the orders placed since.

    Under ``path`` it stores the scores, their quality and the model, which
    ``PipelineModel.load`` reads to score again without learning.
    """
    known = orders_at_purchase(orders, customers)
    fit_delivery_risk(known, cutoff).save(f"{path}/model")
    late_delivery_risk(known, PipelineModel.load(f"{path}/model"), cutoff).write.parquet(f"{path}/scores")
    scores = orders.sparkSession.read.parquet(f"{path}/scores")
    risk_quality(scores).write.parquet(f"{path}/quality")
    return DeliveryRisk(scores.select("order_id", "late_probability"), orders.sparkSession.read.parquet(f"{path}/quality"), f"{path}/model")


def late_delivery_risk_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = (read_parquet_table(spark, folder, name) for name in ("shop_orders", "shop_customers"))
    return late_delivery_risk_job(*tables, scratch_path(spark, "delivery-risk")).orders
