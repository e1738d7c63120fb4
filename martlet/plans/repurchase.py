"""How likely each customer is to buy again, learned from how earlier customers did.

The past is replayed: at several days in the past, every customer is described by
what was known then, and whether they bought in the days that followed is known by
now.  A logistic regression learns from these examples and scores the customers of
today.  Nothing from the scoring day on enters the examples or the descriptions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.plans.common import from_raw
from martlet.session import store_table

AS_OF = dt.date(2018, 7, 1)
HORIZON_DAYS = 180
REPLAYS = 4  # how often the past is replayed, one horizon further back each time

FEATURES = ("orders", "more_orders", "recent_orders", "latest_orders", "lines", "spent", "idle_days",
            "known_days", "order_rate")


def _orders(star) -> DataFrame:
    """One row per known customer and order: its day, lines and net amount."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return (star.fact.where("customer_key IS NOT NULL AND date_key IS NOT NULL")
            .groupBy("customer_key", "order_id")
            .agg(F.min(day).alias("day"), F.count(F.lit(1)).alias("lines"),
                 F.sum("net_amount").cast("double").alias("spent")))


def customer_features(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """What is known of each customer who bought before ``as_of``, on a logarithmic scale."""
    days = F.datediff(F.lit(as_of), "day")
    known = orders.where(F.col("day") < F.lit(as_of)).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_orders"), F.count_if(days <= HORIZON_DAYS).alias("_recent"),
        F.count_if(days <= HORIZON_DAYS // 3).alias("_latest"), F.sum("lines").alias("_lines"),
        F.sum("spent").alias("_spent"), F.min(days).alias("_idle"), F.max(days).alias("_known"))
    values = {"orders": F.col("_orders"), "more_orders": F.greatest(F.col("_orders") - 2, F.lit(0)),
              "recent_orders": F.col("_recent"), "latest_orders": F.col("_latest"), "lines": F.col("_lines"),
              "spent": F.greatest(F.col("_spent"), F.lit(0.0)), "idle_days": F.col("_idle"),
              "known_days": F.col("_known"),
              "order_rate": F.col("_orders") * HORIZON_DAYS / (F.col("_known") + HORIZON_DAYS)}
    return known.select("customer_key", *[F.log1p(values[name].cast("double")).alias(name) for name in FEATURES])


def _examples(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers as they were known on past days, and whether they bought within the horizon."""
    def replay(day: dt.date) -> DataFrame:
        until = day + dt.timedelta(HORIZON_DAYS)
        buyers = (orders.where((F.col("day") >= F.lit(day)) & (F.col("day") < F.lit(until)))
                  .select("customer_key").distinct().withColumn("_bought", F.lit(1.0)))
        return customer_features(orders, day).join(buyers, "customer_key", "left").select(
            *FEATURES, F.coalesce("_bought", F.lit(0.0)).alias("label"))

    return reduce(DataFrame.unionByName,
                  [replay(as_of - dt.timedelta(HORIZON_DAYS * back)) for back in range(1, REPLAYS + 1)])


def repurchase_prediction(star, as_of: dt.date = AS_OF) -> DataFrame:
    """Each customer's probability of buying again within 180 days of ``as_of``.

    Covers every known customer with a dated fact line before ``as_of``.  Where the
    past holds no examples, customers with more orders score higher.
    """
    orders = store_table(_orders(star).where(F.col("day") < F.lit(as_of)), "customer-orders")
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = store_table(vector.transform(_examples(orders, as_of)).select("features", "label"), "examples")
    today = vector.transform(customer_features(orders, as_of))
    if examples.limit(1).count():
        model = LogisticRegression(regParam=0.001, maxIter=100).fit(examples)
        scored = model.transform(today).withColumn("_score", vector_to_array("probability")[1])
    else:
        scored = today.withColumn("_score", F.lit(1.0) - F.exp(-F.col("orders")))
    return scored.join(star.dim_customers.select("customer_key", "customer_id"), "customer_key").select(
        "customer_id", F.col("_score").alias("repurchase_score"))


repurchase_prediction_job = from_raw(repurchase_prediction)
