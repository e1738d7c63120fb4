"""Operational views of the mart: delivery punctuality, sellers, payment mix.

All are single aggregations with map-side partial aggregation; the seller
ranking uses the range-partitioned rank, since the number of sellers grows
with the marketplace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.calendar import utc_day, whole_days_between
from martlet.functions.money import percent, sum_money
from martlet.operators.ordered import rank
from martlet.plans.common import from_raw
from martlet.plans.star import STAR_CTES_SQL


def delivery_performance(star) -> DataFrame:
    """Delivered orders, late deliveries and mean delay per customer state and month.

    Orders whose export rows all agree and whose status reads "delivered"
    (any case, surrounding blanks ignored) with a delivery time count; an
    order is late when it reached the customer after the estimated delivery
    date.  The delay is in whole 24-hour periods after the estimate.  Orders
    of customers missing from the customer dimension form a null state.
    """
    o = star.consistent_orders
    delivered = o.where((F.lower(F.trim("order_status")) == "delivered")
                        & F.col("order_delivered_customer_date").isNotNull())
    states = star.dim_customers.select("customer_id", "customer_state")
    day = utc_day(F.col("order_purchase_timestamp"))
    late = (utc_day(F.col("order_delivered_customer_date"))
            > utc_day(F.col("order_estimated_delivery_date")))
    delay = whole_days_between(F.col("order_estimated_delivery_date"),
                               F.col("order_delivered_customer_date"))
    rows = (delivered.join(states, "customer_id", "left")
            .select("customer_state", F.year(day).alias("year"), F.month(day).alias("month"),
                    late.alias("_late"), F.when(late, delay).alias("_delay")))
    per = rows.groupBy("customer_state", "year", "month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(F.col("_late").cast("long")).alias("late_orders"),
        F.avg(F.col("_delay").cast("double")).alias("avg_delay_days"))
    return per.select("customer_state", "year", "month", "delivered_orders", "late_orders",
                      percent(F.col("late_orders"), F.col("delivered_orders")).alias("late_share_pct"),
                      "avg_delay_days")


def seller_performance(star) -> DataFrame:
    """Fact lines, distinct orders and net revenue per seller, ranked by revenue."""
    lines = star.fact_lines.select("seller_id", "order_id", "net_amount")
    per = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        sum_money(F.col("net_amount")).alias("revenue"))
    return rank(per, "revenue", "rnk", descending=True) \
        .select("seller_id", "line_count", "order_count", "revenue", "rnk")


def payment_installment_mix(star) -> DataFrame:
    """Orders, paid value and mean installments per payment type and installment band.

    Repeated identical payment rows count once; bands are 0-1, 2-3, 4-6 and
    7+ installments; payments without a type form a null type.
    """
    pay = star.raw["order_payments"].dropDuplicates()
    n = F.col("payment_installments")
    band = F.when(n <= 1, "0-1").when(n <= 3, "2-3").when(n <= 6, "4-6").otherwise("7+")
    return (pay.withColumn("installment_band", band)
            .groupBy("payment_type", "installment_band")
            .agg(F.countDistinct("order_id").alias("order_count"),
                 sum_money(F.col("payment_value")).alias("paid_value"),
                 F.avg(F.col("payment_installments").cast("double")).alias("avg_installments")))


delivery_performance_job = from_raw(delivery_performance)
payment_installment_mix_job = from_raw(payment_installment_mix)
seller_performance_job = from_raw(seller_performance)

# ------------------------------------------------------------ reference SQL

DELIVERY_PERFORMANCE_SQL = STAR_CTES_SQL + """,
clean_orders AS (
  SELECT o.* FROM (SELECT DISTINCT * FROM shop_orders) o
  WHERE o.order_id IN (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders)
                       GROUP BY order_id HAVING count(*) = 1)),
delivered AS (
  SELECT c.customer_state,
         year(CAST(timezone('UTC', o.order_purchase_timestamp) AS DATE)) AS year,
         month(CAST(timezone('UTC', o.order_purchase_timestamp) AS DATE)) AS month,
         CAST(timezone('UTC', o.order_delivered_customer_date) AS DATE)
           > CAST(timezone('UTC', o.order_estimated_delivery_date) AS DATE) AS late,
         floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date))
               / 86400000000.0) AS delay
  FROM clean_orders o LEFT JOIN dim_customers c ON c.customer_id = o.customer_id
  WHERE lower(trim(o.order_status)) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL)
SELECT customer_state, year, month, count(*) AS delivered_orders,
       sum(CASE WHEN late THEN 1 ELSE 0 END) AS late_orders,
       100.0 * sum(CASE WHEN late THEN 1 ELSE 0 END) / count(*) AS late_share_pct,
       avg(CASE WHEN late THEN CAST(delay AS DOUBLE) END) AS avg_delay_days
FROM delivered GROUP BY customer_state, year, month"""

SELLER_PERFORMANCE_SQL = STAR_CTES_SQL + """
SELECT seller_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(net_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(rank() OVER (ORDER BY sum(net_amount) DESC) AS INTEGER) AS rnk
FROM fact_p GROUP BY seller_id"""

PAYMENT_INSTALLMENT_MIX_SQL = """
SELECT payment_type,
       CASE WHEN payment_installments <= 1 THEN '0-1' WHEN payment_installments <= 3 THEN '2-3'
            WHEN payment_installments <= 6 THEN '4-6' ELSE '7+' END AS installment_band,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS paid_value,
       avg(CAST(payment_installments AS DOUBLE)) AS avg_installments
FROM (SELECT DISTINCT * FROM order_payments)
GROUP BY 1, 2"""
