"""Headline KPIs of the order-line fact.

All figures are single-pass aggregations with map-side partial aggregation;
only the repeat-purchase figures need a second, per-customer level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import percent, ratio, sum_money
from martlet.plans.common import from_raw
from martlet.plans.star import STAR_CTES_SQL


def revenue(star) -> DataFrame:
    """Total net revenue over all fact lines (null when there is none)."""
    return star.fact.agg(sum_money(F.col("net_amount")).alias("revenue"))


def gross_profit(star) -> DataFrame:
    """Total profit over all fact lines."""
    return star.fact.agg(sum_money(F.col("profit_amount")).alias("gross_profit"))


def aov(star) -> DataFrame:
    """Net revenue per fact line (the mart's historical "average value").

    fact_id is unique per line by construction, so counting lines equals
    counting distinct fact_id without a distinct aggregation.
    """
    return star.fact.agg(ratio(F.sum("net_amount"), F.count(F.lit(1))).alias("aov"))


def aov_per_order(star) -> DataFrame:
    """Net revenue per distinct order."""
    return star.fact.agg(ratio(F.sum("net_amount"), F.countDistinct("order_id")).alias("aov_per_order"))


def clv(star) -> DataFrame:
    """Each fact line with the lifetime net revenue of its customer.

    One row per line (a customer with n lines gives n equal rows).  The
    per-customer totals are aggregated first (map-side combined) and joined
    back, so no window has to hold a whole customer in one task.
    """
    totals = star.fact.groupBy("customer_key").agg(sum_money(F.col("net_amount")).alias("clv"))
    lines = star.fact.select("customer_key")
    return lines.join(totals, lines["customer_key"].eqNullSafe(totals["customer_key"])) \
        .select(lines["customer_key"], "clv")


def clv_per_customer(star) -> DataFrame:
    """Lifetime net revenue, distinct orders and lines per customer."""
    return (star.fact.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key")
            .agg(sum_money(F.col("net_amount")).alias("clv"),
                 F.countDistinct("order_id").alias("order_count"),
                 F.count(F.lit(1)).alias("line_count")))


def _repeat_rate(fact: DataFrame) -> DataFrame:
    per_customer = fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_lines"))
    return per_customer.agg(
        percent(F.sum(F.when(F.col("_lines") > 1, 1).otherwise(0)), F.count(F.lit(1)))
        .alias("repeat_purchase_rate"))


def repeat_purchase_rate(star) -> DataFrame:
    """Share of customers (null key one group) with more than one fact line, in %."""
    return _repeat_rate(star.fact).select(
        F.round("repeat_purchase_rate", 2).alias("repeat_purchase_rate"))


def repeat_purchase_rate_by_person(star) -> DataFrame:
    """Share of persons (accounts merged) with two or more distinct orders, in %."""
    people = star.dim_customers.select("customer_key", "customer_unique_id")
    orders = (star.fact.select("customer_key", "order_id").distinct().join(people, "customer_key")
              .select("customer_unique_id", "order_id").distinct())
    per_person = orders.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("_orders"))
    return per_person.agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum(F.when(F.col("_orders") >= 2, 1).otherwise(0)).cast("long").alias("repeat_persons"),
    ).select("persons", F.coalesce("repeat_persons", F.lit(0)).cast("long").alias("repeat_persons"),
             percent(F.col("repeat_persons"), F.col("persons")).alias("repeat_purchase_rate"))


def profit_margin(star) -> DataFrame:
    """Profit as a percentage of net revenue."""
    return star.fact.agg(percent(F.sum("profit_amount"), F.sum("net_amount")).alias("profit_margin"))


def headline_metrics(star) -> DataFrame:
    """The five dashboard figures in one row (one scan plus the repeat level)."""
    main = star.fact.agg(
        sum_money(F.col("net_amount")).alias("revenue"),
        sum_money(F.col("profit_amount")).alias("profit"),
        ratio(F.sum("net_amount"), F.count(F.lit(1))).alias("aov"),
        percent(F.sum("profit_amount"), F.sum("net_amount")).alias("profit_margin"))
    rate = _repeat_rate(star.fact)
    # Both sides are single rows.
    return main.crossJoin(rate).select("revenue", "profit", "aov", "repeat_purchase_rate",
                                       "profit_margin")


def headline_text(star, currency: str = "$") -> DataFrame:
    """The headline figures as display text: currency with thousands
    separators and two decimals, rates as percentages with two decimals."""
    h = headline_metrics(star)

    def cash(c: str) -> F.Column:
        return F.concat(F.lit(currency), F.format_number(F.col(c), 2))

    def pct(c: str) -> F.Column:
        return F.concat(F.format_number(F.col(c), 2), F.lit("%"))

    return h.select(cash("revenue").alias("revenue"), cash("profit").alias("profit"),
                    cash("aov").alias("aov"), pct("repeat_purchase_rate").alias("repeat_purchase_rate"),
                    pct("profit_margin").alias("profit_margin"))


def payment_type_revenue(star) -> DataFrame:
    """Lines, revenue, profit and revenue share per payment type of the order."""
    per_key = star.fact.groupBy("payment_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        sum_money(F.col("net_amount")).alias("revenue"),
        sum_money(F.col("profit_amount")).alias("profit"))
    # After aggregation both sides hold one row per payment type; the
    # planner broadcasts them by measured size.
    named = per_key.join(star.dim_payments, "payment_key", "left")
    everything = Window.partitionBy()
    return named.select(
        "payment_type", "line_count", "revenue", "profit",
        percent(F.col("revenue"), F.sum("revenue").over(everything)).alias("revenue_share_pct"))


def shipping_type_summary(star) -> DataFrame:
    """Orders, lines, revenue and mean promised days per shipping type and status."""
    ship = star.dim_shipping.select("shipping_key", "shipping_type", "order_status", "delivery_days")
    per_order = (star.fact.groupBy("shipping_key", "order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum("net_amount").alias("_rev"))
                 .join(ship, "shipping_key"))
    return per_order.groupBy("shipping_type", "order_status").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.sum("_lines").cast("long").alias("line_count"),
        F.sum("_rev").cast("decimal(38,2)").alias("revenue"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"))


def quantity_distribution(star) -> DataFrame:
    """Fact lines and (order, product) groups per quantity value.

    Uses the build's line table, which still carries product_id; products
    unknown to the product dimension stay apart.
    """
    lines = star.fact_lines.select("order_id", "product_id", "quantity")
    per_group = lines.groupBy("quantity", "order_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_group.groupBy("quantity").agg(F.sum("_n").cast("long").alias("line_count"),
                                             F.count(F.lit(1)).alias("order_product_count"))


revenue_job = from_raw(revenue)
gross_profit_job = from_raw(gross_profit)
aov_job = from_raw(aov)
aov_per_order_job = from_raw(aov_per_order)
clv_job = from_raw(clv)
clv_per_customer_job = from_raw(clv_per_customer)
repeat_purchase_rate_job = from_raw(repeat_purchase_rate)
repeat_purchase_rate_by_person_job = from_raw(repeat_purchase_rate_by_person)
profit_margin_job = from_raw(profit_margin)
headline_metrics_job = from_raw(headline_metrics)
payment_type_revenue_job = from_raw(payment_type_revenue)
shipping_type_summary_job = from_raw(shipping_type_summary)
quantity_distribution_job = from_raw(quantity_distribution)

# ------------------------------------------------------------ reference SQL

REVENUE_SQL = STAR_CTES_SQL + """
SELECT CAST(sum(net_amount) AS DECIMAL(38,2)) AS revenue FROM fact"""

GROSS_PROFIT_SQL = STAR_CTES_SQL + """
SELECT CAST(sum(profit_amount) AS DECIMAL(38,2)) AS gross_profit FROM fact"""

AOV_SQL = STAR_CTES_SQL + """
SELECT CAST(sum(net_amount) AS DOUBLE) / nullif(count(*), 0) AS aov FROM fact"""

AOV_PER_ORDER_SQL = STAR_CTES_SQL + """
SELECT CAST(sum(net_amount) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS aov_per_order FROM fact"""

CLV_SQL = STAR_CTES_SQL + """
SELECT customer_key,
       CAST(sum(net_amount) OVER (PARTITION BY customer_key) AS DECIMAL(38,2)) AS clv
FROM fact"""

CLV_PER_CUSTOMER_SQL = STAR_CTES_SQL + """
SELECT customer_key, CAST(sum(net_amount) AS DECIMAL(38,2)) AS clv,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count
FROM fact WHERE customer_key IS NOT NULL GROUP BY customer_key"""

REPEAT_PURCHASE_RATE_SQL = STAR_CTES_SQL + """
SELECT round(100.0 * sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) / nullif(count(*), 0), 2)
       AS repeat_purchase_rate
FROM (SELECT customer_key, count(*) AS n FROM fact GROUP BY customer_key)"""

REPEAT_PURCHASE_RATE_BY_PERSON_SQL = STAR_CTES_SQL + """
SELECT count(*) AS persons,
       coalesce(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS repeat_persons,
       100.0 * sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) / nullif(count(*), 0) AS repeat_purchase_rate
FROM (SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS n
      FROM fact f JOIN dim_customers c ON c.customer_key = f.customer_key
      GROUP BY c.customer_unique_id)"""

PROFIT_MARGIN_SQL = STAR_CTES_SQL + """
SELECT CAST(sum(profit_amount) AS DOUBLE) / nullif(CAST(sum(net_amount) AS DOUBLE), 0) * 100
       AS profit_margin FROM fact"""

HEADLINE_METRICS_SQL = STAR_CTES_SQL + """
SELECT CAST(sum(net_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(profit_amount) AS DECIMAL(38,2)) AS profit,
       CAST(sum(net_amount) AS DOUBLE) / nullif(count(*), 0) AS aov,
       (SELECT 100.0 * sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) / nullif(count(*), 0)
        FROM (SELECT customer_key, count(*) AS n FROM fact GROUP BY customer_key)) AS repeat_purchase_rate,
       CAST(sum(profit_amount) AS DOUBLE) / nullif(CAST(sum(net_amount) AS DOUBLE), 0) * 100 AS profit_margin
FROM fact"""

PAYMENT_TYPE_REVENUE_SQL = STAR_CTES_SQL + """
SELECT p.payment_type, count(*) AS line_count,
       CAST(sum(f.net_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(f.profit_amount) AS DECIMAL(38,2)) AS profit,
       100.0 * CAST(sum(f.net_amount) AS DOUBLE)
         / nullif(CAST((SELECT sum(net_amount) FROM fact) AS DOUBLE), 0) AS revenue_share_pct
FROM fact f LEFT JOIN dim_payments p ON p.payment_key = f.payment_key
GROUP BY p.payment_type"""

SHIPPING_TYPE_SUMMARY_SQL = STAR_CTES_SQL + """
SELECT s.shipping_type, s.order_status, count(DISTINCT f.order_id) AS order_count,
       count(*) AS line_count, CAST(sum(f.net_amount) AS DECIMAL(38,2)) AS revenue,
       (SELECT avg(CAST(s2.delivery_days AS DOUBLE)) FROM dim_shipping s2
        WHERE s2.shipping_type = s.shipping_type AND s2.order_status = s.order_status
          AND s2.shipping_key IN (SELECT shipping_key FROM fact)) AS avg_delivery_days
FROM fact f JOIN dim_shipping s ON s.shipping_key = f.shipping_key
GROUP BY s.shipping_type, s.order_status"""

QUANTITY_DISTRIBUTION_SQL = STAR_CTES_SQL + """
SELECT quantity, count(*) AS line_count,
       count(DISTINCT (order_id, product_id)) AS order_product_count
FROM fact GROUP BY quantity"""
