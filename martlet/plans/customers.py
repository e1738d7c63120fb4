"""Customer behaviour: running spend, purchase gaps, recency, tiers and RFM.

Per-customer ordered figures are found over the customer's days and then within
a day (a customer that places a large share of all orders is split by day); global
tiers use range-partitioned positions instead of a single-partition NTILE;
recency ranks are dense ranks over distinct purchase days, a table bounded
by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import sum_money
from martlet.operators.ordered import ntile, scan_within_groups
from martlet.plans.common import dated, from_raw, summed, with_customers
from martlet.plans.star import STAR_CTES_SQL

TIER_NAMES = {1: "infrequent_spender", 2: "frequent_spender", 3: "Loyal_customer", 4: "VIP"}

DEFAULT_AS_OF = dt.date(2019, 1, 1)


def _customer_days(star) -> DataFrame:
    """Fact lines with both a customer and a calendar day."""
    return with_customers(dated(star, ("full_date",)), star, ("customer_id", "customer_unique_id"))


def cumulative_spending(star) -> DataFrame:
    """Each purchase line with the customer's running net spending (ROWS frame).

    Lines of one customer and day follow order id and line number, so the
    result is reproducible.
    """
    lines = _customer_days(star).select("customer_id", "full_date", "order_id", "order_item_id",
                                        "net_amount")
    scanned = scan_within_groups(lines, ["customer_id"], ["full_date", "order_id", "order_item_id"],
                                 running_sum="net_amount", sum_out="cumulative_spending")
    return scanned.select("customer_id", F.col("full_date").alias("purchase_date"), "net_amount",
                          F.col("cumulative_spending").cast("decimal(38,2)"))


def purchase_intervals(star) -> DataFrame:
    """Days since the customer's previous purchase line (null first, 0 same day)."""
    lines = _customer_days(star).select("customer_id", "full_date", "order_id", "order_item_id")
    scanned = scan_within_groups(lines, ["customer_id"], ["full_date", "order_id", "order_item_id"],
                                 lag="full_date", lag_out="_prev_date")
    return scanned.select("customer_id", F.col("full_date").alias("purchase_date"),
                          F.datediff("full_date", "_prev_date").cast("int")
                          .alias("interval_between_purchases"))


def _dense_rank_by_day(per_customer: DataFrame, day_col: str, out_col: str) -> DataFrame:
    """Dense rank of a date column, latest first.

    The ranks are computed on the distinct days (at most one row per calendar
    day) and broadcast back, instead of ranking every customer in one task.
    """
    days = per_customer.select(day_col).distinct()
    ranked_days = days.select(day_col, F.dense_rank().over(Window.orderBy(F.desc(day_col)))
                              .cast("int").alias(out_col))
    return per_customer.join(F.broadcast(ranked_days), day_col)


def recency_rank(star) -> DataFrame:
    """Each customer's last purchase day, dense-ranked from the most recent."""
    days = dated(star, ("full_date",)).groupBy("customer_key").agg(F.max("full_date").alias("full_date"))
    last = with_customers(days, star).groupBy("customer_id").agg(F.max("full_date").alias("last_purchase"))
    return _dense_rank_by_day(last, "last_purchase", "recency_rank") \
        .select("customer_id", "last_purchase", "recency_rank")


def recency_top20(star, top: int = 20) -> DataFrame:
    """The ``top`` most recently active customers (ties broken by customer id)."""
    return recency_rank(star).orderBy("recency_rank", "customer_id").limit(top)


def _totals(star) -> DataFrame:
    return (with_customers(summed(star.fact, ["customer_key"], "net_amount"), star).groupBy("customer_id")
            .agg(sum_money(F.col("net_amount")).alias("total_spent")))


def _tier_name(bucket: F.Column) -> F.Column:
    out = F.lit(TIER_NAMES[4])
    for b in (3, 2, 1):
        out = F.when(bucket == b, TIER_NAMES[b]).otherwise(out)
    return out


def spending_tiers(star) -> DataFrame:
    """Customers cut into four equal-count tiers by total net spending."""
    tiers = ntile(_totals(star), ["total_spent", "customer_id"], 4, "_bucket")
    return tiers.select("customer_id", _tier_name(F.col("_bucket")).alias("customer_tier"))


def top_decile_customers(star) -> DataFrame:
    """Customers in the highest of ten equal-count spending buckets."""
    deciles = ntile(_totals(star), ["total_spent", "customer_id"], 10, "percentile")
    return deciles.where(F.col("percentile") == 10).select("customer_id", "percentile")


def customer_rfm(star, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer, with rank and tier.

    The tier is the spending tier among the same customers by ``monetary``.
    """
    # A customer key names one customer, so all figures exist before the join.
    per = dated(star, ("full_date",)).where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.max("full_date").alias("last_purchase"),
        F.countDistinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        sum_money(F.col("net_amount")).alias("monetary"))
    per = with_customers(per, star).drop("customer_key")
    per = per.withColumn("recency_days", F.datediff(F.lit(as_of), F.col("last_purchase")).cast("int"))
    ranked = _dense_rank_by_day(per, "last_purchase", "recency_rank")
    tiered = ntile(ranked, ["monetary", "customer_id"], 4, "_bucket")
    return tiered.select("customer_id", "last_purchase", "recency_days", "order_count",
                         "line_count", "monetary", "recency_rank",
                         _tier_name(F.col("_bucket")).alias("customer_tier"))


def approx_distinct_customers(star) -> DataFrame:
    """Distinct customers and persons per month.

    The counts are exact: lines first collapse to one row per month and
    customer, so only those rows meet the customer dimension.
    """
    buyers = (dated(star, ("year", "month")).where(F.col("customer_key").isNotNull())
              .select("year", "month", "customer_key").distinct())
    return with_customers(buyers, star, ("customer_id", "customer_unique_id")).groupBy("year", "month").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("customer_unique_id").alias("persons"))


def cohort_retention(star) -> DataFrame:
    """Share of each cohort of persons that buys again in each later month.

    A cohort is the month of the first purchase.  A person has at most one entry
    per calendar month, so the sets of months stay small.
    """
    bought = (dated(star, ("year", "month")).where(F.col("customer_key").isNotNull())
              .select("customer_key", F.make_date("year", "month", F.lit(1)).alias("bought")).distinct())
    persons = with_customers(bought, star, ("customer_unique_id",)).groupBy("customer_unique_id").agg(
        F.min("bought").alias("cohort_month"), F.collect_set("bought").alias("months"))
    per_month = persons.select("cohort_month", F.explode("months").alias("bought")) \
        .groupBy("cohort_month", "bought").agg(F.count(F.lit(1)).alias("persons"))
    # From here on there is one row per pair of calendar months at most.
    sizes = per_month.where("bought = cohort_month").select("cohort_month", F.col("persons").alias("cohort_size"))
    latest = per_month.agg(F.max("bought").alias("latest"))
    later = (sizes.crossJoin(F.broadcast(latest)).where("cohort_month < latest")
             .withColumn("bought", F.explode(F.sequence(
                 F.add_months("cohort_month", 1), F.col("latest"), F.expr("interval 1 month")))))
    returning = F.coalesce("persons", F.lit(0))
    return later.join(per_month, ["cohort_month", "bought"], "left").select(
        "cohort_month", F.months_between("bought", "cohort_month").cast("int").alias("months_since_first"),
        "cohort_size", returning.alias("returning_persons"), (returning / F.col("cohort_size")).alias("retention"))


def approx_spending_quantiles(star, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of total spending per customer.

    Greenwald-Khanna summaries merged across tasks; the rank error is about
    1/``accuracy`` of the customer count.
    """
    totals = _totals(star)
    q = F.percentile_approx("total_spent", [0.25, 0.5, 0.75, 0.9], accuracy)
    return totals.agg(q.alias("_q")).select(
        *[F.col("_q")[i].cast("decimal(38,2)").alias(n)
          for i, n in enumerate(("q25", "q50", "q75", "q90"))])


def approx_top_products(star, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts.

    Line counts per product are aggregated map-side first (each task sends
    one row per product it saw), which makes them exact at the cost of a
    small shuffle; the heavy-hitter threshold is applied to the totals.
    """
    lines = star.fact.where(F.col("product_key").isNotNull())
    counts = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("line_count"))
    total = lines.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("line_count") >= F.col("_n") * F.lit(share))
            .select("product_key", "line_count"))


cumulative_spending_job = from_raw(cumulative_spending)
purchase_intervals_job = from_raw(purchase_intervals)
recency_rank_job = from_raw(recency_rank)
recency_top20_job = from_raw(recency_top20)
spending_tiers_job = from_raw(spending_tiers)
top_decile_customers_job = from_raw(top_decile_customers)
customer_rfm_job = from_raw(customer_rfm)
approx_distinct_customers_job = from_raw(approx_distinct_customers)
cohort_retention_job = from_raw(cohort_retention)
approx_spending_quantiles_job = from_raw(approx_spending_quantiles)
approx_top_products_job = from_raw(approx_top_products)

# ------------------------------------------------------------ reference SQL

_CUST = STAR_CTES_SQL + """,
cust_days AS (
  SELECT f.*, d.full_date, c.customer_id, c.customer_unique_id
  FROM fact f JOIN dim_date d ON d.date_key = f.date_key
  JOIN dim_customers c ON c.customer_key = f.customer_key),
totals AS (
  SELECT c.customer_id, CAST(sum(f.net_amount) AS DECIMAL(38,2)) AS total_spent
  FROM fact f JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY c.customer_id)"""

PURCHASE_INTERVALS_SQL = _CUST + """
SELECT customer_id, full_date AS purchase_date,
       CAST(datediff('day', lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date), full_date)
            AS INTEGER) AS interval_between_purchases
FROM cust_days"""

RECENCY_RANK_SQL = _CUST + """
SELECT customer_id, last_purchase,
       CAST(dense_rank() OVER (ORDER BY last_purchase DESC) AS INTEGER) AS recency_rank
FROM (SELECT customer_id, max(full_date) AS last_purchase FROM cust_days GROUP BY customer_id)"""

RECENCY_TOP20_SQL = _CUST + """
SELECT * FROM (
  SELECT customer_id, last_purchase,
         CAST(dense_rank() OVER (ORDER BY last_purchase DESC) AS INTEGER) AS recency_rank
  FROM (SELECT customer_id, max(full_date) AS last_purchase FROM cust_days GROUP BY customer_id))
ORDER BY recency_rank, customer_id LIMIT 20"""

SPENDING_TIERS_SQL = _CUST + """
SELECT customer_id,
       CASE ntile(4) OVER (ORDER BY total_spent, customer_id)
            WHEN 1 THEN 'infrequent_spender' WHEN 2 THEN 'frequent_spender'
            WHEN 3 THEN 'Loyal_customer' ELSE 'VIP' END AS customer_tier
FROM totals"""

TOP_DECILE_CUSTOMERS_SQL = _CUST + """
SELECT customer_id, CAST(percentile AS INTEGER) AS percentile
FROM (SELECT customer_id, ntile(10) OVER (ORDER BY total_spent, customer_id) AS percentile FROM totals)
WHERE percentile = 10"""

CUSTOMER_RFM_SQL = _CUST + """
SELECT customer_id, last_purchase, CAST(datediff('day', last_purchase, DATE '2019-01-01') AS INTEGER) AS recency_days,
       order_count, line_count, monetary,
       CAST(dense_rank() OVER (ORDER BY last_purchase DESC) AS INTEGER) AS recency_rank,
       CASE ntile(4) OVER (ORDER BY monetary, customer_id)
            WHEN 1 THEN 'infrequent_spender' WHEN 2 THEN 'frequent_spender'
            WHEN 3 THEN 'Loyal_customer' ELSE 'VIP' END AS customer_tier
FROM (SELECT customer_id, max(full_date) AS last_purchase, count(DISTINCT order_id) AS order_count,
             count(*) AS line_count, CAST(sum(net_amount) AS DECIMAL(38,2)) AS monetary
      FROM cust_days GROUP BY customer_id)"""
