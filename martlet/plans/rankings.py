"""Rankings and contribution shares of products, brands and regions.

Per-product tables grow with the catalogue, so their ranks and Pareto
running sums use the range-partitioned operators; brands, states and
categories are small vocabularies whose aggregated tables are ranked with
ordinary windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import percent, sum_money
from martlet.operators.ordered import rank, running_total_through_ties
from martlet.plans.common import from_raw, summed, with_customers, with_products
from martlet.plans.star import STAR_CTES_SQL


def product_rank_in_category(star, kind: str = "rank") -> DataFrame:
    """Products ranked by net revenue within their category.

    ``kind`` is ``'rank'`` (ties share, next rank skips) or ``'dense'``.
    Products equal in category, revenue, name and rank collapse into one row.
    """
    if kind not in ("rank", "dense"):
        raise ValueError("kind must be 'rank' or 'dense'")
    lines = with_products(summed(star.fact, ["product_key"], "net_amount"), star,
                          ("product_id", "product_name", "product_category"))
    per_product = lines.groupBy("product_id", "product_name", "product_category") \
        .agg(sum_money(F.col("net_amount")).alias("rev"))
    ranked = rank(per_product, "rev", "rnk", descending=True, group="product_category",
                  dense=(kind == "dense"))
    return ranked.select("product_category", "rev", "product_name", "rnk").distinct()


def product_contribution(star) -> DataFrame:
    """Each product's share of its category's net revenue."""
    lines = with_products(summed(star.fact, ["product_key"], "net_amount"), star,
                          ("product_id", "product_name", "product_category"))
    per_product = lines.groupBy("product_id", "product_name", "product_category") \
        .agg(sum_money(F.col("net_amount")).alias("product_rev"))
    per_category = per_product.groupBy("product_category") \
        .agg(F.sum("product_rev").cast("decimal(38,2)").alias("category_rev"))
    joined = per_product.join(per_category, per_product["product_category"].eqNullSafe(
        per_category["product_category"])).drop(per_category["product_category"])
    return joined.select("product_name", F.col("product_category").alias("category"),
                         "product_rev", "category_rev",
                         percent(F.col("product_rev"), F.col("category_rev")).alias("contribution_pct")
                         ).distinct()


def pareto(star) -> DataFrame:
    """Pareto table of product names: revenue, share and cumulative share."""
    lines = with_products(summed(star.fact, ["product_key"], "net_amount"), star, ("product_name",))
    per_name = lines.groupBy("product_name").agg(sum_money(F.col("net_amount")).alias("revenue"))
    total = per_name.agg(F.sum("revenue").alias("_total"))
    cum = running_total_through_ties(per_name, "revenue", "revenue", "_cum", descending=True)
    # ``total`` is one row.
    return cum.crossJoin(F.broadcast(total)).select(
        "product_name", "revenue",
        percent(F.col("revenue"), F.col("_total")).alias("contribution_pct"),
        percent(F.col("_cum"), F.col("_total")).alias("cumulative_pct"))


def pareto_top30(star, top: int = 30) -> DataFrame:
    """The ``top`` names with the highest revenue (ties broken by name)."""
    return pareto(star).orderBy(F.desc("revenue"), F.asc_nulls_first("product_name")).limit(top)


def region_profit_rank(star) -> DataFrame:
    """Customer states ranked by total profit (states are a small vocabulary)."""
    per_state = (with_customers(summed(star.fact, ["customer_key"], "profit_amount"), star, ("customer_state",))
                 .groupBy("customer_state")
                 .agg(sum_money(F.col("profit_amount")).alias("total_profit_in_state")))
    return per_state.select(F.col("customer_state").alias("state"), "total_profit_in_state",
                            F.rank().over(Window.orderBy(F.desc("total_profit_in_state")))
                            .cast("int").alias("rnk"))


def brand_rank_in_category(star) -> DataFrame:
    """Brands ranked by total profit within each product category."""
    per_brand = (with_products(summed(star.fact, ["product_key"], "profit_amount"), star,
                               ("product_category", "brand"))
                 .groupBy("product_category", "brand")
                 .agg(sum_money(F.col("profit_amount")).alias("brand_total_profit")))
    w = Window.partitionBy("product_category").orderBy(F.desc("brand_total_profit"))
    return per_brand.select(F.col("product_category").alias("category"), "brand",
                            "brand_total_profit", F.rank().over(w).cast("int").alias("rnk"))


product_rank_in_category_job = from_raw(product_rank_in_category)
product_contribution_job = from_raw(product_contribution)
pareto_job = from_raw(pareto)
pareto_top30_job = from_raw(pareto_top30)
region_profit_rank_job = from_raw(region_profit_rank)
brand_rank_in_category_job = from_raw(brand_rank_in_category)

# ------------------------------------------------------------ reference SQL

_PROD = STAR_CTES_SQL + """,
prod_lines AS (
  SELECT f.*, p.product_id AS pid, p.product_name, p.product_category, p.brand
  FROM fact f JOIN dim_products p ON p.product_key = f.product_key),
per_name AS (
  SELECT product_name, CAST(sum(net_amount) AS DECIMAL(38,2)) AS revenue
  FROM prod_lines GROUP BY product_name),
pareto AS (
  SELECT product_name, revenue,
         100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS contribution_pct,
         100.0 * CAST(sum(revenue) OVER (ORDER BY revenue DESC) AS DOUBLE)
           / CAST(sum(revenue) OVER () AS DOUBLE) AS cumulative_pct
  FROM per_name)"""

PRODUCT_RANK_IN_CATEGORY_SQL = _PROD + """
SELECT DISTINCT product_category, rev, product_name,
       CAST(rank() OVER (PARTITION BY product_category ORDER BY rev DESC) AS INTEGER) AS rnk
FROM (SELECT pid, product_name, product_category, CAST(sum(net_amount) AS DECIMAL(38,2)) AS rev
      FROM prod_lines GROUP BY pid, product_name, product_category)"""

PRODUCT_CONTRIBUTION_SQL = _PROD + """
SELECT DISTINCT product_name, product_category AS category, product_rev,
       CAST(sum(product_rev) OVER (PARTITION BY product_category) AS DECIMAL(38,2)) AS category_rev,
       100.0 * CAST(product_rev AS DOUBLE)
         / nullif(CAST(sum(product_rev) OVER (PARTITION BY product_category) AS DOUBLE), 0) AS contribution_pct
FROM (SELECT pid, product_name, product_category, CAST(sum(net_amount) AS DECIMAL(38,2)) AS product_rev
      FROM prod_lines GROUP BY pid, product_name, product_category)"""

PARETO_SQL = _PROD + """
SELECT * FROM pareto"""

PARETO_TOP30_SQL = _PROD + """
SELECT * FROM pareto ORDER BY revenue DESC, product_name ASC NULLS FIRST LIMIT 30"""

REGION_PROFIT_RANK_SQL = STAR_CTES_SQL + """
SELECT state, total_profit_in_state,
       CAST(rank() OVER (ORDER BY total_profit_in_state DESC) AS INTEGER) AS rnk
FROM (SELECT c.customer_state AS state, CAST(sum(f.profit_amount) AS DECIMAL(38,2)) AS total_profit_in_state
      FROM fact f JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY c.customer_state)"""

BRAND_RANK_IN_CATEGORY_SQL = _PROD + """
SELECT product_category AS category, brand, brand_total_profit,
       CAST(rank() OVER (PARTITION BY product_category ORDER BY brand_total_profit DESC) AS INTEGER) AS rnk
FROM (SELECT product_category, brand, CAST(sum(profit_amount) AS DECIMAL(38,2)) AS brand_total_profit
      FROM prod_lines GROUP BY product_category, brand)"""
