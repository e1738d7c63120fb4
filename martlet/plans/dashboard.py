"""Dashboard refresh: every displayed metric and table from the star in one run.

The star's fact and dimensions are materialised once (written to the
shared checkpoint folder) and every metric reads those copies, so the raw exports are
read and validated a single time per refresh.  Each metric is published as
its own table under the refresh's output folder.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from martlet.plans import customers, kpis, products, rankings, recommend, timeseries
from martlet.plans.star import Star
from martlet.session import job_folder, store_table
from martlet.sources.raw import read_raw_tables
from martlet.sources.sinks import read_published, write_table

# The metrics the dashboard shows, in display order.
DISPLAYED: dict[str, Callable] = {
    "headline_metrics": kpis.headline_metrics,
    "monthly_revenue": timeseries.monthly_revenue,
    "cumulative_revenue": timeseries.cumulative_revenue,
    "month_to_date": timeseries.month_to_date,
    "ytd_year_max": timeseries.ytd_year_max,
    "moving_avg_7d": timeseries.moving_avg_7d,
    "month_over_month": timeseries.month_over_month,
    "revenue_acceleration": timeseries.revenue_acceleration,
    "cumulative_spending": customers.cumulative_spending,
    "recency_top20": customers.recency_top20,
    "spending_tiers": customers.spending_tiers,
    "top_decile_customers": customers.top_decile_customers,
    "product_rank_in_category": lambda s: rankings.product_rank_in_category(s, kind="dense"),
    "product_contribution": rankings.product_contribution,
    "pareto_top30": rankings.pareto_top30,
    "region_profit_rank": rankings.region_profit_rank,
    "brand_rank_in_category": rankings.brand_rank_in_category,
    "volatility_top30": products.volatility_top30,
    "category_trends": products.category_trends,
    "product_season_flags": products.product_season_flags,
    "profit_consistency": products.profit_consistency,
    "sustained_decline": products.sustained_decline,
    "recommend_top4": recommend.recommend_top4,
}

_MATERIALISED = ("dim_date", "dim_products", "dim_category", "dim_customers", "dim_payments",
                 "dim_shipping", "fact")


def materialise(star: Star) -> Star:
    """Store the star's fact and dimensions so later reads start from them."""
    for name in _MATERIALISED:
        star.__dict__[name] = store_table(getattr(star, name), name)
    return star


def refresh(spark: SparkSession, raw_root: str, out_root: str, concurrent: int = 4) -> DataFrame:
    """Compute and publish every displayed metric; one row per metric.

    The metrics are independent, so up to ``concurrent`` of them run as
    simultaneous Spark jobs over the stored star.
    """
    star = materialise(Star(read_raw_tables(spark, raw_root)))
    # Metrics that share a derived table (the co-purchase pairs) build it
    # once before the concurrent part.
    recommend.product_pairs(star)

    def publish(item):
        name, metric = item
        write_table(metric(star), out_root, name)
        return name, read_published(spark, out_root, name).count()

    with ThreadPoolExecutor(max_workers=concurrent) as pool:
        counts = list(pool.map(publish, DISPLAYED.items()))
    return spark.createDataFrame(counts, "metric string, row_count bigint")


def dashboard_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Refresh the dashboard of ``raw_root`` into its default output folder."""
    return refresh(spark, raw_root, job_folder(spark, raw_root, "dashboard"))
