"""Laws of the analytics whose exact rows are open (ties, approximations)."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.plans import customers, kpis, rankings, timeseries
from martlet.plans.common import dated, with_customers
from martlet.plans.star import Star
from martlet.sources.raw import read_raw_tables


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return Star(read_raw_tables(spark, f"{data_dir}/sf0.01"), materialize=True)


def test_cumulative_spending_law(star):
    got = customers.cumulative_spending(star)
    per_day = got.groupBy("customer_id", "purchase_date").agg(
        F.max("cumulative_spending").alias("top"), F.sum("net_amount").alias("day_total"))
    running = F.sum("day_total").over(Window.partitionBy("customer_id").orderBy("purchase_date"))
    assert per_day.withColumn("_through", running).where(F.col("top") != F.col("_through")).count() == 0


def test_cumulative_revenue_ends_at_dated_revenue(star):
    last = timeseries.cumulative_revenue(star).orderBy(F.desc("date")).first()["cum_rev"]
    assert last == dated(star).agg(F.sum("net_amount")).first()[0]


def test_pareto_and_contribution_totals(star):
    assert math.isclose(rankings.pareto(star).agg(F.max("cumulative_pct")).first()[0], 100.0)
    shares = rankings.product_contribution(star).groupBy("category").agg(F.sum("contribution_pct"))
    # Products equal in every shown column collapse, so a share can only drop.
    assert all(0 < r[1] <= 100.0 + 1e-6 for r in shares.collect())


def test_tier_sizes(star):
    sizes = sorted(r[1] for r in customers.spending_tiers(star).groupBy("customer_tier").count().collect())
    assert sizes[-1] - sizes[0] <= 1
    n = with_customers(star.fact, star).select("customer_id").distinct().count()
    assert customers.top_decile_customers(star).count() == n // 10


def test_approximations_within_bounds(star):
    lines = with_customers(dated(star, ("year", "month")), star, ("customer_id", "customer_unique_id"))
    exact = lines.groupBy("year", "month").agg(F.countDistinct("customer_id").alias("c"),
                                               F.countDistinct("customer_unique_id").alias("p"))
    got = customers.approx_distinct_customers(star).join(exact, ["year", "month"])
    for r in got.collect():
        for est, true in ((r["customers"], r["c"]), (r["persons"], r["p"])):
            assert est == true if true < 1000 else abs(est - true) <= 0.1 * true
    totals = sorted(r[1] for r in with_customers(star.fact, star).groupBy("customer_id")
                    .agg(F.sum("net_amount")).collect())
    n = len(totals)
    q = customers.approx_spending_quantiles(star).first()
    for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
        want = math.ceil(p * n) - 1
        positions = [i for i, v in enumerate(totals) if v == q[col]]
        assert positions and min(abs(i - want) for i in positions) <= 0.01 * n
    counts = star.fact.where(F.col("product_key").isNotNull()).groupBy("product_key").count()
    total = star.fact.where(F.col("product_key").isNotNull()).count()
    heavy = {r[0] for r in counts.where(F.col("count") >= 0.01 * total).collect()}
    reported = {r[0]: r[1] for r in customers.approx_top_products(star).collect()}
    assert heavy <= set(reported)
    assert all(c >= 0.009 * total for c in reported.values())


def test_headline_matches_parts(star):
    row = kpis.headline_metrics(star).first()
    assert row["revenue"] == kpis.revenue(star).first()[0]
    assert row["profit"] == kpis.gross_profit(star).first()[0]
    assert round(row["repeat_purchase_rate"], 2) == kpis.repeat_purchase_rate(star).first()[0]
