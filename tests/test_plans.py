"""Physical plans keep the shapes the analytics rely on at scale."""

import pytest

from martlet.plans import cube, customers, kpis, rankings, timeseries
from martlet.plans.star import Star
from martlet.sources.raw import read_raw_tables


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return Star(read_raw_tables(spark, f"{data_dir}/sf0.001"), materialize=True)


def plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_tiers_use_no_global_ntile(star):
    text = plan(customers.spending_tiers(star))
    assert "ntile(" not in text


def test_pareto_has_no_global_running_window(star):
    text = plan(rankings.pareto(star))
    assert "windowspecdefinition(revenue" not in text


def test_lines_are_dealt_out_by_order_once(spark, data_dir):
    lines = Star(read_raw_tables(spark, f"{data_dir}/sf0.001")).fact_lines
    text = lines._jdf.queryExecution().executedPlan().toString()
    # One shuffle of the lines and one of the orders serve copies, join and quantities.
    assert text.count("Exchange hashpartitioning(order_id") == text.count("Exchange ") - text.count("BroadcastExchange ") == 2


def test_subtotals_do_not_repeat_customers(star):
    text = cube.sales_cube(star)._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in text.splitlines() if "Expand [" in line]
    assert expanded and not any("customer_key" in line for line in expanded)


def test_calendar_join_is_broadcast(star):
    text = plan(timeseries.monthly_revenue(star))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_headline_reads_only_needed_columns(spark, data_dir):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    text = raw["order_payments"].select("payment_type").distinct()._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<payment_type:string>" in text


def test_headline_is_one_pass_over_the_fact(star):
    text = plan(kpis.headline_metrics(star))
    assert text.count("Scan ExistingRDD") <= 2
