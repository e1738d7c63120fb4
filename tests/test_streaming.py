"""Streaming jobs over several files, stopped and restarted part-way."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martlet.functions.calendar import utc_day
from martlet.plans.star import Star
from martlet.sources.raw import read_raw_tables
from martlet.streaming import daily_revenue, fact_ingest, order_dedupe


def _split(src, folder, parts):
    """Copy a parquet table into ``parts`` files, in row order."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _stage(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def star(spark, source):
    return Star(read_raw_tables(spark, source))


def test_fact_ingest_resumes_without_loss_or_repeats(spark, source, star, tmp_folder):
    files = _split(f"{source}/order_lines.parquet", os.path.join(tmp_folder, "all"), 4)
    incoming = os.path.join(tmp_folder, "incoming")
    work = os.path.join(tmp_folder, "work")
    _stage(files, incoming, 2)
    fact_ingest.run_fact_ingest(spark, incoming, source, work, max_files_per_trigger=1)
    _stage(files, incoming, 4)
    fact_ingest.run_fact_ingest(spark, incoming, source, work, max_files_per_trigger=1)
    fact_ingest.run_fact_ingest(spark, incoming, source, work, max_files_per_trigger=1)
    got = fact_ingest.current_fact(spark, work)
    cols = [c for c in got.columns if c != "fact_id"]
    assert got.select(cols).exceptAll(star.fact.select(cols)).count() == 0
    assert star.fact.select(cols).exceptAll(got.select(cols)).count() == 0
    assert got.select("fact_id").distinct().count() == got.count()
    rejects = fact_ingest.current_rejects(spark, work)
    assert rejects.exceptAll(star.rejected_lines).count() == 0
    assert star.rejected_lines.exceptAll(rejects).count() == 0


def test_daily_revenue_matches_batch_without_late_lines(spark, source, star, tmp_folder):
    files = _split(f"{source}/order_lines.parquet", os.path.join(tmp_folder, "all"), 3)
    incoming = os.path.join(tmp_folder, "incoming")
    work = os.path.join(tmp_folder, "work")
    _stage(files, incoming, 1)
    daily_revenue.run_daily_revenue(spark, incoming, source, work, max_files_per_trigger=1)
    _stage(files, incoming, 3)
    daily_revenue.run_daily_revenue(spark, incoming, source, work, max_files_per_trigger=1)
    got = daily_revenue.daily_totals(spark, work)
    every = (star.fact_lines.groupBy(utc_day(F.col("order_purchase_timestamp")).alias("purchase_date"))
             .agg(F.sum("net_amount").alias("all_rev"), F.count(F.lit(1)).alias("all_n")))
    joined = every.join(got, "purchase_date", "left")
    late = joined.where("line_count IS NULL OR line_count < all_n")
    assert joined.where("line_count > all_n OR revenue > all_rev").count() == 0
    # The last two thirds of the lines may be late; a line of the first third never is.
    on_time = spark.read.parquet(files[0]).join(star.fact_lines, ["order_id", "order_item_id"], "left_semi")
    assert got.agg(F.sum("line_count")).first()[0] >= on_time.distinct().count()
    assert joined.where("line_count = all_n AND revenue != all_rev").count() == 0
    assert late.count() < joined.count()


def test_order_dedupe_withdraws_contradicted_orders(spark, tmp_folder):
    from support import order
    from martlet.sources.schemas import SHOP_ORDERS
    incoming = os.path.join(tmp_folder, "orders")
    work = os.path.join(tmp_folder, "work")
    first = [order("a"), order("a"), order("b")]
    later = [order("b", status="shipped"), order("c")]
    spark.createDataFrame(first, SHOP_ORDERS).coalesce(1).write.parquet(os.path.join(incoming, "1"))
    order_dedupe.run_order_dedupe(spark, os.path.join(incoming, "*"), work)
    assert sorted(r[0] for r in order_dedupe.clean_orders(spark, work).collect()) == ["a", "b"]
    spark.createDataFrame(later, SHOP_ORDERS).coalesce(1).write.parquet(os.path.join(incoming, "2"))
    order_dedupe.run_order_dedupe(spark, os.path.join(incoming, "*"), work)
    assert sorted(r[0] for r in order_dedupe.clean_orders(spark, work).collect()) == ["a", "c"]
    conflicts = order_dedupe.conflicting_orders(spark, work)
    assert sorted(r["order_status"] for r in conflicts.collect()) == ["delivered", "shipped"]


def _write_raw(spark, root, tables):
    from support import raw_tables
    for name, df in raw_tables(spark, **tables).items():
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


def _append_lines(spark, folder, batch, rows):
    from martlet.sources.schemas import ORDER_LINES
    spark.createDataFrame(rows, ORDER_LINES).coalesce(1).write.parquet(os.path.join(folder, batch))


def test_later_line_corrects_quantity(spark, tmp_folder):
    from support import customer, line, order, product
    root = os.path.join(tmp_folder, "raw")
    _write_raw(spark, root, dict(orders=[order("o1")], customers=[customer("c1")],
                                 products=[product("p1")]))
    incoming = os.path.join(tmp_folder, "lines")
    work = os.path.join(tmp_folder, "work")
    _append_lines(spark, incoming, "1", [line("o1", 1), line("o1", 1)])
    fact_ingest.run_fact_ingest(spark, os.path.join(incoming, "*"), root, work)
    first = fact_ingest.current_fact(spark, work).collect()
    assert [(r["order_item_id"], r["quantity"]) for r in first] == [(1, 1)]
    _append_lines(spark, incoming, "2", [line("o1", 2), line("o1", 1)])
    fact_ingest.run_fact_ingest(spark, os.path.join(incoming, "*"), root, work)
    rows = sorted((r["order_item_id"], r["quantity"], str(r["gross_amount"]))
                  for r in fact_ingest.current_fact(spark, work).collect())
    assert rows == [(1, 2, "20.00"), (2, 2, "20.00")]


def test_lines_older_than_the_bound_drop(spark, tmp_folder):
    from support import customer, line, order, product
    root = os.path.join(tmp_folder, "raw")
    orders = [order("new", purchase="2018-01-20 10:00:00"), order("old", purchase="2018-01-01 10:00:00"),
              order("near", purchase="2018-01-18 10:00:00")]
    _write_raw(spark, root, dict(orders=orders, customers=[customer("c1")], products=[product("p1")]))
    incoming = os.path.join(tmp_folder, "lines")
    work = os.path.join(tmp_folder, "work")
    _append_lines(spark, incoming, "1", [line("new", 1)])
    daily_revenue.run_daily_revenue(spark, os.path.join(incoming, "*"), root, work)
    _append_lines(spark, incoming, "2", [line("old", 1), line("near", 1)])
    daily_revenue.run_daily_revenue(spark, os.path.join(incoming, "*"), root, work)
    days = {str(r["purchase_date"]): r["line_count"] for r in daily_revenue.daily_totals(spark, work).collect()}
    assert days == {"2018-01-20": 1, "2018-01-18": 1}


def test_late_lines_raise_the_quantity_of_lines_in_time(spark, tmp_folder):
    from support import customer, line, order, product
    root, incoming, work = (os.path.join(tmp_folder, name) for name in ("raw", "lines", "work"))
    orders = [order("new", purchase="2018-01-20 10:00:00"), order("old", purchase="2018-01-01 10:00:00"),
              order("edge", purchase="2018-01-13 10:00:00")]
    _write_raw(spark, root, dict(orders=orders, customers=[customer("c1")], products=[product("p1")]))
    _append_lines(spark, incoming, "1", [line("new", 1), line("old", 1)])
    daily_revenue.run_daily_revenue(spark, os.path.join(incoming, "*"), root, work)
    # The second line of the old order is late, "edge" is exactly seven days old, and one line is sent again.
    _append_lines(spark, incoming, "2", [line("old", 2), line("edge", 1), line("old", 1)])
    daily_revenue.run_daily_revenue(spark, os.path.join(incoming, "*"), root, work)
    days = {(str(r.purchase_date), str(r.revenue), r.line_count) for r in daily_revenue.daily_totals(spark, work).collect()}
    assert days == {("2018-01-01", "20.00", 1), ("2018-01-13", "10.00", 1), ("2018-01-20", "10.00", 1)}
