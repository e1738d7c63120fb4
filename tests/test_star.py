"""The star build: tables against the reference SQL, and the laws of the load."""

import pytest
from pyspark.sql import functions as F

from martlet.plans.star import STAR_CTES_SQL, Star
from martlet.sources.raw import read_raw_tables
from support import duck, rows_of_spark, rows_of_sql, same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return Star(read_raw_tables(spark, root)), duck(root)


def test_fact_matches_reference(built):
    star, con = built
    got = rows_of_spark(star.fact.drop("fact_id"))
    assert same_rows(got, rows_of_sql(con, STAR_CTES_SQL + "SELECT * EXCLUDE (product_id) FROM fact"))


def test_fact_ids_distinct(built):
    star, _ = built
    assert star.fact.select("fact_id").distinct().count() == star.fact.count()


def test_fact_and_rejects_partition_distinct_lines(built):
    star, _ = built
    keys = ["order_id", "order_item_id"]
    fact = star.fact.select(*keys)
    rejected = star.rejected_lines.select(*keys)
    assert fact.join(rejected, keys).count() == 0
    distinct_lines = star.raw["order_lines"].distinct().count()
    assert fact.count() + rejected.count() == distinct_lines


def test_every_non_null_key_exists(built):
    star, _ = built
    dims = {"customer_key": star.dim_customers, "product_key": star.dim_products,
            "date_key": star.dim_date, "shipping_key": star.dim_shipping,
            "payment_key": star.dim_payments, "category_key": star.dim_category}
    for key, dim in dims.items():
        missing = star.fact.where(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")
        assert missing.count() == 0, key


def test_dimension_keys_dense(built):
    star, _ = built
    for dim, key in (("dim_products", "product_key"), ("dim_customers", "customer_key"),
                     ("dim_shipping", "shipping_key"), ("dim_category", "category_key")):
        df = getattr(star, dim)
        stats = df.agg(F.min(key), F.max(key), F.count(F.lit(1)), F.countDistinct(key)).first()
        assert stats[0] == 1 and stats[1] == stats[2] == stats[3], dim


def test_views_answer_sql(spark, data_dir):
    star = Star(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    names = star.register_views(prefix="t_")
    assert "t_fact_order_line" in names
    total = spark.sql("SELECT sum(net_amount) FROM t_fact_order_line f "
                      "JOIN t_dim_date d ON d.date_key = f.date_key").first()[0]
    assert total == star.fact.join(star.dim_date, "date_key").agg(F.sum("net_amount")).first()[0]


def test_kept_star_is_reused_until_forgotten(spark, data_dir):
    from martlet.plans.star import forget_star, star_from_raw
    root = f"{data_dir}/sf0.001"
    first = star_from_raw(spark, root)
    assert star_from_raw(spark, root) is first
    forget_star(spark, root)
    assert star_from_raw(spark, root) is not first


def test_lines_move_to_customers_and_products_with_short_ids(spark, data_dir):
    star = Star(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    plan = star.lookup_keys(star.fact_lines)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "unhex" in plan and len(joins) >= 5
    assert "dim_shipping" not in star.__dict__  # its keys need no freight
