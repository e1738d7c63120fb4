"""A star kept up to date: stable keys, versions, SQL on a version and live figures."""

import pytest

from martlet.plans.live_totals import live_totals
from martlet.plans.star import PublishedStar
from martlet.sources.sinks import publish_together, read_published, set_numbers
from support import customer, line, order, payment, product, raw_tables

KEYS = {"dim_products": ("product_id", "product_key"), "dim_customers": ("customer_id", "customer_key"),
        "dim_payments": ("payment_type", "payment_key"), "dim_shipping": ("order_id", "shipping_key"),
        "dim_category": ("product_category", "category_key")}


def keys_of(star, table):
    return dict(map(tuple, getattr(star, table).select(*KEYS[table]).collect()))


def small(spark, customers, orders, products=("p5",), payments=("voucher",), price="10.00"):
    """Made-up exports with one line of each order; customers and products name themselves."""
    return raw_tables(
        spark, customers=[customer(c) for c in customers], products=[product(p, english=f"kind_{p}") for p in products],
        orders=[order(o, c, purchase=day + " 10:00:00") for o, c, day in orders],
        lines=[line(o, 1, products[-1], price=price) for o, _, _ in orders],
        payments=[payment(o, ptype=payments[-1]) for o, _, _ in orders])


def test_sets_published_at_once_get_numbers_of_their_own(spark, tmp_folder):
    assert set_numbers(spark, tmp_folder) == []
    assert [publish_together(spark, tmp_folder, {"a": f"v{at}"}) for at in range(3)] == [1, 2, 3]
    with pytest.raises(FileNotFoundError):
        PublishedStar(spark, tmp_folder, 7)


def figures(spark, root, star):
    rows = read_published(spark, root, "live_totals", star.versions).collect()
    return {(x["grain"], x["period_start"] and str(x["period_start"])):
            (x["line_count"], x["order_count"], x["customer_count"], x["repeat_customers"], str(x["revenue"])) for x in rows}
