"""Hand-made cases with answers worked out by hand (all rows made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martlet.plans import customers, kpis, quality, rankings, timeseries
from support import customer, line, order, payment, product, star_of


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_first_and_equal_months_are_decline(spark):
    star = star_of(spark, orders=[order("o1", purchase="2018-01-05 10:00:00"),
                                  order("o2", purchase="2018-02-05 10:00:00")],
                   lines=[line("o1", 1), line("o2", 1)], customers=[customer("c1")],
                   products=[product("p1")])
    rows = _rows(timeseries.month_over_month(star), "month", "rev", "prev_rev", "month_perf")
    assert rows == [(1, Decimal("10.00"), None, "Decline"), (2, Decimal("10.00"), Decimal("10.00"), "Decline")]


def test_same_day_lines_share_ytd_and_intervals_are_null_zero_zero(spark):
    star = star_of(spark, orders=[order("o1", purchase="2018-03-01 09:00:00")],
                   lines=[line("o1", 1, "p1"), line("o1", 2, "p2"), line("o1", 3, "p3")],
                   customers=[customer("c1")],
                   products=[product("p1"), product("p2"), product("p3")])
    ytd = {r["year_to_date_perf"] for r in timeseries.year_to_date_profit(star).collect()}
    assert len(ytd) == 1
    gaps = sorted(customers.purchase_intervals(star).collect(),
                  key=lambda r: (r[2] is not None, r[2]))
    assert [r["interval_between_purchases"] for r in gaps] == [None, 0, 0]


def test_moving_average_skips_days_without_sales(spark):
    star = star_of(spark, orders=[order("o1", purchase="2018-01-01 10:00:00"),
                                  order("o2", purchase="2018-01-03 10:00:00"),
                                  order("o3", purchase="2018-01-09 10:00:00")],
                   lines=[line("o1", 1, price="10.00"), line("o2", 1, price="20.00"),
                          line("o3", 1, price="30.00")],
                   customers=[customer("c1")], products=[product("p1")])
    rows = _rows(timeseries.moving_avg_7d(star), "full_date", "moving_avg")
    assert [r[1] for r in rows] == [10.0, 15.0, 20.0]


def test_revenue_ties_share_rank_and_cumulative_share(spark):
    star = star_of(spark, orders=[order("o1")],
                   lines=[line("o1", 1, "p1"), line("o1", 2, "p2"), line("o1", 3, "p3", price="5.00")],
                   customers=[customer("c1")],
                   products=[product("p1", brand="Acme"), product("p2", brand="Beta"),
                             product("p3", brand="Cola")])
    ranks = _rows(rankings.product_rank_in_category(star), "product_name", "rnk")
    assert ranks == [("Acme Home Decor", 1), ("Beta Home Decor", 1), ("Cola Home Decor", 3)]
    dense = _rows(rankings.product_rank_in_category(star, kind="dense"), "product_name", "rnk")
    assert dense == [("Acme Home Decor", 1), ("Beta Home Decor", 1), ("Cola Home Decor", 2)]
    cum = _rows(rankings.pareto(star), "product_name", "cumulative_pct")
    assert cum[0][1] == cum[1][1] == 80.0 and cum[2][1] == 100.0


def test_tiers_of_five_customers(spark):
    ids = [f"c{i}" for i in range(1, 6)]
    star = star_of(spark, orders=[order(f"o{i}", customer_id=c) for i, c in enumerate(ids, 1)],
                   lines=[line(f"o{i}", 1, price=f"{i}.00") for i in range(1, 6)],
                   customers=[customer(c) for c in ids], products=[product("p1")])
    tiers = dict(_rows(customers.spending_tiers(star), "customer_id", "customer_tier"))
    assert tiers == {"c1": "infrequent_spender", "c2": "infrequent_spender",
                     "c3": "frequent_spender", "c4": "Loyal_customer", "c5": "VIP"}
    assert customers.top_decile_customers(star).count() == 0


def test_two_lines_of_one_order_count_as_repeat(spark):
    star = star_of(spark, orders=[order("o1")], lines=[line("o1", 1, "p1"), line("o1", 2, "p2")],
                   customers=[customer("c1")], products=[product("p1"), product("p2")])
    assert kpis.repeat_purchase_rate(star).first()[0] == 100.0
    by_person = kpis.repeat_purchase_rate_by_person(star).first()
    assert (by_person["persons"], by_person["repeat_persons"], by_person["repeat_purchase_rate"]) == (1, 0, 0.0)


def _fan_out_star(spark):
    orders = [order(f"o{i}", purchase=f"2018-01-0{i} 10:00:00") for i in range(1, 5)]
    lines = [line("o1", 1, "p1"), line("o2", 1, "p1"), line("o3", 1, "p1"), line("o4", 1, "p2")]
    return star_of(spark, orders=orders, lines=lines, customers=[customer("c1")],
                   products=[product("p1", brand="Acme"), product("p2", brand="Beta")])


def test_category_lookup_takes_smallest_english_name(spark):
    star = star_of(spark, products=[product("p1", english=None, source="casa")],
                   categories=[("casa", "home_decor"), ("casa", " Bed_Bath ")])
    assert star.dim_products.first()["product_category"] == "bed_bath"


def test_parent_categories(spark):
    prods = [product("p1", english="la_cuisine"), product("p2", english="home_appliances"),
             product("p3", english="fashio_female_clothing"), product("p4", english="home_decor"),
             product("p5", english="Not Found")]
    parents = dict(_rows(star_of(spark, products=prods).dim_category, "product_category", "parent_category"))
    assert parents == {"la_cuisine": "La_Cuisine", "home_appliances": "Home",
                       "fashio_female_clothing": "Fashion", "home_decor": "Home",
                       "not found": "Home"}


def test_shipping_rules(spark):
    orders = [order("o1", purchase="2018-01-01 12:00:00", estimate="2018-01-03 00:00:00"),
              order("o2"), order("o3")]
    lines = [line("o1", 1, freight="50.00"), line("o2", 1, freight="50.01"), line("o3", 1, freight=None)]
    dim = _rows(star_of(spark, orders=orders, lines=lines).dim_shipping, "order_id", "shipping_type",
                "delivery_days")
    assert dim == [("o1", "Standard", 1), ("o2", "Express", 8), ("o3", "Standard", 8)]


def test_date_row(spark):
    row = star_of(spark).dim_date.where(F.col("date_key") == 20181231).first()
    assert tuple(row) == (20181231, dt.date(2018, 12, 31), 0, "Monday", 12, "December", 2018, 4, 1)
    assert star_of(spark).dim_date.count() == 1461


def test_missing_product_keeps_line_with_null_key(spark):
    star = star_of(spark, orders=[order("o1")], lines=[line("o1", 1, "p1"), line("o1", 2, "gone")],
                   customers=[customer("c1")], products=[product("p1")],
                   payments=[payment("o1")])
    keys = _rows(star.fact, "order_item_id", "product_key")
    assert keys == [(1, 1), (2, None)]
    violations = dict(_rows(quality.fk_violations(star), "fk_name", "violations"))
    assert violations == {"customer_key": 0, "product_key": 1, "date_key": 0, "shipping_key": 0,
                          "payment_key": 0, "category_key": 1}


def test_reject_reasons_in_order(spark):
    orders = [order("ok"), order("twice"), order("twice", status="shipped")]
    lines = [line("nowhere", 1, product_id=None), line("twice", 1), line("ok", 1, product_id=None),
             line("ok", 2, price="0.00"), line("ok", 3, price="-1.00"), line("ok", 4, price=None),
             line("ok", 5), line("ok", 5)]
    star = star_of(spark, orders=orders, lines=lines, products=[product("p1")])
    reasons = _rows(star.rejected_lines, "order_id", "order_item_id", "reason")
    assert reasons == [("nowhere", 1, "missing_order"), ("ok", 1, "null_product"),
                       ("ok", 2, "bad_price"), ("ok", 3, "bad_price"), ("ok", 4, "bad_price"),
                       ("twice", 1, "conflicting_order")]
    assert _rows(star.fact, "order_id", "order_item_id", "quantity") == [("ok", 5, 1)]


def test_quantity_and_half_even_money(spark):
    star = star_of(spark, orders=[order("o1")],
                   lines=[line("o1", 1, price="10.25", rate=0.1), line("o1", 2, price="10.25", rate=0.1),
                          line("o1", 3, "p2", price="10.25", rate=0.1)],
                   customers=[customer("c1")], products=[product("p1"), product("p2")])
    rows = _rows(star.fact, "order_item_id", "quantity", "gross_amount", "discount_amount",
                 "net_amount", "cost_amount", "profit_amount")
    assert rows[0] == (1, 2, Decimal("20.50"), Decimal("2.05"), Decimal("18.45"), Decimal("11.07"),
                       Decimal("7.38"))
    # 10.25 x 0.1 = 1.025 -> 1.02 (ties to even); 9.23 x 0.6 = 5.538 -> 5.54.
    assert rows[2] == (3, 1, Decimal("10.25"), Decimal("1.02"), Decimal("9.23"), Decimal("5.54"),
                       Decimal("3.69"))


def test_city_names_folded_to_ascii(spark):
    cities = ["São Paulo", "Straße", " ÄRHUS ", None, "Ñandú-Öl"]
    star = star_of(spark, customers=[customer(f"c{i}", city=c) for i, c in enumerate(cities)])
    folded = [r["customer_city_english"] for r in star.dim_customers.orderBy("customer_id").collect()]
    assert folded == ["Sao Paulo", "Strasse", " ARHUS ", None, "Nandu-Ol"]


def test_headline_text(spark):
    star = star_of(spark, orders=[order("o1")], lines=[line("o1", 1, price="1234.50"), line("o1", 2, "p2")],
                   customers=[customer("c1")], products=[product("p1"), product("p2")])
    row = kpis.headline_text(star).first()
    assert tuple(row) == ("$1,244.50", "$497.80", "$622.25", "100.00%", "40.00%")
