"""Sales totals for every combination of attributes, so dashboards need not read the fact.

Amounts, lines and orders add up, so they are reduced to one row per finest
combination before any subtotal is formed.  An order has one day, customer and
payment type; only the parent category can vary within it, so one of its rows stands
for it where categories are added up.

Distinct customers do not add up.  Each customer becomes one row with the
combinations that it bought in, of which there are only so many; every subtotal then
counts the customer once, without moving customers again for each kind of subtotal.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import sum_money
from martlet.plans.common import publishing
from martlet.plans.star import STAR_CTES_SQL

ATTRIBUTES = ("year", "month", "parent_category", "customer_state", "payment_type")
# Attributes of a line that can differ between the lines of one customer.
_BOUGHT_IN = ("year", "month", "parent_category", "payment_type")
_FIGURES = ("line_count", "order_count", "customer_count", "revenue", "profit")


def _flag(name: str) -> str:
    """Column that is 1 where a row adds up over attribute ``name``, else 0."""
    return f"_all_{name}"


def _kept_sets(*others: str) -> list[set[str]]:
    """The attributes that each kind of subtotal keeps; a month never stays without its year."""
    return [set().union(*kept) for kept in product(
        ((), ("year",), ("year", "month")), *[((), (name,)) for name in others])]


def _amounts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every subtotal's lines, orders, revenue and profit."""
    by_order = lines.repartition("order_id").groupBy("order_id", "customer_key", *_BOUGHT_IN).agg(
        F.count(F.lit(1)).alias("line_count"), *[sum_money(F.col(x)).alias(x) for x in ("revenue", "profit")])
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("parent_category")) == 1
    cells = (by_order.withColumn("_first", first.cast("long")).join(customers, "customer_key", "left")
             .groupBy(*ATTRIBUTES).agg(
                 F.sum("line_count").alias("line_count"), F.count(F.lit(1)).alias("_in_category"),
                 F.sum("_first").alias("_orders"), *[sum_money(F.col(x)).alias(x) for x in ("revenue", "profit")]))
    sets = [[F.col(name) for name in ATTRIBUTES if name in kept]
            for kept in _kept_sets("parent_category", "customer_state", "payment_type")]
    orders = F.when(F.grouping("parent_category") == 1, F.sum("_orders")).otherwise(F.sum("_in_category"))
    return cells.groupingSets(sets, *ATTRIBUTES).agg(
        *[F.grouping(name).cast("int").alias(_flag(name)) for name in ATTRIBUTES],
        F.sum("line_count").alias("line_count"), orders.alias("order_count"),
        F.lit(0).cast("long").alias("customer_count"),
        *[sum_money(F.col(x)).alias(x) for x in ("revenue", "profit")])


def _customer_counts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every subtotal's number of distinct customers, with no other figure."""
    bought = (lines.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
              .agg(F.collect_set(F.struct(*_BOUGHT_IN)).alias("_cells"))
              .join(customers, "customer_key", "left"))

    def seen(kept: set[str]) -> F.Column:
        """The customer's distinct combinations of the attributes that are kept."""
        return F.array_distinct(F.transform("_cells", lambda cell: F.struct(
            *[F.lit(int(name not in kept)).alias(_flag(name)) for name in _BOUGHT_IN],
            *[F.when(F.lit(name in kept), cell[name]).alias(name) for name in _BOUGHT_IN])))

    places = bought.select("customer_state", F.explode(F.flatten(F.array(
        *[seen(kept) for kept in _kept_sets("parent_category", "payment_type")]))).alias("_place"))
    counts = places.groupBy("customer_state", "_place").agg(F.count(F.lit(1)).alias("customer_count"))
    # A customer has one state, so counts add up over states.
    state = F.explode(F.array(F.struct(F.lit(0).alias("flag"), F.col("customer_state").alias("state")),
                              F.struct(F.lit(1).alias("flag"), F.lit(None).cast("string").alias("state"))))
    return counts.select("_place.*", "customer_count", state.alias("_state")).select(
        "*", F.col("_state.flag").alias(_flag("customer_state")), F.col("_state.state").alias("customer_state"),
        *[F.lit(0).cast("long").alias(name) for name in ("line_count", "order_count")],
        *[F.lit(0).cast("decimal(38,2)").alias(name) for name in ("revenue", "profit")]).drop("_state")


def sales_cube(star) -> DataFrame:
    """Line, order and customer counts, revenue and profit with all subtotals.

    ``totalled`` names the attributes that a row adds up over; these are null in
    it.  Any other null is a value of its own.  A year is only totalled together
    with its months.
    """
    lines = (star.fact.select("order_id", "customer_key", "date_key", "category_key", "payment_key",
                              F.col("net_amount").alias("revenue"), F.col("profit_amount").alias("profit"))
             .join(F.broadcast(star.dim_date.select("date_key", "year", "month")), "date_key", "left")
             .join(star.dim_category.select("category_key", "parent_category"), "category_key", "left")
             .join(star.dim_payments.select("payment_key", "payment_type"), "payment_key", "left"))
    customers = star.dim_customers.select("customer_key", "customer_state")
    flags = [_flag(name) for name in ATTRIBUTES]
    figures = _amounts(lines, customers).unionByName(_customer_counts(lines, customers)) \
        .groupBy(*flags, *ATTRIBUTES).agg(*[F.sum(name).alias(name) for name in _FIGURES])
    totalled = F.concat_ws(",", *[F.when(F.col(_flag(name)) == 1, F.lit(name)) for name in ATTRIBUTES])
    return figures.select(
        totalled.alias("totalled"), *ATTRIBUTES, "line_count", "order_count", "customer_count",
        *[F.col(name).cast("decimal(38,2)").alias(name) for name in ("revenue", "profit")])


sales_cube_job = publishing(sales_cube, "sales_cube")

# ------------------------------------------------------------ reference SQL

SALES_CUBE_SQL = STAR_CTES_SQL + """
SELECT concat_ws(',', CASE WHEN grouping(d.year) = 1 THEN 'year' END,
                      CASE WHEN grouping(d.month) = 1 THEN 'month' END,
                      CASE WHEN grouping(c.parent_category) = 1 THEN 'parent_category' END,
                      CASE WHEN grouping(u.customer_state) = 1 THEN 'customer_state' END,
                      CASE WHEN grouping(p.payment_type) = 1 THEN 'payment_type' END) AS totalled,
       d.year, d.month, c.parent_category, u.customer_state, p.payment_type,
       count(*) AS line_count, count(DISTINCT f.order_id) AS order_count,
       count(DISTINCT f.customer_key) AS customer_count,
       sum(f.net_amount) AS revenue, sum(f.profit_amount) AS profit
FROM fact f
LEFT JOIN dim_date d ON d.date_key = f.date_key
LEFT JOIN dim_category c ON c.category_key = f.category_key
LEFT JOIN dim_customers u ON u.customer_key = f.customer_key
LEFT JOIN dim_payments p ON p.payment_key = f.payment_key
GROUP BY ROLLUP (d.year, d.month), CUBE (c.parent_category, u.customer_state, p.payment_type)
HAVING count(*) > 0"""
