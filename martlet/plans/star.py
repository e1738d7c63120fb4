"""The star schema: six dimensions and the order-line fact, built from raw exports.

Build outline (all lazy DataFrames except the keyed dimensions, which are
checkpointed once by the ordered-position operator):

* orders are reduced to one row per order_id in a single map-side-combined
  aggregation that also flags order ids re-sent with different values;
* order lines are dealt out by order_id once; removing copies, the join with
  the orders, the per-(order, product) quantity window and the order-keyed
  lookups all reuse that partitioning;
* surrogate keys of the large dimensions (products, customers, shipping)
  are dense 1..n in natural-key order via range partitioning plus
  broadcast partition offsets -- never a single-partition window;
* the calendar (1,461 rows) and the fixed category lookup are bounded by
  construction and broadcast; every other dimension join is left to the
  planner and AQE, which broadcast only by measured size and split skewed
  partitions (one product holds about a tenth of all lines).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.calendar import (CALENDAR_END, CALENDAR_START,
                                        calendar_date_key, date_dimension,
                                        whole_days_between)
from martlet.functions.money import cents_half_even
from martlet.functions.text import (ascii_fold, blank_to_null, long_id, short_id,
                                    title_after_non_letter, words_capitalized)
from martlet.operators.ordered import sequence_numbers
from martlet.operators.versions import key_versions
from martlet.session import store_table
from martlet.sources.raw import files_state, read_raw_tables
from martlet.sources.schemas import MONEY, ORDER_LINES, STAR_SCHEMAS
from martlet.sources.sinks import published_together, read_published

# Categories whose parent is the whole category name even though they
# contain '_' (their first word alone would be misleading).
WHOLE_NAME_PARENTS = (
    "la_cuisine", "small_appliances_home_oven_and_coffee",
    "home_comfort_ventilation_and_cooling", "home_comfort_heating_and_cooling",
    "fixed_telephony", "small_appliances", "cool_stuff", "air_conditioning",
    "market_place", "cine_photo",
)

# Express shipping threshold on the largest freight value of an order.
EXPRESS_FREIGHT_ABOVE = Decimal("50")

REJECT_REASONS = ("missing_order", "conflicting_order", "null_product", "bad_price")


@dataclass(frozen=True)
class StarParams:
    """Parameters of the star build."""

    cost_factor: Decimal = Decimal("0.6")
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END
    # Categories flagged seasonal in dim_category (the raw export carries no
    # seasonality, so the flag is a business input).
    seasonal_categories: tuple[str, ...] = field(default_factory=tuple)


def add_measures(lines: DataFrame, params: StarParams) -> DataFrame:
    """Money measures and date_key of accepted lines that carry ``quantity``.

    gross = quantity x price; discount = gross x rate (rate taken to four
    decimals, null as 0) rounded half-to-even to cents; net = gross -
    discount; cost = net x cost factor rounded half-to-even; profit = net -
    cost.  All exact decimal arithmetic.
    """
    gross = (F.col("quantity") * F.col("price")).cast(MONEY)
    rate = F.coalesce(F.col("discount_rate").try_cast("decimal(10,4)"), F.lit(0).cast("decimal(10,4)"))
    discount = cents_half_even(F.col("gross_amount") * rate)
    net = (F.col("gross_amount") - F.col("discount_amount")).cast(MONEY)
    cost = cents_half_even(F.col("net_amount") * F.lit(params.cost_factor))
    profit = (F.col("net_amount") - F.col("cost_amount")).cast(MONEY)
    return (lines.withColumn("gross_amount", gross)
            .withColumn("discount_amount", discount)
            .withColumn("net_amount", net)
            .withColumn("cost_amount", cost)
            .withColumn("profit_amount", profit)
            .withColumn("date_key", calendar_date_key(
                F.col("order_purchase_timestamp"), params.calendar_start, params.calendar_end)))


def reject_reason(conflicting: Column, product_id: Column, price: Column) -> Column:
    """First failed check of a line, or null when the line is accepted.

    ``conflicting`` is null when no order row has the line's order_id.
    """
    return (F.when(conflicting.isNull(), F.lit("missing_order"))
            .when(conflicting, F.lit("conflicting_order"))
            .when(product_id.isNull(), F.lit("null_product"))
            .when(price.isNull() | (price <= 0), F.lit("bad_price")))


def _each(df: DataFrame, change: Callable[[Column], Column], *names: str) -> DataFrame:
    """``df`` with ``change`` applied to each of the named columns."""
    return df.withColumns({name: change(F.col(name)) for name in names})


class Star:
    """Star tables derived lazily from the six raw exports.

    ``raw`` maps raw table names to DataFrames read with their declared
    schemas.  Each property is built once per object.
    """

    def __init__(self, raw: dict[str, DataFrame], params: StarParams | None = None,
                 materialize: bool = False, number: Callable[[DataFrame, str, str], DataFrame] | None = None):
        """``number`` adds a surrogate key to rows: (rows, natural key column, surrogate key column)."""
        self.raw = raw
        self.number = number or (lambda rows, natural, key: sequence_numbers(rows, [natural], key))
        self.params = params or StarParams()
        self.materialize = materialize
        self.spark: SparkSession = next(iter(raw.values())).sparkSession

    def _stored(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written to the shared folder when the star materialises its tables."""
        if not self.materialize:
            return df
        return store_table(df, label)

    # ------------------------------------------------------------ orders
    @cached_property
    def order_versions(self) -> DataFrame:
        """One row per order_id: ``conflicting`` and the order's columns."""
        orders = _each(self.raw["shop_orders"], short_id, "customer_id")
        return _each(key_versions(orders, ["order_id"]), long_id, "customer_id")

    @cached_property
    def consistent_orders(self) -> DataFrame:
        return self.order_versions.where(~F.col("conflicting")).drop("conflicting")

    # -------------------------------------------------------- dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return date_dimension(self.spark, self.params.calendar_start, self.params.calendar_end)

    @cached_property
    def category_lookup(self) -> DataFrame:
        """Source category name -> English name (smallest when it has several)."""
        cn = self.raw["category_names"]
        return (cn.select(F.col("product_category_name").alias("_src"),
                          blank_to_null(F.lower(F.trim("product_category_name_english"))).alias("_eng"))
                .groupBy("_src").agg(F.min("_eng").alias("_eng")))

    @cached_property
    def dim_products(self) -> DataFrame:
        p = self.raw["shop_products"]
        # The lookup is a fixed vocabulary of category names (tens of rows).
        p = p.join(F.broadcast(self.category_lookup),
                   p["product_category_name"] == F.col("_src"), "left")
        category = F.coalesce(blank_to_null(F.lower(F.trim("products_english"))),
                              F.col("_eng"),
                              blank_to_null(F.lower(F.trim("product_category_name"))))
        brand = F.trim("brand")
        name = F.concat(brand, F.lit(" "),
                        words_capitalized(F.replace(category, F.lit("_"), F.lit(" "))))
        dim = p.select("product_id", category.alias("product_category"),
                       name.alias("product_name"), brand.alias("brand"))
        keyed = self.number(dim, "product_id", "product_key")
        return keyed.select(*STAR_SCHEMAS["dim_products"].names)

    @cached_property
    def dim_category(self) -> DataFrame:
        per_cat = (self.dim_products.where(F.col("product_category").isNotNull())
                   .groupBy("product_category").agg(F.count(F.lit(1)).alias("_products")))
        c = F.col("product_category")
        whole = (~c.contains("_")) | c.isin(*WHOLE_NAME_PARENTS)
        parent = F.when(whole, title_after_non_letter(c)) \
            .otherwise(title_after_non_letter(F.split(c, "_").getItem(0)))
        cats = per_cat.withColumn("_parent", parent)
        # Most common parent by product count (ties: smallest name); one row.
        mode = (cats.where(F.col("_parent") != "Not Found").groupBy("_parent").agg(F.sum("_products").alias("_n"))
                .orderBy(F.desc("_n"), F.asc("_parent")).limit(1)
                .select(F.col("_parent").alias("_mode")))
        fixed = F.when(F.col("_parent") == "Not Found", F.col("_mode")).otherwise(F.col("_parent"))
        fixed = F.when(fixed == "Fashio", F.lit("Fashion")).otherwise(fixed)
        seasonal = F.when(c.isin(*self.params.seasonal_categories), 1).otherwise(0) \
            if self.params.seasonal_categories else F.lit(0)
        # The mode is a single row, or none if no category has a parent.
        dim = (cats.join(F.broadcast(mode), F.lit(True), "left")
               .select("product_category", fixed.alias("parent_category"),
                       seasonal.cast("int").alias("seasonal_flag")))
        keyed = self.number(dim, "product_category", "category_key")
        return self._stored(keyed.select(*STAR_SCHEMAS["dim_category"].names), "dim_category")

    @cached_property
    def dim_customers(self) -> DataFrame:
        c = self.raw["shop_customers"]
        dim = c.select("customer_id", "customer_unique_id", "registration_date",
                       "customer_zip_code_prefix",
                       ascii_fold(F.col("customer_city")).alias("customer_city_english"),
                       "customer_state", "gender", "age_group")
        keyed = self.number(dim, "customer_id", "customer_key")
        return keyed.select(*STAR_SCHEMAS["dim_customers"].names)

    @cached_property
    def dim_payments(self) -> DataFrame:
        types = (self.raw["order_payments"].where(F.col("payment_type").isNotNull())
                 .select("payment_type").distinct())
        keyed = self.number(types, "payment_type", "payment_key")
        return self._stored(keyed.select("payment_key", "payment_type"), "dim_payments")

    def shipping_keys(self) -> DataFrame:
        """order_id -> shipping_key without the freight attributes.

        Same keys as ``dim_shipping`` (both number the consistent orders by
        order_id), but built from the orders alone.
        """
        ids = self.consistent_orders.select("order_id")
        return self.number(ids, "order_id", "shipping_key").select("order_id", "shipping_key")

    @cached_property
    def dim_shipping(self) -> DataFrame:
        freight = (self.raw["order_lines"].groupBy("order_id")
                   .agg(F.max("freight_value").alias("_max_freight")))
        o = self.consistent_orders.join(freight, "order_id", "left")
        ship_type = F.when(F.col("_max_freight") > F.lit(EXPRESS_FREIGHT_ABOVE), "Express") \
            .otherwise("Standard")
        dim = o.select("order_id", ship_type.alias("shipping_type"),
                       whole_days_between(F.col("order_purchase_timestamp"),
                                          F.col("order_estimated_delivery_date")).alias("delivery_days"),
                       "order_status")
        keyed = self.number(dim, "order_id", "shipping_key")
        return keyed.select(*STAR_SCHEMAS["dim_shipping"].names)

    # -------------------------------------------------------------- fact
    @cached_property
    def payments_per_order(self) -> DataFrame:
        """Per order: first non-null payment type, payment count and total."""
        pay = self.raw["order_payments"]
        # Both steps aggregate map-side first, so repeated copies of a
        # payment never travel as a group.
        distinct = pay.dropDuplicates()
        first_type = F.min(F.when(F.col("payment_type").isNotNull(),
                                  F.struct("payment_sequential", "payment_type")))
        return distinct.groupBy("order_id").agg(
            first_type["payment_type"].alias("payment_type"),
            F.countDistinct("payment_sequential").alias("payment_count"),
            F.sum("payment_value").cast("decimal(38,2)").alias("payment_value"))

    @cached_property
    def checked_lines(self) -> DataFrame:
        """Distinct order lines with the order's columns and a reject reason.

        ``fact_id`` is the smallest scan-time row id among a line's copies:
        distinct per line and reproducible for the same input files.
        """
        lines = self.raw["order_lines"].withColumn("fact_id", F.monotonically_increasing_id())
        # Copies of a line share its order_id, by which the orders are joined too:
        # one shuffle serves both.
        distinct = (_each(lines, short_id, "product_id", "seller_id").repartition("order_id")
                    .groupBy(*ORDER_LINES.names).agg(F.min("fact_id").alias("fact_id")))
        distinct = _each(distinct, long_id, "product_id", "seller_id")
        orders = self.order_versions.select(
            "order_id", "conflicting", "customer_id", "order_purchase_timestamp")
        j = distinct.join(orders, "order_id", "left")
        return j.withColumn("reason", reject_reason(F.col("conflicting"), F.col("product_id"),
                                                    F.col("price")))

    @cached_property
    def rejected_lines(self) -> DataFrame:
        return (self.checked_lines.where(F.col("reason").isNotNull())
                .select(*STAR_SCHEMAS["rejected_lines"].names))

    @cached_property
    def fact_lines(self) -> DataFrame:
        """Accepted lines with measures and natural keys (before key lookups)."""
        ok = self.checked_lines.where(F.col("reason").isNull())
        same_product = Window.partitionBy("order_id", "product_id")
        quantity = F.count(F.lit(1)).over(same_product).cast("int")
        return add_measures(ok.withColumn("quantity", quantity), self.params)

    def lookup_keys(self, lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Add the dimension keys to measured lines; output has the fact columns.

        ``keep`` names extra input columns to carry along after the fact
        columns.

        Order-keyed lookups come first, while the lines are still hash
        partitioned by order_id.  After that the lines move to their customers
        and products, with short ids.
        """
        # Without the dimension at hand its keys are enough; they need no freight.
        built = "dim_shipping" in self.__dict__
        ship = self.dim_shipping.select("order_id", "shipping_key") if built else self.shipping_keys()
        pay = (self.payments_per_order.select("order_id", "payment_type")
               .join(self.dim_payments, "payment_type", "left")
               .select("order_id", "payment_key"))
        cust = _each(self.dim_customers.select("customer_id", "customer_key"), short_id, "customer_id")
        prod = (self.dim_products.select("product_id", "product_key", "product_category")
                .join(self.dim_category.select("product_category", "category_key"),
                      "product_category", "left")
                .select("product_id", "product_key", "category_key"))
        ids = ("order_id", "customer_id", "product_id")
        by_order = lines.join(ship, "order_id", "left").join(pay, "order_id", "left")
        out = (_each(by_order, short_id, *ids).join(cust, "customer_id", "left")
               .join(_each(prod, short_id, "product_id"), "product_id", "left"))
        return _each(out, long_id, *ids).select(*STAR_SCHEMAS["fact_order_line"].names, *keep)

    @cached_property
    def fact(self) -> DataFrame:
        """The order-line fact.

        With ``materialize`` the fact (like the small vocabulary dimensions)
        is written to the shared checkpoint folder on first use, so every
        analytic of the session reads the stored fact (pruned to the columns
        it needs) instead of re-validating the raw exports.
        """
        return self._stored(self.lookup_keys(self.fact_lines), "fact_order_line")

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every star table as a temporary view for ``spark.sql``.

        Returns the view names (``dim_date``, ..., ``fact_order_line``), so
        SQL written against the star runs unchanged on the same DataFrames.
        """
        names = []
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    def tables(self) -> dict[str, DataFrame]:
        """All star tables by name (lazy)."""
        return {"dim_date": self.dim_date, "dim_products": self.dim_products,
                "dim_category": self.dim_category, "dim_customers": self.dim_customers,
                "dim_payments": self.dim_payments, "dim_shipping": self.dim_shipping,
                "fact_order_line": self.fact, "rejected_lines": self.rejected_lines}


# Names under which SQL texts find the tables of a published star.
SQL_NAMES = {"fact": "fact_order_line", "date": "dim_date", "products": "dim_products", "customers": "dim_customers",
             "category": "dim_category", "payments": "dim_payments", "shipping": "dim_shipping"}


class PublishedStar:
    """Star tables read back from a folder written by the star load.

    ``number`` picks an earlier version of the star; the newest is the default.
    """

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        self.spark = spark
        self.root = root
        # Resolved once: a load that ends meanwhile cannot mix two states.
        self.versions = published_together(spark, root, number)
        if number is not None and not self.versions:
            raise FileNotFoundError(f"no version {number} of the star under {root}")

    @cached_property
    def _sql_session(self) -> SparkSession:
        """A session of its own, so that several versions can be queried side by side."""
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        for name, table in SQL_NAMES.items():
            read_published(session, self.root, table, self.versions).createOrReplaceTempView(name)
        return session

    def sql(self, text: str) -> DataFrame:
        """Answer of an SQL text on this version of the star.

        The text names the tables fact, date, products, customers, category,
        payments and shipping.  A newer load changes no answer, not even one that is
        still being computed.
        """
        return self._sql_session.sql(text)

    def _table(self, name: str) -> DataFrame:
        df = read_published(self.spark, self.root, name, self.versions)
        if df is None:
            raise FileNotFoundError(f"table {name} is not published under {self.root}")
        return df

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date")

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._table("dim_products")

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._table("dim_category")

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._table("dim_customers")

    @cached_property
    def dim_payments(self) -> DataFrame:
        return self._table("dim_payments")

    @cached_property
    def dim_shipping(self) -> DataFrame:
        return self._table("dim_shipping")

    @cached_property
    def fact(self) -> DataFrame:
        return self._table("fact_order_line")

    @cached_property
    def rejected_lines(self) -> DataFrame:
        return self._table("rejected_lines")


_STARS: dict[tuple[int, str, str], Star] = {}


def star_from_raw(spark: SparkSession, raw_root: str, params: StarParams | None = None) -> Star:
    """The star over the raw exports under ``raw_root``.

    One Star object is kept per session, folder and state of its files; a table
    is built and stored when an analytic first uses it.  Changed exports give a
    new star.
    """
    if params is not None:
        return Star(read_raw_tables(spark, raw_root), params, materialize=True)
    key = (id(spark._jsparkSession), raw_root, files_state(spark, raw_root))
    star = _STARS.get(key)
    if star is None:
        star = Star(read_raw_tables(spark, raw_root), materialize=True)
        _STARS[key] = star
    return star


# Reference SQL (DuckDB dialect) of the star over the raw exports registered
# as views under their table names.  Analytics append a final SELECT to these
# common table expressions to state their result independently of the Spark
# plan; ``fact`` carries no fact_id, whose values are implementation defined.
STAR_CTES_SQL = r"""
WITH
order_versions AS (
  SELECT order_id, count(*) > 1 AS conflicting,
         first(customer_id) AS customer_id, first(order_status) AS order_status,
         first(order_purchase_timestamp) AS order_purchase_timestamp,
         first(order_estimated_delivery_date) AS order_estimated_delivery_date
  FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id),
cat_lookup AS (
  SELECT product_category_name AS src,
         min(nullif(lower(trim(product_category_name_english)), '')) AS eng
  FROM category_names GROUP BY 1),
prod_base AS (
  SELECT p.product_id,
         coalesce(nullif(lower(trim(p.products_english)), ''), l.eng,
                  nullif(lower(trim(p.product_category_name)), '')) AS product_category,
         trim(p.brand) AS brand
  FROM shop_products p LEFT JOIN cat_lookup l ON p.product_category_name = l.src),
dim_products AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_category,
         brand || ' ' || array_to_string(list_transform(string_split(replace(product_category, '_', ' '), ' '),
                                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS product_name,
         brand
  FROM prod_base),
cat_counts AS (
  SELECT product_category, count(*) AS n FROM dim_products
  WHERE product_category IS NOT NULL GROUP BY 1),
cat_parent AS (
  SELECT product_category, n,
         CASE WHEN position('_' IN product_category) = 0 OR product_category IN (
                'la_cuisine', 'small_appliances_home_oven_and_coffee',
                'home_comfort_ventilation_and_cooling', 'home_comfort_heating_and_cooling',
                'fixed_telephony', 'small_appliances', 'cool_stuff', 'air_conditioning',
                'market_place', 'cine_photo')
              THEN product_category ELSE split_part(product_category, '_', 1) END AS raw_parent
  FROM cat_counts),
cat_titled AS (
  SELECT product_category, n,
         array_to_string(list_transform(generate_series(1, length(raw_parent)), lambda i:
           CASE WHEN i = 1 OR NOT regexp_matches(substr(raw_parent, i - 1, 1), '^\p{L}$')
                THEN upper(substr(raw_parent, i, 1)) ELSE lower(substr(raw_parent, i, 1)) END), '') AS parent
  FROM cat_parent),
parent_mode AS (
  SELECT parent AS mode_parent FROM cat_titled GROUP BY parent
  ORDER BY sum(n) DESC, parent ASC LIMIT 1),
dim_category AS (
  SELECT row_number() OVER (ORDER BY product_category) AS category_key, product_category,
         CASE WHEN p2 = 'Fashio' THEN 'Fashion' ELSE p2 END AS parent_category,
         0 AS seasonal_flag
  FROM (SELECT c.*, CASE WHEN parent = 'Not Found' THEN m.mode_parent ELSE parent END AS p2
        FROM cat_titled c CROSS JOIN parent_mode m)),
dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_unique_id,
         registration_date, customer_zip_code_prefix,
         strip_accents(replace(customer_city, 'ß', 'ss')) AS customer_city_english,
         customer_state, gender, age_group
  FROM shop_customers),
dim_payments AS (
  SELECT row_number() OVER (ORDER BY payment_type) AS payment_key, payment_type
  FROM (SELECT DISTINCT payment_type FROM order_payments WHERE payment_type IS NOT NULL)),
freight AS (SELECT order_id, max(freight_value) AS mf FROM order_lines GROUP BY 1),
dim_shipping AS (
  SELECT row_number() OVER (ORDER BY o.order_id) AS shipping_key, o.order_id,
         CASE WHEN f.mf > 50 THEN 'Express' ELSE 'Standard' END AS shipping_type,
         CAST(floor((epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp))
                    / 86400000000.0) AS INTEGER) AS delivery_days,
         o.order_status
  FROM order_versions o LEFT JOIN freight f ON f.order_id = o.order_id
  WHERE NOT o.conflicting),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         isodow(d) - 1 AS day, dayname(d) AS day_of_week, month(d) AS month,
         monthname(d) AS month_name, year(d) AS year, quarter(d) AS quarter,
         weekofyear(d) AS week_of_year
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) t(d)),
lines_checked AS (
  SELECT l.*, o.customer_id, o.order_purchase_timestamp,
         CASE WHEN o.order_id IS NULL THEN 'missing_order'
              WHEN o.conflicting THEN 'conflicting_order'
              WHEN l.product_id IS NULL THEN 'null_product'
              WHEN l.price IS NULL OR l.price <= 0 THEN 'bad_price' END AS reason
  FROM (SELECT DISTINCT * FROM order_lines) l
  LEFT JOIN order_versions o ON o.order_id = l.order_id),
rejected_lines AS (
  SELECT order_id, order_item_id, product_id, price, reason
  FROM lines_checked WHERE reason IS NOT NULL),
fact_q AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY order_id, product_id) AS INTEGER) AS quantity
  FROM lines_checked WHERE reason IS NULL),
fact_g AS (SELECT *, CAST(quantity * price AS DECIMAL(18,2)) AS gross_amount FROM fact_q),
fact_d AS (
  SELECT *, CAST(round_even(gross_amount * coalesce(TRY_CAST(discount_rate AS DECIMAL(10,4)), 0), 2)
                 AS DECIMAL(18,2)) AS discount_amount FROM fact_g),
fact_n AS (SELECT *, CAST(gross_amount - discount_amount AS DECIMAL(18,2)) AS net_amount FROM fact_d),
fact_c AS (SELECT *, CAST(round_even(net_amount * 0.6, 2) AS DECIMAL(18,2)) AS cost_amount FROM fact_n),
fact_p AS (SELECT *, CAST(net_amount - cost_amount AS DECIMAL(18,2)) AS profit_amount FROM fact_c),
pay_per_order AS (
  SELECT order_id,
         arg_min(payment_type, payment_sequential) FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
         count(DISTINCT payment_sequential) AS payment_count,
         CAST(sum(payment_value) AS DECIMAL(38,2)) AS payment_value
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
fact AS (
  SELECT f.order_id, f.order_item_id, c.customer_key, p.product_key,
         CASE WHEN CAST(timezone('UTC', f.order_purchase_timestamp) AS DATE)
                   BETWEEN DATE '2015-01-01' AND DATE '2018-12-31'
              THEN CAST(strftime(CAST(timezone('UTC', f.order_purchase_timestamp) AS DATE), '%Y%m%d') AS INTEGER)
         END AS date_key,
         s.shipping_key, pm.payment_key, cat.category_key, f.quantity,
         f.gross_amount, f.discount_amount, f.net_amount, f.cost_amount, f.profit_amount,
         f.product_id
  FROM fact_p f
  LEFT JOIN dim_shipping s ON s.order_id = f.order_id
  LEFT JOIN pay_per_order ppo ON ppo.order_id = f.order_id
  LEFT JOIN dim_payments pm ON pm.payment_type = ppo.payment_type
  LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
  LEFT JOIN dim_products p ON p.product_id = f.product_id
  LEFT JOIN dim_category cat ON cat.product_category = p.product_category)
"""


def forget_star(spark: SparkSession, raw_root: str | None = None) -> None:
    """Drop the session's kept star for ``raw_root`` (all folders if None).

    Call it when the exports under a folder have changed, so the next
    analytic rebuilds the star from the new files.
    """
    session = id(spark._jsparkSession)
    for key in [k for k in _STARS if k[0] == session and raw_root in (None, k[1])]:
        del _STARS[key]
