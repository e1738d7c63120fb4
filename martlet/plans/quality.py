"""Data-quality probes of the raw exports and the star.

Each probe returns a small DataFrame (one row per table, column or key) built
from single-pass aggregations; table-level results are unioned, never
collected and re-assembled on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.text import is_ascii_digits
from martlet.operators.versions import distinct_versions
from martlet.plans.common import from_raw
from martlet.plans.star import STAR_CTES_SQL
from martlet.sources.raw import raw_path, read_raw_tables
from martlet.sources.schemas import DECLARED_WIDTHS, RAW_KEYS, RAW_SCHEMAS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rows(copies: str) -> F.Column:
    return F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias("row_count")


def duplicate_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows and fully repeated rows (beyond the first copy) of each raw table."""
    frames = []
    for name in RAW_SCHEMAS:
        copies = raw[name].groupBy(*RAW_SCHEMAS[name].names).agg(F.count(F.lit(1)).alias("_copies"))
        frames.append(copies.agg(_rows("_copies"), F.count(F.lit(1)).alias("_distinct")).select(
            F.lit(name).alias("table_name"), "row_count",
            (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows")))
    return _union(frames)


def null_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Nulls in every column of every raw table (one scan per table)."""
    frames = []
    for name in RAW_SCHEMAS:
        df = raw[name]
        counts = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in df.columns])
        pairs = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in df.columns)
        frames.append(counts.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)"))
    return _union(frames)


def category_value_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Frequency of each raw English category value (null is its own value)."""
    return (raw["shop_products"].groupBy(F.col("products_english").alias("value"))
            .agg(F.count(F.lit(1)).alias("product_count")))


def schema_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Columns, types, positions and row count of each raw table."""
    spark = next(iter(raw.values())).sparkSession
    frames = []
    for name in RAW_SCHEMAS:
        df = raw[name]
        cols = spark.createDataFrame(
            [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "table_name string, column_name string, position int, data_type string")
        total = df.agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(cols.crossJoin(total))
    return _union(frames)


def non_numeric_zip_codes(raw: dict[str, DataFrame]) -> DataFrame:
    """Customers whose zip prefix is present but not a string of digits only."""
    zip_code = F.col("customer_zip_code_prefix")
    return (raw["shop_customers"].where(zip_code.isNotNull() & ~is_ascii_digits(zip_code))
            .select("customer_id", "customer_zip_code_prefix"))


def key_uniqueness(raw: dict[str, DataFrame]) -> DataFrame:
    """Whether each raw table's natural key identifies its rows."""
    frames = []
    for name, keys in RAW_KEYS.items():
        # Grouping treats nulls as equal values, as the probe requires.
        copies = raw[name].groupBy(*RAW_SCHEMAS[name].names).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = copies.groupBy(*keys).agg(F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_versions"))
        counts = per_key.agg(_rows("_copies"), F.count(F.lit(1)).alias("distinct_keys"),
                             F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"))
        frames.append(counts.select(
            F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
            "row_count", "distinct_keys", "distinct_rows",
            (F.col("row_count") == F.col("distinct_keys")).alias("is_unique")))
    return _union(frames)


def duplicate_line_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Order-line keys present on two or more raw rows, with their distinct versions."""
    versions = distinct_versions(raw["order_lines"], RAW_KEYS["order_lines"])
    return versions.where(F.col("copies") >= 2)


FACT_KEYS = ("customer_key", "product_key", "date_key", "shipping_key", "payment_key", "category_key")


def fk_violations(star) -> DataFrame:
    """Fact lines whose key is null or names no dimension row, per foreign key.

    The lines are counted per key first, so the anti join with a dimension moves
    one row per key; the calendar (fixed size) is broadcast, the other dimensions are
    joined as the planner decides from their measured sizes.
    """
    dims = {"customer_key": (star.dim_customers, False), "product_key": (star.dim_products, False),
            "date_key": (star.dim_date, True), "shipping_key": (star.dim_shipping, False),
            "payment_key": (star.dim_payments, False), "category_key": (star.dim_category, False)}
    frames = []
    for key in FACT_KEYS:
        dim, small = dims[key]
        keys = dim.select(key).distinct()
        keys = F.broadcast(keys) if small else keys
        lines = star.fact.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
        missing = lines.join(keys, key, "left_anti")
        frames.append(missing.agg(F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("violations"))
                      .select(F.lit(key).alias("fk_name"), "violations"))
    return _union(frames)


def max_lengths(star) -> DataFrame:
    """Longest value and over-width count of each declared-width dimension column."""
    tables = {"dim_products": star.dim_products, "dim_customers": star.dim_customers}
    frames = []
    for table, widths in DECLARED_WIDTHS.items():
        df = tables[table]
        aggs = []
        for col, width in widths.items():
            length = F.char_length(F.col(col))
            aggs += [F.max(length).alias(f"{col}__max"),
                     F.sum((length > width).cast("long")).alias(f"{col}__over")]
        stats = df.agg(*aggs)
        rows = ", ".join(f"'{c}', {w}, `{c}__max`, coalesce(`{c}__over`, 0L)" for c, w in widths.items())
        frames.append(stats.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(widths)}, {rows}) AS (column_name, declared_width, max_length, too_long)"))
    return _union(frames).select("table_name", "column_name",
                                 F.col("declared_width").cast("int"),
                                 F.col("max_length").cast("int"), F.col("too_long").cast("long"))


#: Columns that joins, lookups and groupings take to name one row.
DIMENSION_KEYS = {
    "dim_date": ("date_key", "full_date"),
    "dim_products": ("product_key", "product_id", "product_name"),
    "dim_category": ("category_key", "product_category"),
    "dim_customers": ("customer_key", "customer_id", "customer_unique_id"),
    "dim_payments": ("payment_key", "payment_type"),
    "dim_shipping": ("shipping_key", "order_id"),
}


def dimension_duplicate_keys(star) -> DataFrame:
    """Nulls and repeated values in the key columns of each dimension."""
    frames = []
    for table, columns in DIMENSION_KEYS.items():
        for column in columns:
            values = getattr(star, table).groupBy(column).agg(F.count(F.lit(1)).alias("copies"))
            copies, present = F.col("copies"), F.col(column).isNotNull()
            repeated = present & (copies > 1)

            def total(amount: F.Column, name: str) -> F.Column:
                return F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias(name)

            frames.append(values.agg(
                total(copies, "row_count"), total(F.when(~present, copies), "null_count"),
                total(F.when(repeated, 1), "repeated_values"), total(F.when(repeated, copies), "repeated_rows"),
                F.coalesce(F.max(F.when(present, copies)), F.lit(0)).cast("long").alias("max_copies"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return _union(frames)


def _raw_job(probe):
    def job(spark, raw_root: str) -> DataFrame:
        return probe(read_raw_tables(spark, raw_root))
    job.__name__ = f"{probe.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = probe.__doc__
    return job


def _as_delivered_job(probe):
    """Job of a probe that should see the exports' own columns, declared or not."""
    def job(spark, raw_root: str) -> DataFrame:
        return probe({name: spark.read.parquet(raw_path(raw_root, name)) for name in RAW_SCHEMAS})
    job.__name__ = f"{probe.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = probe.__doc__
    return job


duplicate_rows_job = _as_delivered_job(duplicate_rows)
null_counts_job = _as_delivered_job(null_counts)
category_value_counts_job = _raw_job(category_value_counts)
schema_profile_job = _as_delivered_job(schema_profile)
non_numeric_zip_codes_job = _raw_job(non_numeric_zip_codes)
key_uniqueness_job = _raw_job(key_uniqueness)
duplicate_line_keys_job = _raw_job(duplicate_line_keys)
fk_violations_job = from_raw(fk_violations)
max_lengths_job = from_raw(max_lengths)
dimension_duplicate_keys_job = from_raw(dimension_duplicate_keys)

# ------------------------------------------------------------ reference SQL

DUPLICATE_ROWS_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS duplicate_rows FROM shop_orders
UNION ALL SELECT 'order_lines', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) FROM order_lines
UNION ALL SELECT 'order_payments', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) FROM order_payments
UNION ALL SELECT 'shop_customers', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) FROM shop_customers
UNION ALL SELECT 'shop_products', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) FROM shop_products
UNION ALL SELECT 'category_names', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) FROM category_names"""

NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) - count({f.name}) AS null_count FROM {t}"
    for t, s in RAW_SCHEMAS.items() for f in s.fields)

CATEGORY_VALUE_COUNTS_SQL = """
SELECT products_english AS value, count(*) AS product_count FROM shop_products GROUP BY products_english"""

NON_NUMERIC_ZIP_CODES_SQL = """
SELECT customer_id, customer_zip_code_prefix FROM shop_customers
WHERE customer_zip_code_prefix IS NOT NULL AND NOT regexp_full_match(customer_zip_code_prefix, '[0-9]+')"""

KEY_UNIQUENESS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{",".join(k)}' AS key_columns, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT {", ".join(k)} FROM {t})) AS distinct_keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT {", ".join(k)} FROM {t})) AS is_unique
FROM {t}""" for t, k in RAW_KEYS.items())

DUPLICATE_LINE_KEYS_SQL = """
SELECT order_id, order_item_id, count(*) AS copies,
       count(DISTINCT (order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
                       freight_value, discount_rate)) AS distinct_versions
FROM order_lines GROUP BY order_id, order_item_id HAVING count(*) >= 2"""

FK_VIOLATIONS_SQL = STAR_CTES_SQL + """
SELECT 'customer_key' AS fk_name, count(*) FILTER (WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customers)) AS violations FROM fact
UNION ALL SELECT 'product_key', count(*) FILTER (WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM dim_products)) FROM fact
UNION ALL SELECT 'date_key', count(*) FILTER (WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact
UNION ALL SELECT 'shipping_key', count(*) FILTER (WHERE shipping_key IS NULL OR shipping_key NOT IN (SELECT shipping_key FROM dim_shipping)) FROM fact
UNION ALL SELECT 'payment_key', count(*) FILTER (WHERE payment_key IS NULL OR payment_key NOT IN (SELECT payment_key FROM dim_payments)) FROM fact
UNION ALL SELECT 'category_key', count(*) FILTER (WHERE category_key IS NULL OR category_key NOT IN (SELECT category_key FROM dim_category)) FROM fact"""

MAX_LENGTHS_SQL = STAR_CTES_SQL + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {w} AS declared_width,
       CAST(max(length({c})) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE length({c}) > {w}) AS too_long FROM {t}"""
    for t, widths in DECLARED_WIDTHS.items() for c, w in widths.items())
