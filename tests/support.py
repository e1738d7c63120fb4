"""Helpers shared by the tests: DuckDB views, row normalisation, raw builders."""

import datetime
import decimal
import math

import duckdb

from martlet.plans.star import Star, StarParams
from martlet.sources.schemas import RAW_SCHEMAS

RAW = tuple(RAW_SCHEMAS)


def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    # Doubles sort by a rounded value so tiny differences keep the same order.
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else
                  (x if x is not None else 0)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


# ------------------------------------------------------------- raw builders
# Small hand-made exports (made up for the tests) with defaults for every
# column a case does not care about.

def ts(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def money(text):
    return None if text is None else decimal.Decimal(text)


def order(order_id, customer_id="c1", status="delivered", purchase="2018-01-01 12:00:00",
          estimate="2018-01-10 00:00:00"):
    return (order_id, customer_id, status, ts(purchase), None, None, None, ts(estimate))


def line(order_id, item, product_id="p1", price="10.00", freight="5.00", rate=0.0):
    return (order_id, item, product_id, "s1", ts("2018-01-05 00:00:00"), money(price),
            money(freight), rate)


def payment(order_id, seq=1, ptype="credit_card", value="10.00"):
    return (order_id, seq, ptype, 1, money(value))


def customer(customer_id, unique_id=None, city="Sao Paulo", state="SP", zip_code="01000"):
    return (customer_id, unique_id or f"u-{customer_id}", zip_code, city, state, "F", "25-34",
            datetime.date(2017, 1, 1))


def product(product_id, english="home_decor", brand="Acme", source="casa"):
    return (product_id, source, english, 10, 100, 1, 500, brand)


def raw_tables(spark, orders=(), lines=(), payments=(), customers=(), products=(),
               categories=(("casa", "home_decor"),)):
    spark_rows = {"shop_orders": orders, "order_lines": lines, "order_payments": payments,
                  "shop_customers": customers, "shop_products": products,
                  "category_names": categories}
    return {name: spark.createDataFrame(list(rows), RAW_SCHEMAS[name])
            for name, rows in spark_rows.items()}


def star_of(spark, params=None, **tables):
    return Star(raw_tables(spark, **tables), params or StarParams())


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, want):
    """Row lists equal, doubles within a relative 1e-9 (summation order)."""
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)) for g, w in zip(got, want))
