"""Dimension, fact and reject tables of the star as standalone queries.

These expose the star build step by step (the same objects the load job
writes), plus the per-order payment summary the fact uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.plans.common import from_raw, publishing
from martlet.plans.star import STAR_CTES_SQL


def build_date_dim(star) -> DataFrame:
    """Calendar dimension: one row per day of the star's calendar."""
    return star.dim_date


def build_products_dim(star) -> DataFrame:
    """Product dimension: English category, trimmed brand, display name, dense key."""
    return star.dim_products


def build_category_dim(star) -> DataFrame:
    """Category dimension: parent category by the naming rule, cleaned up."""
    return star.dim_category


def build_customers_dim(star) -> DataFrame:
    """Customer dimension with ASCII-folded city names."""
    return star.dim_customers


def build_payments_dim(star) -> DataFrame:
    """Distinct payment types with surrogate keys."""
    return star.dim_payments


def build_shipping_dim(star) -> DataFrame:
    """One row per consistent order: shipping type, promised days, status."""
    return star.dim_shipping


def build_fact_order_line(star) -> DataFrame:
    """The order-line fact: accepted lines with keys, quantity and money measures."""
    return star.fact


def quarantine_rejects(star) -> DataFrame:
    """Order lines refused by the fact load with the first failed check."""
    return star.rejected_lines


def payments_per_order(star) -> DataFrame:
    """Per order: main payment type, number of payments and total paid."""
    return star.payments_per_order


# Each build step publishes its table (atomically) and returns it.
build_date_dim_job = publishing(build_date_dim, "dim_date")
build_products_dim_job = publishing(build_products_dim, "dim_products")
build_category_dim_job = publishing(build_category_dim, "dim_category")
build_customers_dim_job = publishing(build_customers_dim, "dim_customers")
build_payments_dim_job = publishing(build_payments_dim, "dim_payments")
build_shipping_dim_job = publishing(build_shipping_dim, "dim_shipping")
build_fact_order_line_job = publishing(build_fact_order_line, "fact_order_line")
quarantine_rejects_job = publishing(quarantine_rejects, "rejected_lines")
payments_per_order_job = from_raw(payments_per_order)

# ------------------------------------------------------------ reference SQL

BUILD_DATE_DIM_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_date"
BUILD_PRODUCTS_DIM_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_products"
BUILD_CATEGORY_DIM_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_category"
BUILD_CUSTOMERS_DIM_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_customers"
BUILD_PAYMENTS_DIM_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_payments"
BUILD_SHIPPING_DIM_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_shipping"
QUARANTINE_REJECTS_SQL = STAR_CTES_SQL + "\nSELECT * FROM rejected_lines"
PAYMENTS_PER_ORDER_SQL = STAR_CTES_SQL + "\nSELECT * FROM pay_per_order"
