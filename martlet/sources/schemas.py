"""Declared schemas of the raw exports and of the star tables.

Raw tables are always read with these schemas (never inferred): ids and zip
prefixes must stay text, money must stay exact decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", TimestampType()),
    ("order_approved_at", TimestampType()),
    ("order_delivered_carrier_date", TimestampType()),
    ("order_delivered_customer_date", TimestampType()),
    ("order_estimated_delivery_date", TimestampType()),
)

ORDER_LINES = _schema(
    ("order_id", StringType()),
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("seller_id", StringType()),
    ("shipping_limit_date", TimestampType()),
    ("price", MONEY),
    ("freight_value", MONEY),
    ("discount_rate", DoubleType()),
)

ORDER_PAYMENTS = _schema(
    ("order_id", StringType()),
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", MONEY),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("customer_unique_id", StringType()),
    ("customer_zip_code_prefix", StringType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
    ("gender", StringType()),
    ("age_group", StringType()),
    ("registration_date", DateType()),
)

SHOP_PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
    ("products_english", StringType()),
    ("product_name_lenght", IntegerType()),
    ("product_description_lenght", IntegerType()),
    ("product_photos_qty", IntegerType()),
    ("product_weight_g", IntegerType()),
    ("brand", StringType()),
)

CATEGORY_NAMES = _schema(
    ("product_category_name", StringType()),
    ("product_category_name_english", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "order_payments": ORDER_PAYMENTS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "category_names": CATEGORY_NAMES,
}

# Natural key of each raw export.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "shop_customers": ("customer_id",),
    "shop_products": ("product_id",),
    "category_names": ("product_category_name",),
}

# ---------------------------------------------------------------- star tables

DIM_DATE = _schema(
    ("date_key", IntegerType()),
    ("full_date", DateType()),
    ("day", IntegerType()),
    ("day_of_week", StringType()),
    ("month", IntegerType()),
    ("month_name", StringType()),
    ("year", IntegerType()),
    ("quarter", IntegerType()),
    ("week_of_year", IntegerType()),
)

DIM_PRODUCTS = _schema(
    ("product_key", LongType()),
    ("product_id", StringType()),
    ("product_category", StringType()),
    ("product_name", StringType()),
    ("brand", StringType()),
)

DIM_CATEGORY = _schema(
    ("category_key", LongType()),
    ("product_category", StringType()),
    ("parent_category", StringType()),
    ("seasonal_flag", IntegerType()),
)

DIM_CUSTOMERS = _schema(
    ("customer_key", LongType()),
    ("customer_id", StringType()),
    ("customer_unique_id", StringType()),
    ("registration_date", DateType()),
    ("customer_zip_code_prefix", StringType()),
    ("customer_city_english", StringType()),
    ("customer_state", StringType()),
    ("gender", StringType()),
    ("age_group", StringType()),
)

DIM_PAYMENTS = _schema(
    ("payment_key", LongType()),
    ("payment_type", StringType()),
)

DIM_SHIPPING = _schema(
    ("shipping_key", LongType()),
    ("order_id", StringType()),
    ("shipping_type", StringType()),
    ("delivery_days", IntegerType()),
    ("order_status", StringType()),
)

FACT_ORDER_LINE = _schema(
    ("fact_id", LongType()),
    ("order_id", StringType()),
    ("order_item_id", IntegerType()),
    ("customer_key", LongType()),
    ("product_key", LongType()),
    ("date_key", IntegerType()),
    ("shipping_key", LongType()),
    ("payment_key", LongType()),
    ("category_key", LongType()),
    ("quantity", IntegerType()),
    ("gross_amount", MONEY),
    ("discount_amount", MONEY),
    ("net_amount", MONEY),
    ("cost_amount", MONEY),
    ("profit_amount", MONEY),
)

REJECTED_LINES = _schema(
    ("order_id", StringType()),
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("price", MONEY),
    ("reason", StringType()),
)

STAR_SCHEMAS: dict[str, StructType] = {
    "dim_date": DIM_DATE,
    "dim_products": DIM_PRODUCTS,
    "dim_category": DIM_CATEGORY,
    "dim_customers": DIM_CUSTOMERS,
    "dim_payments": DIM_PAYMENTS,
    "dim_shipping": DIM_SHIPPING,
    "fact_order_line": FACT_ORDER_LINE,
    "rejected_lines": REJECTED_LINES,
}

# Declared text widths of the dimension columns (the load target's varchar
# sizes); checked by the max-length probe.
DECLARED_WIDTHS: dict[str, dict[str, int]] = {
    "dim_products": {"product_id": 100, "product_category": 100,
                     "product_name": 100, "brand": 100},
    "dim_customers": {"customer_id": 100, "customer_unique_id": 100,
                      "customer_city_english": 100,
                      "customer_zip_code_prefix": 10, "customer_state": 10,
                      "age_group": 10, "gender": 2},
}
