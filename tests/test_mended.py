"""Hand-worked cases of rules that are easy to get slightly wrong."""

import os

import pytest
from pyspark.sql import functions as F

from martlet.functions.text import ascii_fold, is_ascii_digits
from martlet.plans import customers, quality
from martlet.plans.star import Star, star_from_raw
from martlet.sources.raw import conform, read_csv_table
from martlet.sources.schemas import RAW_SCHEMAS
from support import customer, line, order, product, raw_tables


def _write(spark, root, **tables):
    for name, df in raw_tables(spark, **tables).items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def test_letters_and_digits(spark):
    row = spark.createDataFrame([("ộẞ", "é", "12345\n")], "a string, b string, c string").select(
        ascii_fold(F.col("a")), ascii_fold(F.col("b")), is_ascii_digits(F.col("c"))).first()
    assert tuple(row) == ("oSS", "e", False)
    # Marks belong to the letters of other scripts; Latin accents may stand on their own.
    names = spark.createDataFrame([("हिन्दी",), ("ที่",), ("e\u0302\u0301xe\u0301",)], "a string")
    assert [x[0] for x in names.select(ascii_fold(F.col("a"))).collect()] == ["हिन्दी", "ที่", "exe"]


def test_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="discount_rate"):
        conform(spark.createDataFrame([("o1",)], "order_id string"), RAW_SCHEMAS["order_lines"])


def test_quotes_and_commas_in_csv(spark, tmp_folder):
    path = os.path.join(tmp_folder, "cities.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write('city,state\n"casa ""nova"", x",home\n')
    from pyspark.sql.types import StructType
    schema = StructType().add("city", "string").add("state", "string")
    assert tuple(read_csv_table(spark, path, schema).first()) == ('casa "nova", x', "home")


def test_changed_exports_change_the_answer(spark, tmp_folder):
    _write(spark, tmp_folder, orders=[order("o1")], lines=[line("o1", 1)], customers=[customer("c1")],
           products=[product("p1")])
    assert star_from_raw(spark, tmp_folder).fact.count() == 1
    _write(spark, tmp_folder, orders=[order("o1")], lines=[line("o1", 1), line("o1", 2)],
           customers=[customer("c1")], products=[product("p1")])
    assert star_from_raw(spark, tmp_folder).fact.count() == 2


def test_cohorts_and_repeated_keys(spark):
    orders = [order("o1", "c1", purchase="2017-01-05 10:00:00"), order("o2", "c2", purchase="2017-01-09 10:00:00"),
              order("o3", "c1", purchase="2017-03-05 10:00:00")]
    star = Star(raw_tables(spark, orders=orders, lines=[line(f"o{i}", 1) for i in (1, 2, 3)],
                           customers=[customer("c1"), customer("c2")], products=[product("p1"), product("p2")]))
    rows = sorted(tuple(r)[1:] for r in customers.cohort_retention(star).collect())
    assert rows == [(1, 2, 0, 0.0), (2, 2, 1, 0.5)]
    keys = {(r["table_name"], r["column_name"]): r for r in quality.dimension_duplicate_keys(star).collect()}
    assert len(keys) == 14
    assert keys["dim_products", "product_name"]["repeated_rows"] == 2
    assert keys["dim_products", "product_id"]["max_copies"] == 1
