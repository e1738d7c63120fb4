"""Readers and atomic table publishing."""

import os

from pyspark.sql import functions as F

from martlet.sources.raw import read_csv_table
from martlet.sources.schemas import CATEGORY_NAMES, SHOP_CUSTOMERS
from martlet.sources.sinks import current_version, read_published, write_table


def test_bom_csv_by_header_name(spark, tmp_folder):
    path = os.path.join(tmp_folder, "lookup.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿product_category_name_english,product_category_name\nhome_decor,casa\n")
    rows = read_csv_table(spark, path, CATEGORY_NAMES).collect()
    assert [tuple(r) for r in rows] == [("casa", "home_decor")]


def test_csv_keeps_zip_text(spark, tmp_folder):
    path = os.path.join(tmp_folder, "customers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(SHOP_CUSTOMERS.names) + "\n")
        fh.write("c1,u1,01234,Sao Paulo,SP,F,25-34,2017-05-06\n")
    row = read_csv_table(spark, path, SHOP_CUSTOMERS).first()
    assert row["customer_zip_code_prefix"] == "01234" and str(row["registration_date"]) == "2017-05-06"


def test_publish_replaces_atomically(spark, tmp_folder):
    first = write_table(spark.range(3), tmp_folder, "t", csv=True)
    second = write_table(spark.range(5), tmp_folder, "t")
    assert first != second and current_version(spark, tmp_folder, "t") == second
    assert read_published(spark, tmp_folder, "t").count() == 5
    assert spark.read.option("header", True).csv(first + "/csv").count() == 3
    assert read_published(spark, tmp_folder, "missing") is None


def test_unpublished_write_stays_invisible(spark, tmp_folder):
    write_table(spark.range(2), tmp_folder, "t")
    # A version folder written without its pointer swap (a stopped job) is
    # never read.
    spark.range(9).write.parquet(os.path.join(tmp_folder, "t", "v-stopped", "parquet"))
    assert read_published(spark, tmp_folder, "t").agg(F.max("id")).first()[0] == 1


def test_raw_tables_round_trip_through_csv(spark, data_dir, tmp_folder):
    from martlet.sources.raw import read_raw_tables
    root = f"{data_dir}/odd"
    parquet = read_raw_tables(spark, root)
    from martlet.sources.sinks import CSV_WRITE_OPTIONS
    for name, df in parquet.items():
        df.write.options(**CSV_WRITE_OPTIONS).csv(os.path.join(tmp_folder, f"{name}.csv"))
    csv = read_raw_tables(spark, tmp_folder, fmt="csv")
    for name in parquet:
        a, b = parquet[name], csv[name]
        assert a.schema == b.schema, name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
