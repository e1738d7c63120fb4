"""Streaming de-duplication of order exports.

Orders arrive as a stream of export rows.  A re-sent identical row is a
copy; an order id re-sent with different values is a conflict.  The state
store keeps, per order id, the set of its distinct rows (re-sends per order
are few, so each state entry stays small); each micro-batch publishes the
changed orders.  The clean table holds the orders with exactly one distinct
row; conflicting orders go to a side table, once per distinct row, and an
order first seen alone and later contradicted moves from one to the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from martlet.session import job_folder
from martlet.sources.raw import raw_path
from martlet.sources.schemas import SHOP_ORDERS
from martlet.sources.sinks import read_published, write_table
from martlet.streaming.common import (LOG_FORMAT, latest_snapshots, read_log, run_available,
                                      snapshot_sink, stream_source)

VERSION_FIELDS = [f for f in SHOP_ORDERS.fields if f.name != "order_id"]
_LOG_SCHEMA = StructType([StructField("order_id", SHOP_ORDERS["order_id"].dataType),
                          StructField("versions", ArrayType(StructType(VERSION_FIELDS)))])


def run_order_dedupe(spark: SparkSession, orders_path: str, work_root: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process all order exports available under ``orders_path``.

    ``work_root`` holds the query checkpoint and the snapshot log; running
    again with the same folder resumes after the last committed batch.
    """
    rows = stream_source(spark, orders_path, SHOP_ORDERS, max_files_per_trigger)
    versions = rows.groupBy("order_id").agg(
        F.collect_set(F.struct(*[f.name for f in VERSION_FIELDS])).alias("versions"))
    writer = (versions.writeStream.outputMode("update")
              .foreachBatch(snapshot_sink(f"{work_root}/log"))
              .option("checkpointLocation", f"{work_root}/checkpoint"))
    run_available(writer)


def _latest(spark: SparkSession, work_root: str) -> DataFrame:
    return latest_snapshots(read_log(spark, f"{work_root}/log", _LOG_SCHEMA), ["order_id"])


def clean_orders(spark: SparkSession, work_root: str) -> DataFrame:
    """One row per order id whose rows are all identical."""
    latest = _latest(spark, work_root)
    return latest.where(F.size("versions") == 1).select(
        "order_id", *[F.col("versions")[0][f.name].alias(f.name) for f in VERSION_FIELDS])


def conflicting_orders(spark: SparkSession, work_root: str) -> DataFrame:
    """Each distinct row of every order id seen with differing rows."""
    latest = _latest(spark, work_root)
    return latest.where(F.size("versions") > 1).select(
        "order_id", F.explode("versions").alias("_v")).select(
        "order_id", *[F.col("_v")[f.name].alias(f.name) for f in VERSION_FIELDS])


def order_dedupe_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stream ``raw_root``'s order exports and return the clean orders."""
    work = job_folder(spark, raw_root, f"order_dedupe-{LOG_FORMAT}")
    run_order_dedupe(spark, raw_path(raw_root, "shop_orders"), work)
    # Conflicting orders go to their own side table.
    write_table(conflicting_orders(spark, work), f"{work}/tables", "conflicting_orders")
    write_table(clean_orders(spark, work), f"{work}/tables", "orders")
    return read_published(spark, f"{work}/tables", "orders")
