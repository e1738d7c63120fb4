"""Streaming daily revenue with a seven-day lateness bound.

Order lines arrive as a stream and are joined with the static, consistent
orders for their purchase time.  Each micro-batch is stored as it came, its
lines marked late if they were bought more than seven days before the latest
purchase seen in earlier batches.  Then the totals of the days that the batch
touches are worked out anew from the stored lines of those days.  Late lines do
not count themselves, but they raise the quantity, and so the amounts, of lines
of the same order and product that do.  The day table is the latest total of
every day, so reading it does not read the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, LongType, StructField, StructType,
                               TimestampType)

from martlet.functions.calendar import utc_day
from martlet.plans.star import Star, StarParams, add_measures
from martlet.session import job_folder, store_table
from martlet.sources.raw import raw_path, read_raw_tables
from martlet.sources.schemas import ORDER_LINES
from martlet.sources.sinks import read_published, write_table
from martlet.streaming.common import (BATCH_COL, latest_snapshots, read_log, run_available,
                                      snapshot_sink, stream_source)

LATENESS = "7 days"
LINES = StructType([*ORDER_LINES.fields, StructField("order_purchase_timestamp", TimestampType()),
                    StructField("purchase_date", DateType()), StructField("late", BooleanType())])
DAYS = StructType([StructField("purchase_date", DateType()), StructField("revenue", DecimalType(38, 2)),
                   StructField("line_count", LongType())])
PROGRESS = StructType([StructField("first_day", DateType()), StructField("last_day", DateType()),
                       StructField("latest", TimestampType())])
LAYOUT = "v3"  # of the stored tables; default work folders carry it


def _day_totals(lines: DataFrame, params: StarParams) -> DataFrame:
    """Revenue and count of the lines in time, per day, from all stored ``lines`` of these days."""
    distinct = lines.groupBy(*ORDER_LINES.names, "order_purchase_timestamp", "purchase_date").agg(F.min("late").alias("late"))
    same = Window.partitionBy("order_id", "product_id")
    measured = add_measures(distinct.withColumn("quantity", F.count("*").over(same).cast("int")), params)
    return measured.where("NOT late").groupBy("purchase_date").agg(
        F.sum("net_amount").cast("decimal(38,2)").alias("revenue"), F.count("*").alias("line_count"))


def run_daily_revenue(spark: SparkSession, lines_path: str, raw_root: str, work_root: str,
                      params: StarParams | None = None,
                      max_files_per_trigger: int | None = None) -> None:
    """Process all order lines available under ``lines_path`` into day totals."""
    params = params or StarParams()
    star = Star(read_raw_tables(spark, raw_root, names=("shop_orders",)), params)
    orders = store_table(star.consistent_orders.select("order_id", "order_purchase_timestamp"),
                         "purchase_times")
    arriving = stream_source(spark, lines_path, ORDER_LINES, max_files_per_trigger)
    accepted = (arriving.where(F.col("product_id").isNotNull() & (F.col("price") > 0)).join(orders, "order_id")
                .withColumn("purchase_date", utc_day(F.col("order_purchase_timestamp"))))
    lines, days, progress = (f"{work_root}/{name}" for name in ("lines", "days", "progress"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A batch repeated after a stop sees what it saw the first time: the batches before it.
        seen = read_log(spark, progress, PROGRESS).where(F.col(BATCH_COL) < batch_id).agg(F.max("latest")).first()[0]
        bound = F.lit(seen).cast("timestamp") - F.expr(f"INTERVAL {LATENESS}")
        late = F.coalesce(F.col("order_purchase_timestamp") < bound, F.lit(False))
        snapshot_sink(lines)(batch.withColumn("late", late).select(LINES.names), batch_id)
        known = read_log(spark, lines, LINES).where(F.col(BATCH_COL) <= batch_id)
        reached = known.where(F.col(BATCH_COL) == batch_id).agg(
            F.min("purchase_date").alias("first_day"), F.max("purchase_date").alias("last_day"),
            F.max("order_purchase_timestamp").alias("latest"))
        snapshot_sink(progress)(reached, batch_id)
        span = read_log(spark, progress, PROGRESS).where(F.col(BATCH_COL) == batch_id).first()
        touched = known.where(F.col(BATCH_COL) == batch_id).select("purchase_date").distinct()
        # The span of days reaches the Parquet scan; the join leaves only days with new lines.
        nearby = known.where(F.col("purchase_date").between(F.lit(span.first_day), F.lit(span.last_day)))
        snapshot_sink(days)(_day_totals(nearby.join(touched, "purchase_date", "left_semi"), params), batch_id)

    run_available(accepted.writeStream.foreachBatch(publish).option("checkpointLocation", f"{work_root}/checkpoint"))


def daily_totals(spark: SparkSession, work_root: str) -> DataFrame:
    """Revenue and line count per purchase day as of the last committed batch."""
    return latest_snapshots(read_log(spark, f"{work_root}/days", DAYS), ["purchase_date"]).select(DAYS.names)


def daily_revenue_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stream ``raw_root``'s order lines into day totals and return them."""
    work = job_folder(spark, raw_root, f"daily_revenue-{LAYOUT}")
    run_daily_revenue(spark, raw_path(raw_root, "order_lines"), raw_root, work)
    write_table(daily_totals(spark, work), f"{work}/tables", "daily_revenue")
    return read_published(spark, f"{work}/tables", "daily_revenue")
