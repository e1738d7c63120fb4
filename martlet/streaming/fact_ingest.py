"""Streaming fact load: order lines arrive as a stream, the fact stays current.

Orders, payments, customers, products and the category lookup are static;
the dimensions built from them are materialised once before the stream
starts.  A line's quantity depends on the other lines of the same order and
product, so the state store keeps, per (order_id, product_id), the set of
its distinct lines.  Each micro-batch recomputes the fact rows (and reject
rows) of the groups it changed and publishes them as a snapshot; the fact
table is every group's latest snapshot.  An identical line arriving again
leaves the group unchanged; a later line of the same order and product
corrects the quantity and amounts of the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martlet.operators.ordered import positions
from martlet.plans.star import Star, StarParams, add_measures, reject_reason
from martlet.session import job_folder, store_table
from martlet.sources.raw import raw_path, read_raw_tables
from martlet.sources.schemas import ORDER_LINES, STAR_SCHEMAS
from martlet.sources.sinks import read_published, write_table
from martlet.streaming.common import (LOG_FORMAT, latest_snapshots, read_log, run_available,
                                      snapshot_sink, stream_source)

STATIC_TABLES = ("shop_orders", "order_payments", "shop_customers", "shop_products", "category_names")
GROUP = ["order_id", "product_id"]
LINE_FIELDS = [f for f in ORDER_LINES.fields if f.name not in GROUP]

# One snapshot row per line of a changed group: the fact columns, plus the
# line's product_id, price and reject reason (null for fact lines).
_FACT = STAR_SCHEMAS["fact_order_line"]
SNAPSHOT_SCHEMA = StructType(
    list(_FACT.fields)
    + [StructField("product_id", ORDER_LINES["product_id"].dataType),
       StructField("price", ORDER_LINES["price"].dataType),
       StructField("reason", STAR_SCHEMAS["rejected_lines"]["reason"].dataType)])

# fact_id = (batch id << 40) + position of the row within its batch.
_BATCH_SHIFT = 1 << 40


def _static_star(spark: SparkSession, raw_root: str, params: StarParams | None) -> Star:
    raw = read_raw_tables(spark, raw_root, names=STATIC_TABLES)
    star = Star(raw, params)
    star.__dict__["order_versions"] = store_table(star.order_versions, "order_versions")
    star.__dict__["dim_shipping"] = store_table(star.shipping_keys(), "shipping_keys")
    star.__dict__["payments_per_order"] = store_table(star.payments_per_order, "payments_per_order")
    star.__dict__["dim_category"] = store_table(star.dim_category, "dim_category")
    return star


def _group_snapshot(batch: DataFrame, batch_id: int, star: Star) -> DataFrame:
    """Fact and reject rows of the groups changed in one micro-batch."""
    rows = batch.select(*GROUP, F.explode("lines").alias("_l")) \
        .select(*GROUP, *[F.col("_l")[f.name].alias(f.name) for f in LINE_FIELDS])
    orders = star.order_versions.select("order_id", "conflicting", "customer_id",
                                        "order_purchase_timestamp")
    checked = rows.join(orders, "order_id", "left").withColumn(
        "reason", reject_reason(F.col("conflicting"), F.col("product_id"), F.col("price")))
    ok = checked.where(F.col("reason").isNull())
    quantity = F.count(F.lit(1)).over(Window.partitionBy(*GROUP)).cast("int")
    measured = add_measures(ok.withColumn("quantity", quantity), star.params)
    fact = star.lookup_keys(measured.withColumn("fact_id", F.lit(None).cast("long")),
                            keep=("product_id", "price"))
    numbered = positions(fact.drop("fact_id"), ["order_id", "order_item_id"], "_pos")
    fact_rows = numbered.withColumn(
        "fact_id", F.lit(batch_id).cast("long") * F.lit(_BATCH_SHIFT) + F.col("_pos"))
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "order_id", "order_item_id", "product_id", "price", "reason")
    return fact_rows.unionByName(rejects, allowMissingColumns=True).select(*SNAPSHOT_SCHEMA.names)


def run_fact_ingest(spark: SparkSession, lines_path: str, raw_root: str, work_root: str,
                    params: StarParams | None = None,
                    max_files_per_trigger: int | None = None) -> None:
    """Process all order lines available under ``lines_path`` into the fact log.

    ``raw_root`` holds the static exports; ``work_root`` the checkpoint and
    snapshot log.  Running again with the same ``work_root`` resumes.
    """
    star = _static_star(spark, raw_root, params)
    lines = stream_source(spark, lines_path, ORDER_LINES, max_files_per_trigger)
    groups = lines.groupBy(*GROUP).agg(
        F.collect_set(F.struct(*[f.name for f in LINE_FIELDS])).alias("lines"))
    sink = snapshot_sink(f"{work_root}/log")

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink(_group_snapshot(batch, batch_id, star), batch_id)

    writer = (groups.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", f"{work_root}/checkpoint"))
    run_available(writer)


def _latest(spark: SparkSession, work_root: str) -> DataFrame:
    return latest_snapshots(read_log(spark, f"{work_root}/log", SNAPSHOT_SCHEMA), GROUP)


def current_fact(spark: SparkSession, work_root: str) -> DataFrame:
    """The fact table as of the last committed micro-batch."""
    return _latest(spark, work_root).where(F.col("reason").isNull()).select(*_FACT.names)


def current_rejects(spark: SparkSession, work_root: str) -> DataFrame:
    """Rejected lines as of the last committed micro-batch, once each."""
    return _latest(spark, work_root).where(F.col("reason").isNotNull()) \
        .select(*STAR_SCHEMAS["rejected_lines"].names)



def fact_ingest_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stream ``raw_root``'s order lines into the fact and return the current fact."""
    work = job_folder(spark, raw_root, f"fact_ingest-{LOG_FORMAT}")
    run_fact_ingest(spark, raw_path(raw_root, "order_lines"), raw_root, work)
    return publish_outputs(spark, work)


def publish_outputs(spark: SparkSession, work_root: str) -> DataFrame:
    """Publish the current fact and rejected lines as tables; return the fact."""
    write_table(current_rejects(spark, work_root), f"{work_root}/tables", "rejected_lines")
    write_table(current_fact(spark, work_root), f"{work_root}/tables", "fact_order_line")
    return read_published(spark, f"{work_root}/tables", "fact_order_line")
