"""Daily, monthly and overall figures that follow the fact's changes.

Sums can be brought up to date from changed lines alone.  Counts of different
orders and customers cannot, so each period also keeps how many lines every order
and customer has in it; a count changes only when such a number reaches or leaves
zero (or one, for customers who come back).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources.sinks import read_published

PERIOD = ["grain", "period_start"]
MEMBER = ["kind", "member"]
SUMS = {"line_count": "bigint", "order_count": "bigint", "customer_count": "bigint", "repeat_customers": "bigint",
        "revenue": "decimal(38,2)", "profit": "decimal(38,2)"}


def _periods(lines: DataFrame) -> DataFrame:
    """Each line once for its day, its month and the whole time; undated lines only for the last."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    everything = F.struct(F.lit("all").alias("grain"), F.lit(None).cast("date").alias("period_start"))
    dated = F.array(F.struct(F.lit("day").alias("grain"), day.alias("period_start")),
                    F.struct(F.lit("month").alias("grain"), F.trunc(day, "month").alias("period_start")), everything)
    period = F.explode(F.when(F.col("date_key").isNotNull(), dated).otherwise(F.array(everything)))
    return lines.withColumn("_period", period).select("_period.*", *lines.columns)


def _members(lines: DataFrame) -> DataFrame:
    """Lines that each order and each known customer gained or lost in each period."""
    member = F.explode(F.array(F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("member")),
                               F.struct(F.lit("customer").alias("kind"),
                                        F.col("customer_key").cast("string").alias("member"))))
    return (lines.select(*PERIOD, "sign", member.alias("_member")).where("_member.member IS NOT NULL")
            .groupBy(*PERIOD, F.col("_member.kind").alias("kind"), F.col("_member.member").alias("member"))
            .agg(F.sum("sign").alias("lines")).where("lines != 0"))


def _turned(kind: str, above: int) -> Column:
    """How many members of ``kind`` came to have more than ``above`` lines, less those that ceased to."""
    before = F.coalesce("_before", F.lit(0))
    change = ((before + F.col("lines")) > above).cast("long") - (before > above).cast("long")
    return F.sum(F.when(F.col("kind") == kind, change).otherwise(0))


def live_totals(before, changes: DataFrame) -> dict[str, DataFrame]:
    """Bring the figures stored with the star ``before`` up to date (a follower of ``refresh_star``).

    ``changes`` holds old fact lines with sign -1 and new ones with sign 1.  Returns
    the tables ``live_totals`` (one row per period with lines, and always one for the
    whole time) and ``live_members``.  Where no figures are stored yet, they start
    from the whole fact.
    """
    spark = changes.sparkSession
    columns = ["sign", "order_id", "customer_key", "date_key", "net_amount", "profit_amount"]
    lines = changes.select(columns)
    totals = read_published(spark, before.root, "live_totals", before.versions)
    members = read_published(spark, before.root, "live_members", before.versions)
    if totals is None:
        totals = spark.createDataFrame([], "grain string, period_start date, " + ", ".join(
            f"{name} {kind}" for name, kind in SUMS.items()))
        members = spark.createDataFrame([], "grain string, period_start date, kind string, member string, lines bigint")
        if "fact_order_line" in before.versions:
            lines = lines.unionByName(before.fact.withColumn("sign", F.lit(1)).select(columns))
    lines = _periods(lines)
    moved = _members(lines)
    old = members.withColumnRenamed("lines", "_before")
    same = [old[name].eqNullSafe(moved[name]) for name in PERIOD] + [old[name] == moved[name] for name in MEMBER]
    counts = moved.join(old, same, "left").select(*[moved[name] for name in (*PERIOD, *MEMBER, "lines")], "_before") \
        .groupBy(*PERIOD).agg(_turned("order", 0).alias("order_count"), _turned("customer", 0).alias("customer_count"),
                              _turned("customer", 1).alias("repeat_customers"))
    sums = lines.groupBy(*PERIOD).agg(F.sum("sign").alias("line_count"),
                                      F.sum(F.col("sign") * F.col("net_amount")).alias("revenue"),
                                      F.sum(F.col("sign") * F.col("profit_amount")).alias("profit"))
    always = spark.createDataFrame([("all", None)], "grain string, period_start date")
    parts = totals
    for part in (counts, sums, always):
        parts = parts.unionByName(part, allowMissingColumns=True)
    current = parts.groupBy(*PERIOD).agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in SUMS.items()])
    return {"live_totals": current.where("line_count > 0 OR grain = 'all'"),
            "live_members": members.unionByName(moved).groupBy(*PERIOD, *MEMBER).agg(F.sum("lines").alias("lines"))
            .where("lines != 0")}
