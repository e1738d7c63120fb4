"""Time analytics: daily, monthly and year-to-date revenue and profit.

Day- and month-level series have at most one row per calendar day (1,461
for 2015-2018), so their ordered windows run over tiny aggregated tables;
the fact itself is only scanned, partially aggregated and joined with the
broadcast calendar.  Line-level figures that depend on a day's total
(year-to-date) are computed per day and broadcast back to the lines.  The
line-level moving sum of the month-to-date figure is a grouped ordered scan
that never puts a whole month into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import mean_of_money, sum_money
from martlet.operators.ordered import scan_within_groups
from martlet.plans.common import dated, from_raw
from martlet.plans.star import STAR_CTES_SQL


def daily_totals(star) -> DataFrame:
    """Per calendar day with sales: revenue, profit and line count."""
    return (dated(star).groupBy("full_date", "year", "month")
            .agg(sum_money(F.col("net_amount")).alias("revenue"),
                 sum_money(F.col("profit_amount")).alias("profit"),
                 F.count(F.lit(1)).alias("lines")))


def monthly_revenue(star) -> DataFrame:
    """Net revenue per calendar month with sales."""
    return (dated(star, ("year", "month")).groupBy("year", "month")
            .agg(sum_money(F.col("net_amount")).alias("revenue")))


def cumulative_revenue(star) -> DataFrame:
    """Running total of net revenue over days with sales."""
    days = daily_totals(star)
    upto = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(F.col("full_date").alias("date"),
                       F.sum("revenue").over(upto).cast("decimal(38,2)").alias("cum_rev"))


def month_to_date_true(star) -> DataFrame:
    """Revenue from the first of the month through each day with sales."""
    days = daily_totals(star)
    upto = (Window.partitionBy("year", "month").orderBy("full_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("full_date", "year", "month", F.col("revenue").alias("daily_revenue"),
                       F.sum("revenue").over(upto).cast("decimal(38,2)").alias("mtd_revenue"))


def month_to_date(star) -> DataFrame:
    """The historical "month to date" figure, kept as it was defined.

    Per fact line: its net amount plus that of the line before it in the same
    month (lines ordered by day, then order and line number), i.e. a moving
    sum over two lines -- not a true month-to-date total (see
    ``month_to_date_true``).
    """
    lines = dated(star).select("order_id", "order_item_id", "full_date", "year", "month",
                               "net_amount")
    scanned = scan_within_groups(lines, ["year", "month"], ["full_date", "order_id", "order_item_id"],
                                 lag="net_amount", lag_out="_prev",
                                 # A day of the whole mart is large: cut it by the start of the order id.
                                 steps=[F.col("full_date"), F.substring("order_id", 1, 2)])
    return scanned.select(
        "full_date", "year", "month", "order_id", "order_item_id", "net_amount",
        (F.col("net_amount") + F.coalesce(F.col("_prev"), F.lit(0))).cast("decimal(38,2)")
        .alias("mtd_revenue"))


def year_to_date_profit(star) -> DataFrame:
    """Per fact line, profit of its year through the line's day.

    The RANGE-frame running sum gives every line of a day the same value, so
    it is computed once per day and the day table (bounded by the calendar)
    is broadcast back to the lines.
    """
    days = daily_totals(star)
    upto = (Window.partitionBy("year").orderBy("full_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ytd = days.select("full_date", F.sum("profit").over(upto).cast("decimal(38,2)")
                      .alias("year_to_date_perf"))
    lines = dated(star, ("full_date", "year")).select("full_date", "year")
    return lines.join(F.broadcast(ytd), "full_date").select("full_date", "year", "year_to_date_perf")


def ytd_year_max(star) -> DataFrame:
    """Largest year-to-date profit reached in each year (the maximum, not the last)."""
    days = daily_totals(star)
    upto = (Window.partitionBy("year").orderBy("full_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ytd = days.select("year", F.sum("profit").over(upto).alias("_ytd"))
    return ytd.groupBy("year").agg(F.max("_ytd").cast("decimal(38,2)").alias("ytd_profit"))


def moving_avg_7d(star) -> DataFrame:
    """Daily net revenue and its mean over the last seven days that had sales."""
    days = daily_totals(star)
    last7 = Window.orderBy("full_date").rowsBetween(-6, Window.currentRow)
    return days.select("full_date", F.col("revenue").alias("daily_rev"),
                       mean_of_money(F.col("revenue"), last7).alias("moving_avg"))


def month_over_month(star) -> DataFrame:
    """Monthly revenue against the previous month with sales: Growth or Decline."""
    months = monthly_revenue(star)
    prev = F.lag("revenue").over(Window.orderBy("year", "month"))
    out = months.select("year", "month", F.col("revenue").alias("rev"), prev.alias("prev_rev"))
    return out.withColumn("month_perf", F.when(F.col("rev") > F.col("prev_rev"), "Growth")
                          .otherwise("Decline"))


def revenue_acceleration(star) -> DataFrame:
    """Monthly revenue, its change and the change of that change."""
    months = monthly_revenue(star)
    w = Window.orderBy("year", "month")
    growth = months.select("year", "month", F.col("revenue").alias("rev"),
                           (F.col("revenue") - F.lag("revenue").over(w)).cast("decimal(38,2)")
                           .alias("growth_rate"))
    return growth.select("year", "month", "rev", "growth_rate",
                         (F.col("growth_rate") - F.lag("growth_rate").over(w)).cast("decimal(38,2)")
                         .alias("acceleration"))


def yearly_summary(star) -> DataFrame:
    """Fact lines and net revenue per calendar year (a load sanity check)."""
    return (dated(star, ("year",)).groupBy("year")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 sum_money(F.col("net_amount")).alias("revenue")))


def date_match_counts(star, top: int = 10) -> DataFrame:
    """The ``top`` calendar days with the most fact lines (ties: smaller key)."""
    per_day = (dated(star, ("full_date",)).groupBy("date_key", "full_date")
               .agg(F.count(F.lit(1)).alias("matches")))
    return per_day.orderBy(F.desc("matches"), F.asc("date_key")).limit(top)


monthly_revenue_job = from_raw(monthly_revenue)
cumulative_revenue_job = from_raw(cumulative_revenue)
month_to_date_true_job = from_raw(month_to_date_true)
month_to_date_job = from_raw(month_to_date)
year_to_date_profit_job = from_raw(year_to_date_profit)
ytd_year_max_job = from_raw(ytd_year_max)
moving_avg_7d_job = from_raw(moving_avg_7d)
month_over_month_job = from_raw(month_over_month)
revenue_acceleration_job = from_raw(revenue_acceleration)
yearly_summary_job = from_raw(yearly_summary)
date_match_counts_job = from_raw(date_match_counts)

# ------------------------------------------------------------ reference SQL

_DATED = """
dated AS (SELECT f.*, d.full_date, d.year, d.month FROM fact f JOIN dim_date d ON d.date_key = f.date_key),
daily AS (SELECT full_date, year, month, CAST(sum(net_amount) AS DECIMAL(38,2)) AS revenue,
                 CAST(sum(profit_amount) AS DECIMAL(38,2)) AS profit
          FROM dated GROUP BY full_date, year, month),
monthly AS (SELECT year, month, CAST(sum(net_amount) AS DECIMAL(38,2)) AS revenue
            FROM dated GROUP BY year, month)"""

_WITH_DATED = STAR_CTES_SQL + "," + _DATED

MONTHLY_REVENUE_SQL = _WITH_DATED + """
SELECT year, month, revenue FROM monthly"""

CUMULATIVE_REVENUE_SQL = _WITH_DATED + """
SELECT full_date AS date, CAST(sum(revenue) OVER (ORDER BY full_date) AS DECIMAL(38,2)) AS cum_rev
FROM daily"""

MONTH_TO_DATE_TRUE_SQL = _WITH_DATED + """
SELECT full_date, year, month, revenue AS daily_revenue,
       CAST(sum(revenue) OVER (PARTITION BY year, month ORDER BY full_date) AS DECIMAL(38,2)) AS mtd_revenue
FROM daily"""

MONTH_TO_DATE_SQL = _WITH_DATED + """
SELECT full_date, year, month, order_id, order_item_id, net_amount,
       CAST(sum(net_amount) OVER (PARTITION BY year, month ORDER BY full_date, order_id, order_item_id
                                  ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS mtd_revenue
FROM dated"""

YEAR_TO_DATE_PROFIT_SQL = _WITH_DATED + """
SELECT full_date, year,
       CAST(sum(profit_amount) OVER (PARTITION BY year ORDER BY full_date) AS DECIMAL(38,2)) AS year_to_date_perf
FROM dated"""

YTD_YEAR_MAX_SQL = _WITH_DATED + """
SELECT year, CAST(max(ytd) AS DECIMAL(38,2)) AS ytd_profit
FROM (SELECT year, sum(profit) OVER (PARTITION BY year ORDER BY full_date) AS ytd FROM daily)
GROUP BY year"""

MOVING_AVG_7D_SQL = _WITH_DATED + """
SELECT full_date, revenue AS daily_rev,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg
FROM daily"""

MONTH_OVER_MONTH_SQL = _WITH_DATED + """
SELECT year, month, revenue AS rev, lag(revenue) OVER (ORDER BY year, month) AS prev_rev,
       CASE WHEN revenue > lag(revenue) OVER (ORDER BY year, month) THEN 'Growth' ELSE 'Decline' END AS month_perf
FROM monthly"""

REVENUE_ACCELERATION_SQL = _WITH_DATED + """
SELECT year, month, rev, growth_rate,
       CAST(growth_rate - lag(growth_rate) OVER (ORDER BY year, month) AS DECIMAL(38,2)) AS acceleration
FROM (SELECT year, month, revenue AS rev,
             CAST(revenue - lag(revenue) OVER (ORDER BY year, month) AS DECIMAL(38,2)) AS growth_rate
      FROM monthly)"""

YEARLY_SUMMARY_SQL = _WITH_DATED + """
SELECT year, count(*) AS total_orders, CAST(sum(net_amount) AS DECIMAL(38,2)) AS revenue
FROM dated GROUP BY year"""

DATE_MATCH_COUNTS_SQL = _WITH_DATED + """
SELECT d.date_key, d.full_date, count(*) AS matches
FROM fact f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.date_key, d.full_date ORDER BY matches DESC, d.date_key ASC LIMIT 10"""
