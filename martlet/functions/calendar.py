"""Calendar expressions and the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Calendar the star covers (purchases outside it get no date_key).
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)

_MICROS_PER_DAY = 86_400 * 1_000_000


def date_key(day: Column) -> Column:
    """yyyyMMdd of a date as an int (2018-12-31 -> 20181231)."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def calendar_date_key(ts: Column, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> Column:
    """date_key of the UTC day of ``ts``; null outside [start, end].

    No join with the date dimension is needed: the dimension holds exactly
    one row per day of the same range, so every non-null key exists there.
    """
    day = utc_day(ts)
    inside = day.between(F.lit(start), F.lit(end))
    return F.when(inside, date_key(day))


def whole_days_between(start_ts: Column, end_ts: Column) -> Column:
    """Floor of elapsed 24-hour periods from ``start_ts`` to ``end_ts``.

    12:00 to 00:00 two days later is 1 (not the calendar difference 2); may
    be negative; null when either side is null.
    """
    micros = F.unix_micros(end_ts) - F.unix_micros(start_ts)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end] with its calendar attributes.

    ``day`` is the weekday number with Monday = 0; ``week_of_year`` is the
    ISO week.  The frame is generated from a one-row sequence, so its size is
    fixed by the calendar (1,461 rows for 2015-2018) whatever the data size.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        # dayofweek is Sunday = 1 ... Saturday = 7; shift to Monday = 0.
        ((F.dayofweek(d) + 5) % 7).cast("int").alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
    )
