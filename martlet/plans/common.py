"""Shared helpers of the analytics: star joins and job wrappers."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans.star import star_from_raw
from martlet.session import job_folder
from martlet.sources.sinks import read_published, write_table


def from_raw(analytic: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn an analytic over a star into a job over a folder of raw exports."""

    @functools.wraps(analytic)
    def job(spark: SparkSession, raw_root: str) -> DataFrame:
        return analytic(star_from_raw(spark, raw_root))

    job.__name__ = f"{analytic.__name__}_job"
    job.__qualname__ = job.__name__
    return job


def publishing(analytic: Callable[..., DataFrame], table: str,
               folder: str = "star") -> Callable[[SparkSession, str], DataFrame]:
    """Like ``from_raw``, but the result is also published as table ``table``.

    The table goes to the job's default output folder (``folder`` names the
    group it belongs to, the star by default); the returned DataFrame reads
    the published version back.
    """

    @functools.wraps(analytic)
    def job(spark: SparkSession, raw_root: str) -> DataFrame:
        out = job_folder(spark, raw_root, folder)
        write_table(analytic(star_from_raw(spark, raw_root)), out, table)
        return read_published(spark, out, table)

    job.__name__ = f"{analytic.__name__}_job"
    job.__qualname__ = job.__name__
    return job


def dated(star, columns: tuple[str, ...] = ("full_date", "year", "month")) -> DataFrame:
    """Fact lines with a calendar day, with the chosen date attributes.

    The date dimension is one row per calendar day (1,461 rows for the
    standard calendar), so it is broadcast: the fact is never shuffled for
    this join.
    """
    dd = star.dim_date.select("date_key", *columns)
    return star.fact.join(F.broadcast(dd), "date_key")


def summed(lines: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """``amount`` added up per ``keys``, the first a surrogate key that must be present.

    Joining these sums to a dimension moves one row per key instead of every
    line, and a key that holds many lines collapses inside each task.
    """
    return lines.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.sum(amount).alias(amount))


def with_customers(fact: DataFrame, star, columns: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Fact lines joined to the customer dimension (lines without a customer drop).

    The customer dimension grows with the data, so the join strategy is left
    to AQE: a broadcast when the measured dimension is small, otherwise a
    shuffle join with skewed partitions split.
    """
    dc = star.dim_customers.select("customer_key", *columns)
    return fact.join(dc, "customer_key")


def with_products(fact: DataFrame, star, columns: tuple[str, ...] = ("product_name",)) -> DataFrame:
    """Fact lines joined to the product dimension (lines without a product drop)."""
    dp = star.dim_products.select("product_key", *columns)
    return fact.join(dp, "product_key")
