"""Distributed order operators equal the plain single-partition windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.operators.ordered import (ntile, positions, rank, row_number_within,
                                       running_total_through_ties, scan_within_groups,
                                       sequence_numbers)
from martlet.operators.versions import distinct_versions, key_versions


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up rows: one hot group holding a third of them, ties and nulls."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rng.randrange(60)}")
        v = None if i % 211 == 0 else rng.randrange(40)
        rows.append((i, g, v, rng.randrange(1, 100)))
    return spark.createDataFrame(rows, "id long, g string, v int, x long")


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_positions_and_sequence(skewed):
    got = _pairs(positions(skewed, ["id"], "pos", partitions=7), "id", "pos")
    assert got == [(i, i) for i in range(3000)]
    keys = _pairs(sequence_numbers(skewed, [F.col("id").desc()], "k", partitions=5), "id", "k")
    assert keys == [(i, 3000 - i) for i in range(3000)]


@pytest.mark.parametrize("buckets", [4, 10, 7])
def test_ntile_matches_sql(skewed, buckets):
    order = [F.col("x"), F.col("id")]
    expected = skewed.select("id", F.ntile(buckets).over(Window.orderBy(*order)).alias("b"))
    got = ntile(skewed, order, buckets, "b", partitions=6)
    assert _pairs(got, "id", "b") == _pairs(expected, "id", "b")


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("group", [None, "g"])
def test_rank_matches_sql(skewed, descending, dense, group):
    v = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_first()
    w = (Window.partitionBy(group) if group else Window.partitionBy()).orderBy(v)
    fn = F.dense_rank() if dense else F.rank()
    expected = skewed.select("id", fn.over(w).alias("r"))
    got = rank(skewed, "v", "r", descending=descending, group=group, dense=dense, partitions=6)
    assert _pairs(got, "id", "r") == _pairs(expected, "id", "r")


def test_running_total_through_ties(skewed):
    w = Window.orderBy(F.col("v").desc_nulls_last())
    expected = skewed.select("id", F.sum("x").over(w).alias("c"))
    got = running_total_through_ties(skewed, "v", "x", "c", partitions=6)
    assert _pairs(got, "id", "c") == _pairs(expected, "id", "c")


def test_scan_within_groups(skewed):
    w = Window.partitionBy("g").orderBy("v", "id")
    expected = skewed.select("id", F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                             F.lag("x").over(w).alias("p"))
    got = scan_within_groups(skewed, ["g"], ["v", "id"], running_sum="x", sum_out="s",
                             lag="x", lag_out="p")
    assert _pairs(got, "id", "s", "p") == _pairs(expected, "id", "s", "p")
    finer = scan_within_groups(skewed, ["g"], ["v", "id"], running_sum="x", sum_out="s", lag="x", lag_out="p",
                               steps=[F.col("v"), F.floor(F.col("id") / 100)])
    assert _pairs(finer, "id", "s", "p") == _pairs(expected, "id", "s", "p")


def test_scan_deals_a_hot_group_out_by_step(skewed):
    got = scan_within_groups(skewed, ["g"], ["v", "id"], running_sum="x", sum_out="s")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "hashpartitioning(_scan_key" in plan


def test_rank_orders_each_value_once(spark):
    # Half of the made-up rows share one value.
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("v"))
    got = rank(rows, "v", "r", descending=False, partitions=4)
    assert got.where("v = 0").agg(F.min("r"), F.max("r")).first() == (1, 1)
    assert got.where("v = 3999").first()["r"] == 4000


def test_row_number_within(skewed):
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), "id")
    expected = skewed.select("id", F.row_number().over(w).alias("n"))
    got = row_number_within(skewed, "g", [F.col("v").desc_nulls_last(), F.col("id")], "n", partitions=6)
    assert _pairs(got, "id", "n") == _pairs(expected, "id", "n")
    assert got.columns == skewed.columns + ["n"]


def test_key_versions_and_distinct_versions(spark):
    rows = [("a", 1, None), ("a", 1, None), ("b", 1, "x"), ("b", 2, "x"), ("c", None, None)]
    df = spark.createDataFrame(rows, "k string, n int, t string")
    flags = _pairs(key_versions(df, ["k"]), "k", "conflicting", "n")
    assert flags == [("a", False, 1), ("b", True, 1), ("c", False, None)]
    versions = _pairs(distinct_versions(df, ["k"]), "k", "copies", "distinct_versions")
    assert versions == [("a", 2, 1), ("b", 2, 2), ("c", 1, 1)]
