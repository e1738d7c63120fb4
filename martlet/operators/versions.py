"""Per-key version checks for exports that re-send rows.

Raw exports repeat rows (harmless copies) and sometimes re-send a key with
different values (a conflict).  ``key_versions`` tells them apart in one
aggregation: per key it keeps the smallest and largest whole row; the key is
consistent exactly when the two are equal (nulls equal).  The aggregation is
partial on the map side, so a key that repeats many times costs one row per
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_versions(df: DataFrame, keys: Sequence[str], flag: str = "conflicting") -> DataFrame:
    """One row per key: ``flag`` (rows differ) and the row's other columns.

    For a consistent key the columns are its (single) row; for a conflicting
    key they are the smallest of its versions and should not be used.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*others)
    agg = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.select(*keys, (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias(flag),
                      *[F.col("_lo")[c].alias(c) for c in others])


def distinct_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``copies`` (rows) and ``distinct_versions`` (distinct whole rows).

    Rows are first counted per distinct row with map-side partial
    aggregation, so a row repeated many times travels as one row per task.
    """
    others = [c for c in df.columns if c not in keys]
    counted = df.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(F.sum("_n").cast("long").alias("copies"),
                                      F.count(F.lit(1)).cast("long").alias("distinct_versions"))
