"""Global order statistics without a single-partition window.

A window with an ORDER BY but no PARTITION BY (global ``row_number``,
``ntile``, ``rank``, running sums) makes Spark move every row to one task.
Over customers or products of a large mart that task would hold billions of
rows.  The operators here compute the same values in parallel:

1. range-partition the rows on the order keys and sort each partition;
   equal keys always land in the same partition;
2. checkpoint that layout to the reliable checkpoint folder, so partition
   ids and row order cannot change between the passes below, even if an
   executor is lost;
3. count (or sum) each partition -- one small row per partition -- and turn
   the counts into prefix offsets (a window over partition-count rows only);
4. broadcast the offsets (their size is the partition count, a setting, not
   the data) and add them to each row's position inside its partition.

Ranks and running totals order only the distinct values, each with its count or
sum.  Running figures within a group are found in two steps, over its days and then
within a day, and need no such layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.session import checkpoint_dir

_PID = "_ord_pid"
_LPOS = "_ord_lpos"
_OFF = "_ord_off"


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def positions(df: DataFrame, order: Sequence[Column | str], pos_col: str = "pos",
              partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in ``order``.

    With unique order keys the positions are exactly 0..n-1 in order and
    reproducible.  With duplicate keys the positions among equal keys follow
    the stored row order (use a tie-break key when that matters).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = _as_columns(order)
    ranged = (df.repartitionByRange(_partition_count(df, partitions), *cols)
              .sortWithinPartitions(*cols)
              .checkpoint(eager=True))
    # monotonically_increasing_id is (partition id << 33) + row index, so the
    # low bits are the row's index in the stored (sorted) partition order.
    local = (ranged.withColumn(_PID, F.spark_partition_id())
             .withColumn(_LPOS, F.monotonically_increasing_id()
                         - F.col(_PID).cast("long") * F.lit(1 << 33)))
    sizes = local.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFF))
    out = (local.join(F.broadcast(offsets), _PID)
           .withColumn(pos_col, F.col(_OFF) + F.col(_LPOS))
           .drop(_PID, _LPOS, _OFF))
    return _fresh(out)


def _fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column, so joins of the result with frames of the same
    lineage see distinct column identities."""
    return df.select([F.col(f"`{c}`").alias(c) for c in df.columns])


def sequence_numbers(df: DataFrame, order: Sequence[Column | str], key_col: str,
                     start: int = 1, partitions: int | None = None) -> DataFrame:
    """Dense surrogate keys ``start, start+1, ...`` in ascending ``order``."""
    return positions(df, order, "_seq_pos", partitions) \
        .withColumn(key_col, (F.col("_seq_pos") + F.lit(start)).cast("long")).drop("_seq_pos")


def ntile(df: DataFrame, order: Sequence[Column | str], buckets: int, out_col: str,
          partitions: int | None = None) -> DataFrame:
    """Equal-count buckets 1..``buckets`` in ``order``, larger buckets first.

    Same sizes as SQL ``NTILE``: with n = q*k + r rows the first r buckets
    hold q+1 rows and the rest q.  Rows with equal order keys on a bucket
    border may fall on either side.
    """
    with_pos = positions(df, order, "_nt_pos", partitions)
    total = with_pos.agg(F.count(F.lit(1)).alias("_nt_n"))
    q = F.floor(F.col("_nt_n") / F.lit(buckets))
    r = F.col("_nt_n") - q * F.lit(buckets)
    big = r * (q + 1)
    i = F.col("_nt_pos")
    bucket = F.when(i < big, F.floor(i / (q + 1)) + 1) \
        .otherwise(F.floor((i - big) / F.greatest(q, F.lit(1))) + r + 1)
    # ``total`` is a single row, so broadcasting it is bounded.
    return (with_pos.crossJoin(F.broadcast(total))
            .withColumn(out_col, bucket.cast("int"))
            .drop("_nt_pos", "_nt_n"))


def _preceding_sums(df: DataFrame, order: Sequence[Column], measure: str, out_col: str,
                    partitions: int | None) -> DataFrame:
    """Add the sum of ``measure`` over all rows before each row; ``order`` must be unique."""
    checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(_partition_count(df, partitions), *order)
              .checkpoint(eager=True).withColumn(_PID, F.spark_partition_id()))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(_PID).agg(F.sum(measure).alias(_OFF)).select(_PID, F.sum(_OFF).over(before).alias(_OFF))
    local = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn(out_col, F.sum(measure).over(local)).join(F.broadcast(offsets), _PID)
    return placed.withColumn(out_col, F.coalesce(out_col, F.lit(0)) + F.coalesce(_OFF, F.lit(0))).drop(_PID, _OFF)


def _joined_back(df: DataFrame, values: DataFrame, keys: Sequence[str], out_col: str) -> DataFrame:
    """``df`` with ``out_col`` of the row in ``values`` that has the same keys (nulls are equal)."""
    found = values.select(*[F.col(k).alias(f"_back_{k}") for k in keys], out_col)
    same = [df[k].eqNullSafe(found[f"_back_{k}"]) for k in keys]
    return _fresh(df.join(found, same).drop(*[f"_back_{k}" for k in keys]))


def rank(df: DataFrame, value: str, out_col: str, descending: bool = True,
         group: str | None = None, dense: bool = False,
         partitions: int | None = None) -> DataFrame:
    """SQL ``RANK`` (or ``DENSE_RANK``) of ``value``, optionally within ``group``.

    Equal values share a rank; with ``dense=False`` the next rank skips.
    Null values and a null group behave as in SQL windows: null groups form
    one group, null values sort last when descending and first otherwise.

    Only the distinct values are put in order, each with its number of rows, so a
    value shared by half of all rows is one row there.  The rows get their rank by a
    join, in which such a value's rows are read by several tasks.
    """
    v = F.col(value)
    order = ([F.col(group).asc_nulls_first()] if group else []) + [
        v.desc_nulls_last() if descending else v.asc_nulls_first()]
    keys = ([group] if group else []) + [value]
    counts = df.groupBy(*keys).agg((F.lit(1) if dense else F.count(F.lit(1))).cast("long").alias("_rk_n"))
    placed = _preceding_sums(counts, order, "_rk_n", "_rk_before", partitions)
    if group:
        starts = placed.groupBy(group).agg(F.min("_rk_before").alias("_rk_start"))
        placed = _joined_back(placed, starts, [group], "_rk_start")
    else:
        placed = placed.withColumn("_rk_start", F.lit(0))
    ranks = placed.withColumn(out_col, (F.col("_rk_before") - F.col("_rk_start") + 1).cast("int"))
    return _joined_back(df, ranks, keys, out_col)


def running_total_through_ties(df: DataFrame, value: str, measure: str, out_col: str,
                               descending: bool = True,
                               partitions: int | None = None) -> DataFrame:
    """Sum of ``measure`` over all rows whose ``value`` sorts at or before this row's.

    This is a RANGE-frame running sum: rows with equal ``value`` share one
    total.  Like :func:`rank`, it orders one row per distinct value.
    """
    v = F.col(value)
    order = v.desc_nulls_last() if descending else v.asc_nulls_first()
    sums = df.groupBy(value).agg(F.sum(measure).alias("_rt_sum"))
    placed = _preceding_sums(sums, [order], "_rt_sum", "_rt_before", partitions)
    total = F.col("_rt_before") + F.coalesce("_rt_sum", F.lit(0))
    return _joined_back(df, placed.withColumn(out_col, total), [value], out_col)


def scan_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str],
                       running_sum: str | None = None, sum_out: str = "running_sum",
                       lag: str | None = None, lag_out: str = "previous",
                       steps: Sequence[Column] | None = None) -> DataFrame:
    """Per-group running sum (ROWS frame) and/or previous value, skew-safe.

    Equivalent to ``sum(running_sum) OVER (PARTITION BY group ORDER BY order
    ROWS UNBOUNDED PRECEDING)`` and ``lag(lag) OVER (PARTITION BY group ORDER
    BY order)``, but a group need not fit in one task.  It is cut into ``steps``, by
    default the values of the first order column, such as days.  Rows are scanned
    within their step; each step takes over the sum and the last value of the steps
    before it, which are found on one row per step.  ``steps`` must never fall as
    ``order`` rises.  The order is ascending and should be unique when the result
    must be reproducible.
    """
    step, key = "_scan_step", "_scan_key"
    cuts = list(steps) if steps else [F.col(order[0])]
    keyed = df.withColumn(key, F.struct(
        F.struct(*[F.col(g) for g in group]).alias("group"), F.struct(*cuts).alias(step)))
    within = Window.partitionBy(key).orderBy(*[F.col(o).asc_nulls_first() for o in order])
    before = Window.partitionBy(f"{key}.group").orderBy(F.col(f"{key}.{step}").asc_nulls_first())
    rows, sums, carried = keyed, [], [F.col(key)]
    if running_sum:
        rows = rows.withColumn("_scan_sum", F.sum(running_sum).over(
            within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        sums.append(F.sum(running_sum).alias("_step_sum"))
        carried.append(F.sum("_step_sum").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_sum"))
    if lag:
        rows = (rows.withColumn("_scan_first", F.row_number().over(within) == 1)
                .withColumn("_scan_lag", F.lag(lag).over(within)))
        sums.append(F.max_by(lag, F.struct(*order)).alias("_step_last"))
        carried.append(F.lag("_step_last").over(before).alias("_carry_last"))
    out = rows.join(keyed.groupBy(key).agg(*sums).select(*carried), key)
    if running_sum:
        # The first rows of a group with a null amount have no sum yet.
        out = out.withColumn(sum_out, F.coalesce(F.col("_scan_sum") + F.col("_carry_sum"), "_scan_sum", "_carry_sum"))
    if lag:
        out = out.withColumn(lag_out, F.when(F.col("_scan_first"), F.col("_carry_last")).otherwise(F.col("_scan_lag")))
    return _fresh(out.drop(key, "_scan_sum", "_scan_first", "_scan_lag", "_carry_sum", "_carry_last"))


def row_number_within(df: DataFrame, group: str, order: Sequence[Column | str], out_col: str,
                      partitions: int | None = None) -> DataFrame:
    """``row_number() OVER (PARTITION BY group ORDER BY order)`` for large groups.

    The rows are numbered globally in (group, order) with range-partitioned
    positions, then each group's first position is subtracted, so one group
    with a large share of the rows is spread over several tasks.  ``order``
    should make the numbering unique (add a tie-break key).
    """
    ordered = positions(df, [F.col(group).asc_nulls_first(), *_as_columns(order)], "_rn_pos",
                        partitions)
    starts = ordered.groupBy(group).agg(F.min("_rn_pos").alias("_rn_start"))
    out = ordered.join(starts, ordered[group].eqNullSafe(starts[group])).drop(starts[group])
    return out.select(*df.columns,
                      (F.col("_rn_pos") - F.col("_rn_start") + 1).cast("int").alias(out_col))
