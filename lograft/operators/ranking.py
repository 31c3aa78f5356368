"""Global numbering and prefix sums without an unpartitioned window.

Rows are range-partitioned on the order, numbered within each partition, and
shifted by the row counts of the partitions before them.  Only the per
partition counts (one row per partition) meet in one place, so a key that
holds a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lograft.session import materialize


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_rank(df: DataFrame, order: Sequence[str | Column], out: str = "seq",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based rank of each row in ``order`` (a total order).

    The local numbering depends on the range partitioning, so it is pinned
    with a reliable checkpoint before the partition offsets are applied.
    """
    n = _partitions(df, num_partitions)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ordered.select(
        "*",
        F.spark_partition_id().alias("_rk_pid"),
        F.monotonically_increasing_id().alias("_rk_mid"),
    )
    local = local.withColumn(
        "_rk_idx", F.col("_rk_mid") - F.shiftleft(F.col("_rk_pid").cast("long"), 33))
    local = materialize(local)
    offsets = _partition_offsets(local.groupBy("_rk_pid").agg(F.count(F.lit(1)).alias("_rk_n")))
    return (local.join(F.broadcast(offsets), "_rk_pid")
            .withColumn(out, (F.col("_rk_off") + F.col("_rk_idx") + 1).cast("long"))
            .drop("_rk_pid", "_rk_mid", "_rk_idx", "_rk_off"))


def _partition_offsets(counts: DataFrame) -> DataFrame:
    """Exclusive prefix sums over a table with one row per partition."""
    w = Window.orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_rk_pid", F.coalesce(F.sum("_rk_n").over(w), F.lit(0)).alias("_rk_off"))


def with_global_running_sum(df: DataFrame, order: Sequence[str | Column], value: Column,
                            out: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` along ``order``."""
    n = _partitions(df, num_partitions)
    staged = df.withColumn("_rk_v", value.cast("long"))
    ranged = staged.repartitionByRange(n, *order).withColumn("_rk_pid", F.spark_partition_id())
    ranged = materialize(ranged)
    w = Window.partitionBy("_rk_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_rk_loc", F.sum("_rk_v").over(w))
    offsets = _partition_offsets(ranged.groupBy("_rk_pid").agg(F.sum("_rk_v").alias("_rk_n")))
    return (local.join(F.broadcast(offsets), "_rk_pid")
            .withColumn(out, (F.col("_rk_off") + F.col("_rk_loc")).cast("long"))
            .drop("_rk_pid", "_rk_v", "_rk_loc", "_rk_off"))


def with_running(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], value: Column,
                 out: str, how: str = "sum", exclusive: bool = False,
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: a running ``sum`` or ``max`` of ``value`` per ``group`` along ``order``.

    A segmented prefix scan: rows are range-partitioned on (group, order), so
    a group larger than one task is split across several.  Each range
    partition aggregates locally; the tail of every group is carried into
    later partitions through a summary table with one row per (partition,
    group present), at most partitions + groups rows.  ``exclusive`` leaves
    the current row out (NULL for the first row of a group).
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    n = _partitions(df, num_partitions)
    group = list(group)
    keys = [*group, *order]
    staged = df.withColumn("_rk_v", value)
    ranged = materialize(staged.repartitionByRange(n, *keys).withColumn("_rk_pid", F.spark_partition_id()))
    upto = -1 if exclusive else 0
    w = Window.partitionBy("_rk_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    local = ranged.withColumn("_rk_loc", agg("_rk_v").over(w))
    tails = ranged.groupBy("_rk_pid", *group).agg(agg("_rk_v").alias("_rk_tail"))
    before = Window.partitionBy(*group).orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("_rk_pid", *group, agg("_rk_tail").over(before).alias("_rk_carry"))
    from lograft.operators.joins import broadcast_if_small

    carry_side = broadcast_if_small(carry)
    cond = [local["_rk_pid"] == carry_side["_rk_pid"]] + [local[g].eqNullSafe(carry_side[g]) for g in group]
    joined = local.join(carry_side, cond, "left").drop(carry_side["_rk_pid"])
    for g in group:
        joined = joined.drop(carry_side[g])
    if how == "sum":
        result = F.when(F.col("_rk_loc").isNull() & F.col("_rk_carry").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_rk_carry"), F.lit(0)) + F.coalesce(F.col("_rk_loc"), F.lit(0)))
    else:
        result = F.greatest(F.col("_rk_carry"), F.col("_rk_loc"))
    return joined.withColumn(out, result).drop("_rk_pid", "_rk_v", "_rk_loc", "_rk_carry")
