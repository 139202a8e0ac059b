"""Running values over ordered groups without sending a group to one task.

A running maximum, a carried-forward "last value" or a running count over a
whole group (a log partition, a join key) is normally a window partitioned by
the group.  That puts the whole group into one task, which does not survive a
group holding a large share of all rows.

The scans here split each group into ordered buckets (the bucket number must
never decrease along the order).  The window runs per (group, bucket), one
small summary row per bucket carries the value of all earlier buckets, and a
join on (group, bucket) adds the carry back.  The summary holds one row per
bucket, so it stays small, and the join is co-partitioned with the window.

A null bucket stands for a group that is whole.  Nothing is carried there, so
such groups are left out of the summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strider.session import materialize

SLICE_ROWS = 1 << 17  # rows of a group that one task should scan
BROADCAST_ROWS = 1_000_000  # busy groups up to which their bounds are sent to every executor


def row_slices(df: DataFrame, group: Sequence[str], position: Column, out: str, rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``out``, a bucket for the scans below: groups of more than ``rows`` rows are cut along ``position``.

    ``position`` is a number that never decreases in the order of the scan.  A
    busy group gets one stretch of equal width for every ``rows`` rows; all
    others stay whole, and their bucket is null.
    """
    spots = df.select(*group, position.alias("_at"))
    busy = spots.groupBy(*group).agg(F.min("_at").alias("_lo"), F.max("_at").alias("_hi"), F.count("_at").alias("_n"))
    busy = materialize(busy.where(F.col("_n") > rows))
    found = busy.count()
    if not found:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    width = (F.col("_hi") - F.col("_lo") + 1).cast("double") / F.ceil(F.col("_n") / rows)
    marked = df.join(F.broadcast(busy) if found <= BROADCAST_ROWS else busy, list(group), "left")
    return marked.withColumn(out, F.when(F.col("_n").isNotNull(), F.coalesce(F.floor((position - F.col("_lo")) / width), F.lit(0)))).drop("_lo", "_hi", "_n")


def _cut(df: DataFrame, bucket: str) -> DataFrame:
    """Rows of the groups that have several buckets."""
    return df.where(F.col(bucket).isNotNull())


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def running_max(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows up to and including each
    row of its group, in (``bucket``, ``order``) order.  Nulls are skipped."""
    local_w = (
        Window.partitionBy(*group, bucket)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.withColumn("_local", F.max(value).over(local_w))
    summary = _cut(local, bucket).groupBy(*group, bucket).agg(F.max(value).alias("_bucket_value"))
    carry_w = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, bucket, F.max("_bucket_value").over(carry_w).alias("_carry"))
    return (
        local.join(carry, [*group, bucket], "left")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_local", "_carry")
    )


def carry_last(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows up to and including
    each row of its group, in (``bucket``, ``order``) order."""
    order_cols = _cols(order)
    local_w = (
        Window.partitionBy(*group, bucket)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.withColumn("_local", F.last(value, ignorenulls=True).over(local_w))
    # Only rows with a value are sorted for the summary; the other buckets are just listed.
    values = _cut(df, bucket).where(F.col(value).isNotNull()).groupBy(*group, bucket).agg(F.max_by(F.col(value), F.struct(*order_cols)).alias("_bucket_value"))
    summary = _cut(df, bucket).select(*group, bucket).distinct().join(values, [*group, bucket], "left")
    carry_w = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, bucket, F.last("_bucket_value", ignorenulls=True).over(carry_w).alias("_carry"))
    return (
        local.join(carry, [*group, bucket], "left")
        .withColumn(out, F.coalesce("_local", "_carry"))
        .drop("_local", "_carry")
    )


def running_count(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    out: str,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group, in
    (``bucket``, ``order``) order (a ``row_number`` that scales)."""
    local_w = Window.partitionBy(*group, bucket).orderBy(*_cols(order))
    local = df.withColumn("_local", F.row_number().over(local_w))
    summary = _cut(local, bucket).groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_bucket_value"))
    carry_w = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, bucket, F.sum("_bucket_value").over(carry_w).alias("_carry"))
    return (
        local.join(carry, [*group, bucket], "left")
        .withColumn(out, (F.col("_local") + F.coalesce("_carry", F.lit(0))).cast("int"))
        .drop("_local", "_carry")
    )


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows up to and including each
    row of its group, in (``bucket``, ``order``) order."""
    local_w = (
        Window.partitionBy(*group, bucket)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.withColumn("_local", F.sum(value).over(local_w))
    summary = _cut(df, bucket).groupBy(*group, bucket).agg(F.sum(value).alias("_bucket_value"))
    carry_w = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, bucket, F.sum("_bucket_value").over(carry_w).alias("_carry"))
    return (
        local.join(carry, [*group, bucket], "left")
        .withColumn(out, F.col("_local") + F.coalesce("_carry", F.lit(0)))
        .drop("_local", "_carry")
    )


def adjacent(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str],
    columns: Sequence[str],
    out: str,
    ahead: bool = False,
) -> DataFrame:
    """Add ``out``: a struct of ``columns`` of the row before each row of its
    group (after it with ``ahead``), in (``bucket``, ``order``) order, or null."""
    step, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    value = F.struct(*columns)
    within = Window.partitionBy(*group, bucket).orderBy(*order)
    local = df.withColumn("_local", step(value).over(within))
    edges = _cut(df, bucket).groupBy(*group, bucket).agg(edge(value, F.struct(*order)).alias("_edge"))
    across = Window.partitionBy(*group).orderBy(bucket)
    carry = edges.select(*group, bucket, step("_edge").over(across).alias("_carry"))
    return (
        local.join(carry, [*group, bucket], "left")
        .withColumn(out, F.coalesce("_local", "_carry"))
        .drop("_local", "_carry")
    )
