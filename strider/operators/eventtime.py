"""Event time and stream time of position fixes.

Stream time of a log partition at a record is the largest event time among
the partition's records up to and including it, in offset order.  A record
without a timestamp takes the stream time of the records before it (and is
dropped when there is none); such filled records never raise stream time.
Records whose time is before the epoch are dropped.

The running maximum over a partition uses :func:`strider.operators.scan.running_max`
with offset-range buckets, so a log partition is processed by many tasks.
Bucket boundaries come from one small aggregate (offset range and row count
per partition); it holds one row per log partition and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strider.functions.timefmt import epoch_ms
from strider.operators.scan import running_max

# Target number of records per offset bucket of a log partition.
DEFAULT_BUCKET_ROWS = 1 << 15
# Each log partition gets at least this multiple of the shuffle partitions as
# buckets (capped by its row count), so a log with few partitions still
# spreads over all tasks; large partitions get far more from their size.
MIN_BUCKETS_PER_TASK = 2


def offset_buckets(df: DataFrame, partition: str, offset: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``_bucket``: equal-width offset ranges, about ``bucket_rows`` records each.

    The bucket number never decreases with the offset within a partition,
    which is all the running scans need.  The per-partition offset range and
    row count come from one aggregate with one row per log partition, which
    is broadcast.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    stats = df.groupBy(partition).agg(
        F.min(offset).alias("_lo"),
        F.max(offset).alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
    )
    stats = stats.withColumn(
        "_nb",
        F.greatest(
            F.lit(1),
            F.ceil(F.col("_n") / F.lit(bucket_rows)),
            F.least(F.lit(tasks * MIN_BUCKETS_PER_TASK), F.col("_n")),
        ),
    )
    width = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double") / F.col("_nb")
    return (
        df.join(F.broadcast(stats), partition, "inner")
        .withColumn("_bucket", F.floor((F.col(offset) - F.col("_lo")).cast("double") / width))
        .drop("_lo", "_hi", "_n", "_nb")
    )


def with_stream_time(
    fixes: DataFrame,
    partition: str,
    offset: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Fixes with the event time the alert job uses and the stream time at each.

    ``fixes`` are decoded fixes with a non-null ``event_time`` or null.  Adds
    ``event_ms`` (filled from stream time where missing), ``filled`` and
    ``stream_ms``; removes copies (equal partition and offset), fixes that
    cannot be filled and fixes before the epoch.

    ``initial`` (columns ``partition`` and ``initial_ms``, one row per log
    partition) carries stream time over from records processed earlier, so a
    log can be processed in consecutive runs.  Frames that already carry
    ``_bucket`` (see :func:`offset_buckets`) keep it.
    """
    if "_bucket" not in fixes.columns:
        fixes = offset_buckets(fixes, partition, offset, bucket_rows)
    rows = fixes.withColumn("_own_ms", epoch_ms(F.col("event_time")))
    same_spot = Window.partitionBy(partition, "_bucket").orderBy(offset)
    rows = rows.withColumn("_copy", F.coalesce(F.lag(offset).over(same_spot) == F.col(offset), F.lit(False)))
    scanned = running_max(rows, [partition], "_bucket", [offset], "_own_ms", "stream_ms")
    if initial is not None:
        scanned = (
            scanned.join(F.broadcast(initial.select(partition, "initial_ms")), partition, "left")
            .withColumn("stream_ms", F.greatest("stream_ms", "initial_ms"))
            .drop("initial_ms")
        )
    filled = F.col("_own_ms").isNull()
    return (
        scanned.withColumn("filled", filled)
        .withColumn("event_ms", F.coalesce("_own_ms", "stream_ms"))
        .where(~F.col("_copy") & F.col("event_ms").isNotNull() & (F.col("event_ms") >= 0))
        .withColumn("event_time", F.timestamp_millis("event_ms"))
        .drop("_own_ms", "_copy", "_bucket")
    )


def final_stream_time(rows: DataFrame, partition: str) -> DataFrame:
    """Largest stream time per log partition (one row per partition)."""
    return rows.groupBy(partition).agg(F.max("stream_ms").alias("final_ms"))
