"""The alert job as a continuously running Structured Streaming query.

Fixes are decoded per micro-batch, grouped into 5-minute event-time windows
per key under a one-minute watermark, and each window is emitted once when
the watermark passes its end (append mode).  State per window is constant
(count, first and last fix by offset), and the Parquet file sink with the
query's checkpoint makes the output exactly-once across restarts.

Two differences from the batch job are inherent to Spark's watermark: it is
global over all partitions and advances between micro-batches, whereas the
batch job replays each partition's own stream time record by record; and
fixes without a timestamp are dropped instead of taking stream time.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.functions.geo import haversine_m
from strider.operators import decode, windows
from strider.plans import alerts as al
from strider.plans.alerts import THRESHOLD_M
from strider.schemas import LOG_SCHEMA, OFFSET, PARTITION, RECORD_KEY
from strider.session import materialize
from strider.streaming.exactly_once import AppendOnce, Tables, log_stream, read_output, run_available


def alert_stream(fixes: DataFrame, threshold_m: float = THRESHOLD_M) -> DataFrame:
    """Streaming alerts from a streaming DataFrame of raw fix records."""
    decoded = decode.decode_fixes(fixes)
    ok = decoded.where(
        F.col(decode.REASON).isNull() & F.col(RECORD_KEY).isNotNull() & F.col("event_time").isNotNull()
        & (F.col("event_time") >= F.timestamp_seconds(F.lit(0)))
    )
    point = F.struct(F.col(OFFSET).alias("offset"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    windows = (
        ok.withWatermark("event_time", "1 minute")
        .groupBy(RECORD_KEY, F.window("event_time", "5 minutes"))
        .agg(F.min_by(point, F.col(OFFSET)).alias("first"), F.max_by(point, F.col(OFFSET)).alias("last"))
    )
    dist = haversine_m(F.col("first.lat"), F.col("first.lon"), F.col("last.lat"), F.col("last.lon"))
    return windows.select(
        RECORD_KEY, F.col("window.start").alias("window_start"), dist.alias("distance_m")
    ).where(F.col("distance_m") >= F.lit(threshold_m))


def movement_alerts_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the streaming alert job over the fix log until all input is processed.

    Alerts are appended to ``<out_dir>/alerts``; re-running with the same
    ``out_dir`` resumes from ``<out_dir>/checkpoint``.
    """
    stream = log_stream(spark, source_dir, "fix_log", LOG_SCHEMA, files_per_batch)
    query = (
        alert_stream(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", os.path.join(out_dir, "alerts"))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out_dir, "alerts"))


# ---------------------------------------------------------------------------
# The batch job's exact rules, batch by batch


WINDOW_KEY = [PARTITION, RECORD_KEY, "window_start_ms", "window_end_ms"]


def _window_parts(fr: al.FixRows) -> DataFrame:
    """What the given fixes add to their windows: count, first and last fix, and all points."""
    assigned = windows.assign_fixed(fr.rows)
    live = assigned.where(F.col("window_end_ms") + F.lit(windows.GRACE_MS) > F.col("stream_ms"))
    point = F.struct(F.col(OFFSET).alias("o"), "event_time", "latitude", "longitude")
    return windows.with_ends(
        live.groupBy(*WINDOW_KEY), OFFSET, {"offset": OFFSET, **windows.POINT},
        F.count(F.lit(1)).alias("fixes"), F.collect_list(point).alias("points"),
    )


class WindowStore:
    """Windows and alerts of a fix log that arrives in batches.

    Under ``root`` lie plain Parquet folders that only grow: each batch adds what
    its fixes contribute to their windows, in a folder for each day, the stream
    time that each log partition has reached, the alerts of the windows that this
    closes, and rejects.  A closed window takes no more fixes, so its files stay
    as they are and it is read once more at most, by the batch that closes it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.merge = AppendOnce(root, self._tables)  # merge(fix_log, batch_id): False when the batch was merged before

    def _tables(self, new: DataFrame, batch_id: int) -> Tables:
        before = read_output(self.spark, self.root, "stream_time")
        if before is None:
            before = self.spark.createDataFrame([], f"{PARTITION} int, final_ms long")
        before = before.groupBy(PARTITION).agg(F.max("final_ms").alias("initial_ms"))
        fr = al.fix_rows(new, initial=before)
        # One row per log partition: stream time before and after this batch.
        times = materialize(fr.finals.join(before, PARTITION, "full").select(
            PARTITION, "initial_ms", F.greatest("final_ms", "initial_ms").alias("final_ms")))
        parts = materialize(_window_parts(fr))
        columns = [*WINDOW_KEY, "first", "last"]
        closing = parts.select(*columns)
        stored, lowest = read_output(self.spark, self.root, "windows"), times.agg(F.min("initial_ms")).first()[0]
        if stored is not None and lowest is not None:
            # Earlier windows had closed before this batch, so their days aren't read.
            oldest = F.lit(lowest - windows.GRACE_MS - windows.WINDOW_MS)
            closing = closing.unionByName(stored.where(F.col("window_day") >= _day(oldest)).select(*columns))
        end = F.col("window_end_ms") + F.lit(windows.GRACE_MS)
        closing = closing.join(F.broadcast(times), PARTITION).where(
            (end <= F.col("final_ms")) & (F.col("initial_ms").isNull() | (end > F.col("initial_ms"))))
        closed = closing.groupBy(*WINDOW_KEY).agg(
            F.min_by("first", F.col("first.offset")).alias("first"), F.max_by("last", F.col("last.offset")).alias("last"))
        closed = closed.withColumns({"closed": F.lit(True), "distance_m": al.displacement()})
        return {
            "windows": (parts.withColumn("window_day", _day(F.col("window_start_ms"))), ["window_day"]),
            "stream_time": times.select(PARTITION, "final_ms"),
            "alerts": al.alerts(closed),
            "rejects": fr.rejects,
        }

    def alerts(self, after: int = -1) -> DataFrame:
        """Alerts of all batches, or of those after batch ``after``; each was raised once."""
        found = read_output(self.spark, self.root, "alerts", after)
        return self.spark.createDataFrame([], f"{RECORD_KEY} string, window_start timestamp, distance_m double") if found is None else found

    def snapshot(self) -> DataFrame:
        """All windows with their fixes in arrival order, open windows included."""
        finals = read_output(self.spark, self.root, "stream_time").groupBy(PARTITION).agg(F.max("final_ms").alias("final_ms"))
        merged = read_output(self.spark, self.root, "windows").groupBy(*WINDOW_KEY).agg(
            F.sort_array(F.flatten(F.collect_list("points"))).alias("points"))
        closed = F.col("final_ms") >= F.col("window_end_ms") + F.lit(windows.GRACE_MS)
        return merged.join(F.broadcast(finals), PARTITION).select(
            RECORD_KEY,
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis("window_end_ms").alias("window_end"),
            closed.alias("closed"),
            F.transform("points", lambda p: F.struct(p["event_time"].alias("event_time"), p["latitude"].alias("latitude"),
                                                     p["longitude"].alias("longitude"))).alias("history"),
        )


def _day(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int"))


def exact_movement_alerts_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The alert job as a stream with the batch job's exact rules.

    Late fixes, missing timestamps and window closing follow each log
    partition's own stream time, so once all input is processed the alerts
    equal those of the batch job, each emitted once, in the batch where its
    window closed.
    """
    store = WindowStore(spark, os.path.join(out_dir, "windows"))
    run_available(log_stream(spark, source_dir, "fix_log", LOG_SCHEMA, files_per_batch), store.merge, os.path.join(out_dir, "checkpoint"))
    return store.alerts()
