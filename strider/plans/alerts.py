"""The movement alert job and the reports built on its windows.

Raw fix log in, alerts out:

1. decode payloads (reject output), drop fixes without a key;
2. event time per fix, filled from the partition's stream time where
   missing (:mod:`strider.operators.eventtime`);
3. 5-minute event-time windows per key with one minute of grace; late fixes
   are ignored (:mod:`strider.operators.windows`);
4. for every closed window, the great-circle distance from its first to its
   last fix by arrival; an alert when it is at least 1,000 m.

The column holding the log partition and the one holding the arrival order
are parameters, so the same plan runs on bulk-loaded files (one partition per
load folder, line number as order).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strider.functions.geo import haversine_m
from strider.functions.timefmt import double_text
from strider.operators import decode, eventtime, windows
from strider.operators.scan import SLICE_ROWS, adjacent, row_slices
from strider.schemas import OFFSET, PARTITION, PAYLOAD, RECORD_KEY
from strider.session import materialize

THRESHOLD_M = 1000.0
HOP_MS = 30_000  # time between the starts of hopping windows
TIME_COLUMNS = [PARTITION, OFFSET, RECORD_KEY, "event_time", "latitude", "longitude", "filled"]


@dataclass
class FixRows:
    """Fixes with event and stream time, and each partition's final stream time.

    ``rejects`` are the undecodable records, and ``tasks`` is the number of tasks
    that the fixes are enough for, which grows with the log.
    """

    rows: DataFrame
    finals: DataFrame
    partition: str
    offset: str
    rejects: DataFrame
    tasks: int


def decode_fix_log(fix_log: DataFrame, reject_missing_coordinates: bool = False) -> DataFrame:
    return decode.decode_fixes(fix_log, reject_missing_coordinates)


def fix_rows(
    fix_log: DataFrame,
    bucket_rows: int = eventtime.DEFAULT_BUCKET_ROWS,
    initial: DataFrame | None = None,
    reject_missing_coordinates: bool = False,
    reuse: bool = True,
) -> FixRows:
    """Accepted, keyed fixes of a raw fix log with the time the alert job uses.

    Records are assigned to offset buckets and shuffled on (partition,
    bucket) before their payloads are decoded, so decoding runs on many tasks
    whatever the layout of the input files.  The number of tasks follows the
    length of the log, so that no task grows with it.  Copies are removed during
    the stream-time scan that follows.  With ``reuse`` the decoded records and the
    timed rows are checkpointed, since each feeds several branches (the bucket
    summary and the rejects; the windows and the per-partition stream time).
    """
    tasks = max(fix_log.sparkSession.sparkContext.defaultParallelism, -(-fix_log.count() // SLICE_ROWS))
    bucketed = eventtime.offset_buckets(fix_log, PARTITION, OFFSET, bucket_rows).repartition(tasks, PARTITION, "_bucket")
    decoded = decode.decode_fixes(bucketed, reject_missing_coordinates, keep=("_bucket",))
    # Only rejects need their payload.
    decoded = decoded.withColumn(PAYLOAD, F.when(F.col(decode.REASON).isNotNull(), F.col(PAYLOAD)))
    if reuse:
        decoded = materialize(decoded)
    # A checkpoint doesn't tell Spark how its rows are dealt out.
    accepted = decoded.where(F.col(decode.REASON).isNull() & F.col(RECORD_KEY).isNotNull()).select(
        PARTITION, OFFSET, RECORD_KEY, "ts_text", "event_time", "latitude", "longitude", "_bucket"
    ).repartition(tasks, PARTITION, "_bucket")
    rejects = decoded.where(F.col(decode.REASON).isNotNull()).select(*decode.REJECT_COLUMNS)
    rows = eventtime.with_stream_time(accepted, PARTITION, OFFSET, bucket_rows, initial)
    if reuse:
        rows = materialize(rows)
    return FixRows(rows, eventtime.final_stream_time(rows, PARTITION), PARTITION, OFFSET, rejects, tasks)


def summaries(fr: FixRows, size_ms: int = windows.WINDOW_MS, grace_ms: int = windows.GRACE_MS,
              with_history: bool = False) -> DataFrame:
    """Window summaries with their first-to-last distance."""
    assigned = windows.assign_fixed(fr.rows, size_ms)
    s = windows.window_summaries(assigned, fr.finals, fr.partition, fr.offset, grace_ms, with_history)
    return s.withColumn("distance_m", displacement())


def displacement() -> Column:
    """Metres from the first to the last fix of a window."""
    return haversine_m(F.col("first.lat"), F.col("first.lon"), F.col("last.lat"), F.col("last.lon"))


def _ts(ms_col: str):
    return F.timestamp_millis(F.col(ms_col))


def alerts(s: DataFrame, threshold_m: float = THRESHOLD_M) -> DataFrame:
    """Closed windows whose displacement is at least the threshold."""
    return s.where(F.col("closed") & (F.col("distance_m") >= F.lit(threshold_m))).select(
        RECORD_KEY, _ts("window_start_ms").alias("window_start"), "distance_m"
    )


def movement_alerts(fix_log: DataFrame, threshold_m: float = THRESHOLD_M) -> DataFrame:
    """The whole alert job over a raw fix log."""
    return alerts(summaries(fix_rows(fix_log)), threshold_m)


def displacement_all(s: DataFrame) -> DataFrame:
    return s.where(F.col("closed")).select(
        RECORD_KEY, _ts("window_start_ms").alias("window_start"), "fixes", "distance_m"
    )


def endpoints(s: DataFrame) -> DataFrame:
    return s.select(
        RECORD_KEY,
        _ts("window_start_ms").alias("window_start"),
        "closed",
        F.col("first.offset").alias("first_offset"),
        F.timestamp_millis(F.col("first.ms")).alias("first_time"),
        F.col("first.lat").alias("first_lat"),
        F.col("first.lon").alias("first_lon"),
        F.col("last.offset").alias("last_offset"),
        F.timestamp_millis(F.col("last.ms")).alias("last_time"),
        F.col("last.lat").alias("last_lat"),
        F.col("last.lon").alias("last_lon"),
    )


def snapshot(s: DataFrame, *more: str) -> DataFrame:
    """Stored window histories (``s`` built with ``with_history=True``) and ``more`` of its columns."""
    return s.select(
        RECORD_KEY,
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        "closed",
        "history",
        *more,
    )


def late_audit(fr: FixRows, size_ms: int = windows.WINDOW_MS, grace_ms: int = windows.GRACE_MS) -> DataFrame:
    late = windows.late_rows(windows.assign_fixed(fr.rows, size_ms), grace_ms)
    return late.select(
        fr.partition,
        fr.offset,
        RECORD_KEY,
        "event_time",
        _ts("window_start_ms").alias("window_start"),
        _ts("stream_ms").alias("stream_time"),
        (F.col("stream_ms") - F.col("window_end_ms")).alias("lateness_ms"),
    )


def open_windows(s: DataFrame) -> DataFrame:
    return s.where(~F.col("closed")).select(
        RECORD_KEY,
        _ts("window_start_ms").alias("window_start"),
        "fixes",
        _ts("final_ms").alias("partition_stream_time"),
    )


def partition_report(fr: FixRows, s: DataFrame, grace_ms: int = windows.GRACE_MS) -> DataFrame:
    """Per log partition: stream time, kept and late rows, closed and open windows."""
    assigned = windows.assign_fixed(fr.rows)
    per_rows = assigned.groupBy(fr.partition).agg(
        F.max("stream_ms").alias("_st"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("window_end_ms") + F.lit(grace_ms) <= F.col("stream_ms"), 1)).alias("late_rows"),
    )
    per_windows = s.groupBy(fr.partition).agg(
        F.count(F.when(F.col("closed"), 1)).alias("closed_windows"),
        F.count(F.when(~F.col("closed"), 1)).alias("open_windows"),
    )
    return per_rows.join(per_windows, fr.partition, "left").select(
        fr.partition,
        _ts("_st").alias("stream_time"),
        "rows",
        "late_rows",
        F.coalesce("closed_windows", F.lit(0)).cast("bigint").alias("closed_windows"),
        F.coalesce("open_windows", F.lit(0)).cast("bigint").alias("open_windows"),
    )


def grace_study(fr: FixRows, graces_s: Sequence[int], threshold_m: float = THRESHOLD_M) -> DataFrame:
    """What each grace period (in seconds) would lose as late, close and alert on.

    One pass serves all periods: a fix counts from the first period that is long
    enough for it, so each window is aggregated once per such step, and longer
    periods add up the steps before them.
    """
    if any(g < 0 for g in graces_s):
        raise ValueError("grace periods can't be negative")
    graces = F.array(*[F.lit(g).cast("bigint") for g in sorted(set(graces_s))])
    needed = F.col("stream_ms") - F.col("window_end_ms")  # the grace must exceed this
    assigned = windows.assign_fixed(fr.rows).withColumn("_from", F.filter(graces, lambda g: g * 1000 > needed)[0])
    key = [fr.partition, RECORD_KEY, "window_end_ms"]
    point = {"offset": fr.offset, "lat": "latitude", "lon": "longitude"}
    steps = windows.with_ends(assigned.groupBy(*key, "_from"), fr.offset, point, F.count(F.lit(1)).alias("fixes"))
    # Fixes too late for every period (no step) are in no window.
    each = steps.withColumn("grace_s", F.explode(F.filter(graces, lambda g: g >= F.col("_from"))))
    ends = {f"{end}_{f}": f"{end}.{f}" for end in ("first", "last") for f in point}
    each = each.select(*key, "grace_s", "fixes", *[F.col(path).alias(name) for name, path in ends.items()])
    merged = each.groupBy(*key, "grace_s").agg(
        F.sum("fixes").alias("fixes"),
        *[F.min_by(f"first_{c}", "first_offset").alias(f"first_{c}") for c in ("lat", "lon")],
        *[F.max_by(f"last_{c}", "last_offset").alias(f"last_{c}") for c in ("lat", "lon")],
    ).join(F.broadcast(fr.finals), fr.partition)  # one row per log partition
    closed = F.col("final_ms") >= F.col("window_end_ms") + F.col("grace_s") * 1000
    moved = haversine_m(*[F.col(c) for c in ("first_lat", "first_lon", "last_lat", "last_lon")]) >= threshold_m
    found = merged.groupBy("grace_s").agg(
        F.sum("fixes").alias("kept"), F.count_if(closed).alias("closed_windows"), F.count_if(~closed).alias("open_windows"),
        F.count_if(closed & moved).alias("alerts"),
    )
    total = fr.rows.agg(F.count(F.lit(1)).alias("total")).select("total", F.explode(graces).alias("grace_s"))
    return total.join(found, "grace_s", "left").select(
        "grace_s",
        (F.col("total") - F.coalesce("kept", F.lit(0))).alias("late_fixes"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("closed_windows", "open_windows", "alerts")],
    )


def daily_travel(fr: FixRows, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Fixes, length of the path and longest leg of each key and UTC day.

    A leg leads from a fix to the next by event time, however long that took,
    and counts for the day on which it ends.
    """
    rows = fr.rows.select(RECORD_KEY, "event_ms", fr.partition, fr.offset, "latitude", "longitude")
    sliced = row_slices(rows, [RECORD_KEY], F.col("event_ms"), "_slice", slice_rows)
    order = ["event_ms", fr.partition, fr.offset]
    legs = adjacent(sliced, [RECORD_KEY], "_slice", order, ["latitude", "longitude"], "_from")
    length = haversine_m(F.col("_from.latitude"), F.col("_from.longitude"), F.col("latitude"), F.col("longitude"))
    day = F.date_from_unix_date(F.floor(F.col("event_ms") / 86_400_000).cast("int"))
    return legs.select(RECORD_KEY, day.alias("day"), F.when(F.col("_from").isNotNull(), length).alias("_leg")).groupBy(RECORD_KEY, "day").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.coalesce(F.sum("_leg"), F.lit(0.0)).alias("path_m"),
        F.coalesce(F.max("_leg"), F.lit(0.0)).alias("longest_leg_m"),
    )


def hopping_alerts(fr: FixRows, threshold_m: float = THRESHOLD_M) -> DataFrame:
    s = windows.hopping_summaries(fr.rows, fr.finals, fr.partition, fr.offset, windows.WINDOW_MS, HOP_MS, tasks=fr.tasks)
    return s.withColumn("distance_m", displacement()).where(F.col("closed") & (F.col("distance_m") >= F.lit(threshold_m))).select(
        RECORD_KEY,
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        "distance_m",
    )


def sliding_alerts(fr: FixRows, threshold_m: float = THRESHOLD_M, diff_ms: int = windows.SLIDE_MS) -> DataFrame:
    """Alerts over sliding windows; no grace, a fix is late once
    ``event time + diff < stream time`` and a window closes at its end."""
    live = fr.rows.where(F.col("event_ms") + F.lit(diff_ms) >= F.col("stream_ms"))
    w = windows.sliding_windows(live, fr.partition, fr.offset, diff_ms)
    closed = w.join(F.broadcast(fr.finals), fr.partition, "left").where(F.col("final_ms") >= F.col("window_end_ms"))
    dist = haversine_m(F.col("first.lat"), F.col("first.lon"), F.col("last.lat"), F.col("last.lon"))
    return closed.withColumn("distance_m", dist).where(F.col("distance_m") >= F.lit(threshold_m)).select(
        RECORD_KEY,
        _ts("window_start_ms").alias("window_start"),
        _ts("window_end_ms").alias("window_end"),
        "distance_m",
    )


def sessions(fr: FixRows, gap_ms: int = windows.SESSION_GAP_MS) -> DataFrame:
    """Per (key, session): bounds, fix count, first and last fix by arrival."""
    marked = windows.session_ids(fr.rows, gap_ms)
    return windows.with_ends(
        marked.groupBy(RECORD_KEY, "session_start_ms"),
        fr.offset,
        windows.POINT,
        F.max("event_ms").alias("session_end_ms"),
        F.count(F.lit(1)).alias("fixes"),
    )


def session_list(fr: FixRows) -> DataFrame:
    return sessions(fr).select(
        RECORD_KEY,
        _ts("session_start_ms").alias("session_start"),
        _ts("session_end_ms").alias("session_end"),
        "fixes",
    )


def session_alerts(fr: FixRows, threshold_m: float = THRESHOLD_M) -> DataFrame:
    s = sessions(fr)
    dist = haversine_m(F.col("first.lat"), F.col("first.lon"), F.col("last.lat"), F.col("last.lon"))
    return s.withColumn("distance_m", dist).where(F.col("distance_m") >= F.lit(threshold_m)).select(
        RECORD_KEY,
        _ts("session_start_ms").alias("window_start"),
        _ts("session_end_ms").alias("window_end"),
        "distance_m",
    )


def alert_values(alert_rows: DataFrame) -> DataFrame:
    """Alert records as the alert topic holds them: the distance as 8 big-endian bytes.

    ``doubleToLongBits`` gives the IEEE-754 bit pattern; its 16-digit hex
    form turned back into bytes is the big-endian encoding.
    """
    bits = F.expr("java_method('java.lang.Double', 'doubleToLongBits', distance_m)").cast("bigint")
    value = F.unhex(F.lpad(F.hex(bits), 16, "0"))
    return alert_rows.select(RECORD_KEY, "window_start", value.alias("value"))


def alert_distance(value: Column) -> Column:
    """The distance that an alert record holds as 8 big-endian bytes."""
    bits = F.conv(F.hex(value), 16, -10).cast("bigint")
    return F.java_method(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits).cast("double")


def alert_trace(alert_rows: DataFrame, label: str = "geocoding") -> DataFrame:
    line = F.concat(F.lit(f"[{label}]: "), F.col(RECORD_KEY), F.lit(", "), double_text(F.col("distance_m")))
    return alert_rows.select(RECORD_KEY, "window_start", line.alias("line"))


def fix_trace(fr: FixRows, label: str = "geolocation") -> DataFrame:
    """The labelled line of each incoming fix: key, then timestamp text, latitude, longitude."""
    def shown(c):
        return F.coalesce(c, F.lit("null"))

    line = F.concat(
        F.lit(f"[{label}]: "),
        F.col(RECORD_KEY),
        F.lit(", { timestamp='"),
        shown(F.col("ts_text")),
        F.lit("', latitude='"),
        double_text(F.col("latitude")),
        F.lit("', longitude='"),
        double_text(F.col("longitude")),
        F.lit("'}"),
    )
    return fr.rows.select(fr.partition, fr.offset, line.alias("line"))
