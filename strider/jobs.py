"""Named jobs over a folder of exported tables.

Every function here takes a session and the folder that holds the exported
tables (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame.  Jobs that keep state or publish records write them under a fresh
folder inside the cluster's shared folder (see :mod:`strider.session`) and
return what they wrote, read back.

Parameters of lookup jobs (a key, a range, a time) have defaults so that each
job can run on its own; pass other values as keyword arguments.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.operators import changelog, decode
from strider.plans import audience
from strider.plans import rankings as rk
from strider.session import job_dir
from strider.sources import sinks
from strider.sources.logs import distinct_records, read_table

# Defaults of the lookup parameters: a busy activity, the key range '1'..'2'
# (which also holds '10', '100', ...), the fix key with the most rows and the
# first day of the event week in epoch milliseconds.
DEFAULT_ACTIVITY_KEY = "11"
DEFAULT_KEY_LOW = "1"
DEFAULT_KEY_HIGH = "2"
DEFAULT_FIX_KEY = "7"
DEFAULT_FROM_MS = 1772409600000
DEFAULT_TO_MS = 1772496000000
DEFAULT_GRACES_S = (0, 30, 60, 120, 300, 600, 3600)


def _ranking_logs(spark: SparkSession, tables_dir: str) -> rk.DecodedLogs:
    return rk.decode_logs(
        read_table(spark, tables_dir, "view_log"),
        read_table(spark, tables_dir, "activity_log"),
        read_table(spark, tables_dir, "user_log"),
    )


# ---------------------------------------------------------------------------
# Decoding and changelogs


def _accepted(decoded: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Write decoded records once, rejects beside accepted ones, and return the accepted rows.

    Rejects (position, payload and reason) lie in the folder ``rejected=true``.
    """
    out = os.path.join(job_dir(decoded.sparkSession, name), "records")
    rejected = F.col(decode.REASON).isNotNull()
    rows = decoded.withColumns({"payload": F.when(rejected, F.col("payload")), "rejected": rejected})
    sinks.write_table(rows, out, ["rejected"])
    return decode.split(decoded.sparkSession.read.schema(rows.schema).parquet(out).where("not rejected"), columns)[0]


def view_decode(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed view events; undecodable records go to the reject output, or fail the job if ``strict``."""
    decoded = decode.decode_views(distinct_records(read_table(spark, tables_dir, "view_log")))
    return _accepted(decode.strict(decoded) if strict else decoded, decode.VIEW_COLUMNS, "view-records")


def view_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decode.decode_views(distinct_records(read_table(spark, tables_dir, "view_log")))
    return decode.split(decoded, decode.VIEW_COLUMNS)[1]


def _current(spark: SparkSession, tables_dir: str, log: str, id_name: str, name_name: str, write: bool,
             strict: bool) -> DataFrame:
    decoded = decode.decode_table_records(read_table(spark, tables_dir, log))
    if strict:
        decoded = decode.strict(decoded)
    table = changelog.current_table(decoded, id_name, name_name)
    if not write:
        return table
    out = job_dir(spark, f"{log}-current")
    sinks.write_sorted(table, os.path.join(out, "table"), ["record_key"])
    sinks.write_table(distinct_records(decode.split(decoded, [])[1]), os.path.join(out, "rejects"))
    return sinks.read_table(spark, os.path.join(out, "table"))


def activity_table_current(spark: SparkSession, tables_dir: str, write: bool = True, strict: bool = False) -> DataFrame:
    """Activities that exist at the end of the activity changelog (deletes honoured); ``strict`` fails on undecodable records."""
    return _current(spark, tables_dir, "activity_log", "activity_id", "activity_name", write, strict)


def user_table_current(spark: SparkSession, tables_dir: str, write: bool = True, strict: bool = False) -> DataFrame:
    """Users that exist at the end of the user changelog (deletes honoured); ``strict`` fails on undecodable records."""
    return _current(spark, tables_dir, "user_log", "user_id", "user_name", write, strict)


def table_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every activity and user, with the time in which it was current."""
    parts = [
        changelog.versions(decode.decode_table_records(read_table(spark, tables_dir, f"{entity}_log"))).select(F.lit(entity).alias("entity"), "*")
        for entity in ("activity", "user")
    ]
    out = os.path.join(job_dir(spark, "table-versions"), "versions")
    sinks.write_sorted(parts[0].unionByName(parts[1]), out, ["entity", "record_key", "version"])
    return sinks.read_table(spark, out)


def _compaction(spark: SparkSession, tables_dir: str, log: str, write: bool) -> DataFrame:
    compacted = changelog.compact_log(read_table(spark, tables_dir, log))
    if not write:
        return compacted
    out = os.path.join(job_dir(spark, f"{log}-compacted"), "log")
    sinks.write_sorted(compacted, out, ["record_key"])
    return sinks.read_table(spark, out)


def activity_log_compaction(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The activity changelog compacted to its last record per key, tombstones kept."""
    return _compaction(spark, tables_dir, "activity_log", write)


def user_log_compaction(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The user changelog compacted to its last record per key, tombstones kept."""
    return _compaction(spark, tables_dir, "user_log", write)


# ---------------------------------------------------------------------------
# Enrichment


def enrich_views_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views joined to the activity and user versions current at each view."""
    return rk.enriched_as_of(_ranking_logs(spark, tables_dir))


def enrich_views_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views joined to the activity and user tables as they are at the end of the logs."""
    return rk.enriched_current(_ranking_logs(spark, tables_dir))


def join_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded views dropped by the enrichment, with the table that had no live match."""
    from strider.operators import enrich

    logs = _ranking_logs(spark, tables_dir)
    return enrich.join_misses(logs.accepted_views, logs.activities, logs.users)


def enriched_views_json(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Enriched views as snake_case JSON lines without null fields."""
    lines = rk.enriched_json(enrich_views_as_of(spark, tables_dir))
    if not write:
        return lines
    out = os.path.join(job_dir(spark, "enriched-json"), "lines")
    sinks.write_text_lines(lines, out, "json")
    return lines


def enriched_view_trace(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The labelled trace line of every enriched view."""
    lines = rk.enriched_trace(enrich_views_as_of(spark, tables_dir))
    if write:
        sinks.write_text_lines(lines, os.path.join(job_dir(spark, "enriched-trace"), "lines"))
    return lines


# ---------------------------------------------------------------------------
# Rankings


def run_activity_rankings(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the whole ranking job and write its outputs under ``out_dir``:

    * ``rankings``: flat rows keyed by the activity id as text, sorted by key;
    * ``ranking_records``: the final ranking record per activity (key, JSON value);
    * ``rejects``: undecodable records of the three logs.
    """
    logs = _ranking_logs(spark, tables_dir)
    ranked = rk.rank_activities(rk.enriched_as_of(logs))
    sinks.write_sorted(rk.store_rows(ranked), os.path.join(out_dir, "rankings"), ["activity_key", "rank"])
    store = sinks.read_table(spark, os.path.join(out_dir, "rankings"))
    records = rk.ranking_changelog_records(store.drop("activity_key"))
    sinks.write_key_value(records, os.path.join(out_dir, "ranking_records"))
    sinks.write_table(logs.rejects(), os.path.join(out_dir, "rejects"))
    return store


def activity_rankings(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Per activity, the first view of each duration, ranked longest first."""
    if not write:
        return rk.rank_activities(rk.enriched_as_of(_ranking_logs(spark, tables_dir)))
    store = run_activity_rankings(spark, tables_dir, job_dir(spark, "activity-rankings"))
    return store.select(*rk.RANKING_COLUMNS)


def _store(spark: SparkSession, tables_dir: str, store_dir: str | None) -> DataFrame:
    """The rankings table that :func:`run_activity_rankings` wrote under ``store_dir``, or computed anew without one."""
    if store_dir:
        return sinks.read_table(spark, os.path.join(store_dir, "rankings"))
    return rk.store_rows(activity_rankings(spark, tables_dir, write=False))


def rankings_all(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every stored ranking entry of every activity."""
    return _store(spark, tables_dir, store_dir)


def rankings_get(spark: SparkSession, tables_dir: str, key: str = DEFAULT_ACTIVITY_KEY,
                 store_dir: str | None = None) -> DataFrame:
    """One activity's ranking by its exact key."""
    return rk.store_get(_store(spark, tables_dir, store_dir), key)


def rankings_range(spark: SparkSession, tables_dir: str, low: str = DEFAULT_KEY_LOW, high: str = DEFAULT_KEY_HIGH,
                   store_dir: str | None = None) -> DataFrame:
    """Rankings of the activity keys in [low, high], compared as text."""
    return rk.store_range(_store(spark, tables_dir, store_dir), low, high)


def rankings_top(spark: SparkSession, tables_dir: str, size: int = 10, store_dir: str | None = None) -> DataFrame:
    """Every activity's ranking in pages of ``size`` entries; page 1 is its top ``size``."""
    store = _store(spark, tables_dir, store_dir) if store_dir else rk.store_rows(activity_rankings(spark, tables_dir))
    return rk.store_pages(store, size)


def rankings_count(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Number of activities with a ranking."""
    return rk.store_count(_store(spark, tables_dir, store_dir))


def rankings_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of ranked activities from the uncompacted change stream.

    A theta sketch is exact up to its nominal size (16,384 keys with
    ``lg_nom_entries`` 14) and has a relative standard error of about 0.8%
    beyond it; the sketch is one small buffer per task, merged once.
    """
    updates = ranking_update_keys(spark, tables_dir)
    return updates.agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col("activity_key"), 14)).cast("bigint").alias("activities")
    )


def ranking_update_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the ranking change records: one per enriched view."""
    enriched = rk.enriched_as_of(_ranking_logs(spark, tables_dir))
    return enriched.select(rk.activity_key(F.col("activity_id")).alias("activity_key"))


def rankings_api_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity key, the service's JSON response body."""
    return rk.api_bodies(activity_rankings(spark, tables_dir, write=False))


def rankings_range_json(spark: SparkSession, tables_dir: str, low: str = DEFAULT_KEY_LOW, high: str = DEFAULT_KEY_HIGH) -> DataFrame:
    """A key-range response body: a JSON object from activity key to ranking."""
    return rk.range_body(activity_rankings(spark, tables_dir, write=False), low, high)


def rankings_changelog_export(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The final ranking record per activity: key text and snake_case JSON value."""
    records = rk.ranking_changelog_records(activity_rankings(spark, tables_dir, write=False))
    if not write:
        return records
    out = os.path.join(job_dir(spark, "ranking-records"), "records")
    sinks.write_key_value(records, out)
    return sinks.read_table(spark, out).select(F.col("key").alias("record_key"), "value")


def rankings_store_nested(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Rankings in the service's storage shape: one row per activity key."""
    rows = rk.nested(activity_rankings(spark, tables_dir, write=False))
    if not write:
        return rows
    out = os.path.join(job_dir(spark, "rankings-nested"), "store")
    sinks.write_sorted(rows, out, ["activity_key"])
    return sinks.read_table(spark, out)


def activity_rankings_current_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rankings from views joined to the final tables instead of their versions at view time."""
    return rk.rank_activities(rk.enriched_current(_ranking_logs(spark, tables_dir)))


def user_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rankings grouped by user: each user's first view per duration, longest first."""
    return rk.rank_users(rk.enriched_as_of(_ranking_logs(spark, tables_dir)))


def duplicate_duration_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched views a ranking ignores, with the earlier view holding their duration."""
    from strider.operators import ranking

    enriched = rk.enriched_as_of(_ranking_logs(spark, tables_dir))
    drops = ranking.duplicate_drops(enriched, "activity_id")
    return drops.select(
        "topic_partition", "log_offset", "activity_id", "user_id", "view_duration",
        "kept_topic_partition", "kept_log_offset",
    )


def ranking_update_stream(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The exact ranking change stream: after each enriched view, its activity's ranking.

    The records are published as a table whose files, in the order of their
    names, hold each activity's records in arrival order.
    """
    records = rk.ranking_update_records(rk.enriched_as_of(_ranking_logs(spark, tables_dir)))
    if write:
        out = os.path.join(job_dir(spark, "ranking-updates"), "records")
        sinks.write_table(records, out)  # they come in this order
        records = sinks.read_table(spark, out)
    return records.drop("record_ts")


def _median_view_time(spark: SparkSession, tables_dir: str):
    view_log = read_table(spark, tables_dir, "view_log")
    return view_log.agg(F.percentile_approx("record_ts", 0.5).alias("t")).first()["t"]


def rankings_as_of(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Rankings as they stood at time ``at`` (default: the median view arrival)."""
    cut = at if at is not None else _median_view_time(spark, tables_dir)
    logs = rk.decode_logs(
        rk.until(read_table(spark, tables_dir, "view_log"), F.lit(cut)),
        rk.until(read_table(spark, tables_dir, "activity_log"), F.lit(cut)),
        rk.until(read_table(spark, tables_dir, "user_log"), F.lit(cut)),
    )
    return rk.rank_activities(rk.enriched_as_of(logs))


# ---------------------------------------------------------------------------
# Audiences


def activity_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity's views, viewers, and total, median and longest viewing time per UTC day."""
    return audience.daily_stats(enrich_views_as_of(spark, tables_dir))


def audience_overlap(spark: SparkSession, tables_dir: str, least: float = 0.1) -> DataFrame:
    """Pairs of activities that share at least ``least`` of their joint audience."""
    return audience.overlaps(enrich_views_as_of(spark, tables_dir), least)


# ---------------------------------------------------------------------------
# Position fixes and movement alerts


def _fix_rows(spark: SparkSession, tables_dir: str, reject_missing_coordinates: bool = False):
    from strider.plans import alerts as al

    return al.fix_rows(read_table(spark, tables_dir, "fix_log"), reject_missing_coordinates=reject_missing_coordinates)


def fix_decode(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed position fixes with their event time; undecodable records go to rejects, or fail the job if ``strict``."""
    decoded = decode.decode_fixes(distinct_records(read_table(spark, tables_dir, "fix_log")))
    return _accepted(decode.strict(decoded) if strict else decoded, decode.FIX_COLUMNS, "fix-records")


def fix_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decode.decode_fixes(distinct_records(read_table(spark, tables_dir, "fix_log")))
    return decode.split(decoded, decode.FIX_COLUMNS)[1]


def fix_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed fixes with the event time the alert job uses (gaps filled from stream time)."""
    from strider.plans import alerts as al

    return _fix_rows(spark, tables_dir).rows.select(*al.TIME_COLUMNS)


def run_movement_alerts(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the whole alert job and write its outputs under ``out_dir``:

    * ``windows``: the window store (histories and number of fixes, open
      windows included), keyed by key and window start;
    * ``alert_rows``: key, window start and distance of each closed window at
      or over the threshold;
    * ``alerts``: the same as topic records, the key and the 8-byte distance;
    * ``rejects``: undecodable fix records.
    """
    from strider.plans import alerts as al

    log = read_table(spark, tables_dir, "fix_log")
    fr = al.fix_rows(log)
    s = al.summaries(fr, with_history=True)
    sinks.write_sorted(al.snapshot(s, "fixes"), os.path.join(out_dir, "windows"), ["record_key", "window_start"])
    sinks.write_table(al.alerts(s), os.path.join(out_dir, "alert_rows"))
    found = sinks.read_table(spark, os.path.join(out_dir, "alert_rows"))
    sinks.write_key_value(al.alert_values(found), os.path.join(out_dir, "alerts"))
    sinks.write_table(distinct_records(decode.split(al.decode_fix_log(log), [])[1]), os.path.join(out_dir, "rejects"))
    return found


def movement_alerts(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Closed 5-minute windows whose first and last fix are 1,000 m apart or more."""
    from strider.plans import alerts as al

    if not write:
        return al.alerts(al.summaries(_fix_rows(spark, tables_dir)))
    return run_movement_alerts(spark, tables_dir, job_dir(spark, "movement-alerts"))


def movement_alerts_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with distances held to within 0.5 m of exact haversine (here: exact)."""
    return movement_alerts(spark, tables_dir)


def alerts_reject_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts when fixes without a latitude or longitude are rejected instead of placed at 0, 0."""
    from strider.plans import alerts as al

    log = distinct_records(read_table(spark, tables_dir, "fix_log"))
    rejects = decode.split(decode.decode_fixes(log, reject_missing_coordinates=True), [])[1]
    sinks.write_table(rejects, os.path.join(job_dir(spark, "coordinate-rejects"), "rejects"))
    return al.alerts(al.summaries(_fix_rows(spark, tables_dir, reject_missing_coordinates=True)))


def window_displacement_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displacement of every closed window, alert or not."""
    from strider.plans import alerts as al

    return al.displacement_all(al.summaries(_fix_rows(spark, tables_dir)))


def window_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last fix by arrival of every window, open or closed."""
    from strider.plans import alerts as al

    return al.endpoints(al.summaries(_fix_rows(spark, tables_dir)))


def window_store_snapshot(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Every window's fixes in arrival order, open windows included."""
    from strider.plans import alerts as al

    snap = al.snapshot(al.summaries(_fix_rows(spark, tables_dir), with_history=True))
    if not write:
        return snap
    out = os.path.join(job_dir(spark, "window-store"), "windows")
    sinks.write_sorted(snap, out, ["record_key", "window_start"])
    return sinks.read_table(spark, out)


def _window_counts(spark: SparkSession, tables_dir: str, store_dir: str | None) -> DataFrame:
    """Windows with their number of fixes, from the table that :func:`run_movement_alerts` wrote under
    ``store_dir``, or computed anew without one."""
    from strider.plans import alerts as al

    if store_dir:
        stored = sinks.read_table(spark, os.path.join(store_dir, "windows"))
        return stored.select("record_key", "window_start", "window_end", F.col("fixes").alias("count"))
    return al.summaries(_fix_rows(spark, tables_dir)).select(
        "record_key",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        F.col("fixes").alias("count"),
    )


def _starts_between(from_ms: int, to_ms: int) -> Column:
    return F.col("window_start").between(F.timestamp_millis(F.lit(from_ms)), F.timestamp_millis(F.lit(to_ms)))


def windows_all(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """All stored windows with their number of fixes."""
    return _window_counts(spark, tables_dir, store_dir)


def windows_time_range(spark: SparkSession, tables_dir: str, from_ms: int = DEFAULT_FROM_MS,
                       to_ms: int = DEFAULT_TO_MS, store_dir: str | None = None) -> DataFrame:
    """Stored windows whose start lies in [from_ms, to_ms] (default: the first day)."""
    return _window_counts(spark, tables_dir, store_dir).where(_starts_between(from_ms, to_ms))


def windows_key_range(spark: SparkSession, tables_dir: str, key: str = DEFAULT_FIX_KEY, from_ms: int = DEFAULT_FROM_MS,
                      to_ms: int = DEFAULT_TO_MS, store_dir: str | None = None) -> DataFrame:
    """One key's stored windows whose start lies in [from_ms, to_ms]."""
    found = _window_counts(spark, tables_dir, store_dir).where(F.col("record_key") == F.lit(key))
    return found.where(_starts_between(from_ms, to_ms)).select("window_start", "count")


def late_fix_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes ignored because their window had closed when they arrived."""
    from strider.plans import alerts as al

    return al.late_audit(_fix_rows(spark, tables_dir))


def open_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that never close because their partition's stream time stops too early."""
    from strider.plans import alerts as al

    return al.open_windows(al.summaries(_fix_rows(spark, tables_dir)))


def partition_stream_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fix partition: stream time, kept and late rows, closed and open windows."""
    from strider.plans import alerts as al

    fr = _fix_rows(spark, tables_dir)
    return al.partition_report(fr, al.summaries(fr))


def grace_study(spark: SparkSession, tables_dir: str, graces_s: Sequence[int] = DEFAULT_GRACES_S) -> DataFrame:
    """Late fixes, closed and open windows and alerts under each grace period (in seconds)."""
    from strider.plans import alerts as al

    return al.grace_study(_fix_rows(spark, tables_dir), graces_s)


def daily_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each tracked key travelled per UTC day along its path; fixes without coordinates take no part."""
    from strider.plans import alerts as al

    return al.daily_travel(_fix_rows(spark, tables_dir, reject_missing_coordinates=True))


def alert_topic_export(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Alerts as topic records: key text and the distance as an 8-byte big-endian double."""
    from strider.plans import alerts as al

    records = al.alert_values(movement_alerts(spark, tables_dir, write=False))
    if not write:
        return records
    out = os.path.join(job_dir(spark, "alert-records"), "alerts")
    sinks.write_key_value(records, out, extra=("window_start",))
    return sinks.read_table(spark, out).select(F.col("key").alias("record_key"), "window_start", "value")


def alert_trace(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The labelled trace line of every alert."""
    from strider.plans import alerts as al

    lines = al.alert_trace(movement_alerts(spark, tables_dir))
    if write:
        sinks.write_text_lines(lines, os.path.join(job_dir(spark, "alert-trace"), "lines"))
    return lines


def fix_trace(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The labelled trace line of every incoming fix."""
    from strider.plans import alerts as al

    lines = al.fix_trace(_fix_rows(spark, tables_dir))
    if write:
        sinks.write_text_lines(lines, os.path.join(job_dir(spark, "fix-trace"), "lines"))
    return lines


def hopping_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts over 5-minute windows starting every 30 seconds."""
    from strider.plans import alerts as al

    return al.hopping_alerts(_fix_rows(spark, tables_dir))


def sliding_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts over 30-second sliding windows without grace."""
    from strider.plans import alerts as al

    return al.sliding_alerts(_fix_rows(spark, tables_dir))


def session_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts over movement sessions (gaps over 5 seconds split sessions)."""
    from strider.plans import alerts as al

    return al.session_alerts(_fix_rows(spark, tables_dir))


def session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movement session per key with its bounds and number of fixes."""
    from strider.plans import alerts as al

    return al.session_list(_fix_rows(spark, tables_dir))


# ---------------------------------------------------------------------------
# Bulk loading


def _ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strider.plans import loader

    return loader.ingest(read_table(spark, tables_dir, "loader_lines"))


def loader_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load lines as log records: keyed lines split at the first pipe."""
    from strider.plans import loader

    ingested = _ingested(spark, tables_dir)
    sinks.write_table(loader.line_rejects(ingested), os.path.join(job_dir(spark, "loader-lines"), "rejects"))
    return loader.records(ingested)


def loader_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strider.plans import loader

    return loader.line_rejects(_ingested(spark, tables_dir))


def loader_rankings(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The ranking job run on each bulk-load folder."""
    from strider.plans import loader

    ingested = _ingested(spark, tables_dir)
    ranked = loader.rankings(ingested)
    if not write:
        return ranked
    root = job_dir(spark, "loader-rankings")
    out = os.path.join(root, "rankings")
    sinks.write_sorted(ranked, out, ["load", "activity_id", "rank"])
    sinks.write_table(loader.line_rejects(ingested), os.path.join(root, "line_rejects"))
    sinks.write_table(loader.decode_rejects(ingested), os.path.join(root, "rejects"))
    return sinks.read_table(spark, out).select("load", "activity_id", "rank", "user_id", "user_name",
                                               "activity_name", "view_duration")


def loader_movement_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job run on the fix file of each bulk-load folder."""
    from strider.plans import loader

    return loader.movement_alerts(_ingested(spark, tables_dir))


# ---------------------------------------------------------------------------
# Streams and incremental merges


def view_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view log read as a stream into a decoded view table (checkpointed)."""
    from strider.streaming import views

    return views.view_stream_scan(spark, tables_dir, job_dir(spark, "view-stream"))


def enriched_view_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views streamed through both as-of joins into an enriched-view folder."""
    from strider.streaming import views

    return views.enriched_view_stream(spark, tables_dir, job_dir(spark, "enriched-stream"))


def activity_rankings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking job on the three logs read as streams, with a rankings table updated per batch."""
    from strider.streaming import views

    return views.activity_rankings_stream(spark, tables_dir, job_dir(spark, "rankings-stream"))


def movement_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job run as a stream over the fix log, restartable from its checkpoint.

    Each micro-batch is merged into a window store that keeps every log
    partition's stream time, so late fixes are held for exactly one minute of
    stream time and the alerts equal the batch job's.
    """
    from strider.streaming import alerts

    return alerts.exact_movement_alerts_stream(spark, tables_dir, job_dir(spark, "alerts-stream"))


def movement_alerts_watermark_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job on Spark's native one-minute watermark (global, lower latency)."""
    from strider.streaming import alerts

    return alerts.movement_alerts_stream(spark, tables_dir, job_dir(spark, "alerts-watermark-stream"))


def fix_stream_from_offsets(spark: SparkSession, tables_dir: str, start_offsets: DataFrame | None = None,
                            write: bool = True) -> DataFrame:
    """Fix records a new consumer reads from the given start offsets per partition.

    ``start_offsets`` has ``topic_partition`` and ``start_offset``; without it
    every partition starts at its first offset (the whole log without
    copies).  A partition missing from a given table starts after its end.
    With ``write`` the log is consumed as a checkpointed stream whose start
    position is recorded on first start.
    """
    from strider.sources.logs import records_from_offsets
    from strider.streaming.consumer import consume

    log = read_table(spark, tables_dir, "fix_log")
    starts = start_offsets
    if starts is None:
        starts = log.groupBy("topic_partition").agg(F.min("log_offset").alias("start_offset"))
    if not write:
        return records_from_offsets(log, starts)
    return consume(spark, tables_dir, "fix_log", job_dir(spark, "fix-consumer"), starts)


def rankings_incremental_merge(spark: SparkSession, tables_dir: str, cut=None) -> DataFrame:
    """Rankings stored for records up to ``cut`` (default: median view arrival),
    then the later records merged in; equal to a full rebuild."""
    from strider.streaming.views import RankingStore

    when = cut if cut is not None else _median_view_time(spark, tables_dir)
    logs = [read_table(spark, tables_dir, name) for name in ("view_log", "activity_log", "user_log")]
    store = RankingStore(spark, job_dir(spark, "rankings-merge"))
    ts = F.lit(when).cast("timestamp")
    store.merge(*(log.where(F.col("record_ts") <= ts) for log in logs), batch_id=0)
    later = [log.where(F.col("record_ts") > ts) for log in logs]
    store.merge(*later, batch_id=1)
    store.merge(*later, batch_id=1)
    return store.rankings()


def window_store_incremental_merge(spark: SparkSession, tables_dir: str, cuts: DataFrame | None = None) -> DataFrame:
    """Alerts of a window store built in two runs split at a cut offset per
    partition (default: each partition's median offset), each alert emitted once."""
    from strider.sources.logs import split_at_offsets
    from strider.streaming.alerts import WindowStore

    log = read_table(spark, tables_dir, "fix_log")
    if cuts is None:
        cuts = log.groupBy("topic_partition").agg(
            F.percentile_approx("log_offset", 0.5).alias("cut_offset")
        )
    below, rest = split_at_offsets(log, cuts)
    store = WindowStore(spark, job_dir(spark, "window-merge"))
    store.merge(below, 0)
    store.merge(rest, 1)
    store.merge(rest, 1)
    return store.alerts()


# ---------------------------------------------------------------------------
# Data quality


def strict_run_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record at which a strict run over each log partition would stop; no rows if it would succeed."""
    decoders = {
        "activity_log": decode.decode_table_records,
        "user_log": decode.decode_table_records,
        "view_log": decode.decode_views,
        "fix_log": decode.decode_fixes,
    }
    found = None
    for name, decoder in decoders.items():
        part = decode.first_rejects(decoder(read_table(spark, tables_dir, name))).select(F.lit(name).alias("log_name"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable records per log and reason, with one example payload each.

    One pass over each log; the counts combine on the map side, so the report
    costs a scan and a small aggregation whatever the size of the logs.
    """
    from strider.plans import loader

    parts = [
        decode.decode_views(distinct_records(read_table(spark, tables_dir, "view_log"))).withColumn("log", F.lit("view_log")),
        decode.decode_fixes(distinct_records(read_table(spark, tables_dir, "fix_log"))).withColumn("log", F.lit("fix_log")),
        decode.decode_table_records(distinct_records(read_table(spark, tables_dir, "activity_log"))).withColumn(
            "log", F.lit("activity_log")
        ),
        decode.decode_table_records(distinct_records(read_table(spark, tables_dir, "user_log"))).withColumn(
            "log", F.lit("user_log")
        ),
    ]
    rejects = [p.where(F.col(decode.REASON).isNotNull()).select("log", decode.REASON, "payload") for p in parts]
    lines = loader.line_rejects(loader.ingest(read_table(spark, tables_dir, "loader_lines"))).select(
        F.lit("loader_lines").alias("log"), decode.REASON, F.col("line").alias("payload")
    )
    merged = rejects[0]
    for r in rejects[1:] + [lines]:
        merged = merged.unionByName(r)
    return merged.groupBy("log", decode.REASON).agg(
        F.count(F.lit(1)).alias("records"), F.min("payload").alias("example")
    )
