"""Reference SQL (DuckDB dialect) for the alert job's results.

Complete queries over the exported ``fix_log`` registered as a view.  They
use plain per-partition window functions (no buckets or slices) and, for
sliding windows, a direct self-join, so they check the Spark plans
independently.
"""

from collections.abc import Sequence

from strider.functions.geo import EARTH_RADIUS_M
from strider.plans.rankings_sql import NUMBER_RE, _number, _object, _table_records, decoded_views

ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"(2 * {EARTH_RADIUS_M} * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
    )


def _decoded(reject_missing: bool, source: str = "fix_log") -> str:
    missing = "OR lat_t IS NULL OR lon_t IS NULL" if reject_missing else ""
    return f"""
fix_raw AS (
  SELECT DISTINCT topic_partition, log_offset, record_ts, record_key, payload FROM {source}
),
fix_obj AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND {_object('payload')} THEN payload END AS obj FROM fix_raw
),
fix_txt AS (
  SELECT *, json_extract_string(obj, '$.timestamp') AS ts_t, json_extract_string(obj, '$.latitude') AS lat_t,
         json_extract_string(obj, '$.longitude') AS lon_t
  FROM fix_obj
),
fix_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(ts_t, '{ISO_RE}') AND TRY_CAST(replace(substr(ts_t, 1, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL
         THEN CAST(epoch(TRY_CAST(replace(substr(ts_t, 1, 19), 'T', ' ') AS TIMESTAMP)) AS BIGINT) * 1000
              + CAST(substr(rpad(coalesce(regexp_extract(ts_t, '\\.([0-9]+)Z$', 1), ''), 3, '0'), 1, 3) AS BIGINT)
    END AS own_ms
  FROM fix_txt
),
fixes AS (
  SELECT topic_partition, log_offset, record_ts, record_key, ts_t AS ts_text, own_ms,
         coalesce({_number('lat_t')}, 0.0) AS latitude, coalesce({_number('lon_t')}, 0.0) AS longitude
  FROM fix_parsed
  WHERE obj IS NOT NULL
    AND NOT (lat_t IS NOT NULL AND NOT regexp_matches(lat_t, '{NUMBER_RE}'))
    AND NOT (lon_t IS NOT NULL AND NOT regexp_matches(lon_t, '{NUMBER_RE}'))
    AND NOT (ts_t IS NOT NULL AND own_ms IS NULL)
    AND NOT (FALSE {missing})
)"""


def _timed(reject_missing: bool = False, source: str = "fix_log") -> str:
    return f"""{_decoded(reject_missing, source)},
fix_stream AS (
  SELECT *, max(own_ms) OVER (PARTITION BY topic_partition ORDER BY log_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM fixes WHERE record_key IS NOT NULL
),
timed AS (
  SELECT *, coalesce(own_ms, stream_ms) AS event_ms, own_ms IS NULL AS filled
  FROM fix_stream WHERE coalesce(own_ms, stream_ms) IS NOT NULL AND coalesce(own_ms, stream_ms) >= 0
),
finals AS (SELECT topic_partition, max(stream_ms) AS final_ms FROM timed GROUP BY topic_partition)"""


def _summaries(size: int = 300000, advance: int | None = None, grace: int = 60000, reject_missing: bool = False,
               source: str = "fix_log") -> str:
    if advance is None:
        assign = f"SELECT *, event_ms - (event_ms % {size}) AS ws FROM timed"
    else:
        count = size // advance
        assign = (
            f"SELECT * FROM (SELECT *, unnest(generate_series(event_ms - (event_ms % {advance}) - {(count - 1) * advance}, "
            f"event_ms - (event_ms % {advance}), {advance})) AS ws FROM timed)"
        )
    return f"""{_timed(reject_missing, source)},
assigned AS ({assign}),
live AS (SELECT * FROM assigned WHERE ws + {size} + {grace} > stream_ms),
summ AS (
  SELECT l.topic_partition, l.record_key, l.ws, l.ws + {size} AS we, count(*) AS fixes,
         arg_min({{'o': log_offset, 'ms': event_ms, 'lat': latitude, 'lon': longitude}}, log_offset) AS f,
         arg_max({{'o': log_offset, 'ms': event_ms, 'lat': latitude, 'lon': longitude}}, log_offset) AS l
  FROM live l GROUP BY l.topic_partition, l.record_key, l.ws
),
wins AS (
  SELECT s.*, coalesce(fn.final_ms >= s.we + {grace}, false) AS closed,
         {_haversine('s.f.lat', 's.f.lon', 's.l.lat', 's.l.lon')} AS distance_m, fn.final_ms
  FROM summ s LEFT JOIN finals fn USING (topic_partition)
)"""


def _ts(ms: str) -> str:
    return f"make_timestamp(CAST({ms} AS BIGINT) * 1000)"


# Decoded fixes with their event time cut to milliseconds.
FIX_DECODE_SQL = f"""WITH {_decoded(False)}
SELECT topic_partition, log_offset, record_ts, record_key, ts_text,
       CASE WHEN own_ms IS NOT NULL THEN {_ts('own_ms')} END AS event_time, latitude, longitude
FROM fixes"""

# Keyed fixes with the time the alert job uses.
FIX_EVENT_TIMES_SQL = f"""WITH {_timed()}
SELECT topic_partition, log_offset, record_key, {_ts('event_ms')} AS event_time, latitude, longitude, filled
FROM timed"""

# Closed windows at or over 1,000 m.
MOVEMENT_ALERTS_SQL = f"""WITH {_summaries()}
SELECT record_key, {_ts('ws')} AS window_start, distance_m FROM wins WHERE closed AND distance_m >= 1000"""

# The same with coordinate-less fixes rejected.
ALERTS_REJECT_MISSING_COORDINATES_SQL = f"""WITH {_summaries(reject_missing=True)}
SELECT record_key, {_ts('ws')} AS window_start, distance_m FROM wins WHERE closed AND distance_m >= 1000"""

# Every closed window's displacement.
WINDOW_DISPLACEMENT_ALL_SQL = f"""WITH {_summaries()}
SELECT record_key, {_ts('ws')} AS window_start, fixes, distance_m FROM wins WHERE closed"""

# First and last fix by arrival of every window.
WINDOW_ENDPOINTS_SQL = f"""WITH {_summaries()}
SELECT record_key, {_ts('ws')} AS window_start, closed, f.o AS first_offset, {_ts('f.ms')} AS first_time,
       f.lat AS first_lat, f.lon AS first_lon, l.o AS last_offset, {_ts('l.ms')} AS last_time,
       l.lat AS last_lat, l.lon AS last_lon
FROM wins"""

# Stored windows with their fix counts.
WINDOWS_ALL_SQL = f"""WITH {_summaries()}
SELECT record_key, {_ts('ws')} AS window_start, {_ts('we')} AS window_end, fixes AS count FROM wins"""

# Windows that never close.
OPEN_WINDOWS_SQL = f"""WITH {_summaries()}
SELECT record_key, {_ts('ws')} AS window_start, fixes, {_ts('final_ms')} AS partition_stream_time
FROM wins WHERE NOT closed"""

# Fixes ignored as late.
LATE_FIX_AUDIT_SQL = f"""WITH {_summaries()}
SELECT topic_partition, log_offset, record_key, {_ts('event_ms')} AS event_time, {_ts('ws')} AS window_start,
       {_ts('stream_ms')} AS stream_time, stream_ms - (ws + 300000) AS lateness_ms
FROM assigned WHERE ws + 360000 <= stream_ms"""

# Per-partition stream time and window counts.
PARTITION_STREAM_TIME_SQL = f"""WITH {_summaries()},
r AS (SELECT topic_partition, max(stream_ms) AS st, count(*) AS rows,
             count(*) FILTER (WHERE ws + 360000 <= stream_ms) AS late_rows FROM assigned GROUP BY 1),
w AS (SELECT topic_partition, count(*) FILTER (WHERE closed) AS closed_windows,
             count(*) FILTER (WHERE NOT closed) AS open_windows FROM wins GROUP BY 1)
SELECT r.topic_partition, {_ts('r.st')} AS stream_time, r.rows, r.late_rows,
       coalesce(w.closed_windows, 0) AS closed_windows, coalesce(w.open_windows, 0) AS open_windows
FROM r LEFT JOIN w USING (topic_partition)"""

# Hopping windows: 5 minutes every 30 seconds.
HOPPING_WINDOW_ALERTS_SQL = f"""WITH {_summaries(advance=30000)}
SELECT record_key, {_ts('ws')} AS window_start, {_ts('we')} AS window_end, distance_m
FROM wins WHERE closed AND distance_m >= 1000"""

_SESSIONS = f"""{_timed()},
gaps AS (
  SELECT *, CASE WHEN lag(event_ms) OVER (PARTITION BY record_key ORDER BY event_ms) IS NULL
                   OR event_ms - lag(event_ms) OVER (PARTITION BY record_key ORDER BY event_ms) > 5000
            THEN 1 ELSE 0 END AS starts
  FROM timed
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY record_key ORDER BY event_ms, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM gaps
),
sess AS (
  SELECT record_key, sid, min(event_ms) AS s_ms, max(event_ms) AS e_ms, count(*) AS fixes,
         arg_min({{'lat': latitude, 'lon': longitude}}, log_offset) AS f,
         arg_max({{'lat': latitude, 'lon': longitude}}, log_offset) AS l
  FROM numbered GROUP BY record_key, sid
)"""

# Movement sessions split by gaps over 5 seconds.
SESSION_WINDOWS_SQL = f"""WITH {_SESSIONS}
SELECT record_key, {_ts('s_ms')} AS session_start, {_ts('e_ms')} AS session_end, fixes FROM sess"""

# Session alerts.
SESSION_WINDOW_ALERTS_SQL = f"""WITH {_SESSIONS}
SELECT record_key, {_ts('s_ms')} AS window_start, {_ts('e_ms')} AS window_end,
       {_haversine('f.lat', 'f.lon', 'l.lat', 'l.lon')} AS distance_m
FROM sess WHERE {_haversine('f.lat', 'f.lon', 'l.lat', 'l.lon')} >= 1000"""

# Sliding windows by direct self-join.
SLIDING_WINDOW_ALERTS_SQL = f"""WITH {_timed()},
live AS (SELECT * FROM timed WHERE event_ms + 30000 >= stream_ms),
bounds AS (
  SELECT DISTINCT topic_partition, record_key, event_ms - 30000 AS ws, event_ms AS we FROM live
  UNION
  SELECT DISTINCT topic_partition, record_key, event_ms + 1, event_ms + 30001 FROM live
),
content AS (
  SELECT b.topic_partition, b.record_key, b.ws, b.we,
         arg_min({{'lat': r.latitude, 'lon': r.longitude}}, r.log_offset) AS f,
         arg_max({{'lat': r.latitude, 'lon': r.longitude}}, r.log_offset) AS l
  FROM bounds b JOIN live r ON r.topic_partition = b.topic_partition AND r.record_key = b.record_key
       AND r.event_ms BETWEEN b.ws AND b.we
  GROUP BY 1, 2, 3, 4
)
SELECT c.record_key, {_ts('c.ws')} AS window_start, {_ts('c.we')} AS window_end,
       {_haversine('c.f.lat', 'c.f.lon', 'c.l.lat', 'c.l.lon')} AS distance_m
FROM content c JOIN finals fn USING (topic_partition)
WHERE fn.final_ms >= c.we AND {_haversine('c.f.lat', 'c.f.lon', 'c.l.lat', 'c.l.lon')} >= 1000"""


def windows_time_range_sql(from_ms: int, to_ms: int) -> str:
    """Stored windows whose start lies in [from_ms, to_ms]."""
    return f"""WITH {_summaries()}
SELECT record_key, {_ts('ws')} AS window_start, {_ts('we')} AS window_end, fixes AS count
FROM wins WHERE ws BETWEEN {int(from_ms)} AND {int(to_ms)}"""


def windows_key_range_sql(key: str, from_ms: int, to_ms: int) -> str:
    """One key's stored windows whose start lies in [from_ms, to_ms]."""
    return f"""WITH {_summaries()}
SELECT {_ts('ws')} AS window_start, fixes AS count
FROM wins WHERE record_key = '{key}' AND ws BETWEEN {int(from_ms)} AND {int(to_ms)}"""

# Every fix record once (a consumer starting at each partition's first offset).
DISTINCT_FIX_RECORDS_SQL = """
SELECT DISTINCT topic_partition, log_offset, record_ts, record_key, payload FROM fix_log"""


def grace_study_sql(graces_s: Sequence[int]) -> str:
    """The alert job once for every grace period."""
    return "\nUNION ALL\n".join(
        f"""SELECT * FROM (WITH {_summaries(grace=g * 1000)}
SELECT CAST({g} AS BIGINT) AS grace_s, (SELECT count(*) FROM assigned) - (SELECT count(*) FROM live) AS late_fixes,
       count(*) FILTER (closed) AS closed_windows, count(*) FILTER (NOT closed) AS open_windows,
       count(*) FILTER (closed AND distance_m >= 1000) AS alerts FROM wins)"""
        for g in sorted(set(graces_s))
    )


# Path length of each key and day over its fixes in time order.
DAILY_TRAVEL_SQL = f"""WITH {_timed(reject_missing=True)},
legs AS (
  SELECT record_key, CAST({_ts('event_ms')} AS DATE) AS day, latitude, longitude,
         lag(latitude) OVER w AS from_lat, lag(longitude) OVER w AS from_lon
  FROM (SELECT DISTINCT topic_partition, log_offset, record_key, event_ms, latitude, longitude FROM timed)
  WINDOW w AS (PARTITION BY record_key ORDER BY event_ms, topic_partition, log_offset)
)
SELECT record_key, day, count(*) AS fixes, coalesce(sum({_haversine('from_lat', 'from_lon', 'latitude', 'longitude')}) FILTER (from_lat IS NOT NULL), 0) AS path_m,
       coalesce(max({_haversine('from_lat', 'from_lon', 'latitude', 'longitude')}) FILTER (from_lat IS NOT NULL), 0) AS longest_leg_m
FROM legs GROUP BY ALL"""


def _first_reject(log: str, accepted: str) -> str:
    return f"""SELECT '{log}' AS log_name, topic_partition, log_offset, records_before, payload FROM (
  SELECT r.*, row_number() OVER (PARTITION BY topic_partition ORDER BY log_offset) - 1 AS records_before,
         a.log_offset IS NULL AS bad, min(CASE WHEN a.log_offset IS NULL THEN r.log_offset END) OVER (PARTITION BY topic_partition) AS stop
  FROM (SELECT DISTINCT topic_partition, log_offset, payload FROM {log}) r
  LEFT JOIN (SELECT DISTINCT topic_partition, log_offset FROM {accepted}) a USING (topic_partition, log_offset)
) WHERE log_offset = stop"""


def _any_key(log: str) -> str:
    return f"(SELECT * REPLACE (coalesce(record_key, '') AS record_key) FROM {log})"


# The first undecodable record of each partition of each log.
STRICT_RUN_CHECK_SQL = f"""WITH {decoded_views()},
{_decoded(False)},
{_table_records(_any_key('activity_log'), 'acts')},
{_table_records(_any_key('user_log'), 'usrs')}
{_first_reject('activity_log', 'acts')}
UNION ALL {_first_reject('user_log', 'usrs')}
UNION ALL {_first_reject('view_log', 'views')}
UNION ALL {_first_reject('fix_log', 'fixes')}"""
