"""Reference SQL (DuckDB dialect) for the bulk-load jobs over ``loader_lines``."""

from strider.plans.alerts_sql import _summaries, _ts
from strider.plans.rankings_sql import _ranking_sql, _table_records, decoded_views

# Lines as records: one trailing carriage return and a leading byte-order mark
# removed, blank lines skipped, keyed files split at the first pipe.
INGESTED = r"""
lines_clean AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS t,
         regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.json$', '') AS log_name,
         regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS load
  FROM loader_lines
),
lines_kept AS (
  SELECT *, log_name IN ('activities', 'users', 'geolocation-events') AS keyed, strpos(t, '|') AS sep
  FROM lines_clean WHERE NOT regexp_matches(t, '^\s*$')
),
ingested AS (
  SELECT file_name, line_no, log_name, load,
         CASE WHEN keyed THEN substr(t, 1, sep - 1) END AS record_key,
         CASE WHEN keyed THEN substr(t, sep + 1) ELSE t END AS value
  FROM lines_kept WHERE NOT keyed OR sep > 0
)"""

# Bulk-load lines as log records.
LOADER_FILE_INGEST_SQL = f"WITH {INGESTED} SELECT file_name, line_no, log_name, record_key, value FROM ingested"


def _as_log(log_name: str) -> str:
    return (
        "SELECT load AS topic_partition, line_no AS log_offset, CAST(NULL AS TIMESTAMPTZ) AS record_ts, "
        f"record_key, value AS payload FROM ingested WHERE log_name = '{log_name}'"
    )


# Per load folder: the ranking job with its tables loaded before its views.
LOADER_RANKINGS_SQL = f"""WITH {INGESTED},
act_log AS ({_as_log('activities')}),
usr_log AS ({_as_log('users')}),
view_src AS ({_as_log('statistic-events')}),
{decoded_views('view_src')},
{_table_records('act_log', 'acts')},
{_table_records('usr_log', 'usrs')},
acts_cur AS (
  SELECT topic_partition AS load, record_key, entity_id, entity_name FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, record_key ORDER BY log_offset DESC) AS rn FROM acts
  ) WHERE rn = 1
),
usrs_cur AS (
  SELECT topic_partition AS load, record_key, entity_id, entity_name FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, record_key ORDER BY log_offset DESC) AS rn FROM usrs
  ) WHERE rn = 1
),
enriched AS (
  SELECT v.topic_partition, v.log_offset, v.record_ts, v.topic_partition AS load,
         a.entity_id AS activity_id, a.entity_name AS activity_name,
         u.entity_id AS user_id, u.entity_name AS user_name, v.view_duration
  FROM views v
  JOIN acts_cur a ON a.load = v.topic_partition AND a.record_key = CAST(v.activity_id AS VARCHAR)
  JOIN usrs_cur u ON u.load = v.topic_partition AND u.record_key = CAST(v.user_id AS VARCHAR)
),
{_ranking_sql('enriched', 'load, activity_id', 'load, activity_id, rank, user_id, user_name, activity_name, view_duration')}"""

# Per load folder: the alert job over its fix file (one partition, line order).
LOADER_MOVEMENT_ALERTS_SQL = f"""WITH {INGESTED},
fix_src AS ({_as_log('geolocation-events')}),
{_summaries(source='fix_src')}
SELECT topic_partition AS load, record_key, {_ts('ws')} AS window_start, distance_m
FROM wins WHERE closed AND distance_m >= 1000"""
