"""Reference SQL (DuckDB dialect) for the ranking job's results.

Each constant is a complete query over the exported tables registered as
views under their own names (``view_log``, ``activity_log``, ``user_log``).
They state the same rules as the Spark jobs in plain window-function SQL,
with no slicing or bucketing, and serve as independent checks in tests.
"""

# Decimal-number text; the same rule the Spark decoders use.
NUMBER_RE = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def _whole(text: str) -> str:
    dec = f"TRY_CAST(trim({text}) AS DECIMAL(38,9))"
    return (
        f"CASE WHEN regexp_matches({text}, '{NUMBER_RE}') AND {dec} = floor({dec}) "
        f"THEN TRY_CAST({dec} AS BIGINT) END"
    )


def _number(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '{NUMBER_RE}') THEN TRY_CAST(trim({text}) AS DOUBLE) END"


def _object(payload: str) -> str:
    return f"(CASE WHEN json_valid({payload}) THEN json_type({payload}) = 'OBJECT' ELSE false END)"


def decoded_views(source: str = "view_log") -> str:
    return f"""
views_raw AS (
  SELECT DISTINCT topic_partition, log_offset, record_ts, payload FROM {source}
),
views_txt AS (
  SELECT topic_partition, log_offset, record_ts,
         CASE WHEN payload IS NOT NULL AND {_object('payload')} THEN payload END AS obj
  FROM views_raw
),
views_fields AS (
  SELECT topic_partition, log_offset, record_ts,
         json_extract_string(obj, '$.user_id') AS u_t,
         json_extract_string(obj, '$.activity_id') AS a_t,
         json_extract_string(obj, '$.view_duration') AS d_t
  FROM views_txt WHERE obj IS NOT NULL
),
views AS (
  SELECT * FROM (
    SELECT topic_partition, log_offset, record_ts,
           {_whole('u_t')} AS user_id, {_whole('a_t')} AS activity_id, {_number('d_t')} AS view_duration
    FROM views_fields
  ) WHERE user_id IS NOT NULL AND activity_id IS NOT NULL AND view_duration IS NOT NULL
)"""


DECODED_VIEWS = decoded_views()


def _table_records(log: str, name: str) -> str:
    return f"""
{name}_fields AS (
  SELECT topic_partition, log_offset, record_ts, record_key, payload IS NULL AS deleted,
         CASE WHEN payload IS NOT NULL AND {_object('payload')} THEN payload END AS obj
  FROM {log} WHERE record_key IS NOT NULL
),
{name}_txt AS (
  SELECT *, json_extract_string(obj, '$.id') AS id_t, json_extract_string(obj, '$.name') AS name_t
  FROM {name}_fields
),
{name} AS (
  SELECT topic_partition, log_offset, record_ts, record_key, deleted,
         CASE WHEN NOT deleted THEN {_whole('id_t')} END AS entity_id,
         CASE WHEN NOT deleted THEN name_t END AS entity_name
  FROM {name}_txt
  WHERE deleted OR {_whole('id_t')} IS NOT NULL
)"""


def _as_of(views: str, key_expr: str, table: str, out: str) -> str:
    return f"""
{out}_merged AS (
  SELECT {key_expr} AS k, record_ts, 1 AS side, topic_partition, log_offset,
         NULL::STRUCT(deleted BOOLEAN, entity_id BIGINT, entity_name VARCHAR) AS ver,
         topic_partition AS v_tp, log_offset AS v_off
  FROM {views}
  UNION ALL
  SELECT record_key, record_ts, 0, topic_partition, log_offset,
         {{'deleted': deleted, 'entity_id': entity_id, 'entity_name': entity_name}}, NULL, NULL
  FROM {table}
),
{out} AS (
  SELECT v_tp, v_off, state FROM (
    SELECT side, v_tp, v_off,
           last_value(ver IGNORE NULLS) OVER (PARTITION BY k ORDER BY record_ts, side, topic_partition, log_offset
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
    FROM {out}_merged
  ) WHERE side = 1
)"""


ENRICHED_AS_OF = f"""
{DECODED_VIEWS},
{_table_records('activity_log', 'acts')},
{_table_records('user_log', 'usrs')},
{_as_of('views', 'CAST(activity_id AS VARCHAR)', 'acts', 'act_state')},
views_act AS (
  SELECT v.*, s.state AS act FROM views v JOIN act_state s ON s.v_tp = v.topic_partition AND s.v_off = v.log_offset
  WHERE s.state IS NOT NULL AND NOT s.state.deleted
),
{_as_of('views_act', 'CAST(user_id AS VARCHAR)', 'usrs', 'usr_state')},
enriched AS (
  SELECT v.topic_partition, v.log_offset, v.record_ts,
         v.act.entity_id AS activity_id, v.act.entity_name AS activity_name,
         s.state.entity_id AS user_id, s.state.entity_name AS user_name, v.view_duration
  FROM views_act v JOIN usr_state s ON s.v_tp = v.topic_partition AND s.v_off = v.log_offset
  WHERE s.state IS NOT NULL AND NOT s.state.deleted
)"""

# Enriched views, as of each view's arrival.
ENRICH_VIEWS_AS_OF_SQL = f"WITH {ENRICHED_AS_OF} SELECT * FROM enriched"


def _ranking_sql(source: str, group: str, columns: str) -> str:
    return f"""
kept AS (
  SELECT * FROM (
    SELECT *, CASE WHEN view_duration = 0 THEN 0.0 ELSE view_duration END AS dkey,
           row_number() OVER (PARTITION BY {group}, CASE WHEN view_duration = 0 THEN 0.0 ELSE view_duration END
                              ORDER BY record_ts, topic_partition, log_offset) AS rn
    FROM {source}
  ) WHERE rn = 1
)
SELECT {columns} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {group} ORDER BY dkey DESC) AS INTEGER) AS rank FROM kept
)"""


# Per activity, first view per distinct duration, ranked longest first.
ACTIVITY_RANKINGS_SQL = f"""WITH {ENRICHED_AS_OF},
{_ranking_sql('enriched', 'activity_id', 'activity_id, rank, user_id, user_name, activity_name, view_duration')}"""

# The same ranking grouped by user.
USER_RANKINGS_SQL = f"""WITH {ENRICHED_AS_OF},
{_ranking_sql('enriched', 'user_id', 'user_id, rank, activity_id, activity_name, user_name, view_duration')}"""

# Views dropped by the as-of enrichment and the table that missed.
JOIN_MISS_REPORT_SQL = f"""WITH {ENRICHED_AS_OF}
SELECT v.topic_partition, v.log_offset, v.record_ts, v.activity_id, v.user_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM views_act a WHERE a.topic_partition = v.topic_partition
                             AND a.log_offset = v.log_offset) THEN 'activity' ELSE 'user' END AS reason
FROM views v
WHERE NOT EXISTS (SELECT 1 FROM enriched e WHERE e.topic_partition = v.topic_partition AND e.log_offset = v.log_offset)"""


def _current_sql(name: str, id_name: str, name_name: str) -> str:
    return f"""
{name}_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, topic_partition DESC,
                                 log_offset DESC) AS rn
    FROM {name}
  ) WHERE rn = 1 AND NOT deleted
),
{name}_current AS (
  SELECT record_key, entity_id AS {id_name}, entity_name AS {name_name}, record_ts AS updated_ts FROM {name}_last
)"""


ACTIVITY_TABLE_CURRENT_SQL = f"""WITH {_table_records('activity_log', 'acts')},
{_current_sql('acts', 'activity_id', 'activity_name')}
SELECT * FROM acts_current"""

USER_TABLE_CURRENT_SQL = f"""WITH {_table_records('user_log', 'usrs')},
{_current_sql('usrs', 'user_id', 'user_name')}
SELECT * FROM usrs_current"""

ENRICHED_CURRENT = f"""
{DECODED_VIEWS},
{_table_records('activity_log', 'acts')},
{_table_records('user_log', 'usrs')},
{_current_sql('acts', 'activity_id', 'activity_name')},
{_current_sql('usrs', 'user_id', 'user_name')},
enriched_cur AS (
  SELECT v.topic_partition, v.log_offset, v.record_ts, a.activity_id, a.activity_name, u.user_id, u.user_name,
         v.view_duration
  FROM views v
  JOIN acts_current a ON a.record_key = CAST(v.activity_id AS VARCHAR)
  JOIN usrs_current u ON u.record_key = CAST(v.user_id AS VARCHAR)
)"""

# Views joined to the tables as they are at the end of the logs.
ENRICH_VIEWS_CURRENT_SQL = f"WITH {ENRICHED_CURRENT} SELECT * FROM enriched_cur"

# Rankings over the end-of-log tables.
ACTIVITY_RANKINGS_CURRENT_TABLES_SQL = f"""WITH {ENRICHED_CURRENT},
{_ranking_sql('enriched_cur', 'activity_id', 'activity_id, rank, user_id, user_name, activity_name, view_duration')}"""

# Typed view events.
VIEW_DECODE_SQL = f"WITH {DECODED_VIEWS} SELECT topic_partition, log_offset, record_ts, user_id, activity_id, view_duration FROM views"

# Last record per key, tombstones kept.
ACTIVITY_LOG_COMPACTION_SQL = """
SELECT record_key, topic_partition, log_offset, record_ts, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, topic_partition DESC,
                               log_offset DESC) AS rn
  FROM activity_log WHERE record_key IS NOT NULL
) WHERE rn = 1"""
USER_LOG_COMPACTION_SQL = ACTIVITY_LOG_COMPACTION_SQL.replace("activity_log", "user_log")

# Ranking entries with their store key.
RANKINGS_ALL_SQL = f"""WITH r AS ({ACTIVITY_RANKINGS_SQL})
SELECT CAST(activity_id AS VARCHAR) AS activity_key, rank, activity_id, user_id, user_name, activity_name,
       view_duration FROM r"""

# Number of ranked activities.
RANKINGS_COUNT_SQL = f"WITH r AS ({ACTIVITY_RANKINGS_SQL}) SELECT CAST(count(DISTINCT activity_id) AS BIGINT) AS activities FROM r"

# Enriched views a ranking ignores.
DUPLICATE_DURATION_DROPS_SQL = f"""WITH {ENRICHED_AS_OF},
firsts AS (
  SELECT *, first_value(topic_partition) OVER w AS kept_topic_partition, first_value(log_offset) OVER w AS kept_log_offset
  FROM enriched
  WINDOW w AS (PARTITION BY activity_id, CASE WHEN view_duration = 0 THEN 0.0 ELSE view_duration END
               ORDER BY record_ts, topic_partition, log_offset)
)
SELECT topic_partition, log_offset, activity_id, user_id, view_duration, kept_topic_partition, kept_log_offset
FROM firsts WHERE NOT (topic_partition = kept_topic_partition AND log_offset = kept_log_offset)"""


def rankings_get_sql(key: str) -> str:
    """One activity's stored ranking by exact key."""
    return f"SELECT * FROM ({RANKINGS_ALL_SQL}) WHERE activity_key = '{key}'"


def rankings_range_sql(low: str, high: str) -> str:
    """Stored rankings whose key lies in [low, high], compared as bytes."""
    return f"SELECT * FROM ({RANKINGS_ALL_SQL}) WHERE activity_key >= '{low}' AND activity_key <= '{high}'"


def rankings_as_of_sql(at: str) -> str:
    """Rankings over only the records of the three logs that arrived by ``at``."""
    sql = ACTIVITY_RANKINGS_SQL
    for log in ("view_log", "activity_log", "user_log"):
        sql = sql.replace(f"FROM {log}", f"FROM (SELECT * FROM {log} WHERE record_ts <= TIMESTAMPTZ '{at}') AS {log}")
    return sql


def _versions(entity: str) -> str:
    return f"""SELECT '{entity}' AS entity, record_key, row_number() OVER (PARTITION BY record_key ORDER BY record_ts, topic_partition, log_offset) AS version,
       entity_id AS id, entity_name AS name, record_ts AS valid_from, valid_to
FROM (
  SELECT *, lead(record_ts) OVER (PARTITION BY record_key ORDER BY record_ts, topic_partition, log_offset) AS valid_to
  FROM (SELECT DISTINCT topic_partition, log_offset, record_ts, record_key, deleted, entity_id, entity_name FROM {entity}_records)
) WHERE NOT deleted"""


# Every version of every activity and user with its validity.
TABLE_VERSION_HISTORY_SQL = f"""WITH {_table_records('activity_log', 'activity_records')},
{_table_records('user_log', 'user_records')}
{_versions('activity')}
UNION ALL
{_versions('user')}"""

# Daily audience figures of each activity.
ACTIVITY_DAILY_STATS_SQL = f"""WITH {ENRICHED_AS_OF}
SELECT activity_id, CAST(record_ts AS DATE) AS day, count(*) AS views, count(DISTINCT user_id) AS viewers,
       sum(view_duration) AS total_duration, quantile_cont(view_duration, 0.5) AS median_duration, max(view_duration) AS longest_duration
FROM enriched GROUP BY ALL"""


def audience_overlap_sql(least: float) -> str:
    """Pairs of activities with similar audiences, from all pairs that share a user."""
    return f"""WITH {ENRICHED_AS_OF},
members AS MATERIALIZED (SELECT DISTINCT activity_id, user_id FROM enriched),
sizes AS (SELECT activity_id, count(*) AS n FROM members GROUP BY 1),
shared AS (
  SELECT a.activity_id AS activity_a, b.activity_id AS activity_b, count(*) AS shared_users
  FROM members a JOIN members b USING (user_id) WHERE a.activity_id < b.activity_id GROUP BY 1, 2
)
SELECT activity_a, activity_b, shared_users, a.n AS users_a, b.n AS users_b, shared_users / (a.n + b.n - shared_users) AS similarity
FROM shared JOIN sizes a ON a.activity_id = activity_a JOIN sizes b ON b.activity_id = activity_b
WHERE shared_users / (a.n + b.n - shared_users) >= {least!r}"""
