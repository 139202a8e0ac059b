"""Record layouts shared by the jobs.

Raw logs are exports of message logs: one row per record with its position
(``topic_partition``, ``log_offset``), arrival time ``record_ts``, optional key
and JSON ``payload`` (null is a delete in keyed logs).  A record is identified
by its position; the export is at-least-once, so a position can occur twice as
identical rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARTITION = "topic_partition"
OFFSET = "log_offset"
RECORD_TS = "record_ts"
RECORD_KEY = "record_key"
PAYLOAD = "payload"

POSITION = [PARTITION, OFFSET]
# Total order of records across partitions and logs: arrival time, then position.
ARRIVAL = [RECORD_TS, PARTITION, OFFSET]

LOG_SCHEMA = T.StructType(
    [
        T.StructField(PARTITION, T.IntegerType(), False),
        T.StructField(OFFSET, T.LongType(), False),
        T.StructField(RECORD_TS, T.TimestampType(), False),
        T.StructField(RECORD_KEY, T.StringType(), True),
        T.StructField(PAYLOAD, T.StringType(), True),
    ]
)

VIEW_LOG_SCHEMA = T.StructType(
    [
        T.StructField(PARTITION, T.IntegerType(), False),
        T.StructField(OFFSET, T.LongType(), False),
        T.StructField(RECORD_TS, T.TimestampType(), False),
        T.StructField(RECORD_KEY, T.BinaryType(), True),
        T.StructField(PAYLOAD, T.StringType(), True),
    ]
)

ENTRY_FIELDS = ["activity_id", "user_id", "activity_name", "user_name", "view_duration"]

RANKING_ENTRY = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("activity_name", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("view_duration", T.DoubleType()),
    ]
)

FIX_POINT = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
