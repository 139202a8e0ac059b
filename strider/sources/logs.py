"""Reading exported message logs.

A log may come from Parquet exports (the default), from any other batch
source that yields the log columns, or from Kafka through
:func:`kafka_log` (the connector jar must be on the classpath).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.schemas import OFFSET, PARTITION, PAYLOAD, POSITION, RECORD_KEY, RECORD_TS

LOG_TABLES = ("activity_log", "user_log", "view_log", "fix_log", "loader_lines")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one exported table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: copies share a position and are equal in every column."""
    return log.dropDuplicates(POSITION)


def records_from_offsets(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Records a new consumer reads: those at or after its start offset.

    ``start_offsets`` has columns ``topic_partition`` and ``start_offset``; a
    partition with no row there starts after its end and contributes nothing.
    The start table has one row per log partition, so it is broadcast.
    """
    starts = F.broadcast(start_offsets.select(PARTITION, "start_offset"))
    kept = log.join(starts, PARTITION, "inner").where(F.col(OFFSET) >= F.col("start_offset"))
    return distinct_records(kept.select(PARTITION, OFFSET, RECORD_TS, RECORD_KEY, PAYLOAD))


def kafka_log(spark: SparkSession, servers: str, topic: str, options: Mapping[str, str] | None = None,
              stream: bool = False) -> DataFrame:
    """Read a Kafka topic into the log columns (needs the Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("partition").alias(PARTITION),
        F.col("offset").alias(OFFSET),
        F.col("timestamp").alias(RECORD_TS),
        F.col("key").cast("string").alias(RECORD_KEY),
        F.col("value").cast("string").alias(PAYLOAD),
    )


def kafka_feed(spark: SparkSession, servers: str, topics: Sequence[str], options: Mapping[str, str] | None = None) -> DataFrame:
    """Several Kafka topics as one stream, as :mod:`strider.streaming.service` takes it (needs the Kafka connector)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    return reader.options(**(options or {})).load().select("topic", "partition", "offset", "timestamp", "key", "value")


def split_at_offsets(fix_log: DataFrame, cuts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records below and at-or-above a cut offset per partition (``cut_offset``)."""
    joined = fix_log.join(F.broadcast(cuts.select(PARTITION, "cut_offset")), PARTITION, "left")
    below = joined.where(F.col(OFFSET) < F.col("cut_offset")).drop("cut_offset")
    rest = joined.where(F.col("cut_offset").isNull() | (F.col(OFFSET) >= F.col("cut_offset"))).drop("cut_offset")
    return below, rest
