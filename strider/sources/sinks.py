"""Writing job outputs.

Tables are written as Parquet under a folder the caller names (normally one
made by :func:`strider.session.job_dir`).  Writers never replace an existing
folder: writing to a path that exists is an error.  Tables meant for lookups by key or
key range are range-partitioned and sorted on the key, so Parquet row-group
statistics let a lookup skip everything else.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partitions: Sequence[str] = ()) -> None:
    """Write a table, with one folder for each value of the ``partitions`` columns."""
    df.write.mode("errorifexists").partitionBy(*partitions).parquet(path)


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], files: int | None = None,
                 partitions: Sequence[str] = ()) -> None:
    """Write a table sorted by ``keys`` so that key and key-range reads prune files."""
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").partitionBy(*partitions).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one column as UTF-8 text lines (a text folder)."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_key_value(df: DataFrame, path: str, key: str = "record_key", value: str = "value",
                    extra: tuple[str, ...] = ()) -> None:
    """Write topic-shaped records (key and value, plus any ``extra`` columns) as a Parquet folder."""
    df.select(F.col(key).alias("key"), F.col(value).alias("value"), *extra).write.mode("errorifexists").parquet(path)


def send_to_kafka(servers: str) -> Callable[[DataFrame], None]:
    """A writer of records (topic, key, value) to the Kafka topics they name (needs the Kafka connector)."""
    return lambda records: records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
