"""A log consumer that starts at given offsets and remembers where it started.

On its first start the consumer records a start offset per log partition
next to its checkpoint: the offsets it was given, and for every other
partition the offset after its current end (a new consumer reads only what
arrives later).  Restarts reuse the recorded offsets, so the start position
does not move when the job is restarted.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.schemas import LOG_SCHEMA, OFFSET, PARTITION, PAYLOAD, RECORD_KEY, RECORD_TS
from strider.streaming.exactly_once import AppendOnce, log_files, log_stream, read_output, run_available


def recorded_starts(spark: SparkSession, out_dir: str, source_dir: str, table: str,
                    start_offsets: DataFrame | None) -> DataFrame:
    """The start offsets of this consumer, recorded on first use."""
    path = os.path.join(out_dir, "start_offsets")
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        pass
    ends = log_files(spark, source_dir, table).groupBy(PARTITION).agg((F.max(OFFSET) + 1).alias("end_offset"))
    if start_offsets is None:
        starts = ends.select(PARTITION, F.col("end_offset").alias("start_offset"))
    else:
        given = start_offsets.select(PARTITION, "start_offset")
        starts = ends.join(given, PARTITION, "full").select(
            PARTITION, F.coalesce("start_offset", "end_offset").alias("start_offset")
        )
    starts.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def consume(spark: SparkSession, source_dir: str, table: str, out_dir: str,
            start_offsets: DataFrame | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream a log from its recorded start offsets into ``<out_dir>/records``."""
    starts = recorded_starts(spark, out_dir, source_dir, table, start_offsets)

    def transform(new: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        # A partition that held no records at the first start reads everything that arrives.
        kept = new.join(F.broadcast(starts), PARTITION, "left").where(
            F.col("start_offset").isNull() | (F.col(OFFSET) >= F.col("start_offset"))
        )
        return {"records": kept.select(PARTITION, OFFSET, RECORD_TS, RECORD_KEY, PAYLOAD)}

    stream = log_stream(spark, source_dir, table, LOG_SCHEMA, files_per_batch)
    run_available(stream, AppendOnce(out_dir, transform), os.path.join(out_dir, "checkpoint"))
    records = read_output(spark, out_dir, "records")
    if records is None:
        return spark.createDataFrame([], LOG_SCHEMA)
    return records
