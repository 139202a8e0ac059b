"""Append every log record once from a Structured Streaming query.

Records of a log partition arrive in offset order, so the largest offset
already written per partition (its high-water mark) tells which records of a
new micro-batch are new: copies in the export and records of a batch replayed
after a restart are at or below it.  The marks are one row per log partition,
written next to the data after every batch.

Each attempt at a batch writes into its own folder
(``batch_id=<n>/attempt=<id>``) and writes its marks last; the marks are the
batch's commit.  A replayed batch that already committed is skipped, readers
only see committed attempts, and nothing is ever overwritten or deleted.
Together with the query's checkpoint this gives exactly-once output without
keeping every key as streaming state.

The marks rely on each log partition's records arriving in offset order
across batches, which a Kafka partition guarantees; a file source takes files
in modification-time order, so files must be added in offset order.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strider.schemas import OFFSET, PARTITION, POSITION

# Named tables of a batch; one with its partition columns is written in a folder for each of their values.
Tables = dict[str, DataFrame | tuple[DataFrame, list[str]]]
Transform = Callable[[DataFrame, int], Tables]


def _marks(spark: SparkSession, marks_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(marks_dir)
    except AnalysisException:
        return None


def write_batch(out_dir: str, batch_id: int, tables: Tables, marks: DataFrame) -> None:
    """Write a batch's tables as plain Parquet folders, and last its ``marks``, which make them visible to readers."""
    # The first letter keeps the name from being read as a number.
    place = os.path.join(f"batch_id={batch_id}", f"attempt=a{uuid.uuid4().hex[:15]}")
    for name, table in tables.items():
        frame, partitions = table if isinstance(table, tuple) else (table, [])
        frame.write.partitionBy(*partitions).parquet(os.path.join(out_dir, name, place))
    marks.coalesce(1).write.parquet(os.path.join(out_dir, "offset_marks", place))


def last_marks(spark: SparkSession, out_dir: str) -> Row | None:
    """The marks of the last committed batch (one of their rows), with its ``batch_id``."""
    marks = _marks(spark, os.path.join(out_dir, "offset_marks"))
    return None if marks is None else marks.orderBy(F.desc("batch_id")).first()


def high_water(spark: SparkSession, marks_dir: str, before_batch: int) -> DataFrame | None:
    """Largest written offset per partition over batches before ``before_batch``."""
    marks = _marks(spark, marks_dir)
    if marks is None:
        return None
    return (
        marks.where(F.col("batch_id") < before_batch)
        .groupBy(PARTITION)
        .agg(F.max("high_water").alias("high_water"))
    )


class AppendOnce:
    """``foreachBatch`` target writing the outputs of ``transform`` once per record.

    ``transform(new_records, batch_id)`` gets the batch's new distinct records
    and returns named DataFrames; each is written to ``<out_dir>/<name>/``.
    """

    def __init__(self, out_dir: str, transform: Transform):
        self.out_dir = out_dir.rstrip("/")
        self.transform = transform

    @property
    def marks_dir(self) -> str:
        return os.path.join(self.out_dir, "offset_marks")

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        new = batch.dropDuplicates(POSITION)
        marks = high_water(spark, self.marks_dir, batch_id)
        if marks is not None:
            new = new.join(F.broadcast(marks), PARTITION, "left").where(
                F.col("high_water").isNull() | (F.col(OFFSET) > F.col("high_water"))
            ).drop("high_water")
        return new

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        marks = _marks(spark, self.marks_dir)
        return marks is not None and marks.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def __call__(self, batch: DataFrame, batch_id: int) -> bool:
        """Write a batch; False if it was written before."""
        spark = batch.sparkSession
        if self.committed(spark, batch_id):
            return False
        new = self.fresh(batch, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            marks = new.groupBy(PARTITION).agg(F.max(OFFSET).alias("high_water"))
            previous = high_water(spark, self.marks_dir, batch_id)
            if previous is not None:
                marks = marks.unionByName(previous).groupBy(PARTITION).agg(F.max("high_water").alias("high_water"))
            write_batch(self.out_dir, batch_id, self.transform(new, batch_id), marks)
        finally:
            new.unpersist()
        return True


def last_batch(spark: SparkSession, out_dir: str) -> int:
    """Number of the last committed batch under ``out_dir``, or -1."""
    last = last_marks(spark, out_dir)
    return -1 if last is None else int(last["batch_id"])


def read_output(spark: SparkSession, out_dir: str, name: str, after: int = -1, numbered: bool = False) -> DataFrame | None:
    """Rows of one table of the committed batches beyond batch ``after``, with their ``batch_id`` if ``numbered``."""
    marks = _marks(spark, os.path.join(out_dir, "offset_marks"))
    if marks is None:
        return None
    try:
        rows = spark.read.parquet(os.path.join(out_dir, name))
    except AnalysisException:
        return None
    done = marks.where(F.col("batch_id") > after).select("batch_id", "attempt").distinct()
    rows = rows.where(F.col("batch_id") > after).join(done, ["batch_id", "attempt"], "left_semi")
    return rows.drop("attempt", *([] if numbered else ["batch_id"]))


def _table_files(tables_dir: str, table: str) -> str:
    """A table's files: one file, several, or folders of part files."""
    return f"{tables_dir.rstrip('/')}/{table}*.parquet"


def log_stream(spark: SparkSession, tables_dir: str, table: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Read an exported log table as a stream, in batches of at most ``files_per_batch`` files if given."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_table_files(tables_dir, table))


def log_files(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The same files as :func:`log_stream`, read as a batch (what is there now)."""
    return spark.read.parquet(_table_files(tables_dir, table))


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
