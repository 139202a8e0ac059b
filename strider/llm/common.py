"""Small helpers that the operators of this package share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.session import job_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared working folder and continue from it.

    The last columns can be named as ``folders``: their values get a folder each,
    and a filter on them reads no others.

    Cuts the lineage at a result that several later steps read.  The table is
    on storage that every executor reaches, so losing executors costs nothing.
    """
    path = f"{job_dir(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """About ``size`` different rows, chosen by a hash of their columns, or all if there are fewer.

    Only hashes are ordered; the rows themselves stay where they are.  Of rows
    that are equal in every column, one is taken.
    """
    spot = F.xxhash64(*df.columns)
    last = df.select(spot.alias("spot")).distinct().orderBy("spot").limit(size).agg(F.max("spot")).first()[0]
    return df.where(spot <= F.lit(last)).distinct()


def byte_slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut an array of binary texts into slices of about ``size`` bytes, or of one text that is longer."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + size, "right")))
        yield texts.slice(start, end - start)
        start = end


FILTER_BITS = 1 << 26


def key_bitmap(keys: DataFrame) -> Broadcast:
    """A bitmap of fixed size in which the 64-bit ids or hashes in ``keys`` (one long column) have set bits.

    It keeps rows that can't match out of the shuffle of a join; the join itself
    stays exact.
    """
    name = keys.columns[0]
    spot = F.pmod(name, F.lit(FILTER_BITS))
    words = keys.groupBy(F.floor(spot / 64).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(`{name}`, 64) as int))")).alias("bits"))
    found = words.toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_be_in(bitmap: Broadcast, values: pa.Array) -> pa.Array:
    """False for values that are certainly not among the bitmap's keys."""
    at = pc.fill_null(values, 0).to_numpy(zero_copy_only=False) % FILTER_BITS
    return pa.array((bitmap.value[at // 64] >> (at % 64) & 1).astype(bool))


def possible_match(keys: DataFrame) -> Callable[[Column], Column]:
    """:func:`may_be_in` for a column."""
    bitmap = key_bitmap(keys)

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        return may_be_in(bitmap, values)

    return test


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BoundedCache(dict):
    """A dict that computes missing values, and starts anew once it holds ``limit`` of them.

    Words repeat, so per-word work is done once; the limit bounds a worker's memory.
    """

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


_KEPT: dict = {}


def kept_by_worker(key, make: Callable):
    """What this Python worker keeps under ``key`` from task to task; ``make`` creates it, in place of any other."""
    if key not in _KEPT:
        free_worker()
        _KEPT[key] = make()
    return _KEPT[key]


def free_worker() -> None:
    """Free what this Python worker keeps from an earlier step.

    Workers outlive the steps that they work for, and executors have to hold
    their memory as well as that of the step at hand.
    """
    if _KEPT:
        _KEPT.clear()
        pa.default_memory_pool().release_unused()
