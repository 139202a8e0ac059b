"""Near-duplicate embeddings by an inverted multi-index.

Each half of the unit vectors has a codebook of its own, fitted on a bounded
sample, and a pair of codes names a cell of the product grid.  Every vector is
stored in its own cell and visits the nearest cells in order of distance
(multi-sequence traversal) as far as a vector at the least linked cosine would
be found with the target recall.  Vectors that meet in a cell are compared
exactly, in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.common import bounded_sample, read_table, stage
from strider.llm.components import connected_components

MIN_COSINE = 0.95
TARGET_RECALL = 0.99
SAMPLE = 20_000  # vectors that the codebooks are fitted on
CELL_ROWS = 50  # vectors wanted in a cell on average
MOST_CODES = 1024  # codes of a codebook
BLOCK = 1000  # vectors of one side of a block comparison


def _distances(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ codes.T + (codes**2).sum(1)


def fit_codebook(vectors: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Means of ``size`` clusters (Lloyd's algorithm from evenly spaced rows)."""
    codes = vectors[np.linspace(0, len(vectors) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(vectors, codes).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, vectors)
        codes[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codes


class MultiIndex:
    """Two codebooks and the extra squared distance up to which cells are visited."""

    def __init__(self, sample: np.ndarray, codes: int):
        self.half = sample.shape[1] // 2
        codes = min(codes, len(sample))
        self.left, self.right = fit_codebook(sample[:, : self.half], codes), fit_codebook(sample[:, self.half :], codes)
        # Turn sample vectors by the largest linked angle and see how far off their cells lie.
        noise = np.random.default_rng(7).normal(size=sample.shape)
        noise -= (noise * sample).sum(1)[:, None] * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1), 1e-12)[:, None]
        turned = MIN_COSINE * sample + sqrt(1 - MIN_COSINE**2) * noise
        a, b = self.distances(sample)
        ta, tb = self.distances(turned)
        rows = np.arange(len(sample))
        extra = a[rows, ta.argmin(1)] + b[rows, tb.argmin(1)] - a.min(1) - b.min(1)
        self.reach = float(np.quantile(extra, TARGET_RECALL)) + 1e-9

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _distances(vectors[:, : self.half], self.left), _distances(vectors[:, self.half :], self.right)

    def visits(self, vectors: np.ndarray) -> list[list[int]]:
        """Cells to visit for each vector, its own cell first."""
        found = []
        for a, b in zip(*self.distances(vectors)):
            i_order, j_order = a.argsort(kind="stable"), b.argsort(kind="stable")
            a, b = a[i_order], b[j_order]
            most, heap, cells = a[0] + b[0] + self.reach, [(a[0] + b[0], 0, 0)], []
            while heap and heap[0][0] <= most:
                _, i, j = heapq.heappop(heap)
                cells.append(int(i_order[i]) * len(self.right) + int(j_order[j]))
                if j + 1 < len(b):
                    heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(a):
                    heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            found.append(cells)
        return found


def unit_vectors(raw: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(raw), dtype=np.float64).reshape(len(raw), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vector_bytes(embedding: Column) -> Column:
    """The components as doubles, or null for a vector that can't be compared."""

    @F.arrow_udf("binary")
    def packed(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows:
            values = None if row.values is None or row.values.null_count else row.values.to_numpy().astype(np.float64)
            usable = values is not None and len(values) > 1 and np.isfinite(values).all() and values.any()
            out.append((values + 0.0).tobytes() if usable else None)
        return pa.array(out, pa.binary())

    return packed(embedding)


def _local_roots(links: np.ndarray, ids: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each linked row and column of ``links`` reaches within the block pair."""
    rows, columns = ids.copy(), other.copy()
    while True:
        new_columns = np.minimum(columns, np.where(links, rows[:, None], np.iinfo(np.int64).max).min(0))
        new_rows = np.minimum(rows, np.where(links, new_columns[None, :], np.iinfo(np.int64).max).min(1))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _compare(table: pa.Table) -> pa.Table:
    """Links between the visitors and the residents of one cell, counted for both."""
    visiting = table.column("visiting").to_numpy()
    ids, weights = table.column("id").to_numpy(), table.column("copies").to_numpy()
    out = {"id": np.array([], np.int64), "links": np.array([], np.int64), "root": np.array([], np.int64)}
    if visiting.any() and not visiting.all():
        vectors, cells = unit_vectors(table.column("vector").to_pylist()), table.column("cells").to_pylist()
        v, r = np.flatnonzero(visiting), np.flatnonzero(~visiting)
        links = (vectors[v] @ vectors[r].T >= MIN_COSINE) & (ids[v][:, None] != ids[r][None, :])
        v, r, links = v[links.any(1)], r[links.any(0)], links[links.any(1)][:, links.any(0)]
        if len(v):
            # A resident that visits the visitor's own cell counts this link there.
            homes, at = np.unique([cells[k][0] for k in v], return_inverse=True)
            mutual = np.array([[home in own for own in map(set, (cells[k] for k in r))] for home in homes])[at]
            rows, columns = _local_roots(links, ids[v], ids[r])
            out = {
                "id": np.concatenate([ids[v], ids[r]]),
                "links": np.concatenate([links @ weights[r], (links & ~mutual).T @ weights[v]]),
                "root": np.concatenate([rows, columns]),
            }
    return pa.table(out)


def near_duplicates(rows: DataFrame) -> DataFrame:
    """Links and components of the vectors in ``rows`` (vec_id long, embedding array of float or double).

    Returns one row per row: vec_id, n_links (other ids linked directly),
    component_id (smallest id that links reach, itself included) and kept.
    Vectors that are null, zero or shorter than two components, or that hold a
    null or non-finite component, are linked with nothing, and so are rows
    without vec_id.  Equal vectors are represented by one of them.  Vectors of
    another length than most are linked with their exact copies only.
    """
    rows = stage(rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector_bytes(F.col("embedding")).alias("vector")), "vectors")
    usable = rows.where("vector is not null and vec_id is not null").distinct()
    distinct = stage(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    usual = distinct.groupBy(F.octet_length("vector").alias("bytes")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "bytes").first()
    compared = distinct.where(F.octet_length("vector") == (usual["bytes"] if usual else 0))
    sample = [bytes(r[0]) for r in bounded_sample(compared.select("vector"), SAMPLE).collect()]
    alone = (F.coalesce("root", "vec_id"), F.coalesce(F.col("vec_id") == F.coalesce("root", "vec_id"), F.lit(True)))
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    codes = min(MOST_CODES, ceil(sqrt(usual["n"] / CELL_ROWS)))
    index = rows.sparkSession.sparkContext.broadcast(MultiIndex(unit_vectors(sample), codes))

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        return pa.array(index.value.visits(unit_vectors(vectors.to_pylist())), pa.list_(pa.int32())) if len(vectors) else pa.array([], pa.list_(pa.int32()))

    placed = stage(compared.withColumn("cells", cells("vector")), "cells")
    visits = placed.select("*", F.explode("cells").alias("cell"))
    residents = placed.withColumn("cell", F.col("cells")[0])
    sizes = residents.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).join(
        visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("visit_blocks")), "cell"
    )
    spot = F.xxhash64("id")
    own = residents.join(sizes, "cell").select(
        "cell", "id", "copies", "vector", "cells", F.lit(False).alias("visiting"), F.pmod(spot, "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("visit_blocks") - 1)).alias("visit_block"),
    )
    other = visits.join(sizes, "cell").select(
        "cell", "id", "copies", "vector", "cells", F.lit(True).alias("visiting"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.pmod(spot, "visit_blocks").alias("visit_block"),
    )
    met = own.unionByName(other).groupBy("cell", "block", "visit_block").applyInArrow(_compare, "id long, links long, root long")
    met = stage(met.groupBy("id", "root").agg(F.sum("links").alias("links")), "vector-links")

    copies = usable.join(distinct.select("vector", "id", "copies"), "vector")
    links = met.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(
        copies.select(F.col("vec_id").alias("a"), F.col("id").alias("b"))
    )
    roots = connected_components(links).select(F.col("id").alias("vec_id"), F.col("component_id").alias("root"))
    counted = distinct.join(met.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")
    )
    return rows.join(counted, "vector", "left").join(roots, "vec_id", "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        alone[0].alias("component_id"), alone[1].alias("kept"),
    )


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, one row per row of the table."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
