"""Connected components of a link table, by local and alternating star contractions.

Every task first joins up the links it holds, in blocks of bounded size, which
leaves one link for each id: to the smallest id that it reaches within its
block.  Where components still span tasks, the neighbours of every node are
pointed at its smallest neighbour, first the larger ones and then the smaller
ones, until every component is a star around its smallest id.  Only minima are
aggregated, so a node with very many links never gathers them in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strider.llm.common import stage

BLOCK_LINKS = 1_000_000  # links that a task joins up at a time


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id of the links but the smallest of its component, and that smallest id."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
    outer = root != np.arange(len(ids))
    return ids[outer], ids[root[outer]]


def _local_stars(batches):
    def joined(held):
        a, b = (np.concatenate([batch.column(name).to_numpy() for batch in held]) for name in ("a", "b"))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in star_links(a, b)], ["a", "b"])

    held = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= BLOCK_LINKS:
            yield joined(held)
            held = []
    if held:
        yield joined(held)


def _contracted(edges: DataFrame) -> DataFrame:
    return stage(edges.distinct().mapInArrow(_local_stars, "a long, b long"), "components")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every id has one link at most and no id is both an end and a centre."""
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.lit(1).alias("ends"), F.lit(0).alias("centre")),
        F.struct(F.col("b").alias("id"), F.lit(0).alias("ends"), F.lit(1).alias("centre")),
    )).alias("role")).select("role.*")
    roles = roles.groupBy("id").agg((F.sum("ends") + F.max("centre")).alias("roles"))
    return roles.where("roles > 1").limit(1).count() == 0


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every id in ``links`` (long columns a and b, in any order; repeats and self links are allowed).

    Returns id and component_id, the smallest id that links reach.
    """
    edges = _contracted(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _nearest(both).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _nearest(large)
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _contracted(small.union(low))
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component_id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
