"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct shingles, which are runs of a given
number of words: longer runs react more to scattered changes.  Every random
permutation of the shingle hashes gives two signature values, the smallest and
the largest, so a signature costs half the evaluations that minima alone would.
Eight values make a band; documents that agree on a band are candidates, and
candidates are confirmed on their full sets.

Equal sets are represented by one document from the start.  In each band bucket
all members are first compared with the bucket's smallest id, which links most
copies.  Buckets that share documents form a family.  Documents outside the
largest linked group of their family are then compared with all documents of
the family that share a band with them, in blocks of bounded size.  A large
group of copies thus costs little more than one comparison for each copy, no
pair is written out, and no candidate is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strider.llm.common import BoundedCache, free_worker, key_bitmap, may_be_in, read_table, stage
from strider.llm.components import connected_components

MIN_PERCENT = 80  # Jaccard similarity of linked documents
BAND_ROWS = 8
BLOCK = 400  # documents of one side of a block comparison
BANDS = 40  # half of them over minima, half over maxima; finds 99.9% of pairs at the threshold
PERMUTATIONS = BANDS * BAND_ROWS // 2

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 2**31, (PERMUTATIONS, 1)) * 2 + 1).astype(np.uint32)
_SHIFTS = _random.integers(0, 2**32, (PERMUTATIONS, 1)).astype(np.uint32)
_BAND_MIX = (_random.integers(0, 2**62, BAND_ROWS) * 2 + 1).astype(np.uint64)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_WORDS = BoundedCache(xxhash.xxh3_64_intdigest)


def forget_words() -> None:
    """Free the word hashes: workers go on to other stages, which need the memory.

    Functions sent to workers have copies of the variables they name, so they
    must call this one to reach the hashes that :func:`shingle_set` keeps.
    """
    _WORDS.clear()


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``shingle_words`` words.

    Words lie between ASCII white space; A-Z count as a-z.  A text with fewer
    words is a shingle by itself; a text without words has none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _RIGHT
    runs = hashes
    for place in range(1, min(shingle_words, len(words))):
        runs = runs[:-1] * _LEFT + mixed[place:]
    runs = (runs ^ (runs >> np.uint64(32))) * _LEFT
    return np.unique(runs ^ (runs >> np.uint64(29)))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the set's min-max signature."""
    values = (shingles >> np.uint64(32)).astype(np.uint32) * _FACTORS + _SHIFTS
    signature = np.concatenate([values.min(axis=1), values.max(axis=1)]).astype(np.uint64)
    keys = (signature.reshape(BANDS, BAND_ROWS) * _BAND_MIX).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(31))) * _RIGHT + np.arange(BANDS, dtype=np.uint64)


def _signatures(shingle_words: int):
    def run(batches):
        free_worker()
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )
        forget_words()

    return run


def _candidate_sets(shingle_words: int, candidates: Broadcast):
    """Shingle sets of the documents that may be candidates."""

    def run(batches):
        free_worker()
        for batch in batches:
            batch = batch.filter(may_be_in(candidates, batch.column("doc_id")))
            sets = [shingle_set(t.as_py(), shingle_words).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "set"])
        forget_words()

    return run


@F.arrow_udf(LongType())
def common_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    counts = []
    for a, b in zip(left, right):
        a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
        at = np.searchsorted(a, b)
        counts.append(int((a[np.minimum(at, len(a) - 1)] == b).sum()))
    return pa.array(counts, pa.int64())


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b")
    union = (F.length("set_a") + F.length("set_b")) / 8 - F.col("common")
    return (
        both.where("length(set_a) > 0 and length(set_b) > 0")
        .withColumn("common", common_shingles("set_a", "set_b"))
        .where(F.col("common") * 100 >= union * MIN_PERCENT)
        .select("a", "b")
    )


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links between the queries and the members of one block pair, one for each query and linked group."""
    query = table.column("is_query").to_numpy()
    ids, groups = table.column("id").to_numpy(), table.column("group").to_numpy()
    bands = np.array(table.column("bands").to_pylist(), dtype=np.int64)
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("set")]
    sizes = np.array([len(s) for s in sets])
    members = np.flatnonzero(~query)
    found: set[tuple[int, int]] = set()
    for q in np.flatnonzero(query):
        fit = (groups[members] != groups[q]) & (bands[members] == bands[q]).any(axis=1)
        fit &= np.minimum(sizes[members], sizes[q]) * 100 >= np.maximum(sizes[members], sizes[q]) * MIN_PERCENT
        near = members[fit]
        if len(near):
            flat, own = np.concatenate([sets[m] for m in near]), sets[q]
            same = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
            common = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            linked = near[common * 100 >= (sizes[near] + sizes[q] - common) * MIN_PERCENT]
            found.update((int(ids[q]), int(ids[m])) for m in linked[np.unique(groups[linked], return_index=True)[1]])
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_across_groups(pairs: DataFrame, linked: DataFrame, bands: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents of one family that the components ``linked`` leave in different groups."""
    family = connected_components(pairs).withColumnRenamed("component_id", "family")
    group = linked.withColumnRenamed("component_id", "group")
    members = stage(family.join(group, "id", "left").withColumn("group", F.coalesce("group", "id")), "families")
    groups = members.groupBy("family", "group").count()
    mixed = groups.groupBy("family").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "group")).alias("main"), F.count("*").alias("groups")
    ).where("groups > 1")
    members = members.join(mixed.select(
        "family", F.col("main.group").alias("main"), F.ceil(F.col("size") / BLOCK).alias("blocks"),
        F.ceil((F.col("size") - F.col("main.count")) / BLOCK).alias("query_blocks"),
    ), "family")
    members = members.join(bands, "id").join(sets.select(F.col("doc_id").alias("id"), "set"), "id").where("length(set) > 0")
    columns = ["family", "id", "group", "bands", "set"]
    spot = F.xxhash64("id")
    stored = members.select(
        *columns, F.lit(False).alias("is_query"), F.pmod(spot, "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1)).alias("query_block"),
    )
    queries = members.where(F.col("group") != F.col("main")).select(
        *columns, F.lit(True).alias("is_query"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.pmod(spot, "query_blocks").alias("query_block"),
    )
    return stored.unionByName(queries).groupBy("family", "block", "query_block").applyInArrow(_compare_blocks, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 2) -> DataFrame:
    """Shingle count and component of every row of ``docs`` (doc_id long, text).

    Documents are compared by their shingles of ``shingle_words`` words.
    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, itself included) and kept (the row is its component's smallest id).
    Texts without words are linked with nothing.  Rows that share a doc_id are
    one document, linked by any of its texts.  A row without doc_id is linked
    with nothing and kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = stage(
        docs.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures"
    )
    distinct = rows.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")
    )
    distinct = stage(distinct, "distinct-sets")
    banded = distinct.select("id", "size", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min(F.struct("id", "size")).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = banded.join(first, "band").where(F.col("id") != F.col("first.id")).select(
        F.col("first.id").alias("a"), F.col("id").alias("b"),
        (F.least("size", "first.size") * 100 >= F.greatest("size", "first.size") * MIN_PERCENT).alias("similar_size"),
    )
    pairs = stage(pairs.distinct(), "first-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = docs.mapInArrow(_candidate_sets(shingle_words, key_bitmap(involved)), "doc_id long, set binary")
    sets = stage(sets.join(involved, "doc_id", "left_semi").distinct(), "shingle-sets")
    linked = connected_components(confirmed(pairs.where("similar_size").select("a", "b"), sets))
    more = _links_across_groups(pairs, linked, distinct.select("id", "bands"), sets)

    copies = rows.where("doc_id is not null").join(distinct.select("set_key", F.col("id").alias("b")), "set_key")
    copies = copies.select(F.col("doc_id").alias("a"), "b").where("a != b")
    links = linked.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
    found = connected_components(links.unionByName(more).unionByName(copies)).withColumnRenamed("id", "doc_id")
    return rows.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, one row per document row."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
