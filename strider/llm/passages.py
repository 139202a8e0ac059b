"""Removes passages that occur more than once, by sorting suffixes.

A byte goes if some string of ``span`` bytes that covers it also starts
elsewhere.  That holds if two suffixes of the corpus share their first ``span``
bytes, so they become neighbours when all suffixes are sorted.

Most suffixes needn't be sorted.  The least hash of the shorter strings within
``span`` bytes is the same wherever these bytes occur.  It cuts each text into
segments of neighbouring suffixes.  Suffixes whose hash occurs once are unique,
and segments that recur as a whole are repeated.  What is left are the edges of
passages, where a segment agrees with another in part.

These suffixes are merge-sorted across the cluster.  A suffix is spelled by
three names, which stand for its first quarter, its first half and the whole
``span`` bytes.  Each task sorts its suffixes into a run and writes it
front-coded, without the names that a suffix shares with the one before it.
The runs are merged by loser trees that remember how many names two suffixes
have in common, and compare only the names after them.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.common import possible_match, read_table, stage

SPAN = 400
GRAM_SHARE = 0.625  # length of the hashed strings within a span; longer ones leave less to sort but make more segments
CHUNK = 1 << 20  # suffixes of a text that are hashed at a time
RUN = 1_000_000  # suffixes that a task sorts at a time
MERGE = 300_000  # suffixes that are merged at a time
NAMES = 3

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(13).integers(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Hashes of any stretches of a text of limited length."""

    def __init__(self, text: np.ndarray, limit: int):
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), limit + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[text] * _powers(_BASE, limit + 1)[: len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))

    def all(self, length: int) -> np.ndarray:
        """Hashes of all stretches of one length."""
        starts = np.arange(len(self.sums) - length)
        return self.of(starts, starts + length)


def segments(text: bytes, span: int) -> list[np.ndarray]:
    """Start, number of suffixes, least hash and own hash of each segment of a text."""
    raw, gram = np.frombuffer(text, np.uint8), max(1, int(span * GRAM_SHARE))
    found = []
    for base in range(0, len(raw) - span + 1, CHUNK):
        part = raw[base : base + CHUNK + span - 1]
        hashes = RollingHash(part, CHUNK + span)
        least = grams = hashes.all(gram)
        width = 1
        while width < span - gram + 1:
            step = min(width, span - gram + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        change = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1], [True]]))
        # No segment has more suffixes than the span has bytes, so all that it repeats hangs together.
        starts = np.concatenate([np.arange(a, b, span) for a, b in zip(change[:-1], change[1:])]) if np.diff(change).max() > span else change[:-1]
        # Where a suffix begins with the least hash and the next one still has it, it occurs twice, as in "xxx".  Such
        # a segment may repeat within itself, so it is cut in two, which are then compared like any others.
        again = np.flatnonzero((grams[: len(least) - 1] == least[:-1]) & (least[1:] == least[:-1]))
        once = np.unique(np.searchsorted(change, again, "right"), return_index=True)[1]
        starts = np.union1d(starts, again[once] + 1)
        sizes = np.diff(np.append(starts, len(least)))
        found.append([starts + base, sizes, least[starts].view(np.int64), hashes.of(starts, starts + sizes + span - 1).view(np.int64)])
    return [np.concatenate(x) for x in zip(*found)]


def _segment_rows(span: int):
    def run(batches):
        for batch in batches:
            for a, b, text in zip(*(batch.column(c) for c in ("id", "id2", "text"))):
                if len(text.as_buffer() or b"") >= span:
                    found = segments(text.as_py(), span)
                    size = len(found[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(a, size), pa.repeat(b, size), *(pa.array(x, pa.int64()) for x in found)],
                        ["id", "id2", "start", "size", "anchor", "print"],
                    )

    return run


def suffix_names(text: bytes, size: int, span: int) -> list[np.ndarray]:
    """Names of the first ``size`` suffixes of a text: hashes of their first quarter, half and whole span."""
    hashes = RollingHash(np.frombuffer(text, np.uint8), 2 * span)
    starts = np.arange(size)
    return [hashes.of(starts, starts + length) >> np.uint64(cut) for length, cut in ((span // 4, 32), (span // 2, 32), (span, 0))]


def _extent(refs: np.ndarray, offsets: np.ndarray) -> dict:
    """First and last of the given offsets for each segment."""
    order = np.lexsort((offsets, refs))
    refs, offsets = refs[order], offsets[order]
    starts = np.flatnonzero(np.append(True, refs[1:] != refs[:-1])) if len(refs) else np.array([], int)
    ends = np.append(starts[1:], len(refs)) - 1 if len(refs) else starts
    return {"ref": refs[starts], "low": offsets[starts], "high": offsets[ends]}


RUN_FIELDS = {"shared": np.uint8, "first": np.uint32, "second": np.uint32, "whole": np.uint64, "refs": np.int64, "offsets": np.int32}
_SCHEMA = pa.schema([("part", pa.int32()), *((f, pa.binary()) for f in RUN_FIELDS), ("ref", pa.int64()), ("low", pa.int64()), ("high", pa.int64())])


def front_coded(names: list[np.ndarray], refs: np.ndarray, offsets: np.ndarray) -> dict[str, bytes]:
    """A sorted run without the names that a suffix shares with the one before it."""
    same = np.array([np.append(False, x[1:] == x[:-1]) for x in names])
    shared = np.logical_and.accumulate(same).sum(0)
    columns = [shared, names[0][shared < 1], names[1][shared < 2], names[2][shared < 3], refs, offsets]
    return {field: x.astype(kind).tobytes() for (field, kind), x in zip(RUN_FIELDS.items(), columns)}


def _sorted_runs(span: int, parts: int):
    """Each task's suffixes as front-coded runs, and what is repeated within a run."""

    def flush(held):
        names = [np.concatenate(x) for x in list(zip(*held))[:NAMES]]
        refs, offsets = (np.concatenate(x) for x in list(zip(*held))[NAMES:])
        order = np.lexsort(names[::-1])
        names, refs, offsets = [x[order] for x in names], refs[order], offsets[order]
        equal = np.logical_and.reduce([x[1:] == x[:-1] for x in names])
        again = np.append(False, equal)
        repeated = again | np.append(equal, False)
        local = _extent(refs[repeated], offsets[repeated])
        yield pa.RecordBatch.from_pylist([], _SCHEMA) if not len(local["ref"]) else pa.RecordBatch.from_pydict(
            {f.name: local.get(f.name, [None] * len(local["ref"])) for f in _SCHEMA}, _SCHEMA)
        # One suffix stands for its equals.  The whole name decides where it goes, so that a frequent passage is spread.
        names, refs, offsets = [x[~again] for x in names], refs[~again], offsets[~again]
        part = (names[2] % np.uint64(parts)).astype(int)
        order = np.argsort(part, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            run = front_coded([x[rows] for x in names], refs[rows], offsets[rows])
            yield pa.RecordBatch.from_pylist([{"part": int(part[rows[0]]), **run}], _SCHEMA)

    def run(batches):
        held, count = [], 0
        for batch in batches:
            for text, spots in zip(batch.column("text"), batch.column("spots").to_pylist()):
                raw = text.as_py()
                for spot in spots:
                    start, size = spot["start"], spot["size"]
                    names = suffix_names(raw[start : start + size + span - 1], size, span)
                    held.append((*names, np.full(size, spot["ref"]), np.arange(size)))
                    count += size
                    if count >= RUN:
                        yield from flush(held)
                        held, count = [], 0
        if held:
            yield from flush(held)

    return run


def read_run(run: dict[str, bytes]) -> tuple[list[int], list[tuple[int, int, int]]]:
    """How many names each suffix of a run shares with the one before it, and its names."""
    shared, first, second, whole = (np.frombuffer(run[f], RUN_FIELDS[f]) for f in ("shared", "first", "second", "whole"))
    filled = [x[np.cumsum(shared <= depth) - 1].tolist() for depth, x in enumerate((first, second, whole))]
    return shared.tolist(), list(zip(*filled))


def merged(runs: list[tuple[list[int], list[tuple]]]):
    """Merge sorted runs; yields (run, place in it, names shared with the suffix before).

    Every contender knows how many names it shares with the last winner.  More
    shared names mean a smaller suffix; only equal numbers need a comparison,
    which starts after the shared names.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    shared = [0 if k < len(runs) and runs[k][1] else -1 for k in range(width)]  # -1: run is at its end
    place, heads = [0] * width, [run[1][0] if run[1] else () for run in runs] + [()] * (width - len(runs))

    def match(one: int, other: int) -> tuple[int, int]:
        """Winner and loser."""
        if shared[one] != shared[other]:
            return (one, other) if shared[one] > shared[other] else (other, one)
        depth = shared[one]
        if depth < 0:
            return one, other
        a, b = heads[one], heads[other]
        while depth < NAMES and a[depth] == b[depth]:
            depth += 1
        winner, loser = (one, other) if depth == NAMES or a[depth] < b[depth] else (other, one)
        shared[loser] = depth
        return winner, loser

    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if width > 1 else 0
    while shared[best] >= 0:
        yield best, place[best], shared[best]
        place[best] += 1
        counts, names = runs[best]
        if place[best] < len(names):
            shared[best], heads[best] = counts[place[best]], names[place[best]]
        else:
            shared[best] = -1
        node = (best + width) // 2
        while node:
            best, losers[node] = match(best, losers[node])
            node //= 2


def _merge_part(table: pa.Table) -> pa.Table:
    rows = table.select(list(RUN_FIELDS)).to_pylist()
    repeated = [np.zeros(len(r["shared"]), bool) for r in rows]
    before = None
    for run, place, shared in merged([read_run(r) for r in rows]):
        if shared == NAMES:
            repeated[run][place] = repeated[before[0]][before[1]] = True
        before = run, place
    refs, offsets = (np.concatenate([np.frombuffer(r[f], RUN_FIELDS[f])[hit] for r, hit in zip(rows, repeated)]) for f in ("refs", "offsets"))
    offsets = pa.array(offsets, pa.int64())
    return pa.table({"ref": pa.array(refs, pa.int64()), "low": offsets, "high": offsets})


def _cut(span: int):
    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def run(texts: pa.Array, extents: pa.Array) -> pa.Array:
        out = []
        for text, extent in zip(texts, extents):
            raw = text.as_py()
            edges = np.zeros(len(raw) + 1, np.int64)
            flat = extent.values
            if flat is not None and len(flat):
                np.add.at(edges, flat.field("low").to_numpy(), 1)
                np.add.at(edges, flat.field("high").to_numpy() + span, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append({"n_removed": int(gone.sum()), "n_spans": spans, "kept": np.frombuffer(raw, np.uint8)[~gone].tobytes()})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return run


def repeated_segments(texts: DataFrame, span: int) -> DataFrame:
    """Where suffixes whose first ``span`` bytes recur start in ``texts`` (id, id2, text): id, id2, low and high.

    Suffixes between low and high that don't recur change nothing for the bytes covered.
    """
    spark = texts.sparkSession
    found = stage(texts.mapInArrow(_segment_rows(span), "id long, id2 long, start long, size long, anchor long, print long"), "segments")
    key = ["anchor", "print", "size"]
    kinds = stage(found.groupBy(*key).agg(F.count("*").alias("copies")), "segment-kinds")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor", F.lit(True).alias("open"))
    kinds = stage(kinds.join(mixed, "anchor", "left").where("open or copies > 1").withColumn("ref", F.monotonically_increasing_id()), "repeated-kinds")
    spots = found.where(possible_match(kinds.select("print"))(F.col("print"))).join(kinds, key)
    spots = stage(spots.select("id", "id2", "start", "size", "ref", "copies", F.coalesce("open", F.lit(False)).alias("open")), "segment-spots")

    # One segment of each kind takes part in the sort.
    chosen = spots.where("open").groupBy("ref").agg(F.min(F.struct("id", "id2", "start", "size")).alias("spot"))
    chosen = chosen.select("ref", "spot.*").groupBy("id", "id2").agg(F.collect_list(F.struct("ref", "start", "size")).alias("spots"))
    chosen = stage(chosen, "suffixes")
    total = chosen.select(F.explode("spots.size").alias("size")).agg(F.sum("size")).first()[0] or 0
    to_sort = texts.where(possible_match(chosen.select("id"))(F.col("id"))).join(chosen, ["id", "id2"]).select("text", "spots")
    fields = "".join(f"{f} binary, " for f in RUN_FIELDS)
    runs = stage(to_sort.mapInArrow(_sorted_runs(span, ceil(total / MERGE) or 1), f"part int, {fields}ref long, low long, high long"), "suffix-runs")
    across = runs.where("part is not null").select("part", *RUN_FIELDS).groupBy("part").applyInArrow(_merge_part, "ref long, low long, high long")
    extents = runs.where("part is null").select("ref", "low", "high").unionByName(across).groupBy("ref").agg(F.min("low").alias("low"), F.max("high").alias("high"))

    whole = spots.where("copies > 1").select("id", "id2", F.col("start").alias("low"), (F.col("start") + F.col("size") - 1).alias("high"))
    partly = spots.where("copies = 1").join(extents, "ref").select("id", "id2", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return whole.unionByName(partly)


def without_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """What is left of every row of ``docs`` (doc_id, text) once repeated passages are gone.

    Texts are compared as UTF-8 bytes, and each row is a text of its own, so
    repeated rows lose whatever is long enough.  Returns doc_id, n_bytes,
    n_removed, n_spans (stretches removed) and kept (binary, since a passage can
    end within a character).  A null text counts as empty; texts shorter than
    ``span`` bytes are kept whole.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.select(F.xxhash64("doc_id", "text").alias("id"), F.xxhash64("text", "doc_id", F.lit(1)).alias("id2"), "doc_id", "text")
    extents = repeated_segments(texts.drop("doc_id"), span).distinct().groupBy("id", "id2").agg(F.collect_list(F.struct("low", "high")).alias("extents"))
    extents = stage(extents, "repeats")
    marked = texts.withColumn("hit", possible_match(extents.select("id"))(F.col("id")))
    size = F.length("text").cast("long").alias("n_bytes")
    whole = marked.where("not hit").select("doc_id", size, F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"))
    cut = marked.where("hit").join(extents, ["id", "id2"], "left").select("doc_id", size, _cut(span)("text", "extents").alias("cut"))
    return whole.unionByName(cut.select("doc_id", "n_bytes", "cut.*"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 400 bytes or more that occur elsewhere, with a digest of what is left."""
    found = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
