"""Collocations: phrases whose words stand together more often than their parts do.

Phrase counts come from a suffix tree of the corpus, cut off below a few words,
that is never held as a whole.  A first pass counts the words.  They are the
shortest prefixes of the tree, and are gathered in groups whose suffixes fit a
memory budget; the suffixes of a word that exceeds the budget by itself are
split further by the words that follow.  A second pass sends each group the
suffixes that start in it, sorted and with repeats added up, and every group
builds its subtrees alone.  The count of a phrase is the total of the leaves
below its node.
"""

from __future__ import annotations

import zlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strider.llm.common import read_table, stage

UNKNOWN = "und"  # language of documents that name none
MIN_COUNT = 10
MAX_WORDS = 3
COVERED_PERCENT = 50  # a phrase is dropped if a longer one accounts for so much of it
TOP = 2000  # phrases reported for each language
GROUP_WORDS = 2_000_000  # suffixes of a group: the memory budget of one subtree build
MOST_SPLIT = 1_000_000  # words that can exceed the budget; the budget grows before they become more
BLOCK_WORDS = 4_000_000  # words that a task sorts at a time
BREAK = b"."
_SPLIT = bytes.maketrans(bytes(range(65, 91)) + b",;:!?\n\v\f\r", bytes(range(97, 123)) + BREAK * 9)


class _Codes(dict):
    """Numbers words by first appearance; 0 is a break between pieces."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word):
        code = self[word] = len(self)
        return code


def word_codes(text: bytes, codes: dict) -> np.ndarray:
    """Codes of a text's words, with a break at every punctuation mark and line end, and one after the text."""
    words = text.translate(_SPLIT).replace(BREAK, b" . ").split()
    words.append(BREAK)
    return np.fromiter(map(codes.__getitem__, words), np.int32, len(words))


def _blocks(batches):
    """Yield (language, words, word codes) for blocks of bounded size."""
    held: dict[str, tuple[_Codes, list]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            codes, parts = held.setdefault(lang, (_Codes(), []))
            parts.append(word_codes(text.as_py(), codes))
            size += len(parts[-1])
            if size >= BLOCK_WORDS:
                yield from ((name, list(c), np.concatenate(p)) for name, (c, p) in held.items())
                held, size = {}, 0
    yield from ((name, list(c), np.concatenate(p)) for name, (c, p) in held.items())


def _count_words(batches):
    for lang, words, codes in _blocks(batches):
        counts = np.bincount(codes, minlength=len(words))[1:]
        for at in range(0, len(counts), 100_000):
            part = words[1:][at : at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(part), pa.string()), pa.array(part, pa.binary()).view(pa.string()), pa.array(counts[at : at + 100_000], pa.int64())],
                ["lang", "phrase", "n"],
            )


def sorted_suffixes(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct suffixes in order, with the sum of their counts."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    starts = np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))
    return [c[starts] for c in columns], np.add.reduceat(counts[order], starts)


def _packed(columns: list[np.ndarray], counts: np.ndarray, words: list[bytes]) -> tuple[bytes, bytes]:
    """Words in use, and the suffixes in terms of them."""
    used, at = np.unique(np.concatenate(columns), return_inverse=True)
    flat = np.concatenate([at.astype(np.int32), counts.astype(np.int32)])
    return b" ".join([words[k] for k in used]), pa.compress(flat, codec="zstd", asbytes=True)


def _group_suffixes(groups: int, heavy, max_words: int):
    """Sorted suffixes of each block, one row for each group of prefixes."""

    def run(batches):
        for lang, words, codes in _blocks(batches):
            columns = [codes]
            for _ in range(1, max_words):
                following = np.append(columns[-1][1:], np.int32(0))
                columns.append(np.where(columns[-1] == 0, np.int32(0), following))
            # A suffix ends at a break, so whatever follows a 0 is 0.
            starts = codes != 0
            if not starts.any():
                continue
            columns, counts = sorted_suffixes([c[starts] for c in columns], np.ones(int(starts.sum()), np.int64))
            group = np.fromiter((zlib.crc32(w, zlib.crc32(lang.encode())) % groups for w in words), np.int64, len(words))
            splits = np.fromiter((heavy.value.get((lang, w), 0) for w in words), np.int64, len(words))
            mixed = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
            rest = np.zeros(len(counts), np.int64)
            for c in columns[1:]:
                rest = (rest * 1_000_003 + mixed[c]) & 0x7FFFFFFF
            # Group of the prefix, and the part of it if the prefix is split (from 1).
            own, many = group[columns[0]], splits[columns[0]]
            part = np.where(many > 0, rest % np.maximum(many, 1) + 1, 0)
            order = np.lexsort((part, own))
            own, part = own[order], part[order]
            edges = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (part[1:] != part[:-1]), [True]]))
            for low, high in zip(edges[:-1], edges[1:]):
                rows = order[low:high]
                names, packed = _packed([c[rows] for c in columns], counts[rows], words)
                yield pa.RecordBatch.from_pydict({
                    "grp": pa.array([own[low]], pa.int64()), "part": pa.array([part[low]], pa.int64()), "lang": [lang],
                    "size": pa.array([len(rows)], pa.int64()), "words": pa.array([names], pa.binary()), "suffixes": pa.array([packed], pa.binary()),
                })

    return run


def _subtree_counts(min_count: int, max_words: int):
    """Phrase counts of one group, from the leaves of its subtrees."""

    def run(table: pa.Table) -> pa.Table:
        split = table.column("part")[0].as_py() > 0
        langs, phrases, totals = [], [], []
        names = table.column("lang").to_pylist()
        for lang in sorted(set(names)):
            codes, parts = _Codes(), []
            for k in (k for k, name in enumerate(names) if name == lang):
                size, words = table.column("size")[k].as_py(), table.column("words")[k].as_py().split(b" ")
                flat = pa.decompress(table.column("suffixes")[k].as_buffer(), (max_words + 1) * size * 4, codec="zstd")
                flat = np.frombuffer(flat, np.int32).reshape(max_words + 1, size)
                to = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
                parts.append(np.vstack([to[flat[:-1]], flat[-1:]]))
            flat, words = np.concatenate(parts, axis=1), list(codes)
            columns, counts = sorted_suffixes(list(flat[:-1]), flat[-1].astype(np.int64))
            change = np.ones(len(counts), bool)
            change[1:] = columns[0][1:] != columns[0][:-1]
            for depth in range(1, max_words):
                change[1:] |= columns[depth][1:] != columns[depth][:-1]
                starts = np.flatnonzero(change)
                sums = np.add.reduceat(counts, starts)
                # Other parts of a split prefix can add to its inner nodes, but not to its leaves.
                keep = (columns[depth][starts] != 0) & ((sums >= min_count) | (split and depth < max_words - 1))
                for at in starts[keep]:
                    phrases.append(b" ".join([words[c[at]] for c in columns[: depth + 1]]))
                totals.append(sums[keep])
            langs += [lang] * (len(phrases) - len(langs))
        return pa.table({
            "lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.binary()).view(pa.string()),
            "n": pa.array(np.concatenate(totals) if totals else [], pa.int64()),
        })

    return run


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """How often words, and phrases of 2 to ``max_words`` words, occur in each language of ``docs`` (lang, text).

    Returns the counts of all words, and those of phrases that occur at least
    ``min_count`` times (both with lang, phrase and n).
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = stage(words, "word-counts")
    total = words.agg(F.sum("n")).first()[0] or 0
    budget = max(GROUP_WORDS, total // MOST_SPLIT)
    heavy = {(r.lang, r.phrase.encode()): ceil(r.n / budget) for r in words.where(F.col("n") > budget).collect()}  # MOST_SPLIT rows at most
    run = _group_suffixes(max(1, ceil(total / budget)), docs.sparkSession.sparkContext.broadcast(heavy), max_words)
    grouped = texts.mapInArrow(run, "grp long, part long, lang string, size long, words binary, suffixes binary").groupBy("grp", "part")
    found = grouped.applyInArrow(_subtree_counts(min_count, max_words), "lang string, phrase string, n long")
    found = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return words, stage(found, "phrase-counts")


def _words(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text) by how closely their words belong together.

    Words lie between spaces and tabs; phrases don't cross punctuation or line
    ends, and A-Z count as a-z.  A phrase that occurs a times is cut into two
    parts that occur l and r times so that 1,000,000 * a * a / (l * r) is
    smallest, and that is its score.  Phrases that mostly occur inside a longer
    one are left out.  Returns lang ("und" for null), rank, phrase, a, l, r, n
    (words of the language) and score.  Null texts count as empty, repeated
    rows count each time, ties go by a and then by the phrase's bytes, and other
    columns are ignored.  Counts up to 10^15 are exact.
    """
    words, phrases = phrase_counts(docs, min_count, max_words)
    parts = phrases.unionByName(words.where(F.col("n") >= min_count))
    found = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))

    # For every stretch of at least two words of a phrase: how often the most frequent phrase around it occurs.
    spots = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: _words(start, length))))
    around = found.where("size > 2").select("lang", F.explode(spots).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = found.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * COVERED_PERCENT))

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "words", "size", cut)
    cuts = cuts.select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("size")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    cuts = cuts.withColumns({"over": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "under": exact["l"] * exact["r"]})
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The best of each share of a language first, so that no task ranks a whole language.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    scored = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest phrases of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
