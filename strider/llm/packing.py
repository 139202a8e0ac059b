"""Packing token sequences into fixed windows.

Every document is cut into pieces of one full window and a shorter tail.  Tails
are counted by length class, and non-negative least squares finds how often
each shallow combination of classes that fills a window should be used.  The
repeat counts are rounded, tails are dealt to the combinations by their number
within their class, and what is left over is laid end to end and cut at each
window, so only those tails are split and only the last window has a gap.

The driver sees the class histogram and the combination counts, whose sizes
depend on the window alone.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from strider.llm.bpe import share_vocabulary
from strider.llm.common import BoundedCache, byte_slices, kept_by_worker, read_table, stage, tokenizer_path

WINDOW = 2048
CLASS_WIDTH = 8  # tokens; a filled window has a gap of under this much for each of its tails
END_ID = 1


# Latin text without white space, control characters or "<", which may start a special token.  Its characters do not
# compose with each other, so it can be put in lower case and split into words before the vocabulary's own steps.
LATIN = re.compile("[!-;=-~\u00a1-\u024f]*")
WORD_END = "</w>"
SLICE_BYTES = 1 << 24  # about how much text is encoded at once


class WordTokenizer:
    """Token ids of texts whose tokens never span white space, looked up chunk by chunk.

    The vocabulary lowers case, splits words by a pattern and ends the last
    token of each word with a mark.  New chunks of Latin text are split into
    words here, so that each word is encoded once, whatever stands around it.
    """

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.library = self._library(vocabulary_json)
        self.chunks = BoundedCache(self._ids, 900_000)
        self.word_library = self._library(vocabulary_json)
        self.word_library.normalizer = normalizers.Sequence([])
        self.word_library.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.words = BoundedCache(self._ids, 600_000)
        vocab = spec["model"]["vocab"]
        self.ends_word = np.zeros(self.library.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(WORD_END)]] = True

    @staticmethod
    def _library(vocabulary_json: str) -> Tokenizer:
        library = Tokenizer.from_str(vocabulary_json)
        library.no_truncation()
        library.no_padding()
        return library

    def _ids(self, chunk: str) -> bytes:
        return np.array(self.library.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn_words(self, words: list[str]) -> None:
        """Encode new words a few thousand a call; the tokens that end a word tell their ids apart."""
        if len(self.words) + len(words) > self.words.limit:
            self.words.clear()
        for first in range(0, len(words), 5000):
            some = words[first : first + 5000]
            ids = self.word_library.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids
            ids = np.array(ids, dtype="<u4")
            blob, at = ids.tobytes(), 0
            for word, end in zip(some, ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist(), strict=True):
                self.words[word] = blob[at:end]
                at = end

    def _learn(self, chunks: list[str]) -> None:
        new = [c for c in chunks if c not in self.chunks and LATIN.fullmatch(c)]
        if len(self.chunks) + len(new) > self.chunks.limit:
            self.chunks.clear()
        for first in range(0, len(new), 20_000):
            some = new[first : first + 20_000]
            rows = [self.split(c.lower()) for c in some]
            self._learn_words([w for w in set().union(*rows) if w not in self.words])
            for chunk, words in zip(some, rows):
                self.chunks[chunk] = b"".join(map(self.words.__getitem__, words))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, as little-endian unsigned 32-bit integers; each distinct chunk is looked up once."""
        rows = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        chunks = rows.flatten().dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        ids = pa.array([self.chunks[c] for c in distinct], pa.binary()).take(chunks.indices)
        # The chunks' ids lie end to end, so a text's ids reach from its first chunk to the next text's.
        _, starts, data = ids.buffers()
        starts = np.frombuffer(starts, dtype=np.int32)[: len(ids) + 1]
        firsts = rows.offsets.to_numpy() - rows.offsets[0].as_py()
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(starts[firsts]), data])


def tokenizer_of(vocabulary_json: str) -> WordTokenizer:
    return kept_by_worker(("word tokenizer", vocabulary_json), lambda: WordTokenizer(vocabulary_json))


def token_bytes(text: Column, vocabulary: Broadcast, end_id: int = END_ID) -> Column:
    """Ids of a text and then ``end_id``, as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        found, tokenizer = [pa.array([], pa.binary())], tokenizer_of(vocabulary.value)
        for some in byte_slices(texts, SLICE_BYTES):
            pa.default_memory_pool().release_unused()  # left over from the last slice, or from an earlier stage
            found.append(tokenizer.encode(some))
        return pa.concat_arrays(found)

    return F.concat(ids(F.coalesce(text, F.lit(""))), F.lit(np.array([end_id], dtype="<u4").tobytes()))


def combinations(units: int, parts: int) -> list[tuple[int, ...]]:
    """Non-decreasing tuples of 1 to ``parts`` positive integers that add up to ``units``."""

    def grow(start: int, left: int, more: int):
        if left >= start:
            yield (left,)
        if more > 1:
            for first in range(start, left // 2 + 1):
                for rest in grow(first, left - first, more - 1):
                    yield first, *rest

    return list(grow(1, units, parts))


def solve_counts(use: np.ndarray, wanted: np.ndarray, tolerance: float = 1e-7) -> np.ndarray:
    """Active-set non-negative least squares: x >= 0 that brings ``use @ x`` closest to ``wanted``."""
    x = np.zeros(use.shape[1])
    active: list[int] = []
    for _ in range(3 * use.shape[0]):
        gain = use.T @ (wanted - use @ x)
        gain[active] = 0
        best = int(gain.argmax())
        if gain[best] <= tolerance * max(1.0, wanted.max()):
            break
        active.append(best)
        while active:
            solved = np.linalg.lstsq(use[:, active], wanted, rcond=None)[0]
            if solved.min() > 0:
                x[:] = 0
                x[active] = solved
                break
            now, low = x[active], solved <= 0
            step = (now[low] / np.maximum(now[low] - solved[low], 1e-300)).min()
            x[active] = now + step * (solved - now)
            active = [k for k in active if x[k] > 1e-9]
            x[[k for k in range(len(x)) if k not in set(active)]] = 0
    return x


def plan_windows(histogram: dict[int, int], classes: int, parts: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of length classes and how many windows each one fills.

    ``histogram`` counts tails by class 1..classes; no class is used more often
    than it has tails.
    """
    wanted = np.array([histogram.get(c, 0) for c in range(1, classes + 1)], dtype=float)
    combos = combinations(classes, parts)
    use = np.zeros((classes, len(combos)))
    for k, combo in enumerate(combos):
        for c in combo:
            use[c - 1, k] += 1
    counts, left, plan = solve_counts(use, wanted), wanted.astype(int), []
    for k in np.argsort(-counts, kind="stable"):
        needs = use[:, k].astype(int)
        windows = min(round(counts[k]), int((left[needs > 0] // needs[needs > 0]).min()))
        if windows > 0:
            left -= windows * needs
            plan.append((combos[k], windows))
    return plan


def _running(df: DataFrame, amount: Column, name: str, group: tuple[str, ...] = ()) -> DataFrame:
    """Add the sum of ``amount`` over all earlier rows of ``group``, by (part, row).

    ``part`` holds the rows that one task wrote, so the running sum is taken
    within each part and shifted by the totals of the parts before it.
    """
    keys = ["part", *group]
    within = Window.partitionBy(*keys).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(F.sum(amount).alias("_total"))
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift"))
    return (
        df.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(shifts, keys)
        .withColumn(name, F.col("_within") + F.col("_shift"))
        .drop("_within", "_shift")
    )


def pack(docs: DataFrame, vocabulary: Broadcast, window: int = WINDOW, width: int = CLASS_WIDTH) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into windows of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, doc_tokens, sequence_id, offset (place in the sequence) and ids
    (little-endian unsigned 32-bit).  Sequence ids are unique but not dense.
    A null text counts as empty and still has its end id; repeated rows are
    packed like any others.
    """
    spark = docs.sparkSession
    coded = docs.select("doc_id", token_bytes(F.col("text"), vocabulary).alias("ids"))
    coded = coded.withColumn("doc_tokens", (F.length("ids") / 4).cast("long"))
    pieces = coded.select(
        "doc_id", "doc_tokens", "ids",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(window).cast("long"))).alias("start"),
    ).select(
        "doc_id", "doc_tokens", "start",
        F.least(F.lit(window), F.col("doc_tokens") - F.col("start")).cast("long").alias("length"),
        F.expr(f"substring(ids, cast(start * 4 + 1 as int), {window * 4})").alias("ids"),
        F.monotonically_increasing_id().alias("row"),
    )
    pieces = stage(pieces, "token-pieces")
    tails = pieces.where(F.col("length") < window).select(
        "row", "length", F.shiftright("row", 33).alias("part"), F.ceil(F.col("length") / width).cast("int").alias("class")
    )

    classes = window // width
    histogram = {r["class"]: r["count"] for r in tails.groupBy("class").count().collect()}
    slots, used, windows = [], dict.fromkeys(range(1, classes + 1), 0), 0
    for combo, repeats in plan_windows(histogram, classes):
        for place, c in enumerate(combo):
            slots.append((c, used[c], used[c] + repeats, windows, place))
            used[c] += repeats
        windows += repeats
    slots = F.broadcast(spark.createDataFrame(slots, "class int, first long, beyond long, sequence long, place int"))

    numbered = _running(tails, F.lit(1), "number", ("class",))
    fits = (F.col("t.class") == F.col("s.class")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("beyond"))
    dealt = stage(
        numbered.alias("t").join(slots.alias("s"), fits, "left").select(
            "row", "length", "part", (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence"), "place"
        ),
        "dealt-tails",
    )
    in_sequence = Window.partitionBy("sequence").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    whole = dealt.where(F.col("sequence").isNotNull()).select(
        "row", "sequence", F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset"),
        F.lit(0).cast("long").alias("skip"), F.col("length").alias("take"),
    )
    # Left-over tails on one line, cut where a window ends; a tail is shorter than a window, so it is cut once at most.
    line = _running(dealt.where(F.col("sequence").isNull()).select("row", "length", "part"), F.col("length"), "at")
    room = F.lit(window) - F.col("at") % window
    cut = F.when(F.col("length") > room, F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), room.alias("take")),
        F.struct(room.alias("skip"), (F.col("length") - room).alias("take")),
    )).otherwise(F.array(F.struct(F.lit(0).cast("long").alias("skip"), F.col("length").alias("take"))))
    split = line.select("row", "at", F.inline(cut)).select(
        "row", (F.floor((F.col("at") + F.col("skip")) / window) + windows).alias("sequence"),
        ((F.col("at") + F.col("skip")) % window).alias("offset"), "skip", "take",
    )
    placed = pieces.where(F.col("length") < window).join(whole.unionByName(split), "row").select(
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), F.col("take").alias("length"), "doc_tokens",
        (F.col("sequence") * 2 + 1).alias("sequence_id"), F.col("offset").cast("long").alias("offset"),
        F.expr("substring(ids, cast(skip * 4 + 1 as int), cast(take * 4 as int))").alias("ids"),
    )
    full = pieces.where(F.col("length") == window).select(
        "doc_id", "start", "length", "doc_tokens", (F.col("row") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids"
    )
    return full.unionByName(placed)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and give each piece's token ids by their CRC-32."""
    vocabulary = share_vocabulary(docs.sparkSession, tokenizer_path("word_bpe_49k.json"))
    return pack(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens; one row per piece."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))
