"""Toxic expressions by class-conditional Kneser-Ney models.

Two character models, one of toxic and one of ordinary documents, score each
word by its log-likelihood ratio per character.  Both discount their own counts
and hand the rest to one shared backoff model, whose Kneser-Ney continuation
counts come from all documents, so an expression that neither class has seen
favours neither.  A document is scored by its most toxic words.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.common import free_worker, kept_by_worker, read_table, stage

CLASS_DOCS = 6_000  # labelled documents of each class that the models and the scale are fitted on, at most
ORDER = 6  # bytes of an n-gram of the class models; the shared model is one shorter
DISCOUNT = 0.75
TOXIC_FROM = 0.7
TOP_WORDS = 2  # a document's score is the mean of so many of its words
_BYTE = np.int64(8)
# Letters and digits of ASCII and all bytes of other characters make words.
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def words_of(text: bytes | None) -> list[bytes]:
    return _WORD.findall((text or b"").lower())


def grams(words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams ending at each byte of each word and at its end, and where each word starts.

    An n-gram reaches back to the space before its word and no further.
    """
    flat = np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(flat)) - np.repeat(starts, lengths)
    packed = flat.copy()
    for back in range(1, order):
        earlier = np.concatenate([np.zeros(back, np.int64), flat[:-back]]) if back < len(flat) else np.zeros_like(flat)
        packed |= np.where(place >= back, earlier, 0) << (_BYTE * back)
    keep = place > 0
    return packed[keep], starts - np.arange(len(words))


def _gram_counts(words: Counter, order: int, at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """The words' different packed n-grams and how often each occurs; so many words are spelled out at once."""
    places, found = list(words), []
    for first in range(0, len(places), at_once):
        some = places[first : first + at_once]
        packed, starts = grams(some, order)
        values, at = np.unique(packed, return_inverse=True)
        lengths = np.diff(np.append(starts, len(packed)))
        found.append((values, np.bincount(at, np.repeat(np.fromiter(map(words.__getitem__, some), float, len(some)), lengths))))
    values, at = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
    return values, np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)


def _count(batches):
    """N-gram counts of one task: class 0 and 1 for labelled documents, class 2 for all."""
    free_worker()
    counts = {0: Counter(), 1: Counter(), 2: Counter()}

    def drain():
        for kind, words in counts.items():
            if words:
                values, totals = _gram_counts(words, ORDER - (kind == 2))
                yield pa.RecordBatch.from_pydict({"kind": np.full(len(values), kind, np.int32), "gram": values, "n": totals})
                words.clear()

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("label").to_pylist()):
            words = words_of(text.as_py())
            counts[2].update(words)
            if toxic is not None:
                counts[toxic].update(words)
        if len(counts[2]) > 400_000:
            yield from drain()
    yield from drain()


def _shared_model(counts: DataFrame) -> DataFrame:
    """Interpolated Kneser-Ney probability of each n-gram of order ORDER - 1 (gram, p).

    The longest n-grams count as often as they occur, shorter ones once for
    each longer n-gram that ends in them.
    """
    level = counts.select("gram", "n")
    levels = [(ORDER - 1, level)]
    for order in range(ORDER - 2, 0, -1):
        # How many different longer n-grams end in this one.
        level = level.groupBy(F.col("gram").bitwiseAND((1 << (8 * order)) - 1).alias("gram")).agg(F.count("*").alias("n"))
        levels.append((order, level))
    lower = None
    for order, level in reversed(levels):
        context = level.groupBy(F.shiftright("gram", 8).alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        level = level.withColumn("context", F.shiftright("gram", 8)).join(context, "context")
        if lower is None:
            below = F.lit(1 / 256)
        else:
            short = F.col("gram").bitwiseAND((1 << (8 * (order - 1))) - 1)
            level = level.withColumn("short", short).join(lower.select(F.col("gram").alias("short"), F.col("p").alias("below")), "short")
            below = F.col("below")
        lower = level.select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * below) / F.col("total")).alias("p"))
    return lower


def fit(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Fit the two class models; the shared backoff counts all of ``docs``.

    ``labels`` (doc_id, toxic) is a bounded table.  The result holds the
    log-likelihood ratio of each n-gram that a class has seen, and of each
    context for the bytes that neither has seen after it.
    """
    marked = docs.join(F.broadcast(labels), "doc_id", "left").select("text", F.col("toxic").cast("int").alias("label"))
    counts = stage(
        marked.mapInArrow(_count, "kind int, gram long, n long").groupBy("kind", "gram").agg(F.sum("n").alias("n")), "n-grams"
    )
    shared = _shared_model(counts.where("kind = 2"))
    own = counts.where("kind < 2").groupBy("gram").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"n{k}") for k in (0, 1))
    )
    own = own.withColumn("short", F.col("gram").bitwiseAND((1 << (8 * (ORDER - 1))) - 1))
    found = own.join(shared.select(F.col("gram").alias("short"), "p"), "short").select("gram", "n0", "n1", "p").toPandas()
    gram, p = found["gram"].to_numpy(np.int64), found["p"].to_numpy(float)
    context, at = np.unique(gram >> _BYTE, return_inverse=True)
    ratio, unseen = np.zeros(len(gram)), np.zeros(len(context))
    for kind, sign in ((1, 1), (0, -1)):
        n = found[f"n{kind}"].to_numpy(float)
        total, kinds = np.bincount(at, n, len(context)), np.bincount(at, n > 0, len(context))
        spare = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        ratio += sign * np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[at] + spare[at] * p)
        unseen += sign * np.log(spare)
    order = np.argsort(gram)
    return {"gram": gram[order], "ratio": ratio[order], "context": context, "unseen": unseen}


class Scorer:
    """Length-normalised log-likelihood ratios of words, and from them a score for each text."""

    def __init__(self, model: dict[str, np.ndarray]):
        self.model = model
        self.words: dict[bytes, float] = {}

    def ratios(self, words: list[bytes]) -> np.ndarray:
        packed, starts = grams(words, ORDER)
        values = np.zeros(len(packed))
        for key, table, value in (("context", packed >> _BYTE, "unseen"), ("gram", packed, "ratio")):
            known = self.model[key]
            if len(known):
                at = np.minimum(np.searchsorted(known, table), len(known) - 1)
                values = np.where(known[at] == table, self.model[value][at], values)
        return np.add.reduceat(values, starts) / np.diff(np.append(starts, len(packed)))

    def evidence(self, texts: list[bytes | None]) -> list[float]:
        """Mean ratio of the TOP_WORDS most toxic word places of each text; words it lacks count as 0."""
        rows = [words_of(t) for t in texts]
        new = list(set().union(*rows) - self.words.keys())
        if len(self.words) > 400_000:
            self.words.clear()
            new = list(set().union(*rows))
        if new:
            self.words.update(zip(new, self.ratios(new).tolist()))
        found = []
        for row in rows:
            values = np.zeros(len(row) + TOP_WORDS)
            values[: len(row)] = np.fromiter(map(self.words.__getitem__, row), float, len(row))
            found.append(float(np.partition(values, len(row))[len(row) :].mean()))
        return found


def evidence(text: Column, model: Broadcast) -> Column:
    """:meth:`Scorer.evidence` of a text column."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        # A scorer keeps its model, so the model's number stays taken.
        scorer = kept_by_worker(("toxicity", id(model.value)), lambda: Scorer(model.value))
        some = (texts[i : i + 200].to_pylist() for i in range(0, len(texts), 200))
        return pa.array([x for part in some for x in scorer.evidence(part)], pa.float64())

    return scored(text.cast("binary"))


def training_labels(labels: DataFrame) -> DataFrame:
    """At most CLASS_DOCS labelled documents of each class, chosen by a hash of their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out)
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return labels.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(CLASS_DOCS).unionByName(
        labels.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(CLASS_DOCS)
    )


def fit_scale(values: np.ndarray, toxic: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic scale; both classes weigh the same."""
    x = np.stack([values, np.ones_like(values)], axis=1)
    weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    found, penalty = np.zeros(2), np.diag([ridge, 1e-9])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -500, 500)))
        slope = x.T @ (weight * (p - toxic)) + penalty @ found
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty
        found = found - np.linalg.solve(curve + 1e-9 * np.eye(2), slope)
    return float(found[0]), float(found[1])


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from TOXIC_FROM on) to ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) teaches what is toxic; documents whose id hashes
    to the held-out third teach nothing.  Without labels of both classes every
    score is 0.  A null or empty text is scored like one without words.
    """
    chosen = stage(training_labels(labels), "training-labels")
    classes = {r["toxic"] for r in chosen.select("toxic").distinct().collect()}
    if classes != {0, 1}:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, chosen))
    known = texts.join(F.broadcast(chosen), "doc_id").select("toxic", evidence(F.col("text"), model).alias("x")).toPandas()
    slope, offset = fit_scale(known["x"].to_numpy(float), known["toxic"].to_numpy() == 1)
    score = 1 / (1 + F.exp(-(F.col("score") * slope + offset)))
    return (
        docs.withColumn("score", evidence(F.col("text"), model))
        .withColumn("score", score)
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, one row per document row."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_toxicity(docs, read_table(spark, tables_dir, "labels")).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"), "score", "predicted"
    )
