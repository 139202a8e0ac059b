"""Language identification by Bayesian evidence fusion.

Four kinds of evidence about a text's language are combined: how likely each
language makes the text's character trigrams, the language that the markup
declares, the suffix of the address, and the languages of other texts from the
same host.  Host priors are smoothed hierarchically, host to suffix to the whole
corpus.  Everything but the text likelihoods is learned by grouped aggregation.
A text that random bytes explain better than any language has none.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.common import byte_slices, free_worker, read_table, stage

BUCKETS = 1 << 15  # hashed byte trigrams
FULL_TEXT = 100  # neighbouring trigrams aren't independent: a long text counts as so many
PRIOR_ROWS = 20.0  # rows that a parent's distribution counts as when it smooths a child's
UNKNOWN = "und"
IN_A_LANGUAGE = 10.0  # log odds, before reading it, that a text with letters is in one of the languages


def trigram_buckets(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams of all texts in one array, and how many each text has.

    Works on UTF-8 bytes.  A-Z count as a-z; other ASCII but letters counts as
    space, and trigrams of spaces alone are left out.
    """
    texts = [t.as_py() or b"" for t in batch]
    table = np.full(256, 32, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    # Each text is followed by two spaces; a trigram belongs to the text of its middle byte.
    flat = table[np.frombuffer(b" " + b"  ".join([*texts, b""]), np.uint8)].astype(np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    code = flat[:-2] << 16 | flat[1:-1] << 8 | flat[2:]
    keep = (code != 0x202020) & (flat[1:-1] != 32)
    owner = np.repeat(np.arange(len(texts)), lengths)[: len(code)][keep]
    return (code[keep] * np.uint32(2654435761)) >> np.uint32(17), np.bincount(owner, minlength=len(texts))


def _text_slices(batch: pa.RecordBatch):
    """Texts and declared languages of a batch, about a megabyte at a time."""
    start, declared = 0, batch.column("declared").to_pylist()
    for texts in byte_slices(batch.column("text")):
        yield texts, declared[start : start + len(texts)]
        start += len(texts)


def _count(batches):
    free_worker()
    totals: dict[str, np.ndarray] = {}
    pairs = ((texts, declared) for batch in batches for texts, declared in _text_slices(batch))
    for texts, declared in pairs:
        buckets, counts = trigram_buckets(texts)
        names, at = np.unique(np.array([x or "" for x in declared], dtype=object).astype(str), return_inverse=True)
        # As in text_evidence, so that one very long text can't speak for a language.
        at, weight = np.repeat(at, counts), np.repeat(1 / (counts / FULL_TEXT + 1), counts)
        for k, name in enumerate(names):
            if name:
                totals[name] = totals.get(name, 0) + np.bincount(buckets[at == k], weight[at == k], BUCKETS)
    for name, found in totals.items():
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"language": [name] * len(seen), "bucket": seen.astype(np.int32), "n": found[seen]})


def fit_text_model(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each trigram bucket in each, from declared languages."""
    counts = rows.mapInArrow(_count, "language string, bucket int, n double").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most BUCKETS rows for each two-letter code
    names = sorted(set(found["language"]))
    table = np.full((len(names), BUCKETS), 0.5)
    table[np.searchsorted(names, found["language"].to_numpy(str)) if names else [], found["bucket"].to_numpy(int)] += found["n"].to_numpy(float)
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(text: Column, model: Broadcast) -> Column:
    """Log-likelihood of a text in each language, relative to random bytes."""

    @F.arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        free_worker()
        out = []
        for part in byte_slices(texts):
            buckets, counts = trigram_buckets(part)
            owner = np.repeat(np.arange(len(counts)), counts)
            weight = 1 / (np.maximum(counts, 1) / FULL_TEXT + 1)
            sums = [np.bincount(owner, row[buckets] + np.log(BUCKETS), len(counts)) * weight for row in model.value]
            out.extend(np.stack(sums, axis=1))
        return pa.array(out, pa.list_(pa.float64()))

    return likelihoods(text)


def _fits(likelihoods: str) -> Column:
    """The text has letters, and some language explains it about as well as random bytes, or better."""
    return (F.array_max(likelihoods) > -IN_A_LANGUAGE) & ((F.array_max(likelihoods) != 0) | (F.array_min(likelihoods) != 0))


def _tally(rows: DataFrame, key: str, size: int) -> DataFrame:
    """How many texts of each language have each value of ``key``."""
    counts = F.array(*(F.sum((F.col("guess") == k).cast("double")) for k in range(size)))
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(counts.alias(f"{key}_n"))


def _numbers(values) -> Column:
    return F.array(*(F.lit(float(v)) for v in values))


def identify(rows: DataFrame, text: Column, declared: Column, host: Column, suffix: Column,
             keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``language`` and ``confidence`` to every row; the other arguments are its evidence, each of which may be null.

    ``declared`` may hold a region ("en-GB").  A text without letters, or one
    that fits no language, gets "und".  If no row declares a language, there is
    nothing to learn from, and both columns are null.  Of languages that are
    equally likely, the first in alphabetical order is taken.  Repeated rows are
    identified alike.  Columns named language or confidence are replaced.

    ``keep`` names the columns of ``rows`` to return, by default all.  Texts that
    aren't among them are read, but neither stored nor shuffled.
    """
    kept = [c for c in (rows.columns if keep is None else keep) if c not in ("language", "confidence")]
    code = F.regexp_extract(F.lower(declared), r"^\s*([a-z]{2})(?:[-_].*)?\s*$", 1)
    rows = rows.withColumn("_evidence", F.struct(
        F.when(code != "", code).alias("declared"), F.lower(host).alias("host"), F.lower(suffix).alias("suffix")))
    names, table = fit_text_model(rows.select(text.cast("binary").alias("text"), "_evidence.declared"))
    if not names:
        return rows.select(*kept).withColumns({"language": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    size, model = len(names), rows.sparkSession.sparkContext.broadcast(table)
    rows = stage(rows.select(*kept, "_evidence", text_evidence(text.cast("binary"), model).alias("_text")), "language-evidence")
    guess = F.array_position("_text", F.array_max("_text")) - 1
    sure = rows.where(_fits("_text")).select("_evidence.*", guess.alias("guess"))
    totals = sure.agg(*(F.sum((F.col("guess") == k).cast("double")) for k in range(size))).first()
    totals = np.array([x or 0.0 for x in totals]) + 1
    share = totals / totals.sum()

    def smoothed(counts: str, parent: Column) -> Column:
        """Distribution over languages: own counts, and PRIOR_ROWS more that are spread like the parent's."""
        own = F.coalesce(counts, _numbers([0] * size))
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x) + PRIOR_ROWS
        return F.transform(F.zip_with(own, parent, lambda n, p: n + PRIOR_ROWS * p), lambda x: x / total)

    fused = rows.select(F.struct(*kept).alias("row"), "_evidence.*", "_text")
    for key in ("declared", "host", "suffix"):
        fused = fused.join(_tally(sure, key, size), key, "left")
    by_suffix = smoothed("suffix_n", _numbers(share))
    # How often each language comes with this declaration; the constant part cancels out.
    declares = F.zip_with(F.coalesce("declared_n", _numbers(totals)), _numbers(totals), lambda n, t: F.log((n + 0.5) / (t + 1)))
    fused = fused.withColumn("prior", smoothed("host_n", by_suffix))
    logs = F.zip_with(F.zip_with("_text", "prior", lambda t, p: t + F.log(p)), declares, lambda a, b: a + b)
    fused = fused.withColumn("logs", logs).withColumn("best", F.array_max("logs"))
    weight = F.aggregate(F.transform("logs", lambda x: F.exp(x - F.col("best"))), F.lit(0.0), lambda a, x: a + x)
    known = _fits("_text")
    language = F.element_at(F.array(*map(F.lit, names)), F.array_position("logs", F.col("best")).cast("int"))
    return fused.select(
        *(F.col("row")[c].alias(c) for c in kept),
        F.when(known, language).otherwise(UNKNOWN).alias("language"), F.when(known, 1 / weight).otherwise(0.0).alias("confidence"),
    )


def identify_documents(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Languages of documents: ``lang`` is what they declare and ``source`` is their host."""
    return identify(docs, F.col("text"), F.col("lang"), F.col("source"), F.lit(None).cast("string"), keep)


def in_a_language() -> Column:
    """True unless an identified row is in no language."""
    return F.coalesce(F.col("language") != UNKNOWN, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; ``kept`` is false where the text is known to fit none."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    found = identify_documents(docs, keep=["doc_id"])
    return found.select("doc_id", "language", "confidence", in_a_language().alias("kept"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, from its words, its lang attribute, its address suffix and its host."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    host = F.when(host != "", host)
    words = F.regexp_replace("html", r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[^>]*>|&\w+;", " ")
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z_-]+)", 1)
    return identify(pages, words, declared, host, F.substring_index(host, ".", -1), keep=["page_id"])
