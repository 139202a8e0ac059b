"""Fill-in-the-middle training texts.

A document is cut into prefix, middle and suffix at two code points, and the
middle is moved to the end, behind what surrounds it.  Texts stay UTF-8 bytes:
a sparse index holds only the characters of several bytes, with their positions
and the bytes that they have beyond one.  A binary search in it turns code-point
cuts into byte cuts and back, and plain ASCII stretches cost nothing.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.common import read_table

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
PLAIN_PERCENT = 10  # documents left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others: those whose suffix comes before the prefix
SLICE_BYTES = 8 << 20  # texts returned to Spark at a time
COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class MultibyteIndex:
    """Where a UTF-8 text has characters of several bytes."""

    def __init__(self, text: bytes):
        raw = np.frombuffer(text, np.uint8)
        self.starts = np.flatnonzero(raw >= 0xC0)
        lead = raw[self.starts]
        more = 1 + (lead >= 0xE0) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(more)])  # extra bytes of all such characters before each one
        self.points = self.starts - self.excess[:-1]
        self.length = len(text) - int(self.excess[-1])  # in code points

    def to_bytes(self, points):
        """Byte offsets of code-point offsets."""
        return points + self.excess[np.searchsorted(self.points, points)]

    def to_points(self, offsets):
        """Code-point offsets of byte offsets that lie between characters."""
        return offsets - self.excess[np.searchsorted(self.starts, offsets)]


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four repeatable 32-bit random numbers for a document; a null doc_id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]


def rearranged(text: bytes, numbers: list[int]) -> tuple[int, str, int | None, int | None, bytes]:
    """Code points, form, code points of prefix and middle, and the training text."""
    index = MultibyteIndex(text)
    prefix, suffix, middle = (m.encode() for m in MARKS)
    if not text or numbers[2] % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in (prefix, suffix, middle)):
        return index.length, "plain", None, None, text
    cuts = np.sort(np.array([numbers[0], numbers[1]]) % (index.length + 1))
    start, end = index.to_bytes(cuts)
    head, inner, tail = text[:start], text[start:end], text[end:]
    if numbers[3] % 100 < SUFFIX_FIRST_PERCENT:
        form, parts = "spm", (suffix, tail, prefix, head, middle, inner)
    else:
        form, parts = "psm", (prefix, head, suffix, tail, middle, inner)
    return index.length, form, int(cuts[0]), int(cuts[1] - cuts[0]), b"".join(parts)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Training text of every row of ``docs`` (doc_id long, text), in one pass without a shuffle.

    Returns doc_id, n (code points), form (plain, psm: prefix, suffix, middle,
    or spm: suffix, prefix, middle), prefix_chars, middle_chars (null if plain)
    and output.  A null text counts as empty; empty texts and texts that hold
    one of the marks are plain.  Cuts depend on ``seed`` and doc_id alone, so
    repeated rows give repeated results.  Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            held, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                held.append((doc_id, *rearranged(text.as_py() or b"", draws(seed, doc_id))))
                size += len(held[-1][-1])
                if size >= SLICE_BYTES:
                    yield _batch(held)
                    held, size = [], 0
            if held:
                yield _batch(held)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, COLUMNS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, n, form, prefix, middle, output = zip(*rows)
    number = pa.int64()
    # Cuts lie between characters, so the output is valid UTF-8 wherever the text was.
    text = pa.array(output, pa.binary()).view(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, number), pa.array(n, number), pa.array(form), pa.array(prefix, number), pa.array(middle, number), text],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def original_text(output: Column, form: Column) -> Column:
    """The document that a training text was made from."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the training text and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
