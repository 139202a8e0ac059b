"""Byte-level BPE: text to token ids and back.

A word's symbols form a doubly linked list.  A heap holds the mergeable
neighbours by merge rank, leftmost first; merging two symbols relinks the list
and pushes the new neighbours.  Heap entries whose symbols have changed since
are stale and skipped.  Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.common import BoundedCache, read_table, tokenizer_path

# The split pattern of the byte-level vocabulary.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# White space that touches other white space or an end of the text.
UNEVEN_SPACE = re.compile(r"\s\s|\A\s|\s\Z")


def byte_letters() -> dict[str, int]:
    """The printable letter that the vocabulary file writes for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Codec:
    """Encoder and decoder of one vocabulary file (the JSON text of a byte-level BPE tokenizer)."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.strings[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.byte_ids = {b: vocab[c] for c, b in letters.items()}
        # A merge is known by its rank; pairs of ids are packed into one integer.
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[left] << 32 | vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.pairs = list(self.ranks)
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = BoundedCache(self.merge, 100_000)
        self.chunks = BoundedCache(self._spaced, 900_000)

    def merge(self, word: str) -> bytes:
        """Token ids of one word, as 32-bit integers."""
        ids = [self.byte_ids[b] for b in word.encode()]
        count, rank_of = len(ids), self.ranks.get
        heap = []  # rank and place of each mergeable pair, packed into one integer
        for at in range(count - 1):
            rank = rank_of(ids[at] << 32 | ids[at + 1])
            if rank is not None:
                heap.append(rank << 32 | at)
        if not heap:
            return array("i", ids).tobytes()
        heapq.heapify(heap)
        before, after = list(range(-1, count)), list(range(1, count + 2))
        ids.append(-1)
        while heap:
            entry = heapq.heappop(heap)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            right = after[at]
            if right >= count or ids[at] << 32 | ids[right] != self.pairs[rank]:
                continue  # stale: one of the two symbols has been merged since
            ids[at], ids[right] = self.merged[rank], -1
            after[at] = right = after[right]
            before[right] = at
            if right < count and (rank := rank_of(ids[at] << 32 | ids[right])) is not None:
                heapq.heappush(heap, rank << 32 | at)
            left = before[at]
            if left >= 0 and (rank := rank_of(ids[left] << 32 | ids[at])) is not None:
                heapq.heappush(heap, rank << 32 | left)
        return array("i", [i for i in ids if i >= 0]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.words.__getitem__, PATTERN.findall(chunk)))

    def _spaced(self, chunk: str) -> bytes:
        """Ids of a chunk with the white space before it: its own line break, or else a space."""
        if chunk[0] == "\n":
            return self._chunk("\n") + self._chunk(chunk[1:])
        first, *rest = PATTERN.findall(" " + chunk)
        if not rest:
            return self.merge(first)
        return self.chunks[first[1:]] + b"".join(map(self.words.__getitem__, rest))

    def _plain(self, text: str) -> bytes:
        """Token ids of a text without special tokens.

        A single white-space character between two words always starts a new
        word of the split pattern, so such texts are cut there and each chunk
        is looked up; other texts go through the pattern as a whole.
        """
        if UNEVEN_SPACE.search(text):
            return self._chunk(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._chunk(first) + b"".join(map(self.chunks.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit integers in native byte order."""
        if not text:
            return b""
        if self.special_split is None or not self.special_split.search(text):
            return self._plain(text)
        parts = self.special_split.split(text)
        return b"".join(
            array("i", [self.special[p]]).tobytes() if i % 2 else self._plain(p) if p else b"" for i, p in enumerate(parts)
        )

    def decode(self, ids) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec_of(vocabulary_json: str) -> Codec:
    return Codec(vocabulary_json)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read the vocabulary file on the driver and send it to the executors (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of a text column as ``array<int>``; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        codec = codec_of(vocabulary.value)
        rows = [codec.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32)))

    return token_ids(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """Text of a column of token ids; null for null."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        codec = codec_of(vocabulary.value)
        return pa.array([None if r.values is None else codec.decode(r.values.to_numpy().tolist()) for r in rows], pa.string())

    return text_of(ids)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    One row per document row: doc_id, n_tokens, ids_sha256 (decimal ids joined
    by commas) and decoded_sha256 (the decoded text in UTF-8).  A null text
    counts as empty.
    """
    vocabulary = share_vocabulary(spark, tokenizer_path("byte_bpe_50k.json"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    return coded.select("doc_id", "ids", decode(F.col("ids"), vocabulary).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
