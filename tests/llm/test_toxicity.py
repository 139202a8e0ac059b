"""Toxicity on a made-up corpus: held-out accuracy and odd rows."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa

from strider.llm.toxicity import _count, with_toxicity


def test_held_out_documents_and_odd_rows(spark):
    rng = random.Random(2)
    syllables = ["ba", "ko", "ri", "tu", "men", "sal", "go", "pe"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    docs, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = [word() for _ in range(rng.randint(20, 200))]
        for _ in range(4 * toxic):  # invented insults with endings that may be new
            words[rng.randrange(len(words))] = "zwx" + word()
        docs.append((i, " ".join(words), 5.0))
        labels.append((i, int(toxic)))
    docs += [(9000, None, 5.0), (9001, "", 5.0), (None, "ba", 5.0), (9002, "ba ko " * 30000, 5.0), (0, docs[0][1], 5.0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, p double")
    result = with_toxicity(table, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(result) == len(docs) and all(0 <= r.score <= 1 for r in result)
    right = [r.predicted == (r.doc_id % 4 == 0) for r in result if r.doc_id is not None and r.doc_id < 600]
    assert sum(right) / len(right) > 0.97
    assert not any(r.predicted for r in result if r.doc_id is None or r.doc_id >= 9000)
    nothing = with_toxicity(table.limit(3), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in nothing.collect()] == [0, 0, 0]


def test_counting_many_different_words_takes_little_memory():
    texts = [" ".join(f"{i * 7919 % 1000003:06d}" for i in range(k, k + 1000)) for k in range(0, 60_000, 1000)]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.binary()), "label": pa.array([None] * len(texts), pa.int32())})
    tracemalloc.start()
    try:
        (found,) = _count([batch])
        assert tracemalloc.get_traced_memory()[1] < 23 << 20
    finally:
        tracemalloc.stop()
    # An n-gram is the last five bytes at most, from the space before its word on.
    padded = [f" {w} ".encode() for t in texts for w in t.split()]
    expected = Counter(int.from_bytes(w[max(0, end - 5) : end], "big") for w in padded for end in range(2, len(w) + 1))
    assert dict(zip(found["gram"].to_pylist(), found["n"].to_pylist())) == expected
