"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from strider.llm import minhash
from strider.llm.components import connected_components
from strider.llm.minhash import near_duplicates


def brute_force(rows, length):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + length]) for k in range(len(words) - length + 1)} or {tuple(words)} - {()}
    low = {i: i for i in sets}
    while True:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and low[a] < low[b]:
                    low[b], changed = low[a], True
        if not changed:
            return {i: (len(sets[i]), low[i]) for i in sets}


@pytest.mark.parametrize("length", [2, 5])
def test_groups_equal_all_pairs(spark, length):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 300))
        for changes in (0, 0, 1, 2, 4, 9, 20):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ["", None, " \n", "one", "ONE", "one two", "One\ttwo\n", "one\xa0two", "two one", "É a b", "é a b", "a " * 5000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, band int")
    result = near_duplicates(docs, length).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force(rows, length)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result) and len(result) == len(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(7, "a b c"), (7, "a b c"), (7, "x y z"), (9, "x y z"), (None, "a b c"), (11, "a b c")]
    result = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in result) == [
        (0, 0, True), (7, 7, True), (7, 7, True), (7, 7, True), (9, 7, False), (11, 7, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 200), (200, 150), (5, 5), (300, 300)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 150: 100, 200: 100}


def test_components_that_span_tasks(spark):
    """Links of 60 rings and one hub, spread over tasks that are not merged."""
    rng = random.Random(8)
    links = []
    for ring in range(60):
        ids = [1000 * ring + i for i in range(rng.randint(2, 60))]
        rng.shuffle(ids)
        links += zip(ids, ids[1:] + ids[:1])
    links += [(10**6, 10**6 + i) for i in range(1, 500)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len({i for link in links for i in link})
    assert all(r.component_id == (10**6 if r.id >= 10**6 else r.id // 1000 * 1000) for r in found)


def test_workers_keep_no_word_hashes():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": pa.array([b"some words of a text"])})
    for run in (minhash._signatures(2), minhash._signatures(5)):
        minhash._WORDS[b"older"] = 1
        sent = cloudpickle.loads(cloudpickle.dumps(run))  # as workers get it
        assert sum(b.num_rows for b in sent([batch])) == 1
        assert not minhash._WORDS
