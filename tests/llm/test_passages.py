"""Removal of repeated passages against a version that looks up every string."""

import random
from collections import Counter

import numpy as np
import pytest

from strider.llm.passages import NAMES, front_coded, merged, read_run, without_repeats


def expected(texts, span):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[k : k + span] for r in raws for k in range(len(r) - span + 1))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - span + 1):
            if seen[raw[k : k + span]] > 1:
                gone[k : k + span] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((len(raw), int(gone.sum()), spans, bytes(np.frombuffer(raw, np.uint8)[~gone])))
    return out


def corpus(span, seed):
    """Made up for the test: random texts with shared passages of about ``span`` bytes and longer ones."""
    rng = random.Random(seed)
    words = lambda n: "".join(rng.choices("ab é", [5, 5, 2, 1], k=n))
    shared = [words(n) for n in (span // 2, span - 2, span, span + 1, 2 * span, 5 * span)]
    texts = []
    for _ in range(60):
        texts.append(words(rng.randint(0, span)) + "".join(rng.choice(shared) + words(rng.randint(0, 6)) for _ in range(rng.randint(0, 3))))
    return texts + [None, "", "x", "x" * (4 * span), "ab" * span, texts[0], texts[0], words(3 * span)]


@pytest.mark.parametrize("span, seed", [(40, 1), (41, 2), (400, 3)])
def test_equals_looking_up_every_string(spark, span, seed):
    texts = corpus(span, seed)
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, id string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, span).collect()}
    assert [found[k] for k in range(len(texts))] == expected(texts, span)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert without_repeats(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, "y" * 399 + "z"), (1, "y" * 399 + "z"), (None, "y" * 399)], schema)
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(twice).collect()) == [(0, 0), (1, 400), (1, 400)]


def test_text_that_repeats_within_itself(spark):
    """Made up for the test: short periods, each in a text that has no more than ``span`` strings of that length."""
    texts = ["x" * 41, "ab" * 25, "c" * 40, "defg" * 11, "some words before " + "h" * 60 + " and after them", "ijklmnopqrstuvw" * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, 40).collect()}
    assert [found[k] for k in range(len(texts))] == expected(texts, 40)


def test_merge_equals_sorting():
    rng = np.random.default_rng(1)
    for runs in (1, 2, 5, 8):
        rows = [sorted(set(map(tuple, rng.integers(0, 4, (rng.integers(1, 40), NAMES)).tolist()))) for _ in range(runs)]
        coded = [front_coded([np.array(x, np.uint64) for x in zip(*r)], np.arange(len(r)), np.arange(len(r))) for r in rows]
        order = list(merged([read_run(r) for r in coded]))
        names = [rows[run][place] for run, place, _ in order]
        assert names == sorted(sum(rows, []))
        for one, other, (_, _, shared) in zip(names, names[1:], order[1:]):
            assert shared == next((k for k in range(NAMES) if one[k] != other[k]), NAMES)
