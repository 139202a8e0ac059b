"""Packing: every token lies in exactly one piece, and sequences are full."""

import gc
import weakref
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strider.llm import language, toxicity
from strider.llm.common import tokenizer_path
from strider.llm.packing import combinations, pack, packed_pieces, plan_windows, solve_counts, tokenizer_of
from strider.llm.bpe import share_vocabulary


def check_layout(rows, window):
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= window
    return by_doc, by_sequence


def test_documents_are_kept_whole(spark):
    words = ["Über", "naïve", "x1½", "the,", "<|endoftext|>", "日本", "\x1cq", "İI"]
    texts = [" ".join(words[(i * j) % 8] for j in range(i * 7 % 1900)) + "\n é  end " for i in range(150)] + ["", "a" * 9000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(999, None, "x")], "doc_id long, text string, length string")
    by_doc, by_sequence = check_layout(packed_pieces(docs).collect(), 2048)
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    total = 0
    for doc_id, text in [*enumerate(texts), (999, "")]:
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
        total += at
    assert len(by_sequence) * 2048 - total < 0.01 * total + 2048


def test_same_length_tails_are_cut_rather_than_padded(spark):
    docs = spark.createDataFrame([(i, "a " * 40) for i in range(300)], "doc_id long, text string")
    rows = pack(docs, share_vocabulary(spark, tokenizer_path("word_bpe_49k.json")), window=64, width=4).collect()
    _, by_sequence = check_layout(rows, 64)
    assert len(by_sequence) == -(-300 * 41 // 64)


def test_empty_table(spark):
    assert packed_pieces(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_least_squares_finds_an_exact_solution():
    assert combinations(4, 3) == [(4,), (1, 3), (1, 1, 2), (2, 2)]
    use, truth = np.array([[1.0, 2, 0], [1, 0, 1], [0, 1, 3]]), np.array([4.0, 0, 7])
    assert solve_counts(use, use @ truth) == pytest.approx(truth)
    assert plan_windows({1: 10, 3: 10}, 4) == [((1, 3), 10)]
    assert plan_windows({}, 4) == []


def test_later_steps_free_what_the_tokenizer_keeps():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    for later_step in (language._count, toxicity._count):
        tokenizer = weakref.ref(tokenizer_of(vocabulary))
        assert tokenizer_of(vocabulary) is tokenizer()
        assert list(later_step([])) == [] and gc.collect() >= 0
        assert tokenizer() is None
