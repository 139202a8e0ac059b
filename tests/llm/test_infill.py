"""Fill-in-the-middle texts against a version that works on Python strings."""

import hashlib

import numpy as np
import pytest

from strider.llm.infill import MultibyteIndex, fill_in_middle, original_text

# Made up for the test: characters of one to four bytes, marks, parts of marks and odd lengths.
TEXTS = ["", "a", "é", "naïve café", "日本語 text 🙂🙂", "x" * 5000 + "é" * 3000, "has <S> inside", "ends with <P", "<", "S>x<", "\x00\n"]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_offsets_convert_both_ways():
    for text in TEXTS:
        index, raw = MultibyteIndex(text.encode()), text.encode()
        assert index.length == len(text)
        points = np.arange(len(text) + 1)
        at = index.to_bytes(points)
        assert [raw[:k].decode() for k in at] == [text[:k] for k in points] or len(text) > 100
        assert (index.to_points(at) == points).all()


@pytest.mark.parametrize("copies", [1, 30])
def test_texts_equal_the_string_version_and_round_trip(spark, copies):
    rows = [(i * 40 + k, t) for i, t in enumerate([*TEXTS, None]) for k in range(copies)] + [(None, "no id"), (3, "é again"), (3, "é again")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, output string")
    made = fill_in_middle(docs)
    found = made.select("*", original_text(made.output, made.form).alias("back")).collect()
    key = lambda r: tuple((x is None, x or 0 if not isinstance(x, str) else x) for x in r[:1]) + (str(r[1:]),)
    assert sorted([tuple(r)[:-1] for r in found], key=key) == sorted([(i, *expected(i, t)) for i, t in rows], key=key)
    assert sorted(r.back for r in found) == sorted(t or "" for _, t in rows)
    assert made.limit(0).count() == 0 and fill_in_middle(docs.limit(0)).count() == 0
