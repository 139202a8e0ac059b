"""Collocations against plain counting in Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from strider.llm import phrases


def expected(rows, top, min_count=10):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        scored = []
        for phrase, a in found.items():
            if len(phrase) < 2 or a < min_count:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and phrase in (p[:2], p[1:]) and 100 * n >= 50 * a and n >= min_count for p, n in found.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, totals[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "日本", "x\x00y", "\x1c", "a-b", "z"]
    texts = [" ".join(rng.choices(vocabulary, range(12, 0, -1), k=rng.randint(1, 60))) for _ in range(300)]
    marks = [re.sub(" ", lambda m: rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x0b", "?!"]), t) for t in texts]
    # Made up for the test: repeated rows, a hot phrase, empty and null texts and languages.
    odd = [("en", None), ("en", ""), (None, " . "), ("", "a b " * 12), ("fr", "ab ab " * 3000)] + [("en", "new york city")] * 40
    return [(rng.choice(["en", "de", None]), t) for t in marks] + odd


@pytest.mark.parametrize("group_words", [2_000_000, 500])
def test_equals_plain_counting(spark, rows, monkeypatch, group_words):
    monkeypatch.setattr(phrases, "GROUP_WORDS", group_words)  # small groups split the frequent words
    docs = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, n int")
    for top in (5, 2000):
        assert sorted(map(tuple, phrases.collocations(docs, top).collect())) == expected(rows, top)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
