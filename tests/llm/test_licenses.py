"""License phrases against a word-by-word search, and the rules' labels."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strider.llm import licenses
from strider.llm.licenses import PHRASES, find_licenses, rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({n for _, n in places}))


def test_phrases_equal_a_word_search(spark):
    rng = random.Random(4)
    pieces = ["CC BY", "cc-by", "by", "General Public License", "all rights", "All Rights  Reserved.", "é", "\n", "_", "x1", "cc", "\xa0", "K"]
    texts = [rng.choice(["", " "]).join(rng.choices(pieces + [" ", ", "], k=rng.randint(0, 25))) for _ in range(400)]
    texts += [None, "", "  ", "cc by cc by cc by", "all rights reserved " * 400]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    for r in find_licenses(docs).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == by_hand(texts[r.doc_id]), repr(texts[r.doc_id])
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}


def test_a_better_rule_suppresses_what_it_contains(spark):
    expected = {
        "Licensed under the Apache License, Version 2.0.": ("apache-2.0", 0.9),
        "SPDX-License-Identifier: MIT": ("mit", 1.0),
        "GNU Lesser General Public License v2.1": ("gpl,lgpl-2.1", 0.6),  # the fixed phrase stays
        "This is free of any licence.": ("", 0.0),
        "under the MIT license and the Mozilla Public License 1.1": ("mit,mpl-1.1", 0.6),
        "Apache Software License 1.1": ("apache-1.1", 0.6),
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in find_licenses(docs).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())
    assert len(rules()) > 300


def labels_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in find_licenses(docs).collect()}
    return {text: found[i] for i, text in enumerate(texts)}


def test_short_names(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", 0.9),  # the fixed phrase stays
        "Photo: CC BY-NC-SA 3.0": ("cc-by,cc-by-nc-sa", 0.6),
        "CC BY-SA 4.0": ("cc-by,cc-by-sa", 0.6),
        "https://creativecommons.org/licenses/by-nd/4.0/": ("cc-by-nd", 0.6),
        "Licensed under MIT": ("mit", 0.9),
        "Released under MIT or Apache-2.0.": ("apache-2.0,mit", 0.9),
        "Licensed under Apache 2.0 or MIT": ("apache-2.0,mit", 0.9),
        "published under the MIT Press imprint": ("", 0.0),
        "Wir fahren mit dem Zug.": ("", 0.0),
        "GPLv3": ("gpl-3.0", 0.6),
        "available under the GNU GPL, version 2": ("gpl-2.0", 0.9),
        "LGPL v2.1 and AGPLv3": ("agpl-3.0,lgpl-2.1", 0.6),
        "SPDX-License-Identifier: GPL-2.0-only": ("gpl-2.0", 1.0),
    }
    assert labels_of(spark, expected) == expected


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
BSD = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
 * disclaimer in the documentation and/or other materials provided with the distribution."""
ADVERTISING = """ 3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
ENDORSE = """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
AS_IS = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""


def test_texts_without_a_name(spark):
    expected = {
        MIT + ", subject to the following conditions: The above copyright notice": "mit",
        MIT + '. THE SOFTWARE IS PROVIDED "AS IS"': "mit-0",
        "Redistribution and use in source and binary forms is allowed.": "bsd",
        BSD + AS_IS: "bsd-2-clause",
        BSD + " 3." + ENDORSE + AS_IS: "bsd-3-clause",
        BSD + ADVERTISING + " 4." + ENDORSE + AS_IS: "bsd-4-clause",
        BSD + AS_IS + " x" * 400 + " " + BSD + ENDORSE + AS_IS: "bsd-2-clause,bsd-3-clause",
        ISC + ", provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        ISC + '. THE SOFTWARE IS PROVIDED "AS IS"': "0bsd",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions:""": "zlib",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES""": "apache-2.0",
        GNU.format("", 2): "gpl,gpl-2.0",  # the fixed phrase stays
        GNU.format("Lesser ", "2.1"): "gpl,lgpl-2.1",
        GNU.format("Affero ", 3): "agpl-3.0,gpl",
    }
    assert labels_of(spark, expected) == {text: (labels, 0.95) for text, labels in expected.items()}


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_every_rule_can_fire(data):
    letters = st.characters(codec="ascii", categories=["Ll", "Nd"], include_characters=" ")
    for keyword, pattern, _, _, label in rules():
        text = f" {data.draw(st.from_regex(pattern.removeprefix('(?<= )').removesuffix('(?= )'), fullmatch=True, alphabet=letters))} "
        assert keyword in text and re.search(licenses._NOTICE, text), (label, text)


def test_names_without_the_usual_words(spark):
    texts = {"BSD Zero Clause License": "0bsd", "PSF License": "psf-2.0", "MIT No Attribution": "mit-0"}
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(found)] == list(texts.values())
