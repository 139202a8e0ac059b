"""Token ids against the tokenizers library, and exact round trips."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from strider.llm.bpe import Codec, decode, encode, share_vocabulary
from strider.llm.common import tokenizer_path

# Made up for the test: odd spacing, several scripts, special tokens and control characters.
TEXTS = [
    "", " ", "\n", "a", " a", "a ", "a  b", "a\nb", "a\n b", "a \nb\n", "I'll say it's 42nd, they've 3½ or x²!",
    "naïve café — «œuvre» fin", "日本語の文章 とテスト", "é ́x", "tab\tand\r\nline", "x\x1cy z\x1d \x1f",
    "<|endoftext|>", "end<|endoftext|> <|endoftext|>start", "🙂🙂 family 👨‍👩‍👧", "a" * 3000, "\x00 \x7f \x85   w",
]


@pytest.fixture(scope="module")
def pair():
    path = tokenizer_path("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return Codec(file.read()), Tokenizer.from_file(path)


def test_ids_equal_the_library(pair):
    codec, library = pair
    rng = random.Random(5)
    alphabet = "ab cd\n\t'sèñ1½²ⅷ.,_-́ 漢<|>\x1c\x85"
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(codec.encode(text), dtype=np.int32).tolist()
        assert ids == expected, repr(text)
        assert codec.decode(ids) == text


def test_columns_round_trip(spark):
    vocabulary = share_vocabulary(spark, tokenizer_path("byte_bpe_50k.json"))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "id int, text string")
    coded = rows.select("id", "text", encode(rows.text, vocabulary).alias("ids"))
    for row in coded.select("*", decode(coded.ids, vocabulary).alias("back")).collect():
        assert row.back == (row.text or "")
    assert coded.limit(0).count() == 0
