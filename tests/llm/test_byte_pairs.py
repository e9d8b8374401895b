"""Byte-pair ids against the tokenizer's own library, on texts made up for these tests."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tablekit.llm import byte_pairs


def lines(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name)) as f:
        return f.read()


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def both(request):
    text = lines(request.param)
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}
    return byte_pairs.Vocabulary(text), tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def assert_same_ids(both, texts):
    vocabulary, library = both
    found = list(vocabulary.encode(texts))
    assert found == [np.array(library.encode_ordinary(t or ""), "<u4").tobytes() for t in texts]
    assert [vocabulary.decode(ids).decode() for ids in found] == [t or "" for t in texts]


def test_random_texts(both):
    rng = random.Random(3)
    letters = "ab é'st !1\n\t   　漢字🙂0９\U00011de1࢏\U000323b0.,-'ll<|endoftext|>"
    assert_same_ids(both, ["".join(rng.choices(letters, k=rng.randrange(70))) for _ in range(3000)])


def test_long_pieces(both):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeinstT", k=rng.randrange(200, 2000))) for _ in range(40)]
    assert_same_ids(both, [*words, " " * 3000 + "x", "a" * 1001, "ab" * 4000, "\n" * 999, "", None, "=-" * 999 + " "])


def test_texts_longer_than_a_block(both, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHARS_AT_ONCE", 50)
    rng = random.Random(5)
    assert_same_ids(both, ["".join(rng.choices("word  \n'll 12", k=n)) for n in (0, 49, 50, 51, 4000)] * 3)


def test_a_million_spaces_take_seconds(both):
    assert both[0].decode(next(both[0].encode([" " * 1_000_000]))) == b" " * 1_000_000


def test_columns(spark):
    ranks = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = spark.createDataFrame([(1, "Two words", 0.5), (2, None, 0.5), (None, "", 0.5), (1, "Two words", 0.5)], "i int, text string, ids double")
    found = byte_pairs.encode_texts(texts, ranks, decoded=True).withColumn("again", byte_pairs.decode(F.col("ids"), ranks))
    rows = [(r["i"], len(r["ids"]) // 4, bytes(r["decoded"]), bytes(r["again"])) for r in found.collect()]
    two = (1, 2, b"Two words", b"Two words")
    assert sorted(rows, key=str) == [two, two, (2, 0, b"", b""), (None, 0, b"", b"")]
    assert byte_pairs.encode_texts(texts.limit(0), ranks).count() == 0
    unknown = spark.range(1).select(byte_pairs.decode(F.lit(bytearray(b"\xff\xff\xff\x7f")), ranks).alias("b"))
    assert bytes(unknown.first()["b"]) == b""
