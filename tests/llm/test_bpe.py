"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from specflow.llm.bpe import decode, decode_ids, encode_texts, token_bytes, vocabulary


@pytest.fixture(scope="module")
def file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(file) -> Tokenizer:
    return Tokenizer.from_file(file)


ODD = ["", " ", "\n\n \n", "it's we'll I'd 'S", "a" * 5000, " " * 5000 + "x", "<|endoftext|>", "a<|endoftext|> b<|endoftext|>",
       "<|endoftext|", "日本語のテキスト 한국어", "é́ ß 𝔘 👩‍👩‍👧", "՘'s ࢏x", "\x00\x1c\x85 　", "12345 6,789.0"]


def test_ids_and_texts_equal_the_library(spark, file, library):
    drawn = random.Random(5)
    texts = ODD + ["".join(drawn.choice("aeinorst eh'\n1") for _ in range(drawn.randrange(80))) for _ in range(150)]
    texts += ["".join(chr(drawn.choice([drawn.randrange(0xD800), drawn.randrange(0xE000, 0x110000)])) for _ in range(20)) for _ in range(150)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(3, texts[3]), (None, "no id"), (-1, None)]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), file)
    got = sorted(((r["doc_id"], r["ids"], r["text"]) for r in decode_ids(encoded, file).collect()), key=str)
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert got == sorted(expected, key=str)


def test_long_texts_are_cut_at_safe_places(file, library):
    text = "The quick brown fox doesn't stop. " * 70_000
    assert list(vocabulary(file).encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_a_long_word_takes_linear_time(file):
    known = vocabulary(file)
    ids = known.encode("ab" * 500_000)
    assert decode(ids.tolist(), token_bytes(file)) == "ab" * 500_000


def test_decoding_skips_unknown_ids_and_mends_broken_characters(spark, file, library):
    half = library.encode("é", add_special_tokens=False).ids + library.encode("日", add_special_tokens=False).ids[:1]
    lists = [(1, half), (2, [None, 64, 10**6, -5]), (3, None), (4, [])]
    got = dict(decode_ids(spark.createDataFrame(lists, "k int, ids array<int>"), file).select("k", "text").collect())
    assert got == {1: library.decode(half), 2: library.decode([64]), 3: "", 4: ""}


def test_other_columns_stay(spark, file):
    docs = spark.createDataFrame([("x", 1, "y", "some text")], "row string, ids int, `a b` string, text string")
    encoded = encode_texts(docs, file)
    assert encoded.columns == ["row", "a b", "ids"]
    assert decode_ids(encoded, file).collect()[0].asDict() | {"ids": 0} == {"row": "x", "a b": "y", "ids": 0, "text": "some text"}
    assert decode_ids(encode_texts(docs.limit(0), file), file).count() == 0
    assert encode_texts(docs.select("text"), file).columns == ["ids"]
