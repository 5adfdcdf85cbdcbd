"""Fill-in-the-middle samples against plain Python, and back to the text."""

from __future__ import annotations

import hashlib
import re

from specflow.llm.middle import fill_in_middle, restored_text

TEXTS = ["", None, "one line", "one\n", "\n", "\n\n\n", "a\nb\nc\nd", "a\r\nb\r\n", "x <P> y\nz", "half < P>\n<S", "é𝔘\n👩‍👩‍👧\n日本\n$1 \\1 %d\n",
         "a <\n> S>\n", "<M>", "line\n" * 200_000, "long " * 100_000 + "\n" + "end"]


def plain_sample(doc_id, text, seed, rate, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_plain_python_and_give_the_text_back(spark):
    rows = [(k * 31 + copy, text) for k, text in enumerate(TEXTS) for copy in range(8 if len(text or "") < 100 else 2)]
    rows += [(None, "no id\nat all\n"), (5, "same id\nother text\n"), (5, "same id\nother text\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for rate, suffix_first in ((100, 50), (60, 0), (0, 50)):
        got = fill_in_middle(docs, seed=7, rate=rate, suffix_first=suffix_first).withColumn("back", restored_text()).collect()
        expected = [(i, t, *plain_sample(i, t, 7, rate, suffix_first), t or "") for i, t in rows]
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_columns_stay_and_new_ones_win(spark):
    docs = spark.createDataFrame([(1, "a\nb\n", "r", "h", "mine")], "doc_id int, text string, row string, hash string, form string")
    sample = fill_in_middle(docs, seed=1)
    assert sample.columns == ["doc_id", "text", "row", "hash", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert sample.first()["form"] in ("psm", "spm")
    assert fill_in_middle(docs.limit(0), seed=1).collect() == []


def test_words_as_units(spark):
    docs = spark.createDataFrame([(k, "some words to\ncut 100% ") for k in range(20)], "doc_id int, text string")
    got = fill_in_middle(docs, seed=2, unit=r"\S+\s*").withColumn("back", restored_text()).collect()
    assert {r["n"] for r in got} == {5} and {r["back"] for r in got} == {"some words to\ncut 100% "}
    assert len({r["prefix_chars"] for r in got}) > 2
