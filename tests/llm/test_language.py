"""Letter probabilities against a plain Kneser-Ney model; scripts with many letters. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from specflow.llm.language import SYMBOL_BITS, fit_languages, identify_languages

END = ""


def grams_of(text):
    """Every letter and word end with the two letters before it in its word; nothing before it is an empty text."""
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = ["", "", *word, END]
        yield from (tuple(padded[k:k + 3]) for k in range(len(word) + 1))


class PlainModel:
    """Interpolated Kneser-Ney over dictionaries."""

    def __init__(self, texts, letters):
        third = Counter(g for t in texts for g in grams_of(t))
        second, first = Counter(), Counter()
        for (_, b, c), n in third.items():
            second[b, c] += n if b == "" else 1
        for _, c in second:
            first[(c,)] += 1
        self.levels, self.letters = [first, second, third], letters

    def probability(self, gram):
        p = 1 / self.letters
        for level, counts in enumerate(self.levels):
            once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
            discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            own = gram[2 - level:]
            beside = [n for g, n in counts.items() if g[:-1] == own[:-1]]
            if beside:
                p = (max(counts[own] - discount, 0) + discount * len(beside) * p) / sum(beside)
        return p


def key(gram):
    return sum((ord(c) + 1 if c else 0) << SYMBOL_BITS * k for k, c in enumerate(reversed(gram)))


def test_probabilities_equal_a_plain_model(spark):
    drawn = random.Random(2)
    texts = defaultdict(list)
    for k in range(60):
        texts["aa" if k % 3 else "bb"].append(" ".join("".join(drawn.choices("abcdé한" if k % 3 else "bcdx聪", k=drawn.randrange(1, 6))) for _ in range(6)) + " 12!")
    rows = [(t, lang) for lang, own in texts.items() for t in [*own, own[0]]]
    models = fit_languages(spark.createDataFrame([*rows, (None, "aa"), ("", "bb"), ("x", None)], "text string, lang string").repartition(3))
    letters = max(len({c for t in own for *_, c in grams_of(t)}) for own in texts.values())
    asked = sorted({g for t, _ in rows for g in grams_of(t)} | {("a", "b", "q"), ("q", "q", "q"), ("", "", "k")})
    got = models.nats(np.array([key(g) for g in asked], np.int64))
    for column, lang in enumerate(models.languages):
        plain = PlainModel([t for t, own in rows if own == lang], letters)
        expected = [-math.log(plain.probability(g)) for g in asked]
        np.testing.assert_allclose(got[:, column], expected, rtol=1e-5)


def test_scripts_with_many_letters_and_rare_languages(spark):
    drawn = random.Random(4)
    scripts = {"ko": (0xAC00, 0xD7A0), "zh": (0x4E00, 0x9FA5), "en": (0x61, 0x7B), "ru": (0x430, 0x450)}
    alphabets = {lang: drawn.sample(range(*span), min(1500, span[1] - span[0])) for lang, span in scripts.items()}

    def text(lang):
        return " ".join("".join(map(chr, drawn.choices(alphabets[lang], k=4))) for _ in range(60))

    known = [(text(lang), lang) for lang in scripts for _ in range(250)] + [("żółć gęślą jaźń", "pl")]
    models = fit_languages(spark.createDataFrame(known, "text string, lang string"))
    new = [(k, text(lang), lang) for k, lang in enumerate([*scripts] * 5)] + [(100, "gęślą jaźń", "pl"), (101, text("zh") * 400, "zh")]
    docs = spark.createDataFrame([*new, *new[:2]], "doc_id long, text string, lang_pred string")
    got = identify_languages(docs, models).collect()
    assert len(got) == len(new) + 2
    assert {r["doc_id"]: r["lang_pred"] for r in got} == {k: lang for k, _, lang in new}
    assert identify_languages(docs.limit(0), models).collect() == []
