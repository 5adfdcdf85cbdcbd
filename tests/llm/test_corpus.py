"""Corpus operators against brute-force versions on small rows, odd rows included.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from specflow.llm import near_text
from specflow.llm.host_rules import judge_by_host
from specflow.llm.language import fit_languages, identify_languages
from specflow.llm.mixing import fit_budget, mix_sources, take_mix
from specflow.llm.near_text import drop_near_duplicates, near_duplicates
from specflow.llm.near_vectors import near_duplicate_vectors
from specflow.llm.packing import best_fit, encode, pack_sequences, token_pieces
from specflow.llm.passages import remove_repeated_passages
from specflow.llm.quality import document_statistics, fit_quality, isotonic, keep_good_texts, score_quality
from specflow.llm.url_rules import UrlRule, judge_urls
from specflow.llm.warc import _uri, parse_record, read_warc, warc_record, write_warc

DOCS = "doc_id long, text string, source string, size string"


def words(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def docs_of(spark, texts):
    """Documents with an extra column whose name operators also use."""
    return spark.createDataFrame([(i, t, f"s{i % 2}" if i and i % 5 else None, "x") for i, t in texts], DOCS)


ODD = [(901, None), (902, ""), (903, " \t\n"), (904, "one two"), (905, "one two"), (905, "one two"), (None, "one two"), (None, None)]


def test_url_rules(spark):
    rules = [UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"), UrlRule("example.org/en/1", "block"),
             UrlRule("/login*.php", "block", site=False)]
    urls = ["http://Example.ORG/es/1", "https://m.example.org/en/12?x=/", "http://example.org", "http://badexample.org/es/", None, "no url",
            "http://a.com/x/login-now.php", "http://a.com/loginphp", "http://org/", "http://example.org?/es/"]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert got == {
        0: ("example.org", "/es/1", "example.org/es/", "block"), 1: ("m.example.org", "/en/12", "example.org/en/1", "block"),
        2: ("example.org", "", None, "allow"), 3: ("badexample.org", "/es/", "org/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("a.com", "/x/login-now.php", None, "block"), 7: ("a.com", "/loginphp", None, "allow"), 8: ("org", "/", "org/", "allow"),
        9: ("example.org", "", None, "allow")}


def test_languages_are_told_apart(spark):
    make = lambda letters, seed: " ".join("".join(random.Random(seed * 99 + k).choices(letters, k=5)) for k in range(40))
    rows = [(i, make("abcde", i), "aa") for i in range(40)] + [(100 + i, make("defgh", i), "bb") for i in range(40)]
    models = fit_languages(spark.createDataFrame([*rows, (500, None, "aa"), (501, "x", None)], "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, make("abcde", 777)), (2, make("defgh", 778).upper()), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in identify_languages(new, models).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = fit_languages(new.selectExpr("text", "CAST(NULL AS STRING) AS lang"))
    assert {r["lang_pred"] for r in identify_languages(new, nothing).collect()} == {"und"}


def test_quality_separates_held_out_texts(spark):
    good = [(i, " ".join(words(i, 60)), 1) for i in range(120)]
    bad = [(500 + i, " ".join(w + "***" for w in words(i, 60)), 0) for i in range(120)]
    docs = spark.createDataFrame([*good, *bad], "doc_id long, text string, quality int")
    model = fit_quality(document_statistics(docs.where("doc_id % 3 <> 1")).join(docs.select("doc_id", "quality"), "doc_id"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(document_statistics(docs), model).collect()}
    assert all((s >= 0.5) == (i < 500) for i, s in scores.items())
    assert keep_good_texts(docs, model).count() == 120
    odd = docs_of(spark, ODD)
    assert score_quality(document_statistics(odd), model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    unlabelled = fit_quality(document_statistics(docs).selectExpr("statistics", "CAST(NULL AS INT) AS quality"))
    assert set(unlabelled.score(np.zeros((2, 10)))) == {0.5}


def test_isotonic_pools_violators():
    fitted = isotonic(np.array([0.0, 8.0, 2.0, 10.0]), np.array([10.0, 10.0, 10.0, 10.0]))
    assert (np.diff(fitted) >= 0).all() and fitted[1] == fitted[2]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 32))
    vectors = np.concatenate([centres[rng.integers(0, 6, 150)] + 0.08 * rng.standard_normal((150, 32)), rng.standard_normal((50, 32))])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[1][1], None), (904, [1.0], 1), (905, [None, 1.0], 1), (906, [], 0)]
    got = {r["vec_id"]: r for r in near_duplicate_vectors(
        spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & ((np.arange(200)[:, None] - np.arange(200)) % 2 == 0)
    np.fill_diagonal(linked, False)
    component = np.arange(200)
    for _ in range(200):
        component = np.minimum(component, np.where(linked, component, 999).min(axis=1))
    missed = sum(got[i]["n_links"] != linked[i].sum() for i in range(200))
    assert linked.sum() > 500 and missed <= 4
    assert [got[i]["component_id"] for i in range(200)] == component.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, *_ in odd)


def test_host_rules(spark):
    repeated = " ".join(words(1, 12) * 2)
    rows = [(i, "a b c", "bad.example") for i in range(60)] + [(100 + i, " ".join(words(i, 30)), "good.example") for i in range(60)]
    rows += [(300, " ".join(words(7, 30)), "bad.example"), (301, repeated, None), (302, None, None), (303, "# x\n# x\n\n y$", None)]
    got = {r["doc_id"]: r for r in judge_by_host(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[100]["kept"] and not got[0]["kept"]
    assert not got[300]["base_failed"] and not got[300]["kept"]
    assert (got[301]["n_words"], got[301]["n_repeat_words"], got[301]["base_failed"]) == (24, 24, True)
    assert (got[302]["n_words"], got[302]["base_failed"]) == (0, True)
    assert (got[303]["n_words"], got[303]["word_chars"], got[303]["n_symbols"], got[303]["n_dup_lines"]) == (5, 6, 3, 1)


def test_warc_round_trip(spark, scratch):
    page = "<p>é</p>" * 30
    rows = [(5, "http://a/1", page), (3, "http://a/2 x", page), (9, None, page), (7, "http://b", None), (8, "http://b", "x"), (10, "http://c", "x"), (None, None, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [os.path.join(scratch, name) for name in "ab"]
    manifests = [write_warc(pages.repartition(n + 1), f, shards=3, file_bytes=200).orderBy("file").collect() for n, f in enumerate(folders)]
    assert manifests[0] == manifests[1]
    got = {r["page_id"]: r for r in read_warc(spark, folders[0]).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), 7: ("response", None), 8: ("response", None), 10: ("response", None), None: ("response", None)}
    assert got[9]["payload_bytes"] == len(page.encode()) and got[3]["html"] == page and got[3]["url"] == "http://a/2%20x"
    with pytest.raises(ValueError):
        parse_record(warc_record(1, "http://a", b"abc", None, "d").replace(b"abc", b"abd"))
    assert read_warc(spark, write_empty(spark, os.path.join(scratch, "none"))).count() == 0


def test_warc_keeps_every_payload_of_a_repeated_id(spark, scratch):
    p, q = "p" * 200, "q" * 200
    rows = [(1, "http://a", p), (2, "http://b", p), (2, "http://c", q), (2, "http://b", p), (3, "http://d", q), (None, "http://e", p)]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w", shards=2)
    got = sorted((r["page_id"] or 0, r["url"], r["record_type"], r["refers_to"], r["html"]) for r in read_warc(spark, f"{scratch}/w").collect())
    assert got == [(0, "http://e", "response", None, p), (1, "http://a", "response", None, p), (2, "http://b", "revisit", 1, None),
                   (2, "http://b", "revisit", 1, None), (2, "http://c", "response", None, q), (3, "http://d", "revisit", 2, None)]


def test_warc_shards_are_even(spark, scratch):
    """One far-off id, and one id with a third of all pages."""
    rows = [*((i, f"page {i}") for i in range(1000)), (10**12, "far"), *((500, f"other {i}") for i in range(500))]
    manifest = write_warc(spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'http://a' AS url"), f"{scratch}/w", shards=8)
    records = [r["records"] for r in manifest.orderBy("file").collect()]
    assert sum(records) == len(rows) and len(records) == 8 and max(records) < 1.5 * len(rows) / 8
    assert [r["first_id"] for r in manifest.orderBy("file").collect()] == sorted(r["first_id"] for r in manifest.collect())


def test_archive_folders_in_object_stores():
    assert _uri("s3a://bucket/x") == "s3://bucket/x" and _uri("hdfs://host/x") == "hdfs://host/x" and _uri("/data/x") == "file:///data/x"


def write_empty(spark, folder):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    return folder


def test_near_duplicates_match_brute_force(spark):
    base = words(1, 200)
    texts = {1: " ".join(base), 2: " ".join(base).upper(), 3: " ".join([*base[:100], "new", *base[101:]]), 4: " ".join(base[:100]), 5: " ".join(words(2, 200)),
             6: "one two"}
    texts |= {20 + i: " ".join([*base[:7 * i + 5], f"n{i}", *base[7 * i + 6:]]) for i in range(20)}
    shingles = {i: {tuple(t.lower().split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))} for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for i, a in shingles.items():
            component[i] = min(component[j] for j, b in shingles.items() if 100 * len(a & b) >= 85 * len(a | b))
    docs = docs_of(spark, [*texts.items(), *ODD])
    rows = near_duplicates(docs, threshold=0.85).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) + len(ODD)
    assert {i: got[i]["component_id"] for i in texts} == component
    assert {i: got[i]["n_shingles"] for i in texts} == {i: len(s) for i, s in shingles.items()}
    assert got[904]["component_id"] == 6 and got[905]["component_id"] == 6 and got[901]["kept"] and got[902]["n_shingles"] == 0
    kept = drop_near_duplicates(docs, threshold=0.85)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in rows if r["kept"]}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_lose_no_text(spark):
    x, y, z = (" ".join(words(seed, 50)) for seed in (1, 2, 3))
    docs = docs_of(spark, [(3, y), (5, y), (5, x), (7, x), (8, z), (8, y + " end"), (9, z), (9, z)])
    verdicts = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert verdicts == {(3, 3, True), (5, 3, False), (7, 3, False), (8, 3, False), (9, 3, False)}
    assert sorted((r["doc_id"], r["text"]) for r in drop_near_duplicates(docs).collect()) == sorted([(3, y), (5, y), (5, x), (8, z), (8, y + " end")])


@pytest.mark.parametrize("few_pairs", [0, 1000])
def test_near_duplicates_in_a_crowded_bucket(spark, monkeypatch, few_pairs):
    """Pairs of close copies among many looser copies of one text, none of which is near to a hub."""
    monkeypatch.setattr(near_text, "FEW_PAIRS", few_pairs)
    monkeypatch.setattr(near_text, "BLOCK", 16)
    text, texts = words(7, 400), []
    for i in range(80):
        edited = list(text)
        for place in random.Random(i).sample(range(400), 14):
            edited[place] = f"edit{i}x{place}"
        texts += [" ".join(edited), " ".join([*edited[:-1], f"last{i}"])]
    rows = near_duplicates(docs_of(spark, enumerate(texts)), threshold=0.85, bands=6, rows=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in range(160)}


def test_repeated_passages_match_brute_force(spark):
    rng, shared = random.Random(3), words(9, 60)
    texts = {}
    for i in range(60):
        own = words(100 + i, 40)
        at, size = rng.randrange(30), rng.randrange(8, 40)
        start = rng.randrange(60 - size + 1)
        texts[i] = [*own[:at], *shared[start:start + size], *own[at:]]
    first = {}
    for i, w in texts.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    docs = docs_of(spark, [*((i, " \n".join(w)) for i, w in texts.items()), *ODD])
    out = remove_repeated_passages(docs)
    assert out.columns == [*docs.columns, "n_words", "n_removed"]
    rows = out.collect()
    assert len(rows) == len(texts) + len(ODD) and sum(r["text"] is None for r in rows) == 2
    for r in rows:
        if r["doc_id"] in texts:
            w = texts[r["doc_id"]]
            gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < r["doc_id"] for j in range(13)}
            assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))
            assert r["text"].split() == [x for k, x in enumerate(w) if k not in gone]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_packing_is_gapless_and_whole(spark, monkeypatch):
    from tokenizers import Tokenizer

    from specflow.llm import packing

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    for text in ("Héllo  wörld\n\n 12's <|endoftext|> x", "", "a" * 500, "日本語 ***"):
        assert encode(text, RANKS) == tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(packing, "PER_TASK", 40)  # several tasks, so that their leftovers merge
    texts = [(i, " ".join(words(i, 5 + i % 90))) for i in range(200)]
    pieces = token_pieces(docs_of(spark, [*texts, *ODD]), RANKS, length=128)
    rows = pack_sequences(pieces, 128).collect()
    sequences = {}
    for r in rows:
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 128 and [at for at, _ in sorted(places)] == [0, *ends[:-1]]
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 128 + 1
    whole = [x for r in sorted((r for r in rows if r["doc_id"] == 89), key=lambda r: r["piece"]) for x in r["ids"]]
    assert whole == [*encode(texts[89][1], RANKS), 0]


def test_best_fit_takes_the_fullest_bin():
    bins, offset, fill = best_fit(np.array([6, 5, 4, 5]), 10)
    assert sorted(fill) == [10, 10] and bins[0] == bins[2] and offset[2] == 6


def test_mix_meets_targets(spark):
    texts = [(i, " ".join(words(i, 3 + i % 37))) for i in range(400)]
    docs = docs_of(spark, [*texts, *ODD[:6]])
    rows = mix_sources(docs, (5, 2, 1), share=1.5).collect()
    assert len(rows) == len(texts) + 6
    total = sum(r["size"] for r in rows)
    by = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"\S+", dict(texts).get(r["doc_id"]) or "one two" * (r["doc_id"] > 903)))
        assert r["copies"] in (0, 1, 2) and r["taken"] == r["copies"] * r["size"]
        by.setdefault(r["source"], []).append(r)
    assert abs(sum(own[0]["target"] for own in by.values()) - 1.5 * total) < 1e-6 * total
    for own in by.values():
        assert own[0]["target"] <= 2 * own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    again = {r["doc_id"]: r["copies"] for r in mix_sources(docs.repartition(5), (5, 2, 1), share=1.5).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in rows}
    taken = take_mix(docs, (5, 2, 1), share=1.5)
    assert taken.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in taken.where("doc_id < 900").groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in again.items() if n and i < 900}


def test_mix_takes_as_many_repeated_rows_as_planned(spark):
    rows = [(None, "one two three", "a", "x")] * 300 + [(7, "one two three", "a", "y")] * 50 + [(i, "four five", "b", "z") for i in range(100, 400)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for share in (0.3, 0.7, 1.2):
        planned = {r["source"]: r["n"] for r in mix_sources(docs, (2, 1), share=share).groupBy("source").agg(F.sum("copies").alias("n")).collect()}
        taken = {r["source"]: r["count"] for r in take_mix(docs, (2, 1), share=share).groupBy("source").count().collect()}
        assert taken == {source: n for source, n in planned.items() if n}


def test_budget_is_met_exactly_where_it_can_be():
    sizes, counts = np.array([7, 11, 13]), np.array([5, 5, 5])
    for budget in (0, 18, 31, 100, 155):
        taken = fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (taken * sizes).sum() == budget
