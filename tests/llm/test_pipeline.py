"""The five pipeline stages together, over small tables with odd rows. All texts are made up for the tests."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from specflow.llm.jobs import vocabulary_file


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Documents and labels: good texts, bad ones full of signs, copies, a shared passage, a very long text and rows without text or id."""
    folder, passage = str(tmp_path_factory.mktemp("corpus")), words(5, 60)
    texts = {i: " ".join(words(100 + i, 80)) for i in range(90)}
    texts |= {100 + i: " ".join(w + "***" for w in words(300 + i, 80)) for i in range(60)}
    texts |= {200 + i: texts[i] for i in range(10)}
    texts |= {300 + i: " ".join([*words(500 + i, 90), *passage]) for i in range(5)}
    texts |= {400: " ".join(words(9, 30_000)), 401: None, 402: ""}
    rows = [*((i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in texts.items()), (None, " ".join(words(10, 80)), "s0", "x")]
    # columns named like those that stages use on their way
    (spark.createDataFrame(rows, "doc_id long, text string, source string, size string").selectExpr("*", "'en' AS lang", "length(text) AS n_chars")
     .write.parquet(f"{folder}/documents.parquet"))
    labels = [(i, int(not 100 <= i < 200)) for i in texts if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_sequences_hold_the_cleaned_corpus(spark, stored):
    folder, texts = stored
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert not kept & {*range(200, 210)}  # copies
    assert len(kept & {*range(100, 160)}) <= 3, sorted(kept & {*range(100, 160)})  # bad texts, but for a few that the classifier may miss

    tokenizer, places, copies = Tokenizer.from_file(vocabulary_file().replace(".tiktoken", ".json")), {}, {}
    for r in rows:
        assert len(r["ids"]) == r["length"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        copies.setdefault((r["doc_id"], r["copy"]), []).append((r["piece"], r["ids"]))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    shared = 0
    for (doc_id, copy), pieces in copies.items():
        assert [piece for piece, _ in sorted(pieces)] == list(range(len(pieces)))
        assert copy == 0 or (copy == 1 and (doc_id, 0) in copies)
        *ids, end = [x for _, part in sorted(pieces) for x in part]
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert end == 0
        if doc_id in range(90) or doc_id == 400:
            assert text == texts[doc_id]
        shared += doc_id in range(301, 305) and texts[300][-100:] in text
    assert shared == 0 and {copy for _, copy in copies} == {0, 1}


def test_stages_keep_the_columns_and_take_empty_tables(spark, stored):
    folder, _ = stored
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
