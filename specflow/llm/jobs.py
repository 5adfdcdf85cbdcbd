"""Ready-to-run corpus jobs: ``(spark, base_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.llm.bpe import decode_ids, encode_texts
from specflow.llm.clusters import cluster_vectors
from specflow.llm.host_rules import judge_by_host
from specflow.llm.language import fit_languages, identify_languages
from specflow.llm.middle import fill_in_middle, restored_text
from specflow.llm.mixing import mix_sources
from specflow.llm.near_text import near_duplicates
from specflow.llm.near_vectors import near_duplicate_vectors
from specflow.llm.packing import pack_sequences, token_pieces
from specflow.llm.passages import remove_repeated_passages
from specflow.llm.quality import document_statistics, fit_quality, score_quality
from specflow.llm.url_rules import UrlRule, judge_urls
from specflow.llm.warc import read_warc, write_warc
from specflow.sources.scratch import fresh_dir, materialize
from specflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are at least 85% alike, and which document stays."""
    return near_duplicates(read_table(spark, base_dir, "documents"), threshold=0.85)


def unrepeated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat 13-word passages of earlier ones, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"), width=13)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups among embeddings of equal label whose cosine is at least 0.98."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"), threshold=0.98)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "nats_per_letter", "rejected")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; the labels of a third of the documents are held out of training."""
    statistics = materialize(document_statistics(read_table(spark, base_dir, "documents")), "statistics")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    scores = score_quality(statistics, fit_quality(statistics.where(~held_out).join(labels, "doc_id")))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: Sites that are taken or left whole, then page kinds without prose.
URL_RULES = [
    UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"), UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"), UrlRule("com/de/", "block"),
    *(UrlRule(text, "block", site=False) for text in (
        "/login/", "/signup/", "/cart/", "/checkout/", "/wp-admin/", "/search/", "/tag/*/page/", "/feed/",
        ".casino.", "/casino/", "/betting/", "/porn/", ".ads.", "/ads/", "/banners/")),
]


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def host_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts, rule failures and the final verdict, with that on the source, for every document."""
    return judge_by_host(read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC files in the checkpoint folder and list the records read back from them."""
    folder = fresh_dir(spark, "warc")
    write_warc(read_table(spark, base_dir, "pages"), folder)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


SEQUENCE_LENGTH = 2048


def vocabulary_file() -> str:
    """The byte-pair vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token sequences of 2048, with the place of every piece."""
    pieces = token_pieces(read_table(spark, base_dir, "documents"), vocabulary_file(), SEQUENCE_LENGTH, with_ids=False)
    return pack_sequences(pieces, SEQUENCE_LENGTH)


#: Relative weights of the sources, in the order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken of each document for a mix of one and a half times the corpus, weighted by source."""
    return mix_sources(read_table(spark, base_dir, "documents"), SOURCE_WEIGHTS, share=1.5).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), file), file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings of 64 dimensions in eight clusters, after ten rounds."""
    return cluster_vectors(read_table(spark, base_dir, "embeddings"), dims=64, k=8, rounds=10)


def middle_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fill-in-the-middle sample of every document, as digests of the sample and of the text restored from it."""
    samples = fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"), seed=7)
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                          F.sha2(restored_text(), 256).alias("restored_sha256"))
