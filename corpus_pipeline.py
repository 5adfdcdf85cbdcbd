"""From raw documents to training sequences, in five stages that each read what the last one wrote.

Every stage takes ``(spark, docs, base_dir)``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specflow.llm.jobs import SEQUENCE_LENGTH, SOURCE_WEIGHTS, vocabulary_file
from specflow.llm.mixing import take_mix
from specflow.llm.near_text import drop_near_duplicates
from specflow.llm.packing import pack_sequences, token_pieces
from specflow.llm.passages import remove_repeated_passages
from specflow.llm.quality import document_statistics, fit_quality, keep_good_texts
from specflow.sources.scratch import materialize
from specflow.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that a classifier, fitted to all labelled ones, takes for bad."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    labelled = materialize(document_statistics(docs), "statistics").join(labels, "doc_id")
    return keep_good_texts(docs, fit_quality(labelled))


def distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles are at least 80% alike."""
    return drop_near_duplicates(docs, threshold=0.8)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut 13-word passages that an earlier document holds."""
    return (remove_repeated_passages(docs, width=13).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def weighted_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that the sources' words come near their weights."""
    return take_mix(docs, SOURCE_WEIGHTS, share=1.5)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the token pieces of every document in sequences of 2048.

    ``ids`` are a piece's tokens: those of a sequence, by ``offset``, are what a model reads.
    ``copy`` counts from 0 where the mix takes a document more than once.
    """
    pieces = materialize(token_pieces(docs, vocabulary_file(), SEQUENCE_LENGTH).withColumn("piece_id", F.monotonically_increasing_id()), "tokens")
    placed = pack_sequences(pieces.drop("ids"), SEQUENCE_LENGTH)  # tokens stay where they are until all have a place
    same = Window.partitionBy("doc_id", "piece", "length", "ids_crc32").orderBy("piece_id")
    copies = placed.withColumn("copy", F.row_number().over(same) - 1)
    return copies.join(pieces.select("piece_id", "ids"), "piece_id").drop("piece_id")


STAGES = [
    ("quality classifier", good_texts),
    ("near-duplicates", distinct_texts),
    ("repeated passages", unrepeated_passages),
    ("source mix", weighted_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again by the next stage."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
