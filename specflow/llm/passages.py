"""Removal of passages that an earlier document already holds, found through difference-cover anchors.

Hashing every window of the corpus would shuffle one row per word. Instead, shorter windows are
hashed only where the position modulo 7 is 0, 1 or 3. Every difference modulo 7 is the difference
of two of these numbers, so two equal passages, wherever they start, have such a position in
common within their first seven words. Only around anchors that two documents share are the full
windows hashed and compared, which extends the anchors to exact passages.

Rows about one hash are first combined within a block of texts, so that a passage found in a third
of all documents sends one row per block, not one per document, to the task that compares them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.llm.words import WordBlock, window_hashes, word_blocks

PERIOD, COVER = 7, (0, 1, 3)


def remove_repeated_passages(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of any ``width``-word window that also starts in a document of smaller id.

    All columns are kept; the text loses the repeated words together with the white space behind
    them. The long columns ``n_words`` (before removal) and ``n_removed`` are added, in place of
    columns of that name. Windows are judged on the input texts. Null texts stay null and count no
    words, texts of fewer words stay as they are, and rows that repeat an id are one document, so
    they don't remove each other's words. Rows without an id are returned unchanged.
    """
    if width < PERIOD:
        raise ValueError(f"width must be at least {PERIOD}")
    docs = docs.drop(*(c for c in ("n_words", "n_removed") if c not in (id_col, text_col)))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    keyed = docs.withColumn("_doc", F.col(id_col).cast("long"))
    # both joins below take these rows with all their columns, so that Spark shuffles the texts once for the two
    known = keyed.where(F.col("_doc").isNotNull())

    anchors = known.select("_doc", text_col).mapInArrow(partial(_anchors, width=width, text_col=text_col), "hash long, doc long, apart long")
    shared = (anchors.withColumn("n", F.count("*").over(Window.partitionBy("hash", "apart")))
              .where("apart IS NOT NULL OR n > 1")
              .groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("hash").alias("_hashes")))
    windows = known.join(shared, "_doc").mapInArrow(partial(_windows, width=width, text_col=text_col), "hash long, doc long, apart long")
    repeated = (windows.withColumn("least", F.min("doc").over(Window.partitionBy("hash", "apart")))
                .where("apart IS NOT NULL OR doc > least")
                .groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("hash").alias("_hashes")))

    unknown = keyed.where(F.col("_doc").isNull()).withColumn("_hashes", F.lit(None).cast("array<bigint>"))
    joined = known.join(repeated, "_doc", "left").unionByName(unknown)
    return joined.mapInArrow(partial(_cut, width=width, text_col=text_col, names=docs.columns), schema)


# --- per batch ---

def _row_windows(block: WordBlock, size: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of every ``size``-word window in rows of at least ``width`` words."""
    row = block.row_of_word()
    hashes = window_hashes(block.hashes, size)
    begin = np.arange(len(hashes))
    inside = (row[:len(hashes)] == row[size - 1:]) if len(hashes) else np.empty(0, bool)
    inside &= np.diff(block.first)[row[:len(hashes)]] >= width
    return hashes[inside], row[:len(hashes)][inside], begin[inside]


def _anchor_windows(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, row, begin = _row_windows(block, width - PERIOD + 1, width)
    chosen = np.isin(np.arange(PERIOD), COVER)[(begin - block.first[row]) % PERIOD]
    # 48 bits take less room in shuffles; a clash only has some more windows compared
    return hashes[chosen] >> np.uint64(16), row[chosen], begin[chosen]


def _distinct(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, document) pairs, ordered by both, and whether each is the first of its hash."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    new = first.copy()
    new[1:] |= docs[1:] != docs[:-1]
    return hashes[new], docs[new], first[new]


def _rows(hashes: np.ndarray, docs: np.ndarray, apart: np.ndarray) -> pa.RecordBatch:
    """``apart`` marks rows already decided within their block: they needn't meet the others of their hash."""
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(docs), pa.array(docs, mask=~apart)],
                                      ["hash", "doc", "apart"])


def _anchors(batches: Iterator[pa.RecordBatch], width: int, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["_doc"].to_numpy()
        for block in word_blocks(batch[text_col].cast(pa.string())):
            hashes, row, _ = _anchor_windows(block, width)
            hashes, docs, first = _distinct(hashes, ids[block.rows][row])
            last = np.append(first[1:], True)
            shared = ~(first & last)
            # one row per hash meets those of other blocks; documents that share it here need no more proof
            yield _rows(np.concatenate([hashes[first], hashes[shared]]), np.concatenate([docs[first], docs[shared]]),
                        np.repeat([False, True], [first.sum(), shared.sum()]))


def _windows(batches: Iterator[pa.RecordBatch], width: int, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["_doc"].to_numpy()
        for block in word_blocks(batch[text_col].cast(pa.string())):
            hit = _marked(block, batch["_hashes"], *_anchor_windows(block, width))
            hashes, row, begin = _row_windows(block, width, width)
            before = np.concatenate([[0], np.cumsum(hit)])
            near = before[begin + PERIOD] > before[begin]
            hashes, docs, first = _distinct(hashes[near], ids[block.rows][row[near]])
            yield _rows(hashes, docs, ~first)


def _marked(block: WordBlock, lists: pa.ListArray, hashes: np.ndarray, row: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Per word of the block, whether a window starts there whose hash is in its own row's list."""
    own = lists.slice(block.rows.start, block.rows.stop - block.rows.start)
    listed = np.asarray(own.flatten()).view(np.uint64)
    listed_row = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    # an odd multiple of the row number tells equal hashes of different rows apart
    key = np.uint64(0x9E3779B97F4A7C15)
    found = np.isin(hashes + key * row.astype(np.uint64), listed + key * listed_row.astype(np.uint64))
    hit = np.zeros(len(block.hashes), bool)
    hit[begin[found]] = True
    return hit


def _cut(batches: Iterator[pa.RecordBatch], width: int, text_col: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_at = names.index(text_col)
        columns = [batch[name] for name in names]
        texts = columns[text_at]
        for block in word_blocks(texts):
            part = [c.slice(block.rows.start, block.rows.stop - block.rows.start) for c in columns]
            covered = np.zeros(len(block.hashes) + 1, np.int64)
            if len(batch["_hashes"].slice(block.rows.start, len(part[0])).flatten()):
                hit = _marked(block, batch["_hashes"], *_row_windows(block, width, width))
                np.add.at(covered, np.flatnonzero(hit), 1)
                np.add.at(covered, np.flatnonzero(hit) + width, -1)
            gone = np.cumsum(covered)[:-1] > 0
            removed = np.bincount(block.row_of_word()[gone], minlength=len(part[0]))
            if gone.any():
                part[text_at] = _without(block, gone, removed, part[text_at])
            yield pa.RecordBatch.from_arrays([*part, pa.array(np.diff(block.first)), pa.array(removed)],
                                             [*names, "n_words", "n_removed"])


def _without(block: WordBlock, gone: np.ndarray, removed: np.ndarray, texts: pa.Array) -> pa.Array:
    """The texts without the words marked in ``gone`` and the white space up to the next word."""
    until = np.append(block.start[1:], len(block.data))
    row = block.row_of_word()
    until = np.minimum(until, block.bounds[row + 1])
    steps = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(steps, block.start[gone], 1)
    np.add.at(steps, until[gone], -1)
    keep = np.cumsum(steps)[:-1] == 0
    out = texts.to_pylist()
    for i in np.flatnonzero(removed):
        span = slice(block.bounds[i], block.bounds[i + 1])
        out[i] = block.data[span][keep[span]].tobytes().decode()
    return pa.array(out, texts.type)
