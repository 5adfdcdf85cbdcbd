"""Packing tokenized documents into training sequences of fixed length.

Texts are cut only if they are longer than a sequence. The pieces are dealt to tasks, and each task
packs its own by best fit: longest piece first, each into the fullest sequence that still has room.
The few emptiest sequences of every task then go on as items of their own: groups of sixteen tasks
are packed again by the same rule, and so on up a tree. Two sequences at most half full never
remain in one task, so each can put the others to use while it sends up no more than 17 of them.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.sources.scratch import materialize

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
PER_TASK, FAN_IN = 50_000, 16


def token_pieces(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 0, with_ids: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text and ``end_id``, in pieces of at most ``length``.

    ``ranks_file`` is a byte-pair vocabulary in tiktoken's format, present on every executor. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, if asked for, ``ids``. All pieces
    but the first are full. A null or empty text is one piece with ``end_id`` alone. Every input row is
    packed, also those that repeat an id.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(partial(_pieces, ranks_file=ranks_file, length=length, end_id=end_id, with_ids=with_ids), schema))


def pack_sequences(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each is packed into and its ``offset`` there.

    Pieces need a ``length`` from 1 to ``length``; other columns pass through. Offsets of a sequence
    run from 0 without gaps.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = max(1, -(-pieces.count() // PER_TASK))
    schema = pieces.schema
    for name, kind in (("sequence_id", "long"), ("offset", "long"), ("open", "long")):
        schema = schema.add(name, kind)
    packed = materialize(pieces.repartition(tasks).mapInArrow(partial(_pack_task, length=length), schema), "packed")
    if tasks == 1:
        return packed.drop("open")

    # one row per sequence sent up: where it lies now, and how full that sequence is
    sent = (packed.where("open IS NOT NULL").select("sequence_id", "open").distinct()
            .select("sequence_id", F.col("sequence_id").alias("root"), F.lit(0).cast("long").alias("shift"), F.col("open").alias("fill"),
                    F.shiftright("sequence_id", 32).alias("node")))
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        sent = materialize(sent.withColumn("node", F.floor(F.col("node") / FAN_IN)).groupBy("node")
                           .applyInPandas(partial(_merge_node, length=length), sent.schema), "merged")
    moved = sent.where("sequence_id <> root").select("sequence_id", "root", "shift")
    return (packed.drop("open").join(moved, "sequence_id", "left")
            .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
            .withColumn("sequence_id", F.coalesce("root", "sequence_id")).drop("root", "shift"))


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of each item, and how full each bin is. Longest items go first."""
    bin_of, offset, fill = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(fill), length
            fill.append(0)
        bin_of[i], offset[i] = at, fill[at]
        fill[at] += size
        if room > size:
            with_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bin_of, offset, fill


# --- per task ---

@lru_cache(2)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def encode(text: str, ranks_file: str) -> list[int]:
    encoding = _encoding(ranks_file)
    return encoding.encode(text, allowed_special="all") if SPECIAL in text else encoding.encode_ordinary(text)


def _pieces(batches: Iterator[pa.RecordBatch], ranks_file: str, length: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    for batch in batches:
        rows, held = [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = np.array([*encode(text.as_py() or "", ranks_file), end_id], "<u4")
            starts = [0, *range(len(ids) % length or length, len(ids), length)]
            for k, (at, to) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                rows.append((doc_id, k, at, to - at, zlib.crc32(ids[at:to].tobytes()), *([ids[at:to].astype(np.int32)] * with_ids)))
            held += len(ids)
            if held > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _emptiest(fill: np.ndarray, length: int) -> np.ndarray:
    """The sequences worth packing again: the ``FAN_IN + 1`` emptiest that have room."""
    order = np.argsort(fill, kind="stable")[:FAN_IN + 1]
    return order[fill[order] < length]


def _pack_task(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    bin_of, offset, fill = best_fit(np.concatenate([b["length"].to_numpy() for b in held]), length)
    fill = np.array(fill)
    is_open = np.zeros(len(fill), bool)
    is_open[_emptiest(fill, length)] = True
    first = TaskContext.get().partitionId() << 32
    at = 0
    for batch in held:
        own = bin_of[at:at + batch.num_rows]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(own + first), pa.array(offset[at:at + batch.num_rows]), pa.array(fill[own], mask=~is_open[own])],
            [*batch.schema.names, "sequence_id", "offset", "open"])
        at += batch.num_rows


def _merge_node(sent: pd.DataFrame, length: int) -> pd.DataFrame:
    """Pack the sequences that still stand for themselves; those inside them move along.

    Sequences that won't go further up get the fill ``length``, as if they had no room left.
    """
    sent = sent.sort_values("sequence_id").reset_index(drop=True)
    items = sent[(sent["sequence_id"] == sent["root"]) & (sent["fill"] < length)]
    if items.empty:
        return sent
    bin_of, offset, fill = best_fit(items["fill"].to_numpy(), length)
    fill = np.array(fill)
    root = np.zeros(len(fill), np.int64)
    root[bin_of[offset == 0]] = items["root"].to_numpy()[offset == 0]
    further = np.full(len(fill), length)
    up = _emptiest(fill, length)
    further[up] = fill[up]
    place = pd.Series(np.arange(len(items)), items["root"].to_numpy()).reindex(sent["root"]).to_numpy()
    moves = ~np.isnan(place)
    k = place[moves].astype(int)
    sent.loc[moves, "shift"] += offset[k]
    sent.loc[moves, "root"] = root[bin_of[k]]
    sent.loc[moves, "fill"] = further[bin_of[k]]
    return sent
