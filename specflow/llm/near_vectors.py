"""Near-duplicate embeddings by cosine similarity, through randomised-rotation binary codes.

A vector is rotated at random into a space of at least 520 dimensions and stored as the signs of
its coordinates, with one correction factor: the inner product of the vector with its own code.
Dividing by that factor makes the inner product of a code with any other vector an unbiased
estimate of the true one, with a known error bound. The codes serve twice:

* groups of 20 signs are bucket keys: two vectors of cosine 0.98 share one of the 26 buckets with
  probability 0.9997, vectors of 0.99 with 0.999999, unrelated ones hardly ever;
* within a bucket, pairs whose estimate plus error bound stays below the threshold are dismissed,
  and only the others are computed from the vectors themselves in double precision.

Pairs are counted where they are found and never leave their task as rows. A bucket of many vectors
is dealt into blocks, and every two blocks are compared by a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.components import connected_components
from specflow.sources.scratch import materialize

BANDS, BITS, BLOCK = 26, 20, 512
ERROR_WIDTH = 5.0


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Link vectors of equal group whose cosine is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id reachable by links, its own included) and ``kept`` (``vec_id = component_id``), one row per
    input row. Vectors that are null, empty, zero or hold null or non-finite components, and rows
    without a group or an id, link with nothing. Only vectors of equal length are compared. Rows
    that repeat an id count as one vector.
    """
    ids = vectors.select(F.col(id_col).cast("long").alias("vec_id"))
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(group_col).cast("string").alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
              .where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
              .dropDuplicates(["vec_id"]))
    codes = materialize(usable.mapInArrow(_codes, "vec_id long, label string, vector array<double>, code binary, "
                                                  "factor double, keys array<long>"), "codes")

    keys = codes.select("vec_id", "label", F.explode("keys").alias("key"))
    shared = keys.groupBy("label", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    meetings = (keys.join(shared, ["label", "key"]).withColumn("blocks", blocks).withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .select("vec_id", "key", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    compared = (materialize(meetings, "meetings").join(codes, "vec_id")
                .repartition("label", "key", "i", "j").sortWithinPartitions("label", "key", "i", "j"))
    found = materialize(compared.mapInArrow(partial(_links, threshold=threshold), "vec_id long, n long, least long"), "links")

    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    return (ids.join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


# --- per batch ---

@lru_cache(8)
def _rotation(size: int) -> np.ndarray:
    """A random matrix that embeds ``size`` dimensions into the code's without changing lengths."""
    rng = np.random.default_rng(20240503)
    q, r = np.linalg.qr(rng.standard_normal((max(BANDS * BITS, size), size)))
    return q * np.sign(np.diag(r))


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            vectors = rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            scale = np.abs(vectors).max(axis=1)  # null components arrive as NaN
            usable = np.isfinite(scale) & (scale > 0)
            if not usable.any():
                continue
            rows, vectors = rows.filter(pa.array(usable)), vectors[usable] / scale[usable, None]
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            rotated = vectors @ _rotation(size).T
            signs = rotated > 0
            banded = signs[:, :BANDS * BITS].reshape(-1, BANDS, BITS) @ (1 << np.arange(BITS))
            keys = (np.int64(size) * BANDS + np.arange(BANDS)) << BITS | banded
            yield pa.RecordBatch.from_arrays(
                [rows["vec_id"], rows["label"], _lists(vectors), pa.array([x.tobytes() for x in np.packbits(signs, axis=1)], pa.binary()),
                 pa.array(np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])), _lists(keys)],
                ["vec_id", "label", "vector", "code", "factor", "keys"])


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.ravel()))


def _groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``by`` columns, also where a run spans batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for name in by:
            values = batch[name].to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
        if held and any(held[-1][name][-1] != batch[name][0] for name in by):
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(changed).tolist()]
        for at, to in zip(cuts, cuts[1:]):
            yield pa.Table.from_batches([*held, batch.slice(at, to - at)])
            held = []
        held.append(batch.slice(cuts[-1]))
    if held:
        yield pa.Table.from_batches(held)


def _links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, ["label", "key", "i", "j"]):
        if group.num_rows > 1:
            ids, n, least = _group_links(group.combine_chunks(), threshold)
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n), pa.array(least)], ["vec_id", "n", "least"])


def _group_links(group: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked vectors of one bucket with their links and the smallest id they reach here.

    A link counts only in the first bucket that its two vectors share, so sums over all buckets
    count it once.
    """
    ids, own, key = group["vec_id"].to_numpy(), group["own"].to_numpy(), group["key"][0].as_py()
    vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    factor = group["factor"].to_numpy()
    rotated = vectors @ _rotation(vectors.shape[1]).T
    length = rotated.shape[1]
    codes = np.unpackbits(np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(len(ids), -1), axis=1)[:, :length]
    estimate = (codes * 2.0 - 1) @ rotated.T / np.sqrt(length) / factor[:, None]
    error = ERROR_WIDTH * np.sqrt((1 - factor**2) / factor**2 / (length - 1))
    possible = np.triu(estimate + error[:, None] >= threshold, 1)
    if group["i"][0] != group["j"][0]:  # pairs inside a block are compared where it meets itself
        possible &= own[:, None] != own[None, :]
    a, b = np.nonzero(possible)
    linked = np.concatenate([np.einsum("ij,ij->i", vectors[a[k:k + 50_000]], vectors[b[k:k + 50_000]]) >= threshold
                             for k in range(0, max(1, len(a)), 50_000)])
    a, b = a[linked], b[linked]
    band = int(np.flatnonzero(keys[0] == key)[0])
    first = np.ones(len(a), bool)
    for k in range(band):
        first &= keys[a, k] != keys[b, k]
    n = np.bincount(a[first], minlength=len(ids)) + np.bincount(b[first], minlength=len(ids))
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
    some = np.zeros(len(ids), bool)
    some[a] = some[b] = True
    return ids[some], n[some], least[some]
