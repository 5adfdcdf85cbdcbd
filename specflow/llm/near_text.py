"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. One pass over the texts gives each document its shingle count, an identifier of its shingle
   set and a MinHash signature by *one-permutation hashing*: each shingle is hashed once, the hash
   range is cut into bins and the smallest hash of each bin is kept. Empty bins borrow from bins
   drawn by a shared random order (*optimal densification*), so short texts get full signatures.
2. Documents with equal sets form one class and go on as one representative.
3. Bands of the signature are bucket keys. Inside a bucket, members are first compared with its
   hubs only, which gives at most 8n candidate pairs for n members instead of n²/2. Members are
   dealt into eight shares, and the hub of a share is the member that meets most others over all
   its buckets: the text that the copies were made from, or copies close to it.
4. Candidate pairs are confirmed on the full shingle sets, and confirmed links form components.
5. Members of a bucket that are still in different components are compared too: with new hubs
   while that settles most of the pairs left, then each with each. In the end every pair of a
   bucket was compared or is in one component. Comparing each with each stays cheap because
   *odd sketches* rule out most pairs: two sets differ in at least as many shingles as their
   sketches differ in bits, so no similar pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.components import connected_components
from specflow.llm.words import WordBlock, mix, window_hashes, word_blocks
from specflow.sources.scratch import materialize

BANDS, ROWS, HUBS = 24, 5, 8
ODD_WORDS = 16
#: Pairs left for each member of a bucket at which all are compared, and members in a block of such comparisons.
FEW_PAIRS, BLOCK = 1000, 1000


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, bands: int = BANDS,
                    rows: int = ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``threshold`` similar.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links, its
    own included) and ``kept`` (``doc_id = component_id``), one row per input row. A-Z are compared
    in lower case. A text of fewer words is one shingle; a null text or one without words has an
    empty set and no links. Rows that repeat an id count as one document, linked by each of its
    texts, and share a component; a null id has no component, no links and is kept.

    With the default 24 bands of 5 rows, two sets of similarity 0.85 share a bucket with
    probability 1 - 6e-7, sets of 0.8 with 1 - 7e-5.
    """
    return _verdicts(docs, threshold, width, bands, rows, id_col, text_col)[0]


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, bands: int = BANDS, rows: int = ROWS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each near-duplicate group.

    An id that holds several different texts always stays, as one of them may have no other copy.
    """
    verdicts, several = _verdicts(docs, threshold, width, bands, rows, id_col, text_col)
    dropped = materialize(verdicts.where("NOT kept").join(several, "doc_id", "left_anti").select(F.col("doc_id").alias("_dropped")).distinct(),
                          "dropped")
    return docs.join(dropped, docs[id_col].cast("long") == dropped["_dropped"], "left_anti")


def _verdicts(docs: DataFrame, threshold: float, width: int, bands: int, rows: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The result of ``near_duplicates``, and the ids that hold several different texts."""
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = materialize(source.mapInArrow(
        partial(_sketches, width=width, bands=bands, rows=rows),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, odd array<long>"), "sketches")

    sets = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    members = materialize(
        sets.join(classes, ["set_a", "set_b"])
        .select("doc_id", "n_shingles", "rep", *(F.when(F.col("doc_id") == F.col("rep"), F.col(c)).alias(c) for c in ("bands", "odd"))),
        "classes")

    components = _components(source, members, threshold, width)
    several = materialize(sets.groupBy("doc_id").agg(F.min("set_a").alias("least"), F.max("set_a").alias("most"))
                          .where("least < most").select("doc_id"), "several-texts")
    if not several.isEmpty():
        components = _extended(components, members.join(several, "doc_id", "left_semi").select(F.col("doc_id").alias("a"), F.col("rep").alias("b")))
    components = components.withColumnRenamed("node", "rep")
    grouped = (members.select("doc_id", "n_shingles", "rep").join(components, "rep", "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id")))
    alone = (sketches.where("n_shingles = 0 OR doc_id IS NULL")
             .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return grouped.unionAll(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))), several


def _components(source: DataFrame, members: DataFrame, threshold: float, width: int) -> DataFrame:
    """Components of the links between all members that share a bucket."""
    left, found, before = _buckets(members), None, math.inf
    while True:
        hubs = materialize(_hubs(left), "hubs")
        found = _extended(found, _confirmed(source, materialize(_hub_pairs(left, hubs), "candidates"), threshold, width))
        left = materialize(_unsettled(left, hubs, found), "unsettled")
        n_members, n_pairs = left.agg(F.count("*"), F.coalesce(F.sum((F.col("n") - F.col("n_own")) / 2), F.lit(0.0))).first()
        if not n_pairs:
            return found
        if n_pairs <= FEW_PAIRS * n_members or n_pairs > before / 2:
            pairs = materialize(_similar_sketches(left, members, threshold), "candidates")
            return _extended(found, _confirmed(source, pairs, threshold, width))
        before = n_pairs


def _extended(components: DataFrame | None, links: DataFrame) -> DataFrame:
    if components is not None:
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(links)
    return materialize(connected_components(links), "components")


def _buckets(members: DataFrame) -> DataFrame:
    """Members of every bucket of two or more, each a component of its own."""
    keys = members.where("bands IS NOT NULL").select("rep", F.explode("bands").alias("key")).distinct()
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return materialize(keys.join(shared, "key").withColumn("component", F.col("rep")), "buckets")


def _hubs(buckets: DataFrame) -> DataFrame:
    # the fraction breaks ties in the same way on every run
    reach = materialize(buckets.groupBy("rep").agg(F.sum("n").alias("reach"))
                        .select("rep", (F.col("reach") + F.pmod(F.xxhash64("rep"), F.lit(1 << 20)) / (1 << 20)).alias("reach")),
                        "reach")
    return (buckets.join(reach, "rep").groupBy("key", F.pmod(F.xxhash64("rep"), F.lit(HUBS)).alias("share"))
            .agg(F.max_by(F.struct("rep", "component"), "reach").alias("hub"))
            .select("key", F.col("hub.rep").alias("hub"), F.col("hub.component").alias("of_hub")))


def _hub_pairs(buckets: DataFrame, hubs: DataFrame) -> DataFrame:
    """Distinct pairs of a bucket's hubs with its members in other components."""
    return (buckets.join(hubs, "key").where("component <> of_hub")
            .select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct())


def _unsettled(buckets: DataFrame, hubs: DataFrame, components: DataFrame) -> DataFrame:
    """Members but the hubs, which met all others, of the buckets where these are in several components.

    ``n`` counts the bucket's members, ``n_own`` those in the member's component, and ``n_main``
    those in ``main``, the largest component.
    """
    placed = materialize(
        buckets.select("key", "rep").join(hubs.select("key", F.col("hub").alias("rep")), ["key", "rep"], "left_anti")
        .join(components.withColumnRenamed("node", "rep"), "rep", "left")
        .select("key", "rep", F.coalesce("component", "rep").alias("component")), "placed")
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n_own"))
    several = (parts.groupBy("key").agg(F.sum("n_own").alias("n"), F.max(F.struct("n_own", "component")).alias("most"))
               .where("n > most.n_own")
               .select("key", "n", F.col("most.n_own").alias("n_main"), F.col("most.component").alias("main")))
    return placed.join(parts.join(several, "key"), ["key", "component"])


def _similar_sketches(left: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """All pairs of a bucket in different components, but for those whose sketches rule them out.

    Members are dealt into blocks, those of the main component apart from the others, and every
    two blocks are compared on their own, so that a large bucket spreads over many tasks.
    """
    sketches = members.where("odd IS NOT NULL").select("rep", "n_shingles", "odd")
    share = lambda n: F.pmod(F.xxhash64("rep"), F.col(n))
    dealt = (left.withColumn("mains", F.ceil(F.col("n_main") / BLOCK))
             .withColumn("others", F.ceil((F.col("n") - F.col("n_main")) / BLOCK))
             .withColumn("block", F.when(F.col("component") == F.col("main"), share("mains")).otherwise(F.col("mains") + share("others")))
             .join(sketches, "rep"))
    percent = round(100 * threshold)
    # members of the main component need no comparison with each other
    partner = F.sequence(F.when(F.col("block") < F.col("mains"), F.col("mains")).otherwise(F.lit(0)), F.col("mains") + F.col("others") - 1)
    return (dealt.withColumn("partner", F.explode(partner))
            .select("key", F.least("block", "partner").alias("x"), F.greatest("block", "partner").alias("y"),
                    "block", "rep", "component", "n_shingles", "odd")
            .groupBy("key", "x", "y").applyInArrow(lambda block_pair: _similar_in_blocks(block_pair, percent), "a long, b long")
            .distinct())


def _confirmed(source: DataFrame, pairs: DataFrame, threshold: float, width: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, in any of their texts."""
    needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    sets = materialize(source.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
                       .mapInArrow(partial(_shingle_sets, width=width), "doc_id long, shingles array<long>"), "sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    percent = round(100 * threshold)
    return (both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
            .where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"))


# --- per batch ---

def _row_shingles(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes with their row, ordered by row and hash."""
    row = block.row_of_word()
    hashes = window_hashes(block.hashes, width)
    whole = row[:len(hashes)] == row[width - 1:]
    hashes, rows = hashes[whole], row[:len(whole)][whole]
    counts = np.diff(block.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        own = np.array([_sequence_hash(block.hashes[block.first[i]:block.first[i + 1]]) for i in short], np.uint64)
        hashes, rows = np.concatenate([hashes, own]), np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def _sequence_hash(words: np.ndarray) -> np.uint64:
    return mix(window_hashes(words, len(words)) + np.uint64(len(words)))[0]


@lru_cache(4)
def _borrow_order(bins: int) -> np.ndarray:
    """For every bin, the order in which it asks the other bins when it is empty."""
    rng = np.random.default_rng(20240502)
    return np.stack([rng.permutation(bins) for _ in range(bins)])


def _signatures(hashes: np.ndarray, rows: np.ndarray, n_rows: int, bins: int) -> np.ndarray:
    """The smallest hash of each bin, by row; rows without shingles hold zeros."""
    bin_of = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    cell = rows * bins + bin_of.astype(np.int64)
    least = np.ones(len(cell), bool)
    least[1:] = cell[1:] != cell[:-1]
    flat, filled = np.zeros(n_rows * bins, np.uint64), np.zeros(n_rows * bins, bool)
    flat[cell[least]], filled[cell[least]] = hashes[least], True
    has_any = np.repeat(filled.reshape(n_rows, bins).any(axis=1), bins)
    empty = np.flatnonzero(~filled & has_any)
    out, order = flat.copy(), _borrow_order(bins)
    for step in range(bins):
        if not len(empty):
            break
        lender = empty - empty % bins + order[empty % bins, step]
        found = filled[lender]
        out[empty[found]] = flat[lender[found]]
        empty = empty[~found]
    return out.reshape(n_rows, bins)


def _odd_sketches(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """By row, a bit for each of 1,024 classes of shingles: whether the row has an odd number of them."""
    out = np.zeros(n_rows * ODD_WORDS, np.uint64)
    word = rows.astype(np.int64) * ODD_WORDS + (hashes >> np.uint64(60)).astype(np.int64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    if len(first):
        out[word[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), first)
    return out


def _similar_in_blocks(members: pa.Table, percent: int) -> pa.Table:
    """Pairs between two blocks, or within one, that are in different components and may be similar enough."""
    block, rep, component, size = (members[c].to_numpy() for c in ("block", "rep", "component", "n_shingles"))
    odd = members["odd"].combine_chunks().flatten().to_numpy().reshape(-1, ODD_WORDS).T.copy()
    first, second = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    within, found = block.min() == block.max(), [np.empty((2, 0), np.int64)]
    for start in range(0, len(first), 64):
        i, j = first[start:start + 64, None], second[None, :]
        differing = np.zeros((len(i), len(second)), np.int64)
        for word in odd:
            differing += np.bitwise_count(word[i] ^ word[j])
        total = size[i] + size[j]
        possible = (100 * (total - differing) >= percent * (total + differing)) & (component[i] != component[j])
        of_first, of_second = np.nonzero(possible & (rep[i] < rep[j]) if within else possible)
        found.append(np.sort([rep[first[start + of_first]], rep[second[of_second]]], axis=0))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def _sketches(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch["text"], lower=True):
            n = block.rows.stop - block.rows.start
            hashes, row = _row_shingles(block, width)
            sizes = np.bincount(row, minlength=n)
            sums = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum(
                np.stack([mix(hashes), mix(hashes ^ np.uint64(0x5DEECE66D))]), axis=1)], axis=1)
            ends = np.cumsum(sizes)
            set_a, set_b = (sums[:, ends] - sums[:, ends - sizes]).view(np.int64)
            signature = _signatures(hashes, row, n, bands * rows).reshape(n, bands, rows)
            keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands))
            for k in range(rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(block.rows.start, n), pa.array(sizes), pa.array(set_a), pa.array(set_b),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pa.array(keys.view(np.int64).ravel())),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * ODD_WORDS),
                                          pa.array(_odd_sketches(hashes, row, n).view(np.int64)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "odd"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch["text"], lower=True):
            n = block.rows.stop - block.rows.start
            hashes, row = _row_shingles(block, width)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(block.rows.start, n), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))],
                ["doc_id", "shingles"])
