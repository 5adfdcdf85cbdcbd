"""Mixing sources to target weights by fitting whole documents to each source's word budget.

Documents are counted by their exact number of words. From these counts a source's budget is first
filled in proportion over all lengths, and what then remains is met by a bounded knapsack over the
documents left. Which documents of a length are taken follows a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specflow.llm.words import WORD
from specflow.sources.scratch import materialize

#: Words of each source's budget that are left to the knapsack.
EXACT_WORDS = 50_000


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most_copies: int = 2, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document a mix takes that holds ``share`` times all words.

    ``weights`` go to the sources in code point order, a null source last, and start over when they
    run out. A source's target ends at ``most_copies`` times its size; what is above goes to the
    others by weight. Whole documents are taken, each at most ``most_copies`` times, and all of a
    source are taken equally often but for one.

    Returns ``doc_id``, ``source``, ``size`` (words; 0 for null), ``source_size``, ``target``, ``copies`` and
    ``taken`` (size times copies), one row per input row. Documents without words are taken as
    often as their source is as a whole.
    """
    return (_mixed(docs, weights, share, most_copies, seed, id_col, text_col, source_col)
            .withColumn("copies", F.col("whole") + F.col("more").cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def take_mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most_copies: int = 2, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as ``mix_sources`` takes them: each row as often as its document is copied.

    The choice is repeated from the largest hash taken of each source and length. These are few
    beside the documents, so the texts needn't be shuffled unless there are over a million. Where
    rows that repeat both id and text share that hash, as many of them are taken as the mix needs.
    """
    cuts = materialize(_mixed(docs, weights, share, most_copies, seed, id_col, text_col, source_col)
                       .groupBy("name", "unnamed", "size", "order").agg(F.max("whole").alias("whole"), F.count_if("more").alias("taken"), F.count("*").alias("n"))
                       .groupBy("name", "unnamed", "size")
                       .agg(F.max("whole").alias("whole"), F.max(F.when(F.col("taken") > 0, F.struct("order", "taken", "n"))).alias("last"))
                       .select(F.struct("name", "unnamed", "size").alias("_key"), F.struct("whole", "last").alias("_cut")), "cuts")
    if cuts.count() <= 1_000_000:
        cuts = F.broadcast(cuts)
    own = _sized(docs, seed, id_col, text_col, source_col)
    keyed = docs.withColumns({"_key": F.struct(own["name"].alias("name"), own["unnamed"].alias("unnamed"), own["size"].alias("size")),
                              "_order": own["order"]}).join(cuts, "_key")
    more = F.coalesce(F.col("_order") <= F.col("_cut.last.order"), F.lit(False))
    tied = F.coalesce((F.col("_order") == F.col("_cut.last.order")) & (F.col("_cut.last.taken") < F.col("_cut.last.n")), F.lit(False))
    ties = _numbered(materialize(keyed.where(tied).withColumn("_row", F.monotonically_increasing_id()), "ties"))
    copies = (keyed.where(~tied).withColumn("_copies", F.col("_cut.whole") + more.cast("long")).select(*docs.columns, "_copies")
              .unionAll(ties.withColumn("_copies", F.col("_cut.whole") + (F.col("_number") <= F.col("_cut.last.taken")).cast("long"))
                        .select(*docs.columns, "_copies")))
    return (copies.where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``_number`` within ``_key``, counted by the task that ``_row`` comes from and then over the tasks."""
    task = F.shiftright("_row", 33)
    counts = rows.groupBy("_key", task.alias("_task")).agg(F.count("*").alias("_n"))
    before = counts.withColumn("_before", F.sum("_n").over(Window.partitionBy("_key").orderBy("_task")) - F.col("_n")).drop("_n")
    places = (rows.select("_key", "_row", task.alias("_task"))
              .withColumn("_place", F.row_number().over(Window.partitionBy("_key", "_task").orderBy("_row")))
              .join(before, ["_key", "_task"]).select("_row", (F.col("_before") + F.col("_place")).alias("_number")))
    return rows.join(places, "_row")


def _sized(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> dict[str, Column]:
    """Words and seeded hash of a document; null is a source too, so joins get a value for it."""
    source = docs[source_col].cast("string")
    return {"size": F.coalesce(F.regexp_count(docs[text_col].cast("string"), F.lit(WORD)), F.lit(0)).cast("long"),
            "order": F.xxhash64(F.lit(seed), docs[id_col].cast("long"), docs[text_col].cast("string")), "name": F.coalesce(source, F.lit("")), "unnamed": source.isNull()}


def _mixed(docs: DataFrame, weights: Sequence[float], share: float, most_copies: int, seed: int, id_col: str, text_col: str,
           source_col: str) -> DataFrame:
    """One row per document: ``whole`` copies as all of its source and length, and whether it gets one more."""
    sizes = materialize(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        *(column.alias(name) for name, column in _sized(docs, seed, id_col, text_col, source_col).items())), "sizes")
    source = ["name", "unnamed"]
    targets = _targets(sizes.groupBy(*source).agg(F.sum("size").alias("source_size")), weights, share, most_copies)

    counts = sizes.groupBy(*source, "size").agg(F.count("*").alias("n"))
    plan = materialize(counts.join(targets, source).groupBy(*source).applyInPandas(
        partial(_plan_source, most_copies=most_copies),
        "name string, unnamed boolean, source_size long, target double, size long, whole long, extra long"), "plan")

    # rank by hash within each length, in shares of the hash range so that a common length is no single task
    part = F.shiftright("order", 54)
    keyed = sizes.withColumn("part", part)
    cells = keyed.groupBy(*source, "size", "part").agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy(*source, "size").orderBy("part")) - F.col("n"))
    planned = materialize(cells.join(plan, [*source, "size"]).select(
        *source, "size", "part", "source_size", "target", "whole", (F.col("extra") - F.col("before")).alias("extra")), "shares")
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy(*source, "size", "part").orderBy("order", "doc_id")))
    return (ranked.join(planned, [*source, "size", "part"])
            .select("doc_id", "source", *source, "size", "order", "source_size", "target", "whole", (F.col("rank") <= F.col("extra")).alias("more")))


def _targets(sources: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """Sources with their ``target``: by weight, capped, the excess shared out again until none is above."""
    ordered = sources.orderBy("unnamed", "name")
    schema = ordered.schema.add("weight", "double")
    weighted = materialize(ordered.rdd.zipWithIndex().map(lambda x: (*x[0], float(weights[x[1] % len(weights)]))).toDF(schema), "sources")
    limit = most_copies * F.col("source_size")
    level, before = 0.0, None
    while level != before:
        before = level
        capped = limit <= F.col("weight") * level
        sums = weighted.agg(F.sum("source_size"), F.sum(F.when(capped, limit).otherwise(0)), F.sum(F.when(~capped, F.col("weight")))).first()
        if not sums[2]:
            break
        level = max(level, (share * sums[0] - sums[1]) / sums[2])
    return materialize(weighted.select("name", "unnamed", "source_size", F.least(limit.cast("double"), F.col("weight") * level).alias("target")), "targets")


def _plan_source(counts: pd.DataFrame, most_copies: int) -> pd.DataFrame:
    """For each length of one source: copies of every document, and how many documents get one more."""
    total, target = int(counts["source_size"].iloc[0]), float(counts["target"].iloc[0])
    whole = min(most_copies, int(target // total)) if total else 1
    budget = round(target - whole * total) if whole < most_copies else 0
    out = counts[["name", "unnamed", "source_size", "target", "size"]].copy()
    out["whole"] = whole
    out["extra"] = fit_budget(counts["size"].to_numpy(), counts["n"].to_numpy(), budget)
    return out


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take so that their sizes add up to ``budget`` or just below it.

    But for the last ``EXACT_WORDS``, all sizes are taken in the same proportion, with what a size can't
    take carried to the next smaller one. The rest is filled by a bounded knapsack.
    """
    taken = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if total <= 0 or budget <= 0:
        return taken
    exact = min(budget, EXACT_WORDS)
    carried, left = 0.0, budget - exact
    for i in np.argsort(-sizes, kind="stable"):
        size, n = int(sizes[i]), int(counts[i])
        if size:
            carried += (budget - exact) / total * size * n
            taken[i] = min(n, int(carried // size), left // size)
            carried -= int(taken[i]) * size
            left -= int(taken[i]) * size
    for i, n in knapsack(sizes, counts - taken, left + exact).items():
        taken[i] += n
    return taken


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> dict[int, int]:
    """Items by index whose sizes add up to the largest sum up to ``budget`` that ``counts`` of them allow.

    Bit s of ``reached`` says that sum s can be made; it ends early once the budget itself can.
    """
    reached, steps, within = 1, [], (1 << budget + 1) - 1
    for i in np.argsort(sizes, kind="stable").tolist():
        size, left, pack = int(sizes[i]), int(counts[i]), 1
        if not 0 < size <= budget:
            continue
        left = min(left, budget // size)
        while left and not reached >> budget & 1:
            n = min(pack, left)
            wider = (reached | reached << n * size) & within
            if wider != reached:
                steps.append((i, n, n * size, reached))
                reached = wider
            left, pack = left - n, pack * 2
    goal, chosen = reached.bit_length() - 1, {}
    for i, n, size, before in reversed(steps):
        if not before >> goal & 1:
            chosen[i] = chosen.get(i, 0) + n
            goal -= size
    return chosen
