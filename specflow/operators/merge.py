"""Merging a new snapshot into the warehouse rows.

Both merges are expressed as one anti join against the snapshot's distinct keys plus a
union, so they are idempotent: merging the same snapshot twice gives the same table.
The key set is far smaller than the snapshot and is stored first. Spark then knows its size:
while that allows, it sends the keys to the table's rows instead of shuffling the rows by key,
and otherwise it can split the rows of a make that holds a large share of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.functions.keys import make_key, model_key
from specflow.schema import REQUIRED_FIELDS, TARGET_COLUMNS
from specflow.sources.scratch import materialize


def loadable(staged: DataFrame) -> DataFrame:
    """Normalized rows that carry every required field, in the target's columns."""
    cond = None
    for c in REQUIRED_FIELDS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return staged.where(cond).select(*TARGET_COLUMNS)


def replace_slices(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Target rows of (make key, year) slices absent from the snapshot, plus the snapshot's rows."""
    new_rows = loadable(staged)
    slices = new_rows.select(make_key("make").alias("_mk"), F.col("year").alias("_yr")).distinct()
    slices = materialize(slices, "slices")
    kept = (target.select(*TARGET_COLUMNS, make_key("make").alias("_mk"), F.col("year").alias("_yr"))
            .join(slices, ["_mk", "_yr"], "left_anti").select(*TARGET_COLUMNS))
    return kept.unionByName(new_rows)


def upsert_by_model_year(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Target rows whose (make, model, year) key the snapshot lacks, plus the snapshot's rows."""
    new_rows = loadable(staged)

    def key(df: DataFrame) -> list:
        return [make_key("make").alias("_mk"), model_key("model").alias("_md"), F.col("year").alias("_yr")]

    keys = materialize(new_rows.select(*key(new_rows)).distinct(), "model-years")
    kept = (target.select(*TARGET_COLUMNS, *key(target))
            .join(keys, ["_mk", "_md", "_yr"], "left_anti").select(*TARGET_COLUMNS))
    return kept.unionByName(new_rows)
