"""Comparing record sets: snapshot against warehouse, and duplicates within a snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specflow.functions.keys import make_key, model_key
from specflow.schema import RAW_FIELDS, TARGET_COLUMNS


def multiset_diff(left: DataFrame, right: DataFrame, columns: Sequence[str] = TARGET_COLUMNS) -> DataFrame:
    """Rows held more often on one side, counting duplicates.

    Both sides are tagged and grouped together on every column (nulls equal), which
    is one shuffle with map-side combining of repeated rows. ``side`` is 'added' when
    the left side holds more copies, 'removed' otherwise; ``n`` is the difference.
    """
    cols = list(columns)
    tagged = (left.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(right.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    return counts.where(F.col("_a") != F.col("_b")).select(
        *cols,
        F.when(F.col("_a") > F.col("_b"), F.lit("added")).otherwise(F.lit("removed")).alias("side"),
        F.abs(F.col("_a") - F.col("_b")).cast("bigint").alias("n"),
    )


def model_year_key(df: DataFrame) -> list[Column]:
    """Key columns (make key, model key, year) of a row."""
    return [make_key("make").alias("make_key"), model_key("model").alias("model_key"), F.col("year")]


def new_models(staged: DataFrame, target: DataFrame) -> DataFrame:
    """(make, model, year) keys of the snapshot that the warehouse does not hold yet."""
    snap = staged.select(*model_year_key(staged)).where(
        "make_key IS NOT NULL AND model_key IS NOT NULL AND year IS NOT NULL")
    counts = snap.groupBy("make_key", "model_key", "year").agg(F.count("*").alias("n_records"))
    held = target.select(*model_year_key(target)).distinct()
    return counts.join(held, ["make_key", "model_key", "year"], "left_anti")


def changed_attributes(staged: DataFrame, target: DataFrame,
                       compared: Sequence[str] = TARGET_COLUMNS[3:]) -> DataFrame:
    """For keys held once on each side, the names of the columns whose values differ."""
    compared = [c for c in compared if c not in ("make", "model", "year")]

    def singles(df: DataFrame, tag: str) -> DataFrame:
        keyed = df.select(*model_year_key(df), F.struct(*compared).alias(tag)).where(
            "make_key IS NOT NULL AND model_key IS NOT NULL AND year IS NOT NULL")
        return (keyed.groupBy("make_key", "model_key", "year")
                .agg(F.count("*").alias("_n"), F.any_value(tag).alias(tag))
                .where(F.col("_n") == 1).drop("_n"))

    both = singles(staged, "s").join(singles(target, "t"), ["make_key", "model_key", "year"])
    changed = F.filter(F.array(*[
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in compared
    ]), lambda x: x.isNotNull())
    return both.select("make_key", "model_key", "year", changed.alias("changed")).where(F.size("changed") > 0)


def duplicate_records(raw: DataFrame, fields: Sequence[str] = RAW_FIELDS, key: str = "rec_id") -> DataFrame:
    """Groups of records equal in every field (nulls equal, text exact) with their ids."""
    groups = raw.groupBy(*fields).agg(
        F.count("*").alias("n_copies"), F.min(key).alias("first_rec_id"),
        F.sort_array(F.collect_list(key)).alias("rec_ids"),
    )
    return groups.where(F.col("n_copies") > 1).select("first_rec_id", "n_copies", "rec_ids")


def dedupe_snapshot(raw: DataFrame, fields: Sequence[str] = RAW_FIELDS, key: str = "rec_id") -> DataFrame:
    """One record per group of exact duplicates, the one with the smallest id."""
    return raw.groupBy(*fields).agg(F.min(key).alias(key)).select(key, *fields)


def make_name_variants(makes: DataFrame, records: DataFrame, log: DataFrame) -> DataFrame:
    """Every spelling of a make in records and responses, mapped to the listed make."""
    in_records = records.where(F.col("make").isNotNull()).groupBy(F.col("make").alias("spelling")).agg(
        F.count("*").alias("n_records"))
    in_log = (log.where(F.col("make").isNotNull()).select("response_id", "make").distinct()
              .groupBy(F.col("make").alias("spelling")).agg(F.count("*").alias("n_responses")))
    spellings = in_records.join(in_log, "spelling", "full").withColumn("_key", make_key("spelling"))
    listed = makes.select(make_key("make").alias("_key"), "make_id", "make")
    return spellings.join(listed, "_key", "left").select(
        "spelling", "make_id", "make",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"),
    )
