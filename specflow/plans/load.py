"""Loading checked rows into the warehouse table.

``load_target`` conforms rows to the 43-column contract, reports and leaves out rows
lacking a required field, and replaces the table's rows without touching its
definition. ``quarantine_load`` never fails on bad rows: it diverts them, with their
reasons, to a quarantine table. ``gated_load`` is the whole job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.functions.json_body import body_records, is_usable
from specflow.functions.keys import make_key
from specflow.functions.parse import parse_quantity
from specflow.operators.merge import loadable, replace_slices, upsert_by_model_year
from specflow.operators.normalize import normalize_records
from specflow.operators.quality import TOTAL_WEIGHT_RULE, RangeRule, not_null_violations, quarantine
from specflow.operators.responses import flatten_records
from specflow.plans.stage import check_stage, read_stage, stage_and_count
from specflow.schema import REQUIRED_FIELDS, TARGET_COLUMNS
from specflow.sources.scratch import materialize
from specflow.sources.warehouse import CatalogTable


@dataclass
class LoadResult:
    """What a load did: the rejected rows (with missing fields) and the loaded count."""

    rejected: DataFrame
    loaded_rows: int


def load_target(staged: DataFrame, table, reject_uri: str | None = None,
                shares: int | None = None) -> LoadResult:
    """Create the table if absent, then replace its rows with the loadable staged rows."""
    table.create_if_absent()
    rejected = not_null_violations(staged, REQUIRED_FIELDS)
    if reject_uri is not None:
        rejected.write.mode("overwrite").parquet(reject_uri)
    rows = loadable(staged)
    table.replace_rows(rows, shares)
    loaded = table.read().count()
    return LoadResult(rejected=rejected, loaded_rows=loaded)


def quarantine_load(raw: DataFrame, table, quarantine_uri: str,
                    rule: RangeRule = TOTAL_WEIGHT_RULE, shares: int | None = None) -> DataFrame:
    """Normalize and load the rows that pass every check; set the others aside as they arrived.

    Under ``quarantine_uri``, ``rows`` holds the raw quarantined rows with their reasons and
    ``reason_counts`` how many rows each reason took. The verdict is computed once and stored in
    ``_verdicts``, so all of these come from the same pass. Returns the counts.
    """
    spark, root = raw.sparkSession, quarantine_uri.rstrip("/")
    judged = quarantine(normalize_records(raw.withColumn("_raw", F.struct(*raw.columns))), rule)
    judged.write.mode("overwrite").parquet(f"{root}/_verdicts")
    judged = spark.read.parquet(f"{root}/_verdicts")
    (judged.where(F.col("status") == "quarantined").select("_raw.*", "reasons")
     .write.mode("overwrite").parquet(f"{root}/rows"))
    table.create_if_absent()
    table.replace_rows(judged.where(F.col("status") == "loaded").select(*TARGET_COLUMNS), shares)
    (judged.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count("*").alias("n_rows"))
     .write.mode("overwrite").parquet(f"{root}/reason_counts"))
    return spark.read.parquet(f"{root}/reason_counts")


def gated_load(spark: SparkSession, raw: DataFrame, table, stage_uri: str, alerts_uri: str,
               rule: RangeRule = TOTAL_WEIGHT_RULE, run_id: str = "manual",
               pipeline: str = "specflow", shares: int | None = None,
               reject_uri: str | None = None, stage_format: str = "json") -> LoadResult:
    """Normalize, stage, check, and replace the table's rows only if the check passes.

    Offending rows are counted while the stage is written, so a passed check reads nothing.
    The table is created first if absent. A failed check writes alert rows to
    ``alerts_uri`` and then raises ``RangeCheckError``; the table's rows are untouched.
    On success, rows lacking a required field are reported (to ``reject_uri``) and left
    out, and the rest replace the table's rows.
    """
    counts = stage_and_count(raw, stage_uri, rule, fmt=stage_format)
    staged = read_stage(spark, stage_uri, fmt=stage_format)
    table.create_if_absent()
    if not counts.passed:  # only now are the offending values looked up
        check_stage(staged, rule, alerts_uri=alerts_uri, pipeline=pipeline, run_id=run_id,
                    task="check_stage", raise_on_failure=True)
    return load_target(staged, table, reject_uri=reject_uri, shares=shares)


def sliced_table(spark: SparkSession, name: str, location: str, buckets: int = 4) -> CatalogTable:
    """A warehouse table whose partitions each hold a share of the makes of one model year, however they are spelled."""
    bucket = F.pmod(F.xxhash64(make_key("make")), F.lit(buckets)).cast("string")
    return CatalogTable(spark, name, location, partition_by=("year", "make_bucket"), derived={"make_bucket": bucket})


def replace_slices_in(table: CatalogTable, staged: DataFrame, shares: int | None = None) -> None:
    """Merge a snapshot into a ``sliced_table`` by (make key, year) slices.

    Only partitions that hold a slice of the snapshot are read and written again, with the rows of their
    other slices unchanged. All other partitions keep their files.
    """
    if "make_bucket" not in table.partition_by:
        raise ValueError(f"{table.name} is not partitioned by slice")
    new_rows = materialize(loadable(staged), "merged-rows")
    touched = new_rows.withColumns(table.derived).select(*table.partition_by).distinct().collect()
    table.replace_partitions(replace_slices(table.rows_in(touched), new_rows), shares)


def load_last_good_answers(log: DataFrame, table: CatalogTable, report_uri: str, rule: RangeRule = TOTAL_WEIGHT_RULE) -> None:
    """Load each make and year into a ``sliced_table`` from its newest answer that passes the weight gate.

    An answer is a usable response; it passes if no record's weight breaks ``rule``. The newest passing answer of a slice
    replaces the table's rows of that slice, also if it has no records. Slices without one keep their rows, so a
    single bad answer stops nothing. Running again changes nothing.

    Under ``report_uri``, ``held_back`` lists the answers that failed the gate, with the number of weights beyond each limit,
    and ``left_out`` the records of loaded answers that lack a required field or belong to another slice, with the reason.
    """
    root, slice_of = report_uri.rstrip("/"), ["make_key", "slice_year"]
    text = rule.column.removesuffix("_kg")
    weights = F.transform(body_records("body", T.StructType([T.StructField(text, T.StringType())])), lambda record: parse_quantity(record[text]))
    answers = log.where(is_usable("status", "body", null_ok=True)).select(
        make_key("make").alias("make_key"), F.col("year").alias("slice_year"), "response_id", "fetched_at",
        F.coalesce(F.size(F.filter(weights, lambda w: w < rule.lo)), F.lit(0)).alias("n_below_min"),
        F.coalesce(F.size(F.filter(weights, lambda w: w > rule.hi)), F.lit(0)).alias("n_above_max"))
    judged = materialize(answers.distinct(), "judged-answers")
    passed = (F.col("n_below_min") <= 0) & (F.col("n_above_max") <= 0)
    judged.where(~passed).write.mode("overwrite").parquet(f"{root}/held_back")
    newest = materialize(judged.where(passed).groupBy(*slice_of).agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")),
                         "newest-good-answers")

    bodies = log.select("response_id", "body").join(newest, "response_id").distinct()
    own_slice = make_key("make").eqNullSafe(F.col("make_key")) & F.col("year").eqNullSafe(F.col("slice_year"))
    reason = F.when(reduce(Column.__or__, [F.col(c).isNull() for c in REQUIRED_FIELDS]), "missing_required").when(~own_slice, "other_slice")
    found = flatten_records(bodies, keep=(*slice_of, "response_id"))
    found = materialize(normalize_records(found).withColumn("reason", reason), "slice-records")
    found.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{root}/left_out")

    touched = newest.select(F.col("make_key").alias("make"), F.col("slice_year").alias("year")).withColumns(table.derived).select(
        *table.partition_by).distinct().collect()  # a row for each partition
    if touched:
        kept = (table.rows_in(touched).withColumns({"make_key": make_key("make"), "slice_year": F.col("year")})
                .join(newest.select(*slice_of), slice_of, "left_anti").select(*TARGET_COLUMNS))
        table.replace_partitions(kept.unionByName(found.where("reason IS NULL").select(*TARGET_COLUMNS)), partitions=[tuple(p) for p in touched])


def upsert_into(table: CatalogTable, staged: DataFrame, shares: int | None = None) -> None:
    """Upsert a snapshot into a year-partitioned table keyed by (make, model, year).

    The snapshot is normalized and stored once; only the years it holds are read and rewritten.
    """
    new_rows = materialize(loadable(staged), "upserted-rows")
    years = [r["year"] for r in new_rows.select("year").distinct().collect()]
    table.replace_partitions(upsert_by_model_year(table.read().where(F.col("year").isin(years)), new_rows), shares)
