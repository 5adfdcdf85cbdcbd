"""Data-quality checks: range rules, required fields, malformed text, quarantine.

A range rule ``(column, lo, hi)`` accepts ``lo <= x <= hi``; the limits themselves and
nulls pass. Every report is computed with partial (map-side) aggregation and keeps
only a bounded sample of offending values, so a check costs a fixed number of scans
(counts in one, samples in another) and fixed memory, whatever the number of offenders.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specflow.functions.parse import is_present, parse_int_text, parse_quantity
from specflow.schema import RAW_FIELDS, REQUIRED_FIELDS
from specflow.sources.scratch import materialize


class RangeCheckError(Exception):
    """Raised after alerts are written when a range rule is broken.

    ``failed`` holds the broken rules, or the first of them if ``n_failed`` is larger.
    """

    def __init__(self, failed: Sequence[dict], n_failed: int | None = None):
        self.failed = list(failed)
        self.n_failed = n_failed or len(self.failed)
        names = ", ".join(f"{r['rule']} ({r['n_rows']} rows)" for r in self.failed)
        more = self.n_failed - len(self.failed)
        super().__init__(f"range check failed: {names}" + f" and {more} more rules" * (more > 0))


@dataclass(frozen=True)
class RangeRule:
    """Valid values of ``column`` lie in ``[lo, hi]``."""

    column: str = "total_weight_kg"
    lo: float = 45.0
    hi: float = 600.0

    def __post_init__(self):
        lo, hi = float(self.lo), float(self.hi)
        if lo > hi:
            raise ValueError(f"rule on {self.column}: lower limit {lo} exceeds upper limit {hi}")
        object.__setattr__(self, "lo", lo)
        object.__setattr__(self, "hi", hi)

    def below(self) -> Column:
        return F.col(self.column) < F.lit(self.lo)

    def above(self) -> Column:
        return F.col(self.column) > F.lit(self.hi)


# Default limits for a motorcycle's total weight, in kilograms.
TOTAL_WEIGHT_RULE = RangeRule("total_weight_kg", 45.0, 600.0)

BELOW_MIN = "below_min"
ABOVE_MAX = "above_max"


def below_min(df: DataFrame, rule: RangeRule = TOTAL_WEIGHT_RULE) -> DataFrame:
    """Rows strictly under the lower limit; nulls do not match."""
    return df.where(rule.below())


def above_max(df: DataFrame, rule: RangeRule = TOTAL_WEIGHT_RULE) -> DataFrame:
    """Rows strictly over the upper limit; nulls do not match."""
    return df.where(rule.above())


def range_violations(df: DataFrame, rule: RangeRule = TOTAL_WEIGHT_RULE) -> DataFrame:
    """Offending rows with a ``rule`` column naming the broken limit."""
    tagged = df.withColumn(
        "rule", F.when(rule.below(), F.lit(BELOW_MIN)).when(rule.above(), F.lit(ABOVE_MAX))
    )
    return tagged.where(F.col("rule").isNotNull())


def violation_values(df: DataFrame, rule: RangeRule = TOTAL_WEIGHT_RULE) -> DataFrame:
    """The checked value of each offending row, duplicates kept, as a DataFrame."""
    return range_violations(df, rule).select("rule", rule.column)


def violation_counts(df: DataFrame, rule: RangeRule = TOTAL_WEIGHT_RULE) -> DataFrame:
    """One row: offending rows per limit, computed in a single partial/final aggregate."""
    return df.agg(
        F.count_if(rule.below()).alias(f"n_{BELOW_MIN}"),
        F.count_if(rule.above()).alias(f"n_{ABOVE_MAX}"),
    )


def has_violations(df: DataFrame, rule: RangeRule = TOTAL_WEIGHT_RULE) -> bool:
    """Whether any row breaks the rule; stops at the first offender."""
    return not df.where(rule.below() | rule.above()).isEmpty()


def range_report(df: DataFrame, rule: RangeRule = TOTAL_WEIGHT_RULE, k: int = 10) -> DataFrame:
    """Two rows, ``below_min`` then ``above_max``: limit, offending rows, pass flag and
    the ``k`` smallest offending values in ascending order (duplicates kept).

    Counts come from one aggregate; samples from a per-rule top-k that Spark evaluates
    as a partial limit in every task before any shuffle, so neither grows with the
    number of offenders.
    """
    value = F.col(rule.column)
    counts = df.agg(
        F.count_if(rule.below()).alias("below"), F.count_if(rule.above()).alias("above")
    ).select(F.inline(F.array(
        F.struct(F.lit(BELOW_MIN).alias("rule"), F.lit(rule.lo).alias("limit"),
                 F.col("below").alias("n_rows"), F.lit(0).alias("ord")),
        F.struct(F.lit(ABOVE_MAX).alias("rule"), F.lit(rule.hi).alias("limit"),
                 F.col("above").alias("n_rows"), F.lit(1).alias("ord")),
    )))
    offenders = range_violations(df.select(value), rule).select("rule", value.alias("v"))
    w = Window.partitionBy("rule").orderBy("v")
    samples = (offenders.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
               .groupBy("rule")
               .agg(F.sort_array(F.collect_list("v")).alias("sample")))
    return (counts.join(samples, "rule", "left")
            .select("rule", "limit", "n_rows", (F.col("n_rows") == 0).alias("passed"),
                    F.coalesce("sample", F.array().cast("array<double>")).alias("sample"), "ord")
            .orderBy("ord").drop("ord"))


def alert_records(report: DataFrame, pipeline: str, run_id: str, task: str,
                  column: str = "total_weight_kg") -> DataFrame:
    """One alert per broken rule: pipeline, run, task, rule, limit, count and sample."""
    failed = report.where(~F.col("passed"))
    values = F.array_join(F.transform("sample", lambda x: x.cast("string")), ", ")
    return failed.select(
        F.lit(pipeline).alias("pipeline"),
        F.lit(run_id).alias("run_id"),
        F.lit(task).alias("task"),
        F.col("rule"),
        F.col("limit").alias("threshold"),
        F.col("n_rows"),
        F.format_string("[%s] run %s, task %s: %s %s broken (limit %s)", F.lit(pipeline),
                        F.lit(run_id), F.lit(task), F.lit(column), F.col("rule"),
                        F.col("limit")).alias("subject"),
        F.format_string("%d rows break %s (limit %s). Smallest values: %s",
                        F.col("n_rows"), F.col("rule"), F.col("limit"), values).alias("body"),
    )


def enforce(report: DataFrame, alerts_uri: str | None, pipeline: str, run_id: str,
            task: str, column: str = "total_weight_kg") -> list[dict]:
    """Pass when every rule passed; otherwise write the alerts, then raise.

    The report has one row per rule, so bringing it to the driver is bounded.
    """
    rows = [r.asDict() for r in report.collect()]
    failed = [r for r in rows if not r["passed"]]
    if failed:
        if alerts_uri is not None:
            known = report.sparkSession.createDataFrame(rows, report.schema)
            alerts = alert_records(known, pipeline, run_id, task, column)
            alerts.coalesce(1).write.mode("overwrite").json(alerts_uri)
        raise RangeCheckError(failed)
    return rows


def not_null_violations(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS,
                        key: str = "rec_id") -> DataFrame:
    """Rows lacking a required field, with the missing names in declared order."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    return df.select(key, missing.alias("missing")).where(F.size("missing") > 0)


def quarantine_reasons(rule: RangeRule = TOTAL_WEIGHT_RULE,
                       required: Sequence[str] = REQUIRED_FIELDS,
                       text_column: str = "total_weight") -> Column:
    """Reason codes that apply to a normalized row, in a fixed order."""
    codes = [
        F.when(reduce(operator.or_, [F.col(c).isNull() for c in required]), F.lit("missing_required")),
        F.when(rule.below(), F.lit(BELOW_MIN)),
        F.when(rule.above(), F.lit(ABOVE_MAX)),
        F.when(is_present(text_column) & F.col(rule.column).isNull(),
               F.lit(f"malformed_{text_column}")),
    ]
    return F.filter(F.array(*codes), lambda x: x.isNotNull())


def quarantine(df: DataFrame, rule: RangeRule = TOTAL_WEIGHT_RULE,
               required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Every row with ``status`` ('loaded' or 'quarantined') and its ``reasons``."""
    tagged = df.withColumn("reasons", quarantine_reasons(rule, required))
    return tagged.withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("loaded"))
    )


def rule_table_report(staged: DataFrame, rules: DataFrame | Sequence[dict]) -> DataFrame:
    """Check every rule of a rule table (rule_id, column_name, lo, hi) in one scan of the staged data.

    Rows are first counted per column and value. Limits and values are then put in one order, in
    which a running count gives the rows below and above each limit, so the work grows with
    the rules plus the distinct values. The order is cut into ranges: tasks count within theirs and add what
    the earlier ranges of the column hold. A rule with ``lo > hi`` is reported invalid and its counts
    are null; a null limit is no limit. Rules on a column that isn't there are an error.
    """
    if not isinstance(rules, DataFrame):
        rules = staged.sparkSession.createDataFrame(
            [(r["rule_id"], r["column_name"], r["lo"], r["hi"]) for r in rules], "rule_id long, column_name string, lo double, hi double")
    rule = ["rule_id", "column_name", "lo", "hi"]
    rules = rules.select(F.col("rule_id").cast("long"), "column_name", F.col("lo").cast("double"), F.col("hi").cast("double"))
    numeric = [c for c, kind in staged.dtypes if kind.startswith(("int", "bigint", "double", "float", "decimal", "smallint", "tinyint"))]
    names = [r["column_name"] for r in rules.select("column_name").distinct().collect()]
    if not names:
        return rules.select(*rule, F.lit(True).alias("valid"), F.lit(0).cast("long").alias("n_below"),
                            F.lit(0).cast("long").alias("n_above"), F.lit(True).alias("passed"))
    if unknown := set(names) - set(numeric):
        raise ValueError(f"rules on columns that aren't there or aren't numeric: {sorted(map(str, unknown))}")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in sorted(names)])
    values = (staged.select(F.inline(cells)).where("v IS NOT NULL").groupBy("column_name", "v").agg(F.count("*").alias("n")))

    limits = rules.select(*rule, F.explode(F.array(
        F.struct(F.coalesce("lo", F.lit(float("-inf"))).alias("v"), F.lit(0).alias("at")),
        F.struct(F.coalesce("hi", F.lit(float("inf"))).alias("v"), F.lit(2).alias("at")))).alias("p")).select(*rule, "p.*")
    points = limits.withColumn("n", F.lit(0).cast("long")).unionByName(values.withColumn("at", F.lit(1)), allowMissingColumns=True)
    points = materialize(points.repartitionByRange("column_name", "v", "at").withColumn("range", F.spark_partition_id()), "ranges")
    column = Window.partitionBy("column_name")
    ranges = points.groupBy("column_name", "range").agg(F.sum("n").alias("n")).select(
        "column_name", "range", F.coalesce(F.sum("n").over(column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(column).alias("all"))
    within = Window.partitionBy("column_name", "range").orderBy("v", "at").rowsBetween(Window.unboundedPreceding, 0)
    counted = (points.withColumn("upto", F.sum("n").over(within)).where("at <> 1").join(ranges, ["column_name", "range"])
               .select(*rule, "at", (F.col("before") + F.col("upto")).alias("upto"), "all"))
    valid = F.coalesce(F.col("lo") <= F.col("hi"), F.lit(True))
    return (counted.groupBy(*rule).agg(F.max(F.when(F.col("at") == 0, F.col("upto"))).alias("b"),
                                       F.max(F.when(F.col("at") == 2, F.col("all") - F.col("upto"))).alias("a"))
            .select(*rule, valid.alias("valid"), F.when(valid, F.col("b")).alias("n_below"), F.when(valid, F.col("a")).alias("n_above"),
                    (valid & (F.col("a") == 0) & (F.col("b") == 0)).alias("passed")))


def rule_alerts(report: DataFrame, pipeline: str, run_id: str, task: str = "rule_table_gate") -> DataFrame:
    """One alert per failed rule of a rule-table report (invalid rules included)."""
    failed = report.where(~F.col("passed"))
    reason = F.when(~F.col("valid"), F.lit("invalid rule: lower limit above upper limit")).otherwise(
        F.format_string("%d rows below %s, %d rows above %s", F.col("n_below"), F.col("lo"),
                        F.col("n_above"), F.col("hi")))
    return failed.select(
        F.lit(pipeline).alias("pipeline"), F.lit(run_id).alias("run_id"), F.lit(task).alias("task"),
        "rule_id", "column_name", "lo", "hi", "valid", "n_below", "n_above",
        F.format_string("[%s] run %s, task %s: rule %d on %s failed", F.lit(pipeline), F.lit(run_id),
                        F.lit(task), F.col("rule_id"), F.col("column_name")).alias("subject"),
        reason.alias("body"),
    )


def enforce_rule_table(report: DataFrame, alerts_uri: str | None, pipeline: str, run_id: str,
                       task: str = "rule_table_gate", examples: int = 20) -> DataFrame:
    """Write alerts for every failed rule, then raise if any valid rule failed; else return the report.

    An invalid rule (lower limit above upper) is alerted but cannot fail the data. There may be any number
    of rules: alerts are written by the executors, and the error names the first ``examples`` broken ones.
    """
    report = materialize(report, "rule-report")
    failed = report.where(~F.col("passed"))
    if alerts_uri is not None and not failed.isEmpty():
        rule_alerts(failed, pipeline, run_id, task).write.mode("overwrite").json(alerts_uri)
    broken = failed.where("valid")
    first = [dict(r.asDict(), rule=f"rule {r['rule_id']}", n_rows=r["n_below"] + r["n_above"])
             for r in broken.orderBy("rule_id").limit(examples).collect()]
    if first:
        raise RangeCheckError(first, broken.count())
    return report


def malformed_value_report(raw: DataFrame, k: int = 5) -> DataFrame:
    """Per checked text column: present values, malformed ones and up to ``k`` examples.

    Examples are the smallest distinct malformed texts by code point.
    """
    checks = [
        ("year", parse_int_text("year")),
        ("dry_weight", parse_quantity("dry_weight")),
        ("total_weight", parse_quantity("total_weight")),
    ]
    long = raw.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("text"),
                 is_present(name).alias("present"),
                 (is_present(name) & parsed.isNull()).alias("malformed"))
        for name, parsed in checks
    ])))
    counts = long.groupBy("column_name").agg(
        F.count_if("present").alias("n_present"), F.count_if("malformed").alias("n_malformed")
    )
    distinct_bad = long.where("malformed").groupBy("column_name", "text").agg(F.lit(1).alias("_one"))
    w = Window.partitionBy("column_name").orderBy("text")
    examples = (distinct_bad.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
                .groupBy("column_name").agg(F.sort_array(F.collect_list("text")).alias("examples")))
    return counts.join(examples, "column_name", "left").select(
        "column_name", "n_present", "n_malformed",
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
    )


def attribute_fill_rates(raw: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Per raw field: nulls, blanks, filled values and the filled share, in one scan."""
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(fields):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.count_if(F.col(c).rlike(r"^\s*$")).alias(f"b{i}")]
    wide = raw.agg(*aggs)
    long = wide.select(F.col("_rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"n{i}").alias("n_null"), F.col(f"b{i}").alias("n_blank"))
        for i, c in enumerate(fields)
    ])))
    filled = F.col("_rows") - F.col("n_null") - F.col("n_blank")
    return long.select(
        "field", "n_null", "n_blank", filled.alias("n_filled"),
        F.when(F.col("_rows") > 0, filled / F.col("_rows")).alias("fill_rate"),
    )


def dry_exceeds_total(staged: DataFrame) -> DataFrame:
    """Records whose dry weight is greater than their total weight."""
    return staged.where(F.col("dry_weight_kg") > F.col("total_weight_kg")).select(
        "rec_id", "make", "model", "dry_weight_kg", "total_weight_kg",
        (F.col("dry_weight_kg") - F.col("total_weight_kg")).alias("excess_kg"),
    )


# Text formats of a weight value, tested in this order ('null' and 'empty' first).
WEIGHT_FORMATS: tuple[tuple[str, str], ...] = (
    ("kg_pounds", r"^\d+(\.\d+)? kg \(\d+(\.\d+)? pounds\)\z"),
    ("kg", r"^\d+(\.\d+)? kg\z"),
    ("number", r"^\d+(\.\d+)?\z"),
)


def weight_format_profile(raw: DataFrame, columns: Sequence[str] = ("total_weight", "dry_weight")) -> DataFrame:
    """Count each text format of the weight columns, with the smallest example."""
    def fmt(c: Column) -> Column:
        expr = F.when(c.isNull(), F.lit("null")).when(c == "", F.lit("empty"))
        for name, pattern in WEIGHT_FORMATS:
            expr = expr.when(c.rlike(pattern), F.lit(name))
        return expr.otherwise(F.lit("other"))

    long = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])))
    return (long.withColumn("format", fmt(F.col("value")))
            .groupBy("column_name", "format")
            .agg(F.count("*").alias("n_values"), F.min("value").alias("example")))
