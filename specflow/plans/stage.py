"""Transform and check: the middle of the load job.

``transform_stage`` normalizes raw records in one projection and writes them as JSON
Lines; ``read_stage`` reads them back with the declared schema, so a column that is null
in every row still exists. ``check_stage`` gates the staged rows on a range rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from specflow.operators.normalize import normalize_records
from specflow.operators.quality import TOTAL_WEIGHT_RULE, RangeRule, enforce, range_report
from specflow.schema import RAW_FIELDS, STAGED_SCHEMA, WEIGHT_KG_FIELDS
from specflow.sources.jsonio import read_jsonl, write_jsonl


def normalized(raw: DataFrame, on_error: str = "null") -> DataFrame:
    """Raw records with integer ``year`` and kilogram weights, in staged column order.

    A raw field absent from ``raw`` (records whose keys never occur) becomes a null text
    column, so every later step sees the full record layout.
    """
    missing = {c: F.lit(None).cast("string") for c in RAW_FIELDS if c not in raw.columns}
    out = normalize_records(raw.withColumns(missing) if missing else raw, on_error=on_error)
    lead = ["rec_id"] if "rec_id" in raw.columns else []
    return out.select(*lead, *RAW_FIELDS, *WEIGHT_KG_FIELDS)


STAGE_FORMATS = ("json", "parquet")


@dataclass(frozen=True)
class StageCounts:
    """Rows that a stage holds, and how many of them break each limit of a rule."""

    n_rows: int
    n_below_min: int
    n_above_max: int

    @property
    def passed(self) -> bool:
        return not (self.n_below_min or self.n_above_max)


def stage_and_count(raw: DataFrame, stage_uri: str, rule: RangeRule = TOTAL_WEIGHT_RULE, on_error: str = "null",
                    fmt: str = "json") -> StageCounts:
    """Stage normalized records as ``transform_stage`` does, and check them against ``rule`` on the way.

    The tasks that write the rows count them, so the verdict costs no further scan.
    """
    seen = Observation()
    rows = normalized(raw, on_error).observe(seen, F.count("*").alias("n_rows"), F.count_if(rule.below()).alias("n_below_min"),
                                             F.count_if(rule.above()).alias("n_above_max"))
    _write_stage(rows, stage_uri, fmt)
    return StageCounts(**seen.get)


def transform_stage(raw: DataFrame, stage_uri: str, on_error: str = "null", fmt: str = "json") -> str:
    """Write normalized records at ``stage_uri``, replacing earlier output.

    ``fmt="json"`` writes JSON Lines with null fields left out; ``fmt="parquet"`` writes
    a columnar stage, which later steps read with column pruning and filter pushdown —
    the better choice when the stage is large and read more than once.
    """
    return _write_stage(normalized(raw, on_error), stage_uri, fmt)


def _write_stage(rows: DataFrame, stage_uri: str, fmt: str) -> str:
    if fmt not in STAGE_FORMATS:
        raise ValueError(f"fmt must be one of {STAGE_FORMATS}, got {fmt!r}")
    if fmt == "parquet":
        rows.write.mode("overwrite").parquet(stage_uri)
        return stage_uri
    return write_jsonl(rows, stage_uri)


def read_stage(spark: SparkSession, stage_uri: str, fmt: str = "json") -> DataFrame:
    """Staged records read with their declared schema."""
    if fmt == "parquet":
        return spark.read.schema(STAGED_SCHEMA).parquet(stage_uri)
    return read_jsonl(spark, stage_uri, STAGED_SCHEMA)


def check_stage(staged: DataFrame, rule: RangeRule = TOTAL_WEIGHT_RULE, k: int = 10,
                alerts_uri: str | None = None, pipeline: str = "specflow",
                run_id: str = "manual", task: str = "check_stage", raise_on_failure: bool = True) -> DataFrame:
    """The range report; when asked, alerts are written and a typed error raised on failure."""
    report = range_report(staged, rule, k)
    if raise_on_failure:
        enforce(report, alerts_uri, pipeline, run_id, task, rule.column)
    return report
