"""Single steps of the load job, each runnable on its own.

Each job is ``(spark, base_dir) -> DataFrame`` over ``spec_records`` (normalized where
the step needs it) or the response log. ``*_SQL`` constants state in DuckDB SQL what the
matching job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.functions.json_body import array_length, is_usable
from specflow.functions.parse import parse_int_text, parse_quantity
from specflow.jobs.common import STAGED_SQL, records, response_log, staged
from specflow.jobs.responses import DISTINCT_LOG_SQL, USABLE_ELEMENTS_SQL
from specflow.operators import quality
from specflow.operators.merge import loadable
from specflow.operators.normalize import derive_unit_columns as derive_units
from specflow.operators.normalize import normalize_records as normalize
from specflow.operators.responses import distinct_responses
from specflow.schema import RAW_FIELDS, RAW_RECORD_SCHEMA, STAGED_SCHEMA, TARGET_COLUMNS
from specflow.sources.jsonio import (read_json_array_lines, read_jsonl, snapshot_committed, write_json_documents,
                                     write_jsonl, write_snapshot)
from specflow.sources.scratch import fresh_dir
from specflow.sources.warehouse import conform
from specflow.sources.warehouse import even_sorted_layout as spread_evenly

_TARGET = ", ".join(TARGET_COLUMNS)


def cast_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """``year`` text replaced by its integer value."""
    return records(spark, base_dir).select("rec_id", parse_int_text("year").alias("year"))


CAST_INT_SQL = "WITH" + STAGED_SQL + " SELECT rec_id, year FROM staged"


def parse_quantity_kg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total weight text parsed to kilograms."""
    return records(spark, base_dir).select("rec_id", parse_quantity("total_weight", "kg").alias("total_weight_kg"))


PARSE_QUANTITY_SQL = "WITH" + STAGED_SQL + " SELECT rec_id, total_weight_kg FROM staged"


def derive_unit_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both weight texts kept, each followed by its kilogram number."""
    r = records(spark, base_dir).select("rec_id", "dry_weight", "total_weight")
    return derive_units(r)


DERIVE_UNIT_COLUMNS_SQL = "WITH" + STAGED_SQL + """
SELECT rec_id, dry_weight, total_weight, dry_weight_kg, total_weight_kg FROM staged"""


def normalize_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with integer ``year`` and kilogram weights, in one projection."""
    return normalize(records(spark, base_dir))


NORMALIZE_RECORDS_SQL = "WITH" + STAGED_SQL + " SELECT * FROM staged"


def below_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records under the 45 kg minimum with their weight."""
    return quality.below_min(staged(spark, base_dir)).select("rec_id", "total_weight_kg")


BELOW_MIN_SQL = "WITH" + STAGED_SQL + " SELECT rec_id, total_weight_kg FROM staged WHERE total_weight_kg < 45"


def above_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records over the 600 kg maximum with their weight."""
    return quality.above_max(staged(spark, base_dir)).select("rec_id", "total_weight_kg")


ABOVE_MAX_SQL = "WITH" + STAGED_SQL + " SELECT rec_id, total_weight_kg FROM staged WHERE total_weight_kg > 600"


def violation_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checked value of every offending record, duplicates kept."""
    return quality.violation_values(staged(spark, base_dir))


VIOLATION_VALUES_SQL = "WITH" + STAGED_SQL + """
SELECT CASE WHEN total_weight_kg < 45 THEN 'below_min' ELSE 'above_max' END AS rule, total_weight_kg
FROM staged WHERE total_weight_kg < 45 OR total_weight_kg > 600"""


def violation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row with the number of records under the minimum and over the maximum."""
    return quality.violation_counts(staged(spark, base_dir))


VIOLATION_COUNTS_SQL = "WITH" + STAGED_SQL + """
SELECT COUNT(*) FILTER (WHERE total_weight_kg < 45) AS n_below_min,
       COUNT(*) FILTER (WHERE total_weight_kg > 600) AS n_above_max FROM staged"""


def has_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: whether any record breaks the weight rule (stops at the first one)."""
    bad = quality.range_violations(staged(spark, base_dir)).limit(1)
    return bad.agg((F.count("*") > 0).alias("has_violations"))


HAS_VIOLATIONS_SQL = "WITH" + STAGED_SQL + """
SELECT COUNT(*) > 0 AS has_violations FROM staged WHERE total_weight_kg < 45 OR total_weight_kg > 600"""


def range_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row gate verdict: counts per rule and whether the run may load."""
    counts = quality.violation_counts(staged(spark, base_dir))
    return counts.withColumn("passed", (F.col("n_below_min") == 0) & (F.col("n_above_max") == 0))


RANGE_GATE_SQL = "WITH" + STAGED_SQL + """,
c AS (SELECT COUNT(*) FILTER (WHERE total_weight_kg < 45) AS n_below_min,
             COUNT(*) FILTER (WHERE total_weight_kg > 600) AS n_above_max FROM staged)
SELECT n_below_min, n_above_max, n_below_min = 0 AND n_above_max = 0 AS passed FROM c"""


def alert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert rows the gate writes for each broken rule, for a fixed run id."""
    report = quality.range_report(staged(spark, base_dir))
    return quality.alert_records(report, "specflow", "manual__2026-03-01T00:00:00", "check_stage")


def conform_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized records in the warehouse's 43 columns, types and order."""
    return conform(staged(spark, base_dir))


CONFORM_TO_TABLE_SQL = "WITH" + STAGED_SQL + f" SELECT {_TARGET} FROM staged"


def even_sorted_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loadable rows written in the table layout (even shares sorted by year), read back."""
    uri = fresh_dir(spark, "layout")
    spread_evenly(loadable(staged(spark, base_dir))).write.parquet(uri)
    return spark.read.parquet(uri)


EVEN_SORTED_LAYOUT_SQL = "WITH" + STAGED_SQL + f"""
SELECT {_TARGET} FROM staged WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND type IS NOT NULL"""


def jsonl_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized records written as JSON Lines (null fields left out) and read back typed."""
    uri = fresh_dir(spark, "jsonl")
    write_jsonl(staged(spark, base_dir), uri)
    return read_jsonl(spark, uri, STAGED_SCHEMA)


JSONL_SCAN_SQL = NORMALIZE_RECORDS_SQL


def drop_empty_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable responses that hold at least one record, with their record count."""
    facts = distinct_responses(response_log(spark, base_dir), [
        "response_id", is_usable("status", "body", null_ok=False).alias("ok"),
        array_length("body").alias("n_records")])
    return facts.where(F.col("ok") & (F.col("n_records") > 0)).select("response_id", "n_records")


DROP_EMPTY_RESPONSES_SQL = "WITH" + DISTINCT_LOG_SQL + """
SELECT response_id, json_array_length(trim(body))::INTEGER AS n_records FROM klog
WHERE status = 200 AND is_array AND json_array_length(trim(body)) > 0"""


def _body_lines(spark: SparkSession, base_dir: str) -> str:
    arrays = response_log(spark, base_dir).where(is_usable("status", "body", null_ok=False))
    uri = fresh_dir(spark, "bodies")
    write_json_documents(distinct_responses(arrays, ["response_id", "body"]), "body", uri)
    return uri


def json_array_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable bodies stored one JSON array per line, read back one row per record."""
    return read_json_array_lines(spark, _body_lines(spark, base_dir), RAW_RECORD_SCHEMA)


_ELEMENT_FIELDS = ", ".join(f"json_extract_string(elem, '$.{f}') AS {f}" for f in RAW_FIELDS)

JSON_ARRAY_SCAN_SQL = "WITH" + DISTINCT_LOG_SQL + "," + USABLE_ELEMENTS_SQL + f" SELECT {_ELEMENT_FIELDS} FROM e"


def infer_record_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of usable bodies read with an inferred schema: the union of their keys,
    in name order, every value as text."""
    return read_json_array_lines(spark, _body_lines(spark, base_dir))


INFER_RECORD_SCHEMA_SQL = "WITH" + DISTINCT_LOG_SQL + "," + USABLE_ELEMENTS_SQL + " SELECT " + ", ".join(
    f"json_extract_string(elem, '$.{f}') AS {f}" for f in sorted(RAW_FIELDS)) + " FROM e"


def raw_snapshot_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The untransformed snapshot committed as JSON (with a completion marker) and read
    back with its declared schema: the stored copy equals the input."""
    uri = fresh_dir(spark, "raw-snapshot")
    write_snapshot(records(spark, base_dir), uri)
    if not snapshot_committed(spark, uri):
        raise RuntimeError(f"snapshot at {uri} has no completion marker")
    schema = T.StructType([T.StructField("rec_id", T.LongType(), True), *RAW_RECORD_SCHEMA.fields])
    return read_jsonl(spark, uri, schema)


RAW_SNAPSHOT_SINK_SQL = "SELECT * FROM spec_records"


ALERT_RECORDS_SQL = "WITH" + STAGED_SQL + """,
rules AS (SELECT * FROM (VALUES ('below_min', 45.0::DOUBLE), ('above_max', 600.0::DOUBLE)) t(rule, "limit")),
bad AS (SELECT CASE WHEN total_weight_kg < 45 THEN 'below_min' ELSE 'above_max' END AS rule, total_weight_kg AS v
        FROM staged WHERE total_weight_kg < 45 OR total_weight_kg > 600),
ranked AS (SELECT rule, v, row_number() OVER (PARTITION BY rule ORDER BY v) AS rn FROM bad),
c AS (SELECT rule, COUNT(*) AS n FROM bad GROUP BY rule),
smp AS (SELECT rule, string_agg(v::VARCHAR, ', ' ORDER BY v) AS vals FROM ranked WHERE rn <= 10 GROUP BY rule)
SELECT 'specflow' AS pipeline, 'manual__2026-03-01T00:00:00' AS run_id, 'check_stage' AS task, r.rule,
       r."limit" AS threshold, c.n AS n_rows,
       printf('[%s] run %s, task %s: %s %s broken (limit %s)', 'specflow', 'manual__2026-03-01T00:00:00',
              'check_stage', 'total_weight_kg', r.rule, r."limit"::VARCHAR) AS subject,
       printf('%d rows break %s (limit %s). Smallest values: %s', c.n, r.rule, r."limit"::VARCHAR, smp.vals) AS body
FROM rules r JOIN c USING (rule) JOIN smp USING (rule)
"""
