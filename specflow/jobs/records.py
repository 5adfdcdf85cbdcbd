"""Jobs over the raw snapshot (``spec_records``): checks, profiles and models.

Each job is ``(spark, base_dir) -> DataFrame``. The ``*_SQL`` constants state in DuckDB
SQL what the matching job returns, over views named like the tables; the test suite
compares the two.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.functions.keys import make_key
from specflow.functions.udf import apply_udf
from specflow.jobs.common import STAGED_SQL, range_rules, records, staged
from specflow.operators import compare, model, profile, quality
from specflow.operators.normalize import derive_measure_columns as derive_measures
from specflow.plans.load import quarantine_load as quarantine_load_plan
from specflow.plans.stage import check_stage as check_stage_plan
from specflow.plans.stage import read_stage, transform_stage as transform_stage_plan
from specflow.schema import RAW_FIELDS
from specflow.sources.scratch import fresh_dir, materialize
from specflow.sources.warehouse import CatalogTable


# ---------------------------------------------------------------- range checks

def weight_range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose total weight lies outside 45–600 kg, with the broken rule."""
    bad = quality.range_violations(staged(spark, base_dir), quality.TOTAL_WEIGHT_RULE)
    return bad.select("rec_id", "make", "model", "year", "total_weight_kg", "rule")


WEIGHT_RANGE_VIOLATIONS_SQL = "WITH" + STAGED_SQL + """
SELECT rec_id, make, model, year, total_weight_kg,
       CASE WHEN total_weight_kg < 45 THEN 'below_min' ELSE 'above_max' END AS rule
FROM staged WHERE total_weight_kg < 45 OR total_weight_kg > 600
"""


def violation_counts_by_make_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-range total weights per make key and model year (null keys are groups)."""
    s = staged(spark, base_dir)
    rule = quality.TOTAL_WEIGHT_RULE
    return s.groupBy(make_key("make").alias("make_key"), "year").agg(
        F.count("*").alias("n_records"), F.count("total_weight_kg").alias("n_weighted"),
        F.count_if(rule.below()).alias("n_below_min"), F.count_if(rule.above()).alias("n_above_max"))


VIOLATION_COUNTS_BY_MAKE_YEAR_SQL = "WITH" + STAGED_SQL + """
SELECT lower(trim(make)) AS make_key, year, COUNT(*) AS n_records, COUNT(total_weight_kg) AS n_weighted,
       COUNT(*) FILTER (WHERE total_weight_kg < 45) AS n_below_min,
       COUNT(*) FILTER (WHERE total_weight_kg > 600) AS n_above_max
FROM staged GROUP BY 1, 2
"""


def check_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range report of the total-weight gate: one row per rule with count and sample.

    The gate runs as in the load job: alerts go to a fresh folder before a broken rule raises its
    typed error, which ends here, so that the report can say what failed.
    """
    report = materialize(check_stage_plan(staged(spark, base_dir), raise_on_failure=False).coalesce(1), "stage-report")
    with suppress(quality.RangeCheckError):
        quality.enforce(report, f"{fresh_dir(spark, 'check-stage')}/alerts", "specflow", "manual", "check_stage")
    return report


CHECK_STAGE_SQL = "WITH" + STAGED_SQL + """,
rules AS (SELECT * FROM (VALUES ('below_min', 45.0::DOUBLE, 0), ('above_max', 600.0::DOUBLE, 1)) t(rule, "limit", ord)),
bad AS (SELECT CASE WHEN total_weight_kg < 45 THEN 'below_min' ELSE 'above_max' END AS rule, total_weight_kg AS v
        FROM staged WHERE total_weight_kg < 45 OR total_weight_kg > 600),
ranked AS (SELECT rule, v, row_number() OVER (PARTITION BY rule ORDER BY v) AS rn FROM bad)
SELECT r.rule, r."limit", COALESCE(c.n, 0)::BIGINT AS n_rows, COALESCE(c.n, 0) = 0 AS passed,
       COALESCE(s.sample, []::DOUBLE[]) AS sample
FROM rules r
LEFT JOIN (SELECT rule, COUNT(*) AS n FROM bad GROUP BY rule) c USING (rule)
LEFT JOIN (SELECT rule, list(v ORDER BY v) AS sample FROM ranked WHERE rn <= 10 GROUP BY rule) s USING (rule)
"""


def rule_table_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule of the rule table checked against the normalized snapshot in one scan.

    Alerts for failed rules go to a fresh folder before the typed error is raised, which ends here.
    """
    report = materialize(quality.rule_table_report(staged(spark, base_dir), range_rules(spark, base_dir)), "rule-report")
    with suppress(quality.RangeCheckError):
        quality.enforce_rule_table(report, f"{fresh_dir(spark, 'rule-table')}/alerts", "specflow", "manual")
    return report


RULE_TABLE_GATE_SQL = "WITH" + STAGED_SQL + """,
long AS (SELECT 'year' AS column_name, year::DOUBLE AS v FROM staged
         UNION ALL SELECT 'dry_weight_kg', dry_weight_kg FROM staged
         UNION ALL SELECT 'total_weight_kg', total_weight_kg FROM staged)
SELECT r.rule_id, r.column_name, r.lo, r.hi, r.lo <= r.hi AS valid,
  CASE WHEN r.lo <= r.hi THEN (SELECT COUNT(*) FROM long l WHERE l.column_name = r.column_name AND l.v < r.lo) END AS n_below,
  CASE WHEN r.lo <= r.hi THEN (SELECT COUNT(*) FROM long l WHERE l.column_name = r.column_name AND l.v > r.hi) END AS n_above,
  r.lo <= r.hi AND (SELECT COUNT(*) FROM long l WHERE l.column_name = r.column_name AND (l.v < r.lo OR l.v > r.hi)) = 0 AS passed
FROM range_rules r
"""


def not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records lacking make, model, year or type, naming what is missing."""
    return quality.not_null_violations(staged(spark, base_dir))


NOT_NULL_VIOLATIONS_SQL = "WITH" + STAGED_SQL + """
SELECT rec_id, list_filter([CASE WHEN make IS NULL THEN 'make' END, CASE WHEN model IS NULL THEN 'model' END,
                            CASE WHEN year IS NULL THEN 'year' END, CASE WHEN type IS NULL THEN 'type' END],
                           lambda x: x IS NOT NULL) AS missing
FROM staged WHERE make IS NULL OR model IS NULL OR year IS NULL OR type IS NULL
"""


def dry_exceeds_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose parsed dry weight exceeds their parsed total weight."""
    return quality.dry_exceeds_total(staged(spark, base_dir))


DRY_EXCEEDS_TOTAL_SQL = "WITH" + STAGED_SQL + """
SELECT rec_id, make, model, dry_weight_kg, total_weight_kg, dry_weight_kg - total_weight_kg AS excess_kg
FROM staged WHERE dry_weight_kg > total_weight_kg
"""


def malformed_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present but unparseable values of year and both weights, with examples."""
    return quality.malformed_value_report(records(spark, base_dir))


MALFORMED_VALUE_REPORT_SQL = "WITH" + STAGED_SQL + """,
long AS (SELECT 'year' AS column_name, r.year AS text, s.year IS NULL AS bad FROM spec_records r JOIN staged s USING (rec_id)
         UNION ALL SELECT 'dry_weight', r.dry_weight, s.dry_weight_kg IS NULL FROM spec_records r JOIN staged s USING (rec_id)
         UNION ALL SELECT 'total_weight', r.total_weight, s.total_weight_kg IS NULL FROM spec_records r JOIN staged s USING (rec_id)),
present AS (SELECT * FROM long WHERE text IS NOT NULL AND text <> '')
SELECT c.column_name, COUNT(p.text) AS n_present, COUNT(*) FILTER (WHERE p.bad) AS n_malformed,
       COALESCE((SELECT list(t ORDER BY t) FROM (SELECT DISTINCT text AS t FROM present q
                 WHERE q.column_name = c.column_name AND q.bad ORDER BY t LIMIT 5)), []::VARCHAR[]) AS examples
FROM (VALUES ('year'), ('dry_weight'), ('total_weight')) c(column_name)
LEFT JOIN present p USING (column_name)
GROUP BY c.column_name
"""


def quarantine_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per record: loaded, or quarantined with its reasons.

    Runs the load for real: passing rows replace a fresh table's rows and the others
    are written, as they arrived, to a quarantine folder next to it, with the counts per reason.
    """
    root = fresh_dir(spark, "quarantine-load")
    table = CatalogTable(spark, f"specflow_quarantine_{root.rsplit('-', 1)[-1]}", f"{root}/table")
    quarantine_load_plan(records(spark, base_dir), table, f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine/_verdicts").select("rec_id", "status", "reasons")


QUARANTINE_LOAD_SQL = "WITH" + STAGED_SQL + """,
r AS (SELECT rec_id, list_filter([
        CASE WHEN make IS NULL OR model IS NULL OR year IS NULL OR type IS NULL THEN 'missing_required' END,
        CASE WHEN total_weight_kg < 45 THEN 'below_min' END,
        CASE WHEN total_weight_kg > 600 THEN 'above_max' END,
        CASE WHEN total_weight IS NOT NULL AND total_weight <> '' AND total_weight_kg IS NULL
             THEN 'malformed_total_weight' END], lambda x: x IS NOT NULL) AS reasons FROM staged)
SELECT rec_id, CASE WHEN len(reasons) > 0 THEN 'quarantined' ELSE 'loaded' END AS status, reasons FROM r
"""


# ---------------------------------------------------------------- transform

def transform_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalize the snapshot, write it as staged JSON Lines, and read it back typed."""
    uri = fresh_dir(spark, "stage")
    transform_stage_plan(records(spark, base_dir), uri)
    return read_stage(spark, uri)


TRANSFORM_STAGE_SQL = "WITH" + STAGED_SQL + " SELECT * FROM staged"


def derive_measure_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns, in their primary unit, for the unit-bearing attributes."""
    return derive_measures(records(spark, base_dir))


def _measure_sql(src: str, unit: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract(split_part({src}, ' {unit}', 1), "
            r"'^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)")


DERIVE_MEASURE_COLUMNS_SQL = "SELECT rec_id, " + ", ".join(
    f"{_measure_sql(src, unit)} AS {out}" for src, unit, out in
    (("displacement", "ccm", "displacement_ccm"), ("fuel_capacity", "litres", "fuel_capacity_l"),
     ("seat_height", "mm", "seat_height_mm"), ("wheelbase", "mm", "wheelbase_mm"),
     ("ground_clearance", "mm", "ground_clearance_mm"), ("top_speed", "km/h", "top_speed_kmh"),
     ("power", "HP", "power_hp"), ("torque", "Nm", "torque_nm"))
) + " FROM spec_records"


def scalar_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user function applied to chosen columns, seeing nulls.

    The example function measures text length in characters and maps a missing value
    to -1, so the result shows that nulls reach the function.
    """
    def text_length(value: str | None) -> int:
        return -1 if value is None else len(value)

    r = records(spark, base_dir).select("rec_id", "make", "model", "engine")
    return apply_udf(r, text_length, T.IntegerType(), ["make", "model", "engine"], suffix="_chars")


# ---------------------------------------------------------------- profiles

def weight_stats_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type: records, weighted records and min/max/mean/stddev of total weight."""
    return profile.weight_stats_by_type(staged(spark, base_dir))


WEIGHT_STATS_BY_TYPE_SQL = "WITH" + STAGED_SQL + """
SELECT NULLIF(lower(trim(type)), '') AS type_key, COUNT(*) AS n_records, COUNT(total_weight_kg) AS n_weighted,
       MIN(total_weight_kg) AS min_kg, MAX(total_weight_kg) AS max_kg, AVG(total_weight_kg) AS avg_kg,
       STDDEV_SAMP(total_weight_kg) AS stddev_kg
FROM staged GROUP BY 1
"""


def top_makes_by_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten makes with the most records, ties by name, with their share."""
    return profile.top_makes_by_records(records(spark, base_dir), 10)


TOP_MAKES_BY_RECORDS_SQL = """
WITH k AS (SELECT lower(trim(make)) AS make_key FROM spec_records WHERE make IS NOT NULL),
c AS (SELECT make_key, COUNT(*) AS n_records FROM k GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, make_key) AS INTEGER) AS rank, make_key, n_records,
       n_records / (SELECT COUNT(*) FROM k) AS share
FROM c ORDER BY n_records DESC, make_key LIMIT 10
"""


def heaviest_per_make_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per make and model year, every record at the heaviest valid total weight."""
    return profile.heaviest_per_make_year(staged(spark, base_dir))


HEAVIEST_PER_MAKE_YEAR_SQL = "WITH" + STAGED_SQL + """,
v AS (SELECT lower(trim(make)) AS make_key, year, rec_id, model, total_weight_kg FROM staged
      WHERE make IS NOT NULL AND year IS NOT NULL AND total_weight_kg BETWEEN 45 AND 600)
SELECT make_key, year, rec_id, model, total_weight_kg FROM v
WHERE total_weight_kg = (SELECT MAX(total_weight_kg) FROM v v2 WHERE v2.make_key = v.make_key AND v2.year = v.year)
"""


def model_year_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per make and model, the runs of consecutive model years it is listed in."""
    return profile.model_year_runs(staged(spark, base_dir))


MODEL_YEAR_RUNS_SQL = "WITH" + STAGED_SQL + """,
y AS (SELECT lower(trim(make)) AS make_key, trim(model) AS model_key, year, COUNT(*) AS n FROM staged
      WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT *, year - row_number() OVER (PARTITION BY make_key, model_key ORDER BY year) AS grp FROM y)
SELECT make_key, model_key, MIN(year) AS first_year, MAX(year) AS last_year,
       CAST(MAX(year) - MIN(year) + 1 AS INTEGER) AS n_years, SUM(n)::BIGINT AS n_records
FROM g GROUP BY make_key, model_key, grp
"""


def year_over_year_weight_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, how its mean total weight changes from one listed year to the next."""
    return profile.year_over_year_weight_change(staged(spark, base_dir))


YEAR_OVER_YEAR_WEIGHT_CHANGE_SQL = "WITH" + STAGED_SQL + """,
a AS (SELECT lower(trim(make)) AS make_key, trim(model) AS model_key, year, AVG(total_weight_kg) AS avg_kg
      FROM staged WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND total_weight_kg IS NOT NULL
      GROUP BY 1, 2, 3),
p AS (SELECT *, lag(year) OVER w AS prev_year, lag(avg_kg) OVER w AS prev_avg_kg FROM a
      WINDOW w AS (PARTITION BY make_key, model_key ORDER BY year))
SELECT make_key, model_key, year, prev_year, avg_kg, prev_avg_kg, avg_kg - prev_avg_kg AS change_kg
FROM p WHERE prev_year IS NOT NULL
"""


def weight_outliers_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records more than five median absolute deviations from their type's median weight."""
    return profile.weight_outliers_by_type(staged(spark, base_dir))


WEIGHT_OUTLIERS_BY_TYPE_SQL = "WITH" + STAGED_SQL + """,
b AS (SELECT rec_id, NULLIF(lower(trim(type)), '') AS type_key, total_weight_kg FROM staged),
v AS (SELECT * FROM b WHERE type_key IS NOT NULL AND total_weight_kg IS NOT NULL),
m AS (SELECT type_key, median(total_weight_kg) AS med_kg FROM v GROUP BY 1),
d AS (SELECT v.*, m.med_kg, abs(total_weight_kg - med_kg) AS dev FROM v JOIN m USING (type_key)),
md AS (SELECT type_key, median(dev) AS mad_kg FROM d GROUP BY 1)
SELECT rec_id, type_key, total_weight_kg, med_kg, mad_kg, dev / mad_kg AS score
FROM d JOIN md USING (type_key) WHERE mad_kg > 0 AND dev / mad_kg > 5
"""


def type_mix_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each type among the records of each model year."""
    return profile.type_mix_by_year(staged(spark, base_dir))


TYPE_MIX_BY_YEAR_SQL = "WITH" + STAGED_SQL + """,
c AS (SELECT year, NULLIF(lower(trim(type)), '') AS type_key, COUNT(*) AS n_records FROM staged
      WHERE year IS NOT NULL AND NULLIF(lower(trim(type)), '') IS NOT NULL GROUP BY 1, 2)
SELECT year, type_key, n_records, n_records / SUM(n_records) OVER (PARTITION BY year) AS share FROM c
"""


def power_to_weight_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 records with the highest horsepower per kilogram."""
    return profile.power_to_weight_ranking(staged(spark, base_dir), 100)


POWER_TO_WEIGHT_RANKING_SQL = "WITH" + STAGED_SQL + f""",
r AS (SELECT rec_id, make, model, {_measure_sql('power', 'HP')} AS power_hp, total_weight_kg FROM staged),
q AS (SELECT *, power_hp / total_weight_kg AS hp_per_kg FROM r
      WHERE power_hp IS NOT NULL AND total_weight_kg IS NOT NULL AND total_weight_kg > 0)
SELECT CAST(row_number() OVER (ORDER BY hp_per_kg DESC, rec_id) AS INTEGER) AS rank, rec_id, make, model,
       power_hp, total_weight_kg, hp_per_kg
FROM q ORDER BY hp_per_kg DESC, rec_id LIMIT 100
"""


def attribute_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw field: null, blank and filled values and the filled share."""
    return quality.attribute_fill_rates(records(spark, base_dir).drop("rec_id"))


def records_pivot_make_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per make with a record count per model year 2015 to 2022."""
    return profile.records_pivot_make_by_year(staged(spark, base_dir))


RECORDS_PIVOT_MAKE_BY_YEAR_SQL = "WITH" + STAGED_SQL + """
SELECT lower(trim(make)) AS make_key, """ + ", ".join(
    f"COUNT(*) FILTER (WHERE year = {y}) AS y{y}" for y in range(2015, 2023)
) + """, COUNT(*) FILTER (WHERE year IS NULL OR year NOT BETWEEN 2015 AND 2022) AS other_years
FROM staged WHERE make IS NOT NULL GROUP BY 1
"""


def weight_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text formats of both weight columns, to see which spellings the parser meets."""
    return quality.weight_format_profile(records(spark, base_dir))


WEIGHT_FORMAT_PROFILE_SQL = r"""
WITH long AS (SELECT 'total_weight' AS column_name, total_weight AS value FROM spec_records
              UNION ALL SELECT 'dry_weight', dry_weight FROM spec_records),
f AS (SELECT column_name, value, CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'empty'
        WHEN regexp_full_match(value, '\d+(\.\d+)? kg \(\d+(\.\d+)? pounds\)') THEN 'kg_pounds'
        WHEN regexp_full_match(value, '\d+(\.\d+)? kg') THEN 'kg'
        WHEN regexp_full_match(value, '\d+(\.\d+)?') THEN 'number' ELSE 'other' END AS format FROM long)
SELECT column_name, format, COUNT(*) AS n_values, MIN(value) AS example FROM f GROUP BY 1, 2
"""


# ---------------------------------------------------------------- duplicates

def duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of records identical in all 41 fields, with their ids."""
    return compare.duplicate_records(records(spark, base_dir))


def dedupe_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot without exact duplicates, keeping the lowest id of each group."""
    return compare.dedupe_snapshot(records(spark, base_dir))


# ---------------------------------------------------------------- approximate

def approx_weight_quantiles_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of total weight per type."""
    return profile.approx_weight_quantiles_by_type(staged(spark, base_dir))


def approx_distinct_models_per_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct models per make."""
    return profile.approx_distinct_models_per_make(records(spark, base_dir))


def approx_heavy_makes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Makes holding at least 5% of the records, found with a bounded-memory sketch."""
    return profile.approx_heavy_makes(records(spark, base_dir))


# ---------------------------------------------------------------- models

def total_weight_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of total weight against dry weight, for imputing totals."""
    return model.total_weight_fit(staged(spark, base_dir))


TOTAL_WEIGHT_FIT_SQL = "WITH" + STAGED_SQL + """,
f AS (SELECT * FROM staged WHERE dry_weight_kg IS NOT NULL AND total_weight_kg BETWEEN 45 AND 600
      AND dry_weight_kg > 0 AND dry_weight_kg <= total_weight_kg)
SELECT COUNT(*) AS n_rows, regr_slope(total_weight_kg, dry_weight_kg) AS slope,
       regr_intercept(total_weight_kg, dry_weight_kg) AS intercept,
       CASE WHEN regr_slope(total_weight_kg, dry_weight_kg) IS NOT NULL
            THEN regr_r2(total_weight_kg, dry_weight_kg) END AS r2
FROM f
"""


def impute_total_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated total weight, from the fitted line, for records that lack one."""
    s = staged(spark, base_dir)
    return model.impute_total_weight(s, model.total_weight_fit(s))


IMPUTE_TOTAL_WEIGHT_SQL = "WITH" + STAGED_SQL + """,
f AS (SELECT * FROM staged WHERE dry_weight_kg IS NOT NULL AND total_weight_kg BETWEEN 45 AND 600
      AND dry_weight_kg > 0 AND dry_weight_kg <= total_weight_kg),
l AS (SELECT regr_slope(total_weight_kg, dry_weight_kg) AS slope,
             regr_intercept(total_weight_kg, dry_weight_kg) AS intercept FROM f)
SELECT rec_id, dry_weight_kg, intercept + slope * dry_weight_kg AS total_weight_kg_est
FROM staged, l WHERE total_weight_kg IS NULL AND dry_weight_kg > 0
"""


def total_weight_fit_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error of the dry-to-total weight line, to judge whether imputed totals are usable."""
    return model.total_weight_fit_error(staged(spark, base_dir))


def type_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted type for records whose type is missing or blank."""
    return model.type_classifier(staged(spark, base_dir))


def type_classifier_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the type classifier against guessing the commonest type."""
    return model.type_classifier_accuracy(staged(spark, base_dir))


ATTRIBUTE_FILL_RATES_SQL = "WITH n AS (SELECT COUNT(*) AS rows FROM spec_records)\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, COUNT(*) FILTER (WHERE {f} IS NULL) AS n_null, "
    f"COUNT(*) FILTER (WHERE trim({f}) = '') AS n_blank, "
    f"COUNT(*) FILTER (WHERE {f} IS NOT NULL AND trim({f}) <> '') AS n_filled, "
    f"COUNT(*) FILTER (WHERE {f} IS NOT NULL AND trim({f}) <> '') / ANY_VALUE(n.rows) AS fill_rate "
    f"FROM spec_records, n" for f in RAW_FIELDS)

_RAW_COLS = ", ".join(RAW_FIELDS)

DUPLICATE_RECORDS_SQL = f"""
SELECT MIN(rec_id) AS first_rec_id, COUNT(*) AS n_copies, list(rec_id ORDER BY rec_id) AS rec_ids
FROM spec_records GROUP BY {_RAW_COLS} HAVING COUNT(*) > 1
"""

DEDUPE_SNAPSHOT_SQL = f"SELECT MIN(rec_id) AS rec_id, {_RAW_COLS} FROM spec_records GROUP BY ALL"


SCALAR_UDF_SQL = """
SELECT rec_id, make, model, engine, COALESCE(length(make), -1) AS make_chars,
       COALESCE(length(model), -1) AS model_chars, COALESCE(length(engine), -1) AS engine_chars
FROM spec_records
"""
