"""Jobs over specification records as a catalogue of models.

Each job is ``(spark, base_dir) -> DataFrame``. ``*_SQL`` constants state in DuckDB SQL what the
matching job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specflow.jobs.common import STAGED_SQL, catalogue, records
from specflow.operators import catalogue as ops
from specflow.schema import ATTRIBUTE_FIELDS


def unit_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed measurements whose metric and imperial values disagree beyond rounding."""
    return ops.unit_mismatches(catalogue(spark, base_dir))


UNIT_MISMATCH_REPORT_SQL = f"""
WITH v AS (UNPIVOT (SELECT listing_id, {", ".join(ATTRIBUTE_FIELDS)} FROM spec_catalog)
           ON {", ".join(ATTRIBUTE_FIELDS)} INTO NAME column_name VALUE value),
m AS (SELECT *, regexp_extract(trim(value), '^([0-9]+(\\.([0-9]+))?) ([a-z/]+) \\(([0-9]+(\\.([0-9]+))?) ([A-Za-z ]+)\\)$',
                               ['a', 'ap', 'ad', 'u', 'b', 'bp', 'bd', 'w']) AS t FROM v),
f(u, w, f) AS (VALUES ('kg', 'pounds', 2.20462), ('mm', 'inches', 0.03937), ('ccm', 'cubic inches', 0.061024),
                      ('litres', 'US gallons', 0.264172), ('km/h', 'mph', 0.621371)),
n AS (SELECT listing_id, column_name, value, t.a::DECIMAL(14, 4) AS a, t.b::DECIMAL(14, 4) AS b, f::DECIMAL(7, 6) AS f,
             ('0.' || repeat('0', len(t.ad)) || '5')::DECIMAL(8, 6) AS ha, ('0.' || repeat('0', len(t.bd)) || '5')::DECIMAL(8, 6) AS hb
      FROM m JOIN f ON f.u = t.u AND f.w = t.w)
SELECT listing_id, column_name, value, a::DOUBLE AS metric, b::DOUBLE AS imperial, (a * f)::DOUBLE AS expected_imperial
FROM n WHERE abs(b - a * f) > ha * f + hb
"""


def model_spec_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sheet per make, model and year with the commonest value of each attribute."""
    return ops.model_spec_sheets(records(spark, base_dir))


_FIELDS = ("type", *ATTRIBUTE_FIELDS)

MODEL_SPEC_SHEETS_SQL = "WITH" + STAGED_SQL + """,
v AS (SELECT lower(trim(make)) AS make_key, trim(model) AS model_key, year, """ + ", ".join(
    f"NULLIF(trim({f}), '') AS {f}" for f in _FIELDS) + """ FROM staged
      WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL),
h AS (SELECT make_key, model_key, year, COUNT(*) AS n_records, """ + ", ".join(f"histogram({f}) AS {f}" for f in _FIELDS) + """
      FROM v GROUP BY ALL)
SELECT make_key, model_key, year, n_records, list_filter([""" + ", ".join(
    f"CASE WHEN cardinality({f}) > 1 THEN '{f}' END" for f in _FIELDS) + "], lambda c: c IS NOT NULL) AS conflicts, " + ", ".join(
    f"list_sort(list_transform(map_entries({f}), lambda e: {{'n': -e.value::BIGINT, 'v': e.key}}))[1].v AS {f}" for f in _FIELDS) + " FROM h"


def complete_spec_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model's sheet with its gaps filled from the nearest other model year."""
    return ops.complete_spec_sheets(ops.model_spec_sheets(records(spark, base_dir)))


# For each field, the sheets of the model that hold it, nearest year first.
COMPLETE_SPEC_SHEETS_SQL = f"""
WITH sheets AS MATERIALIZED ({MODEL_SPEC_SHEETS_SQL}),
near AS (SELECT s.make_key, s.model_key, s.year, """ + ", ".join(
    f"CASE WHEN any_value(s.{f}) IS NULL THEN arg_min({{'y': o.year, 'v': o.{f}}}, abs(o.year::BIGINT - s.year) * 2 + (o.year > s.year)::INT) "
    f"FILTER (WHERE o.{f} IS NOT NULL) END AS {f}_c, any_value(s.{f}) AS {f}" for f in _FIELDS) + """
  FROM sheets s JOIN sheets o USING (make_key, model_key) GROUP BY ALL)
SELECT make_key, model_key, year, list_filter([""" + ", ".join(f"CASE WHEN {f}_c IS NOT NULL THEN '{f}' END" for f in _FIELDS) + """], lambda c: c IS NOT NULL) AS filled,
  list_filter([""" + ", ".join(f"{f}_c.y" for f in _FIELDS) + "], lambda c: c IS NOT NULL) AS filled_from, " + ", ".join(
    f"COALESCE({f}, {f}_c.v) AS {f}" for f in _FIELDS) + " FROM near"


def mislabelled_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type that each listing's measurements suggest, marked where it differs from the stated one."""
    return ops.mislabelled_types(catalogue(spark, base_dir))
