"""Jobs comparing the snapshot with the warehouse table's current rows.

Each job is ``(spark, base_dir) -> DataFrame`` and reads ``spec_target`` as the table's
rows. ``*_SQL`` constants state in DuckDB SQL what the matching job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specflow.jobs.common import STAGED_SQL, staged, target
from specflow.operators import compare, merge
from specflow.schema import TARGET_COLUMNS


def staged_vs_target_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows held more often by the normalized snapshot ('added') or the table ('removed')."""
    return compare.multiset_diff(staged(spark, base_dir), target(spark, base_dir))


_COLS = ", ".join(TARGET_COLUMNS)

STAGED_VS_TARGET_DIFF_SQL = "WITH" + STAGED_SQL + f""",
t AS (SELECT {_COLS}, 1 AS a, 0 AS b FROM staged UNION ALL SELECT {_COLS}, 0, 1 FROM spec_target),
c AS (SELECT {_COLS}, SUM(a) AS a, SUM(b) AS b FROM t GROUP BY ALL)
SELECT {_COLS}, CASE WHEN a > b THEN 'added' ELSE 'removed' END AS side, abs(a - b)::BIGINT AS n
FROM c WHERE a <> b
"""


def new_models_since_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """(make, model, year) keys of the snapshot that the table lacks."""
    return compare.new_models(staged(spark, base_dir), target(spark, base_dir))


NEW_MODELS_SINCE_LOAD_SQL = "WITH" + STAGED_SQL + """,
s AS (SELECT lower(trim(make)) AS make_key, trim(model) AS model_key, year, COUNT(*) AS n_records FROM staged
      WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM spec_target t WHERE lower(trim(t.make)) = s.make_key
                                  AND trim(t.model) = s.model_key AND t.year = s.year)
"""


def changed_attributes_since_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """For models held once on each side, the columns whose value changed."""
    return compare.changed_attributes(staged(spark, base_dir), target(spark, base_dir))


_COMPARED = [c for c in TARGET_COLUMNS if c not in ("make", "model", "year")]

CHANGED_ATTRIBUTES_SINCE_LOAD_SQL = "WITH" + STAGED_SQL + """,
s AS (SELECT lower(trim(make)) AS make_key, trim(model) AS model_key, * FROM staged
      WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL),
t AS (SELECT lower(trim(make)) AS make_key, trim(model) AS model_key, * FROM spec_target),
s1 AS (SELECT * FROM s QUALIFY COUNT(*) OVER (PARTITION BY make_key, model_key, year) = 1),
t1 AS (SELECT * FROM t QUALIFY COUNT(*) OVER (PARTITION BY make_key, model_key, year) = 1),
j AS (SELECT s1.make_key, s1.model_key, s1.year, list_filter([""" + ", ".join(
    f"CASE WHEN s1.{c} IS DISTINCT FROM t1.{c} THEN '{c}' END" for c in _COMPARED
) + """], lambda x: x IS NOT NULL) AS changed
      FROM s1 JOIN t1 ON s1.make_key = t1.make_key AND s1.model_key = t1.model_key AND s1.year = t1.year)
SELECT * FROM j WHERE len(changed) > 0
"""


def replace_make_year_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table after replacing the (make, year) slices that the snapshot holds."""
    return merge.replace_slices(target(spark, base_dir), staged(spark, base_dir))


REPLACE_MAKE_YEAR_PARTITIONS_SQL = "WITH" + STAGED_SQL + f""",
n AS (SELECT {_COLS} FROM staged WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND type IS NOT NULL)
SELECT {_COLS} FROM spec_target t WHERE NOT EXISTS (
  SELECT 1 FROM n WHERE lower(trim(n.make)) = lower(trim(t.make)) AND n.year = t.year)
UNION ALL SELECT * FROM n
"""


def upsert_by_model_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table after upserting the snapshot keyed by (make, model, year)."""
    return merge.upsert_by_model_year(target(spark, base_dir), staged(spark, base_dir))


UPSERT_TARGET_BY_MODEL_YEAR_SQL = "WITH" + STAGED_SQL + f""",
n AS (SELECT {_COLS} FROM staged WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND type IS NOT NULL)
SELECT {_COLS} FROM spec_target t WHERE NOT EXISTS (
  SELECT 1 FROM n WHERE lower(trim(n.make)) = lower(trim(t.make)) AND trim(n.model) = trim(t.model) AND n.year = t.year)
UNION ALL SELECT * FROM n
"""

LOAD_TARGET_SQL = "WITH" + STAGED_SQL + f"""
SELECT {_COLS} FROM staged WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND type IS NOT NULL
"""
