"""Jobs over answers that the API returned in pages.

Each job is ``(spark, base_dir) -> DataFrame`` and reads ``api_pages``. ``*_SQL`` constants state
in DuckDB SQL what the matching job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specflow.jobs.common import response_pages
from specflow.operators import pages as ops
from specflow.plans.extract import extract_paged_snapshot as extract_plan
from specflow.schema import RAW_FIELDS
from specflow.sources.scratch import fresh_dir

# DuckDB SQL: the pages ``a`` of complete answers and their records ``e``.
ANSWERS_SQL = """
p AS (SELECT *, lower(trim(make)) AS make_key, CASE WHEN status = 200 AND json_valid(trim(body)) THEN
        CASE json_type(trim(body)) WHEN 'ARRAY' THEN json_array_length(trim(body)) WHEN 'NULL' THEN 0 END END::BIGINT AS n
      FROM api_pages),
u AS (SELECT DISTINCT ON (run_id, make_key, year, page_offset) * FROM p
      WHERE n IS NOT NULL AND page_offset >= 0 AND page_offset % 30 = 0
      ORDER BY run_id, make_key, year, page_offset, fetched_at DESC, page_id DESC),
s AS (SELECT run_id, make_key, year, MIN(page_offset) AS last_offset FROM u WHERE n < 30 GROUP BY ALL),
c AS (SELECT * FROM u JOIN s USING (run_id, make_key, year) WHERE page_offset <= last_offset
      QUALIFY COUNT(*) OVER (PARTITION BY run_id, make_key, year) = last_offset // 30 + 1),
a AS (SELECT *, SUM(n) OVER w - n AS n_before, first_value(fetched_at) OVER w AS answered_at,
             first_value(page_id) OVER w AS answer_id FROM c
      WINDOW w AS (PARTITION BY run_id, make_key, year ORDER BY page_offset)),
e AS (SELECT run_id, make_key, year AS request_year, answer_id, n_before + unnest(range(1, n + 1)) AS pos,
             unnest(json_extract(trim(body), '$[*]')) AS elem FROM a WHERE n > 0)"""


def extract_paged_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest complete answer to each make and year, committed as the raw snapshot."""
    root = fresh_dir(spark, "paged-extract")
    return extract_plan(spark, response_pages(spark, base_dir), f"{root}/snapshot", f"{root}/errors")


EXTRACT_PAGED_SNAPSHOT_SQL = "WITH" + ANSWERS_SQL + """,
l AS (SELECT DISTINCT ON (make_key, year) answer_id FROM a ORDER BY make_key, year, answered_at DESC, answer_id DESC)
SELECT make_key, request_year, run_id, pos::INTEGER AS pos, """ + ", ".join(
    f"json_extract_string(elem, '$.{f}') AS {f}" for f in RAW_FIELDS) + " FROM e WHERE answer_id IN (FROM l)"

# DuckDB SQL: answers in order, and every model an answer holds with its number of differing specs.
_MODELS_SQL = "WITH" + ANSWERS_SQL + """,
o AS (SELECT answer_id, answered_at, row_number() OVER w AS seq, lag(run_id) OVER w AS prev_run_id,
             lead(answered_at) OVER w AS next_at
      FROM a WHERE page_offset = 0 WINDOW w AS (PARTITION BY make_key, year ORDER BY answered_at, answer_id)),
r AS (SELECT DISTINCT make_key, request_year, run_id, answer_id, trim(json_extract_string(elem, '$.model')) AS model_key, """ + ", ".join(
    f"json_extract_string(elem, '$.{f}') AS {f}" for f in ops.SPEC_FIELDS) + """ FROM e),
m AS (SELECT *, COUNT(*) OVER (PARTITION BY make_key, request_year, answer_id, model_key) AS n_specs
      FROM r JOIN o USING (answer_id) WHERE model_key IS NOT NULL)"""


def attribute_changes_between_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes that changed between consecutive answers to the same request, by model."""
    return ops.attribute_changes(response_pages(spark, base_dir))


ATTRIBUTE_CHANGES_BETWEEN_RUNS_SQL = _MODELS_SQL + """,
d AS (SELECT y.make_key, y.request_year, y.model_key, y.run_id, y.prev_run_id, list_filter([""" + ", ".join(
    f"CASE WHEN x.{f} IS DISTINCT FROM y.{f} THEN '{f}' END" for f in ops.SPEC_FIELDS) + """], lambda c: c IS NOT NULL) AS changed
      FROM m x JOIN m y ON x.make_key = y.make_key AND x.request_year = y.request_year AND x.model_key = y.model_key
                       AND x.seq + 1 = y.seq AND x.n_specs = 1 AND y.n_specs = 1)
SELECT * FROM d WHERE len(changed) > 0
"""


def spec_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which specification of each model was valid from when to when."""
    return ops.spec_history(response_pages(spark, base_dir))


_SPEC = ", ".join(ops.SPEC_FIELDS)

# Equal specs in consecutive answers share ``seq - row_number``.
SPEC_HISTORY_SQL = _MODELS_SQL + f""",
k AS (SELECT *, seq - row_number() OVER (PARTITION BY make_key, request_year, model_key, {_SPEC} ORDER BY seq) AS island
      FROM (SELECT * FROM m QUALIFY MAX(n_specs) OVER (PARTITION BY make_key, request_year, model_key) = 1))
SELECT make_key, request_year, model_key, arg_min(run_id, seq) AS from_run_id, MIN(answered_at) AS valid_from,
       arg_max(struct_pack(t := next_at), seq).t AS valid_to, COUNT(*) AS n_answers, {_SPEC}
FROM k GROUP BY make_key, request_year, model_key, island, {_SPEC}
"""
