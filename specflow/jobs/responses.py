"""Jobs over the request grid and the API response log.

Each job is ``(spark, base_dir) -> DataFrame``. ``*_SQL`` constants state in DuckDB SQL
what the matching job returns; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specflow.jobs.common import makes, records, response_log
from specflow.operators import compare
from specflow.operators import responses as ops
from specflow.plans.extract import extract_snapshot as extract_plan
from specflow.plans.extract import snapshot_or_extract as snapshot_or_extract_plan
from specflow.schema import RAW_FIELDS
from specflow.sources.rest import store_responses
from specflow.sources.scratch import fresh_dir

# DuckDB SQL: the log with one row per response_id, and the latest usable-or-not state.
DISTINCT_LOG_SQL = """
log AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id),
klog AS (SELECT *, lower(trim(make)) AS make_key,
                CASE WHEN json_valid(trim(body)) THEN json_type(trim(body)) = 'ARRAY' END AS is_array,
                trim(body) = 'null' AS is_null_body FROM log)"""

GRID_SQL = """
grid AS (SELECT make_id, make, lower(trim(make)) AS make_key, y.year FROM spec_makes,
         (SELECT unnest(range(2015, 2023))::INTEGER AS year) y WHERE enabled)"""


def request_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enabled makes × model years 2015–2022."""
    return ops.request_grid(makes(spark, base_dir))


REQUEST_GRID_SQL = "WITH" + GRID_SQL + " SELECT make_id, make, year FROM grid"


def replay_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """One answer per grid row, replayed from the response log.

    The answers are stored once under the checkpoint root and the stored copy is
    returned, so later steps reuse it instead of asking again.
    """
    grid = ops.request_grid(makes(spark, base_dir)).select("make", "year")
    answers = ops.replay_fetch(grid, response_log(spark, base_dir))
    return store_responses(answers, fresh_dir(spark, "responses"))


REPLAY_FETCH_SQL = "WITH" + DISTINCT_LOG_SQL + "," + GRID_SQL + """,
latest AS (SELECT DISTINCT ON (make_key, year) make_key, year, response_id, status, body FROM klog
           ORDER BY make_key, year, fetched_at DESC, response_id DESC)
SELECT g.make, g.year, l.response_id, l.status, l.body FROM grid g LEFT JOIN latest l USING (make_key, year)
"""


def failed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error table: responses without status 200 or whose 200 body is unusable, with a reason."""
    return ops.failed_requests(response_log(spark, base_dir))


FAILED_REQUESTS_SQL = "WITH" + DISTINCT_LOG_SQL + """
SELECT response_id, run_id, make, year, attempt, status, body,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_status' ELSE 'bad_body' END AS reason
FROM klog WHERE NOT (COALESCE(status = 200, false) AND (COALESCE(is_array, false) OR COALESCE(is_null_body, false)))
"""


def latest_response_per_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per requested make and year: responses logged, the latest one, and whether it is usable."""
    return ops.latest_response_per_request(response_log(spark, base_dir))


LATEST_RESPONSE_PER_REQUEST_SQL = "WITH" + DISTINCT_LOG_SQL + """,
n AS (SELECT make_key, year, COUNT(*) AS n_responses FROM klog GROUP BY 1, 2),
latest AS (SELECT DISTINCT ON (make_key, year) * FROM klog ORDER BY make_key, year, fetched_at DESC, response_id DESC)
SELECT make_key, year, n.n_responses, response_id, run_id, status, fetched_at,
       COALESCE(status = 200, false) AND (COALESCE(is_array, false) OR COALESCE(is_null_body, false)) AS usable
FROM latest JOIN n USING (make_key, year)
"""


def response_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and status: responses, records returned and fetch time span."""
    return ops.response_status_summary(response_log(spark, base_dir))


RESPONSE_STATUS_SUMMARY_SQL = "WITH" + DISTINCT_LOG_SQL + """
SELECT run_id, status, COUNT(*) AS n_responses,
       SUM(CASE WHEN is_array THEN json_array_length(trim(body)) ELSE 0 END)::BIGINT AS n_records,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM klog GROUP BY 1, 2
"""


def parse_json_body(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind (array, null, object, invalid) and record count of each status-200 body."""
    return ops.classify_bodies(response_log(spark, base_dir))


PARSE_JSON_BODY_SQL = "WITH" + DISTINCT_LOG_SQL + """
SELECT response_id,
       CASE WHEN is_array THEN 'array' WHEN is_null_body THEN 'null'
            WHEN CASE WHEN json_valid(trim(body)) THEN json_type(trim(body)) = 'OBJECT' END THEN 'object'
            ELSE 'invalid' END AS kind,
       CAST(CASE WHEN is_array THEN json_array_length(trim(body)) ELSE 0 END AS INTEGER) AS n_records
FROM klog WHERE status = 200
"""


def flatten_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of every usable response, duplicates kept."""
    return ops.flatten_responses(response_log(spark, base_dir))


def body_key_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key found in records of usable bodies, with presence, non-null and numeric counts."""
    return ops.body_key_inventory(response_log(spark, base_dir))


def response_make_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose make is missing or differs from the requested make."""
    return ops.response_make_mismatch(response_log(spark, base_dir))


def duplicate_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response ids logged more than once, with their copy count."""
    return ops.duplicate_log_rows(response_log(spark, base_dir))


DUPLICATE_LOG_ROWS_SQL = """
SELECT response_id, COUNT(*) AS n_copies,
       COUNT(DISTINCT (run_id, make, year, attempt, status, body, fetched_at, logged_at)) = 1 AS identical
FROM api_responses GROUP BY 1 HAVING COUNT(*) > 1
"""


def late_logged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: responses logged more than an hour after they arrived, and the largest lag."""
    return ops.late_logged_rows(response_log(spark, base_dir))


LATE_LOGGED_ROWS_SQL = "WITH" + DISTINCT_LOG_SQL + """
SELECT run_id, COUNT(*) AS n_responses,
       COUNT(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(fetched_at) > 3600000000) AS n_late,
       MAX((epoch_us(logged_at) - epoch_us(fetched_at)) / 1e6)::DOUBLE AS max_lag_seconds
FROM klog GROUP BY 1
"""


def record_count_drift_between_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, change in the number of returned records between consecutive runs."""
    return ops.record_count_drift(response_log(spark, base_dir))


RECORD_COUNT_DRIFT_BETWEEN_RUNS_SQL = "WITH" + DISTINCT_LOG_SQL + """,
u AS (SELECT * FROM klog WHERE status = 200 AND is_array),
r AS (SELECT DISTINCT ON (make_key, year, run_id) make_key, year, run_id, fetched_at, response_id,
             json_array_length(trim(body))::INTEGER AS n_records
      FROM u ORDER BY make_key, year, run_id, fetched_at DESC, response_id DESC),
p AS (SELECT *, lag(run_id) OVER w AS prev_run_id, lag(n_records) OVER w AS prev_n_records FROM r
      WINDOW w AS (PARTITION BY make_key, year ORDER BY fetched_at, response_id))
SELECT make_key, year, run_id, prev_run_id, n_records, prev_n_records, n_records - prev_n_records AS change
FROM p WHERE prev_run_id IS NOT NULL
"""


def resume_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid rows still to fetch after a stopped run."""
    grid = ops.request_grid(makes(spark, base_dir)).select("make", "year")
    return ops.resume_extract(grid, response_log(spark, base_dir))


RESUME_EXTRACT_SQL = "WITH" + DISTINCT_LOG_SQL + "," + GRID_SQL + """,
s AS (SELECT make_key, year, COUNT(*) AS attempts,
             bool_or(COALESCE(status = 200, false) AND (COALESCE(is_array, false) OR COALESCE(is_null_body, false))) AS done,
             arg_max(status, (fetched_at, response_id)) AS last_status
      FROM klog GROUP BY 1, 2)
SELECT g.make, g.year, COALESCE(s.attempts, 0) AS attempts, s.last_status
FROM grid g LEFT JOIN s USING (make_key, year) WHERE NOT COALESCE(s.done, false)
"""


def fetch_with_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grid row asked in up to three rounds, answers replayed from the log by attempt."""
    grid = ops.request_grid(makes(spark, base_dir)).select("make", "year")
    return ops.fetch_with_retries(grid, response_log(spark, base_dir))


FETCH_WITH_RETRIES_SQL = "WITH" + DISTINCT_LOG_SQL + "," + GRID_SQL + """,
a AS (SELECT DISTINCT ON (make_key, year, attempt) make_key, year, attempt, response_id, status,
             COALESCE(status = 200, false) AND (COALESCE(is_array, false) OR COALESCE(is_null_body, false)) AS usable
      FROM klog WHERE attempt BETWEEN 1 AND 3 ORDER BY make_key, year, attempt, fetched_at DESC, response_id DESC),
j AS (SELECT g.make, g.year, a1.response_id AS r1, a1.status AS s1, COALESCE(a1.usable, false) AS u1,
             a2.response_id AS r2, a2.status AS s2, COALESCE(a2.usable, false) AS u2,
             a3.response_id AS r3, a3.status AS s3, COALESCE(a3.usable, false) AS u3
      FROM grid g LEFT JOIN a a1 ON a1.make_key = g.make_key AND a1.year = g.year AND a1.attempt = 1
      LEFT JOIN a a2 ON a2.make_key = g.make_key AND a2.year = g.year AND a2.attempt = 2
      LEFT JOIN a a3 ON a3.make_key = g.make_key AND a3.year = g.year AND a3.attempt = 3)
SELECT make, year, CASE WHEN u1 THEN 1 WHEN u2 THEN 2 ELSE 3 END::INTEGER AS rounds,
       CASE WHEN u1 THEN u1 WHEN u2 THEN u2 ELSE u3 END AS succeeded,
       CASE WHEN u1 THEN r1 WHEN u2 THEN r2 ELSE r3 END AS final_response_id,
       CASE WHEN u1 THEN s1 WHEN u2 THEN s2 ELSE s3 END AS final_status
FROM j
"""


def extract_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the grid's requests from the log and commit the records as a raw snapshot.

    Grid rows without a usable answer go to an error table next to the snapshot; the
    snapshot is committed anyway (a partial snapshot is allowed here).
    """
    root = fresh_dir(spark, "extract")
    grid = ops.request_grid(makes(spark, base_dir)).select("make", "year")
    answers = ops.replay_fetch(grid, response_log(spark, base_dir))
    return extract_plan(spark, answers, f"{root}/snapshot", f"{root}/responses",
                        f"{root}/errors", allow_partial=True)


def snapshot_or_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The committed snapshot at a path, extracting it first when none is committed.

    Runs twice against the same path: the first call extracts and commits, the second
    reads the committed snapshot without fetching; the second result is returned.
    """
    root = fresh_dir(spark, "snapshot-cache")
    snapshot_uri = f"{root}/snapshot"
    grid = ops.request_grid(makes(spark, base_dir)).select("make", "year")

    def extract() -> DataFrame:
        answers = ops.replay_fetch(grid, response_log(spark, base_dir))
        return extract_plan(spark, answers, snapshot_uri, f"{root}/responses", f"{root}/errors",
                            allow_partial=True)

    snapshot_or_extract_plan(spark, snapshot_uri, extract)
    return snapshot_or_extract_plan(spark, snapshot_uri, extract)


def make_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of a make in records and responses, mapped to the listed make."""
    return compare.make_name_variants(makes(spark, base_dir), records(spark, base_dir),
                                      response_log(spark, base_dir))


MAKE_NAME_VARIANTS_SQL = """
WITH r AS (SELECT make AS spelling, COUNT(*) AS n_records FROM spec_records WHERE make IS NOT NULL GROUP BY 1),
l AS (SELECT make AS spelling, COUNT(DISTINCT response_id) AS n_responses FROM api_responses WHERE make IS NOT NULL GROUP BY 1),
s AS (SELECT spelling, COALESCE(r.n_records, 0) AS n_records, COALESCE(l.n_responses, 0) AS n_responses
      FROM r FULL OUTER JOIN l USING (spelling))
SELECT s.spelling, m.make_id, m.make, s.n_records, s.n_responses
FROM s LEFT JOIN spec_makes m ON lower(trim(m.make)) = lower(trim(s.spelling))
"""


def _record_fields_sql(elem: str) -> str:
    return ", ".join(f"json_extract_string({elem}, '$.{f}') AS {f}" for f in RAW_FIELDS)


# DuckDB SQL: one row per element of every usable array body, 1-based position.
USABLE_ELEMENTS_SQL = """
u AS (SELECT response_id, run_id, make AS request_make, year AS request_year, trim(body) AS b
      FROM klog WHERE status = 200 AND is_array),
e AS (SELECT response_id, run_id, request_make, request_year,
             unnest(json_extract(b, '$[*]')) AS elem,
             unnest(range(1, json_array_length(b)::BIGINT + 1)) AS pos FROM u)"""

FLATTEN_RESPONSES_SQL = "WITH" + DISTINCT_LOG_SQL + "," + USABLE_ELEMENTS_SQL + """
SELECT response_id, run_id, pos::INTEGER AS pos, request_make, request_year, """ + _record_fields_sql("elem") + """
FROM e
"""

RESPONSE_MAKE_MISMATCH_SQL = "WITH" + DISTINCT_LOG_SQL + "," + USABLE_ELEMENTS_SQL + """
SELECT response_id, pos::INTEGER AS pos, request_make, json_extract_string(elem, '$.make') AS record_make FROM e
WHERE json_extract_string(elem, '$.make') IS NULL
   OR lower(trim(json_extract_string(elem, '$.make'))) <> lower(trim(request_make))
"""

BODY_KEY_INVENTORY_SQL = "WITH" + DISTINCT_LOG_SQL + "," + USABLE_ELEMENTS_SQL + """,
o AS (SELECT elem FROM e WHERE json_type(elem) = 'OBJECT'),
k AS (SELECT elem, unnest(json_keys(elem)) AS key_name FROM o)
SELECT key_name, COUNT(*) AS n_records,
       COUNT(*) FILTER (WHERE json_type(elem, '$."' || key_name || '"') <> 'NULL') AS n_non_null,
       COUNT(*) FILTER (WHERE json_type(elem, '$."' || key_name || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS n_numeric
FROM k GROUP BY 1
"""

EXTRACT_SNAPSHOT_SQL = "WITH" + DISTINCT_LOG_SQL + "," + GRID_SQL + """,
latest AS (SELECT DISTINCT ON (make_key, year) * FROM klog ORDER BY make_key, year, fetched_at DESC, response_id DESC),
answers AS (SELECT l.* FROM grid g JOIN latest l USING (make_key, year) WHERE l.status = 200 AND l.is_array),
e AS (SELECT response_id, unnest(json_extract(trim(body), '$[*]')) AS elem,
             unnest(range(1, json_array_length(trim(body))::BIGINT + 1)) AS pos FROM answers)
SELECT response_id, pos::INTEGER AS pos, """ + _record_fields_sql("elem") + """ FROM e
"""

SNAPSHOT_OR_EXTRACT_SQL = EXTRACT_SNAPSHOT_SQL


def propose_table_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """A typed column for every key in the API's answers, with the keys on which answers disagree."""
    return ops.propose_table_schema(response_log(spark, base_dir))


PROPOSE_TABLE_SCHEMA_SQL = "WITH" + DISTINCT_LOG_SQL + "," + USABLE_ELEMENTS_SQL + """,
objects AS (SELECT elem FROM e WHERE json_type(elem) = 'OBJECT'),
keys AS (SELECT elem, unnest(list_distinct(json_keys(elem))) AS key_name FROM objects),
vals AS (SELECT key_name, json_extract(elem, '$."' || key_name || '"') AS v FROM keys),
kinds AS (SELECT key_name, CASE json_type(v) WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'decimal'
    WHEN 'VARCHAR' THEN 'text' WHEN 'OBJECT' THEN 'nested' WHEN 'ARRAY' THEN 'nested' ELSE 'integer' END AS kind,
  CASE WHEN json_type(v) NOT IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN strlen(v->>'$') END AS bytes FROM vals),
per_key AS (SELECT key_name, COALESCE(list_sort(list(DISTINCT kind) FILTER (WHERE kind IS NOT NULL)), []) AS kinds, COUNT(kind) AS n, MAX(bytes) AS bytes
            FROM kinds GROUP BY key_name),
typed AS (SELECT *, CASE WHEN kinds = ['integer'] THEN 'BIGINT' WHEN kinds IN (['decimal'], ['decimal', 'integer']) THEN 'DOUBLE'
                         WHEN kinds = ['boolean'] THEN 'BOOLEAN' ELSE 'STRING' END AS column_type FROM per_key)
SELECT key_name, kinds, column_type, n < (SELECT COUNT(*) FROM objects) AS nullable, CASE WHEN column_type = 'STRING' THEN bytes END AS max_bytes
FROM typed
"""
