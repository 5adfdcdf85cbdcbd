"""Streaming jobs run to completion over the response log.

Each job reads ``api_responses`` as a stream, processes everything available
(``availableNow``), and returns the final table its sink holds. The checkpoint and the
sink live in a fresh folder under the session's checkpoint root; running the same query
again against that folder would resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specflow.jobs import responses as batch_jobs
from specflow.sources.scratch import fresh_dir
from specflow.streaming import log_stream as ls


# Files per micro-batch: a backlog (say, a backfill of the whole log) is processed in
# bounded batches rather than one batch holding everything.
FILES_PER_TRIGGER = 1000


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return ls.stream_log_table(spark, base_dir, max_files_per_trigger=FILES_PER_TRIGGER)


def stream_flatten_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of usable responses, each written once despite redelivered log rows."""
    root = fresh_dir(spark, "stream-flatten")
    log = _log(spark, base_dir)
    ls.flatten_stream(log, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(ls.usable_records(log).schema).parquet(f"{root}/out").select(
        "response_id", "run_id", "pos", "request_make", "request_year", *ls.RAW_FIELDS)


def stream_failed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed requests of the log, each written once from the stream, with the reason."""
    root = fresh_dir(spark, "stream-failed")
    log = _log(spark, base_dir)
    ls.failed_requests_stream(log, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(ls.failures(log).schema).parquet(f"{root}/out")


def stream_status_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses per hourly fetch window and status class."""
    root = fresh_dir(spark, "stream-status")
    sink = ls.KeyedUpdateSink(f"{root}/out", ["window_start", "status_class"])
    ls.status_by_hour_stream(_log(spark, base_dir), sink, f"{root}/checkpoint").awaitTermination()
    return sink.current(spark)


def stream_violation_counts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily record and out-of-range counts per requested make."""
    root = fresh_dir(spark, "stream-violations")
    sink = ls.KeyedUpdateSink(f"{root}/out", ["day", "make_key"])
    ls.violation_counts_by_day_stream(_log(spark, base_dir), sink, f"{root}/checkpoint").awaitTermination()
    return sink.current(spark)


def stream_latest_response_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest response per requested make and year, maintained from the stream."""
    root = fresh_dir(spark, "stream-latest")
    sink = ls.KeyedUpdateSink(f"{root}/out", ["make_key", "year"])
    ls.latest_response_stream(_log(spark, base_dir), sink, f"{root}/checkpoint").awaitTermination()
    return sink.current(spark)


STREAM_FLATTEN_RESPONSES_SQL = batch_jobs.FLATTEN_RESPONSES_SQL
STREAM_LATEST_RESPONSE_STATE_SQL = batch_jobs.LATEST_RESPONSE_PER_REQUEST_SQL

STREAM_STATUS_BY_HOUR_SQL = "WITH" + batch_jobs.DISTINCT_LOG_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at, 'UTC') AS window_start,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status = 200 THEN 'ok'
            WHEN status BETWEEN 400 AND 499 THEN 'client_error' WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            ELSE 'other' END AS status_class,
       COUNT(*) AS n_responses
FROM klog GROUP BY 1, 2
"""

STREAM_VIOLATION_COUNTS_BY_DAY_SQL = "WITH" + batch_jobs.DISTINCT_LOG_SQL + """,
u AS (SELECT response_id, make, fetched_at, trim(body) AS b FROM klog WHERE status = 200 AND is_array),
e AS (SELECT make, fetched_at, unnest(json_extract(b, '$[*]')) AS elem FROM u),
w AS (SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(make)) AS make_key,
             TRY_CAST(NULLIF(regexp_extract(split_part(json_extract_string(elem, '$.total_weight'), ' kg', 1),
               '^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?)\\s*$', 1), '') AS DOUBLE) AS w FROM e)
SELECT day, make_key, COUNT(*) AS n_records, COUNT(*) FILTER (WHERE w < 45) AS n_below_min,
       COUNT(*) FILTER (WHERE w > 600) AS n_above_max
FROM w GROUP BY 1, 2
"""

STREAM_FAILED_REQUESTS_SQL = batch_jobs.FAILED_REQUESTS_SQL
