"""Extract: request grid → responses → error table and raw snapshot.

Responses are stored once and every later table (errors, records) is derived from the
stored copy, so no request is ever sent twice by a later action. The snapshot is JSON
committed with a completion marker; ``snapshot_or_extract`` reuses a committed snapshot
instead of fetching again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.functions.json_body import is_json_array, is_usable
from specflow.functions.keys import make_key
from specflow.operators.pages import answer_pages, answer_records, incomplete_answers, latest_answers, unanswered_requests
from specflow.operators.responses import flatten_records, resume_extract
from specflow.schema import EXTENDED_SNAPSHOT_SCHEMA, PAGED_SNAPSHOT_SCHEMA, RAW_FIELDS, SNAPSHOT_SCHEMA
from specflow.sources.jsonio import read_jsonl, snapshot_committed, write_snapshot
from specflow.sources.rest import Fetch, rest_scan, store_responses
from specflow.sources.scratch import materialize


class ExtractError(Exception):
    """Some grid rows got no usable answer and partial snapshots are not allowed."""

    def __init__(self, n_failed: int, errors_uri: str | None):
        self.n_failed = n_failed
        self.errors_uri = errors_uri
        super().__init__(f"{n_failed} requests without a usable answer (see {errors_uri})")


def extract_snapshot(spark: SparkSession, responses: DataFrame, snapshot_uri: str,
                     responses_uri: str, errors_uri: str | None = None,
                     allow_partial: bool = False) -> DataFrame:
    """Store responses, set failed requests apart, commit the records as the raw snapshot.

    ``responses`` has one row per grid row with ``status`` and ``body`` (and optionally
    ``response_id``), e.g. from ``rest_scan`` or ``replay_fetch``. Returns the snapshot
    read back with its declared schema.
    """
    if "response_id" not in responses.columns:
        responses = responses.withColumn("response_id", F.monotonically_increasing_id())
    responses.write.mode("overwrite").parquet(responses_uri)
    stored = spark.read.parquet(responses_uri)

    usable = is_usable("status", "body", null_ok=True)
    errors = stored.where(~usable)
    if errors_uri is not None:
        errors.write.mode("overwrite").parquet(errors_uri)
        n_failed = spark.read.parquet(errors_uri).count()
    else:
        n_failed = errors.count()
    if n_failed and not allow_partial:
        raise ExtractError(n_failed, errors_uri)

    arrays = stored.where(usable & is_json_array("body"))
    records = flatten_records(arrays, keep=("response_id",), fields=RAW_FIELDS)
    write_snapshot(records, snapshot_uri)
    return read_snapshot(spark, snapshot_uri)


def extract_paged_snapshot(spark: SparkSession, pages: DataFrame, snapshot_uri: str, errors_uri: str) -> DataFrame:
    """Commit the latest complete answer to each make and year as the raw snapshot.

    Under ``errors_uri``, ``incomplete_answers`` names the first missing offset of every answer that
    lacks a page, and ``unanswered_requests`` the makes and years without any complete answer.
    Returns the snapshot read back with its declared schema.
    """
    placed = answer_pages(pages)
    incomplete_answers(placed).write.mode("overwrite").parquet(f"{errors_uri.rstrip('/')}/incomplete_answers")
    unanswered_requests(placed).write.mode("overwrite").parquet(f"{errors_uri.rstrip('/')}/unanswered_requests")
    write_snapshot(answer_records(pages, latest_answers(placed)).drop("answer_id"), snapshot_uri)
    return read_jsonl(spark, snapshot_uri, PAGED_SNAPSHOT_SCHEMA)


def read_snapshot(spark: SparkSession, snapshot_uri: str) -> DataFrame:
    """A committed snapshot read with the snapshot schema."""
    return read_jsonl(spark, snapshot_uri, SNAPSHOT_SCHEMA)


def snapshot_or_extract(spark: SparkSession, snapshot_uri: str, extract: Callable[[], DataFrame],
                        refresh: bool = False) -> DataFrame:
    """The committed snapshot at ``snapshot_uri``, or a fresh extract committed there.

    Only the completion marker decides whether a snapshot exists; any other read error
    propagates. A hit neither fetches nor writes.
    """
    if not refresh and snapshot_committed(spark, snapshot_uri):
        return read_snapshot(spark, snapshot_uri)
    return extract()


def resume_fetch(grid: DataFrame, log: DataFrame, fetch: Fetch, responses_uri: str,
                 parallelism: int = 8) -> DataFrame:
    """After a stopped run, fetch only the grid rows that no logged response answered
    usably, store the new responses once and return the stored copy.

    Responses already in ``log`` are kept as they are and never asked for again.
    """
    todo = resume_extract(grid, log).select(*grid.columns)
    answers = rest_scan(todo, fetch, parallelism)
    return store_responses(answers, responses_uri)


def fetch_in_rounds(spark: SparkSession, grid: DataFrame, fetch: Fetch, responses_uri: str,
                    max_rounds: int = 3, parallelism: int = 8) -> DataFrame:
    """Ask every grid row, then re-ask rows whose answer is missing or unusable.

    Each round is one distributed scan of the still-pending rows, stored under
    ``responses_uri/round=<k>`` before the next round starts, so a lost executor never
    repeats a finished round. Stops after ``max_rounds`` or when nothing is pending.
    Returns one row per grid row: ``rounds`` asked, ``succeeded``, and the ``status``,
    ``body`` and ``error`` of its last answer.
    """
    pending = grid
    for k in range(1, max_rounds + 1):
        answers = rest_scan(pending, fetch, parallelism).withColumn("round", F.lit(k))
        stored = store_responses(answers, f"{responses_uri.rstrip('/')}/round={k}")
        pending = stored.where(~is_usable("status", "body", null_ok=True)).select(*grid.columns)
        if pending.isEmpty():
            break
    every = spark.read.parquet(responses_uri)
    last = F.max_by(F.struct("status", "body", "error",
                             is_usable("status", "body", null_ok=True).alias("succeeded")), "round")
    return every.groupBy(*grid.columns).agg(F.max("round").cast("int").alias("rounds"), last.alias("a")).select(
        *grid.columns, "rounds", "a.succeeded", "a.status", "a.body", "a.error")


def extend_snapshot(spark: SparkSession, grid: DataFrame, ask: Callable[[DataFrame], DataFrame], snapshot_uri: str,
                    earlier_uri: str | None = None) -> DataFrame:
    """Commit a snapshot for ``grid`` (``make``, ``year``) that keeps the usable answers of an earlier one.

    Only requests without a kept answer go to ``ask``, which returns them with ``response_id``, ``status`` and ``body``,
    such as ``replay_fetch`` or ``rest_scan``. Answers that the grid no longer asks for are left out. A usable answer
    without records is kept too, so it isn't asked for again. The snapshot is a new folder, so the earlier one stays.

    Under ``snapshot_uri``, ``requests`` holds a row for every grid row: the ``response_id`` of its answer, whether that is
    ``usable``, and whether it was ``reused``. ``unanswered`` lists those still without a usable answer, with the
    last status. ``records`` is written last; its completion marker commits the snapshot. Returns the records with their
    request, ``response_id``, ``pos`` and ``reused``.
    """
    root = snapshot_uri.rstrip("/")
    request = ["make_key", "request_year"]
    keyed = grid.select("make", "year", make_key("make").alias("make_key"), F.col("year").alias("request_year"))
    if earlier_uri is None:
        kept = keyed.limit(0).select(*request, F.lit(None).cast("long").alias("response_id"))
    else:
        if not snapshot_committed(spark, f"{earlier_uri.rstrip('/')}/records"):
            raise FileNotFoundError(f"no committed snapshot under {earlier_uri}")
        kept = (spark.read.parquet(f"{earlier_uri.rstrip('/')}/requests").where("usable")
                .join(keyed.select(*request), request, "left_semi").select(*request, "response_id"))
    kept = materialize(kept, "kept-answers")

    lacking = keyed.join(kept, request, "left_anti").select("make", "year")
    answers = store_responses(ask(lacking), f"{root}/responses").select(
        make_key("make").alias("make_key"), F.col("year").alias("request_year"), "response_id", "status", "body",
        is_usable("status", "body", null_ok=True).alias("usable"))
    (kept.select("*", F.lit(True).alias("usable"), F.lit(True).alias("reused"))
     .unionByName(answers.select(*request, "response_id", "usable", F.lit(False).alias("reused"))).write.mode("overwrite").parquet(f"{root}/requests"))
    answers.where("NOT usable").select(*request, "status").write.mode("overwrite").parquet(f"{root}/unanswered")

    records = flatten_records(answers.where(F.col("usable") & is_json_array("body")), keep=(*request, "response_id")).withColumn("reused", F.lit(False))
    if earlier_uri is not None:
        earlier = read_jsonl(spark, f"{earlier_uri.rstrip('/')}/records", EXTENDED_SNAPSHOT_SCHEMA)
        records = records.unionByName(earlier.join(kept.select(*request), request, "left_semi").withColumn("reused", F.lit(True)))
    write_snapshot(records, f"{root}/records")
    return read_jsonl(spark, f"{root}/records", EXTENDED_SNAPSHOT_SCHEMA)
