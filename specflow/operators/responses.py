"""Operators over the request grid and the log of API responses.

The log may deliver a row twice; copies share a ``response_id`` and are identical in
every column. Jobs that count responses therefore first reduce each row to the small
facts they need — computed from the body on the map side, before any shuffle — and
drop copies with a hash ``distinct`` over those narrow columns, so bodies are never
shuffled just to be de-duplicated. "Latest response" is always the greatest
``(fetched_at, response_id)``; it is found with ``max_by``, an aggregate that combines
partially in every task (copies cannot change its result), so a heavily requested make
never gathers its whole history in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.functions.json_body import NUMBER_MARK, array_length, body_kind, body_records, is_usable, mark_numbers, object_elements
from specflow.functions.keys import make_key
from specflow.schema import RAW_FIELDS
from specflow.sources.scratch import materialize

# Default model years to request: 2015 to 2022 (2023 excluded).
DEFAULT_YEARS: tuple[int, ...] = tuple(range(2015, 2023))


def request_grid(makes: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Every enabled make crossed with each year: ``make_id``, ``make``, ``year``.

    The year list is a parameter, so it is expanded in the projection (``explode`` of a
    literal array) instead of being joined.
    """
    ys = F.array(*[F.lit(int(y)) for y in years])
    return makes.where(F.col("enabled")).select("make_id", "make", F.explode(ys).alias("year"))


def distinct_responses(log: DataFrame, columns: Iterable[str | Column] | None = None) -> DataFrame:
    """One row per ``response_id``, restricted to ``columns`` (default: all).

    Copies of a response are identical in every column, so a distinct over any
    projection that includes ``response_id`` keeps exactly one row per response. Pass
    only the columns a job needs: a narrow projection keeps the shuffle small.
    """
    cols = list(columns) if columns is not None else list(log.columns)
    names = [c if isinstance(c, str) else None for c in cols]
    if "response_id" not in names:
        cols = ["response_id", *cols]
    return log.select(*cols).distinct()


def response_facts(log: DataFrame) -> DataFrame:
    """One row per response with body-derived facts instead of the body.

    ``usable`` (200 with an array or ``null`` body), ``usable_array`` (200 with an
    array body), ``n_records`` (array length, 0 otherwise) and ``kind``.
    """
    return distinct_responses(log, [
        "response_id", "run_id", "make", "year", "attempt", "status", "fetched_at", "logged_at",
        is_usable("status", "body", null_ok=True).alias("usable"),
        is_usable("status", "body", null_ok=False).alias("usable_array"),
        F.coalesce(array_length("body"), F.lit(0)).alias("n_records"),
        body_kind("body").alias("kind"),
    ])


def _recency() -> Column:
    return F.struct("fetched_at", "response_id")


def latest_by_request(log: DataFrame, keys: Iterable[str] = (), fields: Iterable[str | Column] = (
        "response_id", "run_id", "status", "fetched_at")) -> DataFrame:
    """Per request key, the latest response's ``fields`` and the number of rows in ``log``.

    Grouping is on ``make_key`` and ``year`` unless ``keys`` are given. Pass a log
    without copies (``response_facts``) when the count must be of distinct responses, and
    narrow ``fields``: rows are sorted by request, so bodies are better joined afterwards.
    """
    keyed = log.withColumn("make_key", make_key("make"))
    group = list(keys) or ["make_key", "year"]
    latest = F.max_by(F.struct(*fields), _recency())
    return keyed.groupBy(*group).agg(
        F.count("*").alias("n_responses"), latest.alias("latest")
    ).select(*group, "n_responses", "latest.*")


def replay_fetch(grid: DataFrame, log: DataFrame) -> DataFrame:
    """Answer each grid row with the latest logged response to the same request.

    Stands in for ``rest_scan`` when the answers are already in a response log: the
    request make matches after trimming and lower-casing. Grid rows without an answer
    keep null ``response_id``, ``status`` and ``body``. The answers are chosen from narrow
    columns and stored; only their bodies are then taken from the log.
    """
    latest = latest_by_request(log, fields=("response_id", "status"))
    answers = materialize(
        grid.withColumn("make_key", make_key("make")).join(latest, ["make_key", "year"], "left")
        .select(*grid.columns, "response_id", "status"), "chosen-answers")
    chosen = answers.where("response_id IS NOT NULL").select("response_id").distinct()
    bodies = log.select("response_id", "body").join(chosen, "response_id", "left_semi").distinct()
    return answers.join(bodies, "response_id", "left").select(*grid.columns, "response_id", "status", "body")


def failed_requests(log: DataFrame) -> DataFrame:
    """Responses with no status 200, or a 200 whose body is neither an array nor ``null``."""
    reason = (F.when(F.col("status").isNull(), F.lit("no_response"))
              .when(F.col("status") != 200, F.lit("http_status"))
              .otherwise(F.lit("bad_body")))
    failed = log.where(~is_usable("status", "body", null_ok=True))
    return distinct_responses(failed, ["response_id", "run_id", "make", "year", "attempt", "status", "body"]).select(
        "response_id", "run_id", "make", "year", "attempt", "status", "body", reason.alias("reason"))


def classify_bodies(log: DataFrame) -> DataFrame:
    """Status-200 responses with their body kind and record count."""
    ok = log.where(F.col("status") == 200)
    return distinct_responses(ok, [
        "response_id", body_kind("body").alias("kind"),
        F.coalesce(array_length("body"), F.lit(0)).alias("n_records"),
    ])


def latest_response_per_request(log: DataFrame) -> DataFrame:
    """Per (make key, year): responses logged, the latest one and whether it is usable."""
    latest = latest_by_request(response_facts(log),
                               fields=("response_id", "run_id", "status", "fetched_at", "usable"))
    return latest.select(
        "make_key", "year", "n_responses", "response_id", "run_id", "status", "fetched_at", "usable")


def response_status_summary(log: DataFrame) -> DataFrame:
    """Per run and status: responses, records returned and the fetch time span."""
    return (response_facts(log)
            .groupBy("run_id", "status")
            .agg(F.count("*").alias("n_responses"),
                 F.sum("n_records").cast("bigint").alias("n_records"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at")))


def flatten_records(responses: DataFrame, keep: Iterable[str] = ("response_id",),
                    fields: Iterable[str] = RAW_FIELDS) -> DataFrame:
    """One row per element of each response's JSON-array body, with its 1-based ``pos``.

    ``responses`` must already be restricted to usable array bodies. Duplicated records
    are kept.
    """
    keep, fields = list(keep), list(fields)
    record_schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    exploded = responses.select(*keep, F.posexplode(body_records("body", record_schema)).alias("pos0", "rec"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"),
                           *[F.col(f"rec.{f}").alias(f) for f in fields])


def flatten_responses(log: DataFrame) -> DataFrame:
    """All records of every usable response, with the request that returned them."""
    arrays = log.where(is_usable("status", "body", null_ok=False))
    usable = (distinct_responses(arrays, ["response_id", "run_id", "make", "year", "body"])
              .withColumnsRenamed({"make": "request_make", "year": "request_year"}))
    flat = flatten_records(usable, keep=("response_id", "run_id", "request_make", "request_year"))
    return flat.select("response_id", "run_id", "pos", "request_make", "request_year", *RAW_FIELDS)


def _last_values(element: str) -> Column:
    """Keys and values of an object; of a key that it repeats, the last value."""
    values = F.from_json(element, "map<string,variant>")
    keys = F.map_keys(values)
    return F.filter(F.map_entries(values), lambda entry, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), entry["key"]))


def propose_table_schema(log: DataFrame) -> DataFrame:
    """A column for every key that a record of a usable answer holds, typed by all of its values.

    Returns ``key_name``; ``kinds`` of non-null values (boolean, decimal, integer, nested, text), of which more than
    one means that answers disagree; ``column_type`` (BIGINT, DOUBLE, BOOLEAN or STRING); ``nullable``, whether a
    record lacks the key or has null; and ``max_bytes``, the longest text or number of a STRING column in UTF-8.

    Numbers are judged as written: ``2019.0`` is a decimal, and so is an integer beyond 64 bits. One row per key
    leaves each task, however many records it reads. Copies of a response change nothing.
    """
    bodies = log.where(is_usable("status", "body", null_ok=False)).select(mark_numbers("body").alias("body"))
    records = bodies.select(F.explode(object_elements("body")).alias("element")).where("element IS NOT NULL")
    # a record also counts once under no key
    cells = records.select(F.explode(F.concat(F.array(F.struct(F.lit(None).cast("string").alias("key"), F.parse_json(F.lit("0")).alias("value"))),
                                              _last_values("element"))).alias("e")).select("e.*")
    shape, text = F.schema_of_variant("value"), F.try_variant_get("value", "$", "string")
    number = F.when(text.startswith(NUMBER_MARK), F.substr(text, F.lit(2)))
    kind = (F.when(shape == "VOID", None).when(shape == "BOOLEAN", "boolean").when(shape != "STRING", "nested")
            .when(number.isNull(), "text").when(F.contains(number, F.lit(".")) | number.try_cast("bigint").isNull() | F.lower(number).contains("e"), "decimal")
            .otherwise("integer"))
    cells = cells.select(F.col("key").alias("key_name"), kind.alias("kind"), F.when(shape == "STRING", F.octet_length(F.coalesce(number, text))).alias("bytes"))
    kinds = ("boolean", "decimal", "integer", "nested", "text")
    counted = materialize(cells.groupBy("key_name").agg(
        F.count("kind").alias("n"), F.max("bytes").cast("long").alias("bytes"),
        F.array_compact(F.array(*[F.max(F.when(F.col("kind") == k, k)) for k in kinds])).alias("kinds")), "keys")
    total = counted.where("key_name IS NULL").first()
    held = F.concat_ws(" ", "kinds")
    column_type = (F.when(held == "integer", "BIGINT").when(held.isin("decimal", "decimal integer"), "DOUBLE")
                   .when(held == "boolean", "BOOLEAN").otherwise("STRING"))
    return counted.where("key_name IS NOT NULL").select(
        "key_name", "kinds", column_type.alias("column_type"), (F.col("n") < (total["n"] if total else 0)).alias("nullable"),
        F.when(column_type == "STRING", F.col("bytes")).alias("max_bytes"))


def body_key_inventory(log: DataFrame) -> DataFrame:
    """Every key found in records of usable bodies, with presence, non-null and numeric counts.

    Each log row is reduced to its counts per key before copies of a response are dropped,
    so no body is shuffled. A key that one object repeats counts once, with its last value.
    """
    arrays = log.where(is_usable("status", "body", null_ok=False)).withColumn("row", F.monotonically_increasing_id())
    elements = arrays.select("response_id", "row", F.explode(object_elements("body")).alias("element")).where("element IS NOT NULL")
    entries = elements.select("response_id", "row", F.explode(_last_values("element")).alias("e")).select(
        "response_id", "row", F.col("e.key").alias("key_name"), F.col("e.value").alias("value"))
    kind = F.schema_of_variant("value")
    numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    per_row = entries.groupBy("response_id", "row", "key_name").agg(
        F.count("*").alias("n_records"),
        F.count_if(~F.is_variant_null("value")).alias("n_non_null"),
        F.count_if(numeric).alias("n_numeric"))
    return per_row.drop("row").distinct().groupBy("key_name").agg(
        *[F.sum(c).alias(c) for c in ("n_records", "n_non_null", "n_numeric")])


def response_make_mismatch(log: DataFrame) -> DataFrame:
    """Records whose make is missing or differs from the requested make (case/spaces aside).

    Copies of a response are dropped after its body has been reduced to the records found.
    """
    arrays = log.where(is_usable("status", "body", null_ok=False)).withColumnRenamed("make", "request_make")
    flat = flatten_records(arrays, keep=("response_id", "request_make"), fields=("make",))
    differs = F.col("make").isNull() | (make_key("make") != make_key("request_make"))
    return flat.where(differs).select("response_id", "pos", "request_make",
                                      F.col("make").alias("record_make")).distinct()


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Response ids held by more than one log row, with their copy count.

    ``identical`` compares whole rows (nulls equal), bodies by their SHA-256: rows are first
    grouped on every column, then the variants of each id are counted.
    """
    variants = log.withColumn("body", F.sha2("body", 256)).groupBy(*log.columns).agg(F.count("*").alias("_n"))
    return (variants.groupBy("response_id")
            .agg(F.sum("_n").alias("n_copies"), F.count("*").alias("_variants"))
            .where(F.col("n_copies") > 1)
            .select("response_id", F.col("n_copies").cast("bigint"),
                    (F.col("_variants") == 1).alias("identical")))


def late_logged_rows(log: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per run: responses, those logged more than ``late_after_seconds`` after arrival, max lag."""
    lag = (F.unix_micros("logged_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    return (distinct_responses(log, ["response_id", "run_id", lag.alias("lag")])
            .groupBy("run_id")
            .agg(F.count("*").alias("n_responses"),
                 F.count_if(F.col("lag") > late_after_seconds).alias("n_late"),
                 F.max("lag").alias("max_lag_seconds")))


def record_count_drift(log: DataFrame) -> DataFrame:
    """Per request, change in returned records between consecutive runs with a usable answer.

    Each run contributes its latest usable response; runs of one request are few (they
    do not grow with the data), so the ordering window per request stays small.
    """
    usable = (log.where(is_usable("status", "body", null_ok=False))
              .select("make", "year", "run_id", "fetched_at", "response_id",
                      array_length("body").alias("n_records"))
              .withColumn("make_key", make_key("make")))
    per_run = usable.groupBy("make_key", "year", "run_id").agg(
        F.max_by(F.struct("fetched_at", "response_id", "n_records"), _recency()).alias("r")
    ).select("make_key", "year", "run_id", "r.fetched_at", "r.response_id", "r.n_records")
    w = Window.partitionBy("make_key", "year").orderBy("fetched_at", "response_id")
    paired = per_run.select(
        "make_key", "year", "run_id", "n_records",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("n_records").over(w).alias("prev_n_records"),
    ).where(F.col("prev_run_id").isNotNull())
    return paired.select(
        "make_key", "year", "run_id", "prev_run_id", F.col("n_records").cast("int"),
        F.col("prev_n_records").cast("int"),
        (F.col("n_records") - F.col("prev_n_records")).cast("int").alias("change"),
    )


def request_status(log: DataFrame) -> DataFrame:
    """Per (make key, year): attempts logged, latest status and whether any answer was usable."""
    keyed = response_facts(log).withColumn("make_key", make_key("make"))
    return keyed.groupBy("make_key", "year").agg(
        F.count("*").alias("attempts"),
        F.max_by("status", _recency()).alias("last_status"),
        F.max("usable").alias("done"),
    )


def resume_extract(grid: DataFrame, log: DataFrame) -> DataFrame:
    """Grid rows that no logged response answered usably: what a restart must fetch."""
    status = request_status(log)
    keyed = grid.withColumn("make_key", make_key("make"))
    joined = keyed.join(status, ["make_key", "year"], "left")
    return joined.where(~F.coalesce("done", F.lit(False))).select(
        "make", "year", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
    )


def fetch_with_retries(grid: DataFrame, log: DataFrame, max_rounds: int = 3) -> DataFrame:
    """Ask every grid row, re-asking missing or unusable answers for up to ``max_rounds``.

    Round ``k`` is answered by the latest logged response with ``attempt = k``. All
    rounds' answers are gathered in one aggregation per request, then the rounds are
    played out per row.
    """
    keyed = log.select("response_id", "make", "year", "attempt", "status", "fetched_at",
                       is_usable("status", "body", null_ok=True).alias("usable")).withColumn(
        "make_key", make_key("make"))
    answer = F.struct("response_id", "status", "usable")
    aggs = [
        F.max_by(answer, F.when(F.col("attempt") == k, _recency())).alias(f"a{k}")
        for k in range(1, max_rounds + 1)
    ]
    answers = keyed.groupBy("make_key", "year").agg(*aggs)
    rows = grid.withColumn("make_key", make_key("make")).join(answers, ["make_key", "year"], "left")

    def ok(k: int) -> Column:
        return F.coalesce(F.col(f"a{k}.usable"), F.lit(False))

    rounds = F.lit(max_rounds)
    for k in range(max_rounds - 1, 0, -1):
        rounds = F.when(ok(k), F.lit(k)).otherwise(rounds)
    final = F.col(f"a{max_rounds}")
    for k in range(max_rounds - 1, 0, -1):
        final = F.when(F.col("rounds") == k, F.col(f"a{k}")).otherwise(final)
    return (rows.withColumn("rounds", rounds.cast("int")).withColumn("final", final)
            .select("make", "year", "rounds",
                    F.coalesce("final.usable", F.lit(False)).alias("succeeded"),
                    F.col("final.response_id").alias("final_response_id"),
                    F.col("final.status").alias("final_status")))
