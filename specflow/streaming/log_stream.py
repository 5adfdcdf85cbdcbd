"""Structured Streaming over the response log.

The log is an append-only stream of Parquet files in log order. Redelivered rows share
a ``response_id``. Only the hourly status counts close their windows, ``lateness`` after the
newest response; every other stream takes rows however late they are logged.

Aggregations run in ``update`` mode and land in a ``KeyedUpdateSink``: each micro-batch
stores the groups it changed (again in the same place, if the batch is replayed after a
failure), and readers see the newest row of each group. Record
streams use the file sink, whose commit log makes every row land exactly once across
restarts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from specflow.functions.json_body import body_records, is_usable
from specflow.functions.keys import make_key
from specflow.functions.parse import parse_int_text, parse_quantity
from specflow.operators.merge import loadable
from specflow.operators.quality import TOTAL_WEIGHT_RULE, RangeRule
from specflow.schema import RAW_FIELDS, RESPONSE_LOG_SCHEMA
from specflow.sources.scratch import is_folder

DEFAULT_LATENESS = "48 hours"


def read_log_stream(spark: SparkSession, directory: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The response log under ``directory`` as a stream, optionally limited to ``file_glob``."""
    reader = spark.readStream.schema(RESPONSE_LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def stream_log_table(spark: SparkSession, base_dir: str, table: str = "api_responses",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The log table ``<base_dir>/<table>.parquet`` as a stream, be it one file or a folder of part files."""
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return read_log_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return read_log_stream(spark, base_dir, f"{table}.parquet", max_files_per_trigger)


def distinct_within(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Drop redelivered rows; ids are remembered until the watermark passes their event time."""
    return stream.withWatermark("fetched_at", lateness).dropDuplicates(["response_id", "fetched_at"])


def distinct_ever(stream: DataFrame) -> DataFrame:
    """Drop redelivered rows however late they come; every ``response_id`` is remembered."""
    return stream.dropDuplicates(["response_id"])


def status_class(status: str | Column = "status") -> Column:
    """'ok', 'client_error', 'server_error', 'no_response' or 'other' for a status."""
    s = F.col(status) if isinstance(status, str) else status
    return (F.when(s.isNull(), F.lit("no_response"))
            .when(s == 200, F.lit("ok"))
            .when(s.between(400, 499), F.lit("client_error"))
            .when(s.between(500, 599), F.lit("server_error"))
            .otherwise(F.lit("other")))


class KeyedUpdateSink:
    """A ``foreachBatch`` sink that stores the rows each micro-batch changed.

    Micro-batch ``b`` writes only its own rows, to ``changes/batch=b``, so what is written follows
    the changes and not the size of the table. Readers take the newest row per key (keys match
    null-safely). Every ``compact_every`` batches the whole table is written to ``full/batch=b``,
    and later reads start from there. Replaying a batch writes the same rows to the same place.
    Files that are no longer read are left for the owner of the folder to expire.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self.schema: T.StructType | None = None

    def keep(self, changes: DataFrame, checkpoint: str, available_now: bool) -> StreamingQuery:
        """Start storing the rows that a streaming aggregate changes."""
        self.schema = changes.schema
        return _run(changes.writeStream.outputMode("update").foreachBatch(self), checkpoint, available_now)

    def _stored(self, spark: SparkSession, kind: str) -> list[int]:
        """Numbers of the batches completely written under ``kind``."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        folders = [status.getPath() for status in fs.listStatus(root)]
        return sorted(int(f.getName().split("=", 1)[1]) for f in folders
                      if f.getName().startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))

    def _read(self, spark: SparkSession, kind: str, batches: Sequence[int]) -> DataFrame:
        folder = f"{self.path}/{kind}"
        return spark.read.option("basePath", folder).parquet(*[f"{folder}/batch={b}" for b in batches])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0 and batch_id not in self._stored(spark, "full"):
            self.as_of(spark, batch_id).write.mode("overwrite").parquet(f"{self.path}/full/batch={batch_id}")

    def changes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one micro-batch changed."""
        return self._read(spark, "changes", [batch_id]).drop("batch")

    def as_of(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The newest row of every key after ``batch_id``, or None before the first batch."""
        full = [b for b in self._stored(spark, "full") if b <= batch_id][-1:]
        since = [b for b in self._stored(spark, "changes") if b <= batch_id and not (full and b <= full[0])]
        parts = [self._read(spark, kind, found) for kind, found in (("full", full), ("changes", since)) if found]
        if not parts:
            return None
        rows = reduce(DataFrame.unionByName, parts)
        if len(full) + len(since) == 1:
            return rows.drop("batch")
        newest = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in self.keys]).agg(F.max("batch").alias("_batch"))
        same = reduce(Column.__and__, [rows[k].eqNullSafe(newest[f"_{k}"]) for k in self.keys])
        return rows.join(newest, same & (rows["batch"] == newest["_batch"]), "left_semi").drop("batch")

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest row of every key written so far; no rows if the stream had none."""
        stored = self._stored(spark, "changes")
        if not stored and self.schema is not None:
            return spark.createDataFrame([], self.schema)
        if not stored:
            raise FileNotFoundError(f"no committed batch under {self.path}")
        return self.as_of(spark, stored[-1])


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def usable_records(stream: DataFrame) -> DataFrame:
    """One row per record of each usable response, with the request and the fetch time."""
    usable = stream.where(is_usable("status", "body", null_ok=False))
    exploded = usable.select(
        "response_id", "run_id", "fetched_at", F.col("make").alias("request_make"),
        F.col("year").alias("request_year"), F.posexplode(body_records("body")).alias("pos0", "rec"))
    return exploded.select(
        "response_id", "run_id", "fetched_at", (F.col("pos0") + 1).cast("int").alias("pos"),
        "request_make", "request_year", *[F.col(f"rec.{f}").alias(f) for f in RAW_FIELDS])


def flatten_stream(stream: DataFrame, out_uri: str, checkpoint: str, available_now: bool = True,
                   redelivery_within: str | None = None) -> StreamingQuery:
    """Write the records of usable responses exactly once, however late a copy arrives.

    By default every ``response_id`` ever seen is remembered, so a redelivered row is
    ignored even days later; that state grows with the log. When copies are known to
    arrive within ``redelivery_within`` of event time (e.g. ``"48 hours"``), ids are
    forgotten once the watermark passes that bound and the state stays bounded. The
    file sink's commit log keeps restarts from repeating output.
    """
    if redelivery_within:
        first = stream.withWatermark("fetched_at", redelivery_within).dropDuplicatesWithinWatermark(["response_id"])
    else:
        first = stream.dropDuplicates(["response_id"])
    recs = usable_records(first).drop("fetched_at")
    writer = recs.writeStream.format("parquet").option("path", out_uri).outputMode("append")
    return _run(writer, checkpoint, available_now)


def failures(responses: DataFrame) -> DataFrame:
    """Responses without a usable answer, with the reason."""
    reason = (F.when(F.col("status").isNull(), F.lit("no_response"))
              .when(F.col("status") != 200, F.lit("http_status"))
              .otherwise(F.lit("bad_body")))
    return responses.where(~is_usable("status", "body", null_ok=True)).select(
        "response_id", "run_id", "make", "year", "attempt", "status", "body", reason.alias("reason"))


def failed_requests_stream(stream: DataFrame, out_uri: str, checkpoint: str, available_now: bool = True,
                           redelivery_within: str | None = None) -> StreamingQuery:
    """Write each failed request once, while the fetch run is still going.

    A response fails when it has no status, a status other than 200, or a 200 whose body
    is neither a JSON array nor ``null``; ``reason`` says which. Copies are ignored as in
    ``flatten_stream``; the file sink's commit log keeps restarts from repeating rows.
    """
    if redelivery_within:
        first = stream.withWatermark("fetched_at", redelivery_within).dropDuplicatesWithinWatermark(["response_id"])
    else:
        first = stream.dropDuplicates(["response_id"])
    writer = failures(first).writeStream.format("parquet").option("path", out_uri).outputMode("append")
    return _run(writer, checkpoint, available_now)


def status_by_hour_stream(stream: DataFrame, sink: KeyedUpdateSink, checkpoint: str,
                          lateness: str = DEFAULT_LATENESS, available_now: bool = True) -> StreamingQuery:
    """Responses per hourly fetch window and status class; windows close after ``lateness``."""
    counts = (distinct_within(stream, lateness)
              .groupBy(F.window("fetched_at", "1 hour"), status_class().alias("status_class"))
              .agg(F.count("*").alias("n_responses"))
              .select(F.col("window.start").alias("window_start"), "status_class", "n_responses"))
    return sink.keep(counts, checkpoint, available_now)


def violation_counts_by_day_stream(stream: DataFrame, sink: KeyedUpdateSink, checkpoint: str,
                                   rule: RangeRule = TOTAL_WEIGHT_RULE, available_now: bool = True) -> StreamingQuery:
    """Daily records and out-of-range total weights per requested make; late rows count, however late."""
    recs = usable_records(distinct_ever(stream)).withColumn(
        "total_weight_kg", parse_quantity("total_weight"))
    counts = (recs.groupBy(F.window("fetched_at", "1 day"), make_key("request_make").alias("make_key"))
              .agg(F.count("*").alias("n_records"),
                   F.count_if(rule.below()).alias("n_below_min"),
                   F.count_if(rule.above()).alias("n_above_max")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86400).cast("int"))
    out = counts.select(day.alias("day"), "make_key", "n_records", "n_below_min", "n_above_max")
    return sink.keep(out, checkpoint, available_now)


def _latest_state(rows: DataFrame, fields: Sequence[str | Column]) -> DataFrame:
    latest = F.max_by(F.struct(*fields), F.struct("fetched_at", "response_id"))
    return rows.groupBy(make_key("make").alias("make_key"), "year").agg(
        F.count("*").alias("n_responses"), latest.alias("latest"))


def latest_response_stream(stream: DataFrame, sink: KeyedUpdateSink, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Per (make key, year): responses seen and the latest one; a late row never wins
    over a newer one because the state keeps the greatest ``(fetched_at, response_id)``."""
    fields = ["response_id", "run_id", "status", "fetched_at",
              is_usable("status", "body", null_ok=True).alias("usable")]
    state = _latest_state(distinct_ever(stream), fields).select(
        "make_key", "year", "n_responses", "latest.response_id", "latest.run_id", "latest.status",
        "latest.fetched_at", "latest.usable")
    return sink.keep(state, checkpoint, available_now)


def slice_records(winners: DataFrame) -> DataFrame:
    """Normalized, loadable records of each slice's winning response body."""
    exploded = winners.select(F.posexplode(body_records("body")).alias("pos0", "rec")).select("rec.*")
    normalized = exploded.withColumns({
        "year": parse_int_text("year"),
        "dry_weight_kg": parse_quantity("dry_weight"),
        "total_weight_kg": parse_quantity("total_weight"),
    })
    return loadable(normalized)


def _original_partitions(spark: SparkSession, table, root: str, years: list[int], batch_id: int) -> DataFrame:
    """The table's rows of ``years`` as they were before the stream first touched them.

    Years not captured yet are copied in one job, partitioned by year, the first time a
    micro-batch touches them and before anything in them changes. A marker folder per
    captured year (file-system metadata only) records the capture, including years
    that hold no rows, so a replayed batch reuses the copy instead of re-reading a table
    it may already have changed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    base = Path(root)
    fs = base.getFileSystem(conf)

    captured: dict[int, str] = {}
    if fs.exists(base):
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if name.endswith(".years") and status.isDirectory():
                folder = f"{root}/{name[:-len('.years')]}"
                if fs.exists(Path(f"{folder}/_SUCCESS")):
                    for marker in fs.listStatus(status.getPath()):
                        captured.setdefault(int(marker.getPath().getName()[1:]), folder)
    missing = [y for y in years if y not in captured]
    if missing:
        folder = f"{root}/b{batch_id}"
        (table.read().where(F.col("year").isin(missing))
         .write.mode("overwrite").partitionBy("year").parquet(folder))
        for y in missing:
            fs.mkdirs(Path(f"{folder}.years/y{y}"))
            captured[y] = folder

    schema = table.read().schema
    frames = []
    for folder in sorted({captured[y] for y in years}):
        paths = [f"{folder}/year={y}" for y in years
                 if captured[y] == folder and fs.exists(Path(f"{folder}/year={y}"))]
        if paths:
            frames.append(spark.read.schema(schema).option("basePath", folder).parquet(*paths))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*schema.names)


def refresh_target_slices_stream(stream: DataFrame, table, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep a year-partitioned warehouse table current from the response stream.

    The newest usable response of each (make key, year) slice wins; the table always
    equals its original rows of slices without a winner plus the normalized, loadable
    records of every current winner. Each micro-batch rewrites only the year partitions
    its changed slices touch (their years and the years of old and new winning
    records), from two inputs that a replay reads unchanged: the original rows of those
    years and the stored winners. Late responses never displace newer ones
    because the streaming state keeps the greatest ``(fetched_at, response_id)``.
    """
    state_root = f"{checkpoint.rstrip('/')}_state"
    winners = KeyedUpdateSink(f"{state_root}/winners", ["make_key", "year"])
    # copies of a response needn't be dropped: the latest stays the latest
    usable = stream.where(is_usable("status", "body", null_ok=False))
    record_years = F.array_compact(F.array_distinct(F.transform(body_records("latest.body"), lambda r: parse_int_text(r["year"]))))
    state = _latest_state(usable, ["response_id", "fetched_at", "body"]).select(
        "make_key", "year", "latest.response_id", "latest.fetched_at", "latest.body", record_years.alias("record_years"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        winners(batch, batch_id)
        updated = winners.changes(spark, batch_id)
        changed = updated.select("make_key", "year")
        touched = changed.select("year").union(updated.select(F.explode("record_years")))
        current, previous = winners.as_of(spark, batch_id), winners.as_of(spark, batch_id - 1)
        if previous is not None:
            replaced = previous.join(changed, ["make_key", "year"], "left_semi")
            touched = touched.union(replaced.select(F.explode("record_years")))
        years = sorted(r["year"] for r in touched.distinct().collect() if r["year"] is not None)
        if not years:
            return
        original = _original_partitions(spark, table, f"{state_root}/original", years, batch_id)
        slices = current.select(F.col("make_key").alias("_mk"), "year")
        kept = (original.withColumn("_mk", make_key("make"))
                .join(slices, ["_mk", "year"], "left_anti").drop("_mk"))
        held = F.arrays_overlap("record_years", F.array(*map(F.lit, years)))  # only these bodies are parsed
        derived = slice_records(current.where(held)).where(F.col("year").isin(years))
        table.replace_partitions(kept.unionByName(derived), partitions=[(y,) for y in years])

    writer = state.writeStream.outputMode("update").foreachBatch(apply)
    return _run(writer, checkpoint, available_now)
