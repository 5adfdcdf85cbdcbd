"""Streaming jobs: restarts from a checkpoint neither lose nor repeat output."""

import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from specflow.jobs import streams
from specflow.jobs.common import response_log, target
from specflow.operators import responses as ops
from specflow.schema import TARGET_COLUMNS
from specflow.sources.warehouse import CatalogTable
from specflow.streaming import log_stream as ls
from tests.conftest import normalized_rows


def split_log(spark, sf_dir, folder, parts):
    """Write the log in log order as ``parts`` files into ``folder``; return their paths."""
    log = response_log(spark, sf_dir).withColumn("_part", F.ntile(parts).over(
        Window.orderBy("logged_at", "response_id")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        log.where(F.col("_part") == i).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def feed(src, part_path, i):
    for name in os.listdir(part_path):
        if name.endswith(".parquet"):
            os.link(os.path.join(part_path, name), os.path.join(src, f"{i:03d}-{name}"))


def test_flatten_restart_exactly_once(spark, sf001, scratch):
    parts = split_log(spark, sf001, os.path.join(scratch, "parts"), 3)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for i, p in enumerate(parts):
        feed(src, p, i)
        ls.flatten_stream(ls.read_log_stream(spark, src), out, cp).awaitTermination()
    # a restart with nothing new writes nothing more
    ls.flatten_stream(ls.read_log_stream(spark, src), out, cp).awaitTermination()
    got = spark.read.parquet(out)
    expected = ops.flatten_responses(response_log(spark, sf001))
    assert got.count() == expected.count()
    assert got.select("response_id", "pos").distinct().count() == got.count()
    assert normalized_rows(got.select(*expected.columns).collect()) == normalized_rows(expected.collect())


def test_latest_state_survives_restart(spark, sf001, scratch):
    parts = split_log(spark, sf001, os.path.join(scratch, "parts"), 2)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    sink = ls.KeyedUpdateSink(os.path.join(scratch, "out"), ["make_key", "year"])
    cp = os.path.join(scratch, "cp")
    for i, p in enumerate(parts):
        feed(src, p, i)
        ls.latest_response_stream(ls.read_log_stream(spark, src, max_files_per_trigger=1), sink, cp).awaitTermination()
    got = sink.current(spark)
    expected = ops.latest_response_per_request(response_log(spark, sf001))
    assert normalized_rows(got.select(*expected.columns).collect()) == normalized_rows(expected.collect())


def test_hourly_counts_match_batch(spark, sf001, scratch):
    parts = split_log(spark, sf001, os.path.join(scratch, "parts"), 3)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    sink = ls.KeyedUpdateSink(os.path.join(scratch, "out"), ["window_start", "status_class"])
    cp = os.path.join(scratch, "cp")
    for i, p in enumerate(parts):
        feed(src, p, i)
        ls.status_by_hour_stream(ls.read_log_stream(spark, src), sink, cp).awaitTermination()
    got = sink.current(spark)
    distinct = ops.distinct_responses(response_log(spark, sf001))
    expected = distinct.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"),
                                ls.status_class().alias("status_class")).agg(F.count("*").alias("n_responses"))
    assert normalized_rows(got.collect()) == normalized_rows(expected.collect())


def test_refresh_slices_restart_matches_batch(spark, sf001, scratch):
    from specflow.functions.json_body import is_usable
    from specflow.jobs.common import target
    from specflow.sources.warehouse import CatalogTable
    from specflow.streaming.log_stream import refresh_target_slices_stream, slice_records

    table = CatalogTable(spark, "stream_slices_test", os.path.join(scratch, "table"), partition_by=("year",))
    table.create_if_absent()
    table.replace_rows(target(spark, sf001))
    parts = split_log(spark, sf001, os.path.join(scratch, "parts"), 2)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    cp = os.path.join(scratch, "cp")
    for i, p in enumerate(parts):
        feed(src, p, i)
        refresh_target_slices_stream(ls.read_log_stream(spark, src), table, cp).awaitTermination()

    log = response_log(spark, sf001).where(is_usable("status", "body", null_ok=False))
    winners = ops.latest_by_request(log, fields=("response_id", "body")).select("make_key", "year", "body")
    slices = winners.select("make_key", "year")
    kept = (target(spark, sf001).withColumn("make_key", ls.make_key("make"))
            .join(slices, ["make_key", "year"], "left_anti").drop("make_key"))
    expected = kept.unionByName(slice_records(winners)).select(*TARGET_COLUMNS)
    assert normalized_rows(table.read().collect()) == normalized_rows(expected.collect())


def test_flatten_with_bounded_redelivery_matches_batch(spark, sf001, scratch):
    parts = split_log(spark, sf001, os.path.join(scratch, "parts"), 2)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for i, p in enumerate(parts):
        feed(src, p, i)
        ls.flatten_stream(ls.read_log_stream(spark, src), out, cp, redelivery_within="48 hours").awaitTermination()
    got = spark.read.parquet(out)
    expected = ops.flatten_responses(response_log(spark, sf001))
    assert normalized_rows(got.select(*expected.columns).collect()) == normalized_rows(expected.collect())


def test_failed_requests_stream_restart_matches_batch(spark, sf001, scratch):
    parts = split_log(spark, sf001, os.path.join(scratch, "parts"), 3)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for i, p in enumerate(parts):
        feed(src, p, i)
        ls.failed_requests_stream(ls.read_log_stream(spark, src), out, cp).awaitTermination()
    got = spark.read.parquet(out)
    expected = ops.failed_requests(response_log(spark, sf001))
    assert got.select("response_id").distinct().count() == got.count()
    assert normalized_rows(got.select(*expected.columns).collect()) == normalized_rows(expected.collect())


def test_rows_logged_days_late_still_count(spark, scratch):
    """Three files in three batches; the last holds a response fetched 100 hours before the others."""
    import datetime as dt

    from specflow.schema import RESPONSE_LOG_SCHEMA

    src = os.path.join(scratch, "late")
    os.makedirs(src)
    noon = dt.datetime(2026, 5, 10, 12)
    body = '[{"make": "%s", "model": "m", "year": "2020", "type": "t", "total_weight": "30 kg"}]'
    for i, (make, fetched) in enumerate([("a", noon), ("c", noon), ("b", noon - dt.timedelta(hours=100))]):
        values = dict(response_id=i, run_id="r", make=make, year=2020, attempt=1, status=200, body=body % make,
                      fetched_at=fetched, logged_at=noon)
        path = os.path.join(scratch, f"f{i}")
        spark.createDataFrame([tuple(values[f.name] for f in RESPONSE_LOG_SCHEMA)], RESPONSE_LOG_SCHEMA).coalesce(1).write.parquet(path)
        feed(src, path, i)
    log = lambda: ls.read_log_stream(spark, src, max_files_per_trigger=1)
    latest = ls.KeyedUpdateSink(os.path.join(scratch, "latest"), ["make_key", "year"])
    ls.latest_response_stream(log(), latest, os.path.join(scratch, "c1")).awaitTermination()
    assert {r["make_key"] for r in latest.current(spark).collect()} == {"a", "b", "c"}
    days = ls.KeyedUpdateSink(os.path.join(scratch, "days"), ["day", "make_key"])
    ls.violation_counts_by_day_stream(log(), days, os.path.join(scratch, "c2")).awaitTermination()
    assert {(r["make_key"], str(r["day"]), r["n_below_min"]) for r in days.current(spark).collect()} == {
        ("a", "2026-05-10", 1), ("c", "2026-05-10", 1), ("b", "2026-05-06", 1)}


def test_update_sink_stores_only_changes_and_reads_the_newest(spark, scratch):
    sink = ls.KeyedUpdateSink(f"{scratch}/table", ["k"], compact_every=3)

    def batch(*rows):
        return spark.createDataFrame(rows, "k string, v int")

    written = [batch(("a", 1), ("b", 1), (None, 1)), batch(("a", 2)), batch((None, 3), ("c", 3)), batch(("b", 4))]
    for number, rows in enumerate(written):
        sink(rows, number)
    sink(written[3], 3)  # replayed after a failure
    assert sorted(map(tuple, sink.current(spark).collect()), key=str) == [("a", 2), ("b", 4), ("c", 3), (None, 3)]
    assert sorted(map(tuple, sink.as_of(spark, 1).collect()), key=str) == [("a", 2), ("b", 1), (None, 1)]
    assert sink.changes(spark, 3).count() == 1
    assert os.listdir(f"{scratch}/table/full") == ["batch=2"]
    assert sink.as_of(spark, -1) is None


def test_log_table_as_file_folder_or_without_rows(spark, sf0001, scratch):
    """All jobs read the same rows, however the log table is stored."""
    log = response_log(spark, sf0001)
    split, empty, bare = (os.path.join(scratch, name) for name in ("split", "empty", "bare"))
    log.repartition(3).write.parquet(f"{split}/api_responses.parquet")
    log.limit(0).write.parquet(f"{empty}/api_responses.parquet")
    os.makedirs(f"{bare}/api_responses.parquet")
    for job in (streams.stream_flatten_responses, streams.stream_failed_requests, streams.stream_status_by_hour,
                streams.stream_violation_counts_by_day, streams.stream_latest_response_state):
        expected = job(spark, sf0001)
        got = job(spark, split)
        assert got.schema == expected.schema
        assert normalized_rows(got.collect()) == normalized_rows(expected.collect()) != []
        for none in (empty, bare):
            assert job(spark, none).columns == expected.columns
            assert job(spark, none).count() == 0


def test_refresh_reads_a_folder_of_part_files(spark, sf0001, scratch):
    response_log(spark, sf0001).repartition(3).write.parquet(f"{scratch}/api_responses.parquet")
    tables = []
    for source in (sf0001, scratch):
        table = CatalogTable(spark, f"refreshed_{uuid.uuid4().hex[:8]}", f"{scratch}/{len(tables)}", partition_by=("year",))
        table.create_if_absent()
        table.replace_rows(target(spark, sf0001))
        ls.refresh_target_slices_stream(ls.stream_log_table(spark, source), table, f"{scratch}/checkpoint{len(tables)}").awaitTermination()
        tables.append(normalized_rows(table.read().collect()))
    assert tables[0] == tables[1] != normalized_rows(target(spark, sf0001).collect())
