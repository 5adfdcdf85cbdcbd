"""Response classification, flattening, the REST scan and the extract step.

All bodies and requests below are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from specflow.functions.json_body import body_kind, is_usable
from specflow.operators import responses as ops
from specflow.plans.extract import ExtractError, extract_snapshot, snapshot_or_extract
from specflow.schema import RESPONSE_LOG_SCHEMA
from specflow.sources.rest import rest_scan

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
REC = {"make": "Acme", "model": "R1", "year": 2019, "type": "Sport", "total_weight": "186.0 kg (410.1 pounds)"}


def log_rows(spark, rows):
    full = []
    for i, (make, year, status, body, minutes, attempt) in enumerate(rows):
        t = T0 + dt.timedelta(minutes=minutes)
        full.append((100 + i, "manual__2026-03-01T12:00:00", make, year, attempt, status, body, t, t))
    return spark.createDataFrame(full, RESPONSE_LOG_SCHEMA)


def test_body_kinds(spark):
    bodies = [("[]", "array"), (" [1, 2] ", "array"), ("null", "null"), (" null ", "null"),
              ('{"error": "x"}', "object"), ("<html>502</html>", "invalid"), ('"text"', "invalid"),
              ("3", "invalid"), (None, "invalid"), ("[", "invalid")]
    df = spark.createDataFrame(bodies, "body string, expected string")
    for r in df.select("body", "expected", body_kind("body").alias("kind")).collect():
        assert r["kind"] == r["expected"], r["body"]


def test_response_cases(spark):
    two = json.dumps([REC, REC])
    log = log_rows(spark, [
        ("Acme", 2019, 200, two, 0, 1),
        ("Acme", 2020, 200, "[]", 1, 1),
        ("Acme", 2021, 200, "null", 2, 1),
        ("Acme", 2022, 200, '{"error": "x"}', 3, 1),
        ("Acme", 2023, 400, '{"error": "x"}', 4, 1),
        ("Acme", 2024, 502, "<html>bad gateway</html>", 5, 1),
        ("Acme", 2025, None, None, 6, 1),
    ])
    flat = ops.flatten_responses(log).collect()
    assert len(flat) == 2 and [r["pos"] for r in flat] == [1, 2]
    assert flat[0]["year"] == "2019" and flat[0]["cooling"] is None
    failed = {r["year"]: r["reason"] for r in ops.failed_requests(log).collect()}
    assert failed == {2022: "bad_body", 2023: "http_status", 2024: "http_status", 2025: "no_response"}


def test_redelivered_rows_count_once(spark):
    body = json.dumps([REC])
    log = log_rows(spark, [("Acme", 2019, 200, body, 0, 1)])
    doubled = log.unionByName(log)
    assert ops.flatten_responses(doubled).count() == 1
    dup = ops.duplicate_log_rows(doubled).collect()
    assert [(r["n_copies"], r["identical"]) for r in dup] == [(2, True)]


def test_latest_response_and_make_spelling(spark):
    log = log_rows(spark, [
        ("Acme", 2019, 500, '{"error": "x"}', 10, 1),
        (" acme", 2019, 200, "[]", 20, 2),
        ("ACME ", 2019, 429, '{"error": "slow down"}', 5, 3),
    ])
    got = ops.latest_response_per_request(log).collect()
    assert len(got) == 1
    assert (got[0]["make_key"], got[0]["n_responses"], got[0]["status"], got[0]["usable"]) == ("acme", 3, 200, True)


def test_fetch_with_retries_rounds(spark):
    log = log_rows(spark, [
        ("Acme", 2019, 500, '{"error": "x"}', 0, 1),
        ("Acme", 2019, 200, "[]", 5, 2),
        ("Bolt", 2019, 500, '{"error": "x"}', 0, 1),
    ])
    grid = spark.createDataFrame([("Acme", 2019), ("Bolt", 2019), ("Cora", 2019)], "make string, year int")
    got = {r["make"]: r.asDict() for r in ops.fetch_with_retries(grid, log).collect()}
    assert (got["Acme"]["rounds"], got["Acme"]["succeeded"], got["Acme"]["final_status"]) == (2, True, 200)
    assert (got["Bolt"]["rounds"], got["Bolt"]["succeeded"], got["Bolt"]["final_response_id"]) == (3, False, None)
    assert (got["Cora"]["rounds"], got["Cora"]["succeeded"]) == (3, False)


def test_request_grid_is_a_projection(spark):
    makes = spark.createDataFrame([(1, "Acme", True), (2, "Bolt", False)], "make_id long, make string, enabled boolean")
    grid = ops.request_grid(makes)
    assert grid.count() == 8
    plan = grid._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


# A replay function standing in for the HTTP API; nothing is sent over the network.
def fake_api(params):
    if params["make"] == "Down":
        raise ConnectionError("no route to host")
    if params["make"] == "Err":
        return 500, '{"error": "upstream"}'
    return 200, json.dumps([dict(REC, make=params["make"], year=int(params["year"]))])


def test_rest_scan_bounded_and_errors_are_rows(spark):
    grid = spark.createDataFrame([("Acme", 2019), ("Err", 2019), ("Down", 2019)], "make string, year int")
    scanned = rest_scan(grid, fake_api, parallelism=2)
    assert scanned.rdd.getNumPartitions() == 2
    got = {r["make"]: r for r in scanned.collect()}
    assert got["Acme"]["status"] == 200 and got["Err"]["status"] == 500
    assert got["Down"]["status"] is None and "ConnectionError" in got["Down"]["error"]


def test_extract_keeps_errors_apart(spark, scratch):
    grid = spark.createDataFrame([("Acme", 2019), ("Err", 2019)], "make string, year int")
    answers = rest_scan(grid, fake_api, parallelism=2)
    with pytest.raises(ExtractError):
        extract_snapshot(spark, answers, f"{scratch}/snap", f"{scratch}/resp", f"{scratch}/err")
    assert not os.path.exists(f"{scratch}/snap/_SUCCESS")
    snap = extract_snapshot(spark, answers, f"{scratch}/snap2", f"{scratch}/resp2", f"{scratch}/err2",
                            allow_partial=True)
    assert [r["make"] for r in snap.collect()] == ["Acme"]
    assert os.path.exists(f"{scratch}/snap2/_SUCCESS")
    assert spark.read.parquet(f"{scratch}/err2").count() == 1


def test_snapshot_hit_does_not_extract(spark, scratch):
    grid = spark.createDataFrame([("Acme", 2019)], "make string, year int")
    calls = []

    def extract():
        calls.append(1)
        return extract_snapshot(spark, rest_scan(grid, fake_api, 1), f"{scratch}/snap", f"{scratch}/resp")

    first = snapshot_or_extract(spark, f"{scratch}/snap", extract).collect()
    second = snapshot_or_extract(spark, f"{scratch}/snap", extract).collect()
    assert calls == [1] and first == second
    snapshot_or_extract(spark, f"{scratch}/snap", extract, refresh=True).collect()
    assert calls == [1, 1]


def test_usable_rule_variants(spark):
    df = spark.createDataFrame([(200, "null"), (200, "[]"), (None, "[]"), (200, None)], "status int, body string")
    got = df.select(is_usable(null_ok=True).alias("a"), is_usable(null_ok=False).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [(True, False), (True, True), (False, False), (False, False)]


def test_body_key_inventory_counts_numbers(spark):
    body = json.dumps([{"make": "A", "year": 2019, "power": None}, {"make": "B", "year": "2020"}])
    log = log_rows(spark, [("A", 2019, 200, body, 0, 1)])
    got = {r["key_name"]: (r["n_records"], r["n_non_null"], r["n_numeric"])
           for r in ops.body_key_inventory(log).collect()}
    assert got == {"make": (2, 2, 0), "year": (2, 2, 1), "power": (1, 0, 0)}
    assert ops.flatten_responses(log).select(F.collect_list("year")).first()[0] == ["2019", "2020"]


def flaky_api_factory(marker_dir):
    """A made-up API that fails the first request for makes starting with "Flaky"."""
    def fetch(params):
        make = params["make"]
        if make.startswith("Flaky"):
            marker = os.path.join(marker_dir, f"{make}-{params['year']}")
            if not os.path.exists(marker):
                open(marker, "w").close()
                return 503, "<html>busy</html>"
        if make == "Broken":
            return 500, '{"error": "upstream"}'
        return 200, json.dumps([dict(REC, make=make)])
    return fetch


def test_fetch_in_rounds(spark, scratch):
    from specflow.plans.extract import fetch_in_rounds
    os.makedirs(f"{scratch}/markers")
    grid = spark.createDataFrame([("Acme", 2019), ("Flaky", 2019), ("Broken", 2019)], "make string, year int")
    got = {r["make"]: r for r in fetch_in_rounds(spark, grid, flaky_api_factory(f"{scratch}/markers"),
                                                 f"{scratch}/rounds", parallelism=2).collect()}
    assert (got["Acme"]["rounds"], got["Acme"]["succeeded"]) == (1, True)
    assert (got["Flaky"]["rounds"], got["Flaky"]["succeeded"], got["Flaky"]["status"]) == (2, True, 200)
    assert (got["Broken"]["rounds"], got["Broken"]["succeeded"], got["Broken"]["status"]) == (3, False, 500)
    asked = spark.read.parquet(f"{scratch}/rounds").groupBy("round").count().orderBy("round").collect()
    assert [(r["round"], r["count"]) for r in asked] == [(1, 3), (2, 2), (3, 1)]


def test_resume_fetches_only_pending_rows(spark, scratch):
    from specflow.plans.extract import resume_fetch
    log = log_rows(spark, [("Acme", 2019, 200, "[]", 0, 1), ("Bolt", 2019, 500, '{"error": "x"}', 1, 1)])
    grid = spark.createDataFrame([("Acme", 2019), ("Bolt", 2019), ("Cora", 2019)], "make string, year int")
    fresh = resume_fetch(grid, log, fake_api, f"{scratch}/resumed", parallelism=2)
    assert sorted(r["make"] for r in fresh.collect()) == ["Bolt", "Cora"]


def test_api_key_stays_out_of_columns_and_text(spark):
    from specflow.sources.rest import HttpFetch
    # a made-up key; the URL scheme is refused before any connection is attempted
    key = "made-up-key-123"
    fetch = HttpFetch("unsupported://specs/none", api_key=key, timeout=0.01)
    assert key not in repr(fetch) and key not in str(fetch)
    grid = spark.createDataFrame([("Acme", 2019)], "make string, year int")
    rows = rest_scan(grid, fetch, parallelism=1).collect()
    assert rows[0]["status"] is None and rows[0]["error"]
    assert all(key not in str(v) for r in rows for v in r)


def test_text_after_the_json_value_makes_a_body_invalid(spark):
    bodies = [("[] junk", "invalid"), ('{"a":1} junk', "invalid"), ("[]],[[]", "invalid"), ("[1]}", "invalid"),
              ("[],[]", "invalid"), ("", "invalid"), ("[\n {\"a\": 1}\n]\n", "array"), ('{"a":1},"b":{}', "invalid")]
    log = log_rows(spark, [("Acme", 2019, 200, body, i, 1) for i, (body, _) in enumerate(bodies)])
    got = {r["response_id"]: (r["kind"], r["n_records"]) for r in ops.classify_bodies(log).collect()}
    assert got == {100 + i: (kind, 1 if kind == "array" else 0) for i, (_, kind) in enumerate(bodies)}
    assert ops.failed_requests(log).count() == 7


def test_an_element_that_is_no_object_costs_no_other_record(spark):
    log = log_rows(spark, [("Acme", 2019, 200, '[{"make": "Acme"}, 5, null, {"make": "Bolt"}]', 0, 1)])
    got = [(r["pos"], r["make"]) for r in ops.flatten_responses(log).orderBy("pos").collect()]
    assert got == [(1, "Acme"), (2, None), (3, None), (4, "Bolt")]
    wrong = sorted((r["pos"], r["record_make"]) for r in ops.response_make_mismatch(log.unionByName(log)).collect())
    assert wrong == [(2, None), (3, None), (4, "Bolt")]


def test_key_inventory_with_repeated_keys_and_copies(spark):
    log = log_rows(spark, [("A", 2019, 200, '[{"make": 1, "make": "A"}, {"make": null, "y": 1.5}, 7]', 0, 1),
                           ("A", 2020, 200, '[{"make": "A"}]', 1, 1)])
    got = {r["key_name"]: (r["n_records"], r["n_non_null"], r["n_numeric"])
           for r in ops.body_key_inventory(log.unionByName(log)).collect()}
    assert got == {"make": (3, 2, 0), "y": (1, 1, 1)}


def test_bodies_over_several_lines_are_read_whole(spark, scratch):
    from specflow.sources.jsonio import read_json_array, read_json_array_lines, write_json_documents
    body = json.dumps([REC, dict(REC, model="R2\nb")], indent=2)
    docs = spark.createDataFrame([(body,), (body.replace("\n", "\r\n"),)], "body string")
    write_json_documents(docs, "body", f"{scratch}/lines")
    got = read_json_array_lines(spark, f"{scratch}/lines")
    assert sorted(r["model"] for r in got.collect()) == ["R1", "R1", "R2\nb", "R2\nb"]

    os.makedirs(f"{scratch}/docs")
    with open(f"{scratch}/docs/a.json", "w") as f:
        f.write(body)
    assert read_json_array(spark, f"{scratch}/docs", "model string, power string").collect() == [("R1", None), ("R2\nb", None)]
    with open(f"{scratch}/docs/b.json", "w") as f:
        f.write(body[:-40])
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        read_json_array(spark, f"{scratch}/docs", "model string, power string").collect()


def test_replay_sorts_and_shuffles_no_unchosen_bodies(spark, sf001):
    from specflow.jobs.common import response_log
    log = response_log(spark, sf001)
    grid = log.select("make", "year").distinct()
    answers = ops.replay_fetch(grid, log)
    answers.collect()
    text = answers._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortAggregate" not in text and "LeftSemi" in text
