"""Snapshots that are extended, and slices loaded from their last good answer. All answers are made up for the test."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from specflow.functions.keys import make_key
from specflow.operators.responses import replay_fetch
from specflow.plans.extract import extend_snapshot
from specflow.plans.load import load_last_good_answers, sliced_table
from specflow.schema import RESPONSE_LOG_SCHEMA
from specflow.sources.warehouse import conform


def log_of(spark, *answers):
    """Log rows from (id, make, year, status, records or text); later ones are newer."""
    day = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, "run", make, year, 1, status, body if isinstance(body, str) or body is None else json.dumps(body),
                                   day + datetime.timedelta(hours=k), day) for k, (i, make, year, status, body) in enumerate(answers)], RESPONSE_LOG_SCHEMA)


def grid_of(spark, *rows):
    return spark.createDataFrame(rows, "make string, year int")


def test_extending_asks_only_for_lacking_answers(spark, scratch):
    log = log_of(spark, (1, "Acme", 2019, 200, [{"model": "A1"}, {"model": "A1"}]), (2, "acme ", 2020, 200, []), (3, "Bolt", 2019, 500, "x"),
                 (4, "Cora", 2019, 200, [{"model": "C1"}]), (5, "Dora", 2019, 200, "null"))
    asked = []

    def ask(requests, log=log):
        asked.append(sorted(map(tuple, requests.collect())))
        return replay_fetch(requests, log)

    def rows(snapshot):
        return sorted((r["make_key"], r["request_year"], r["response_id"], r["pos"], r["model"], r["reused"]) for r in snapshot.collect())

    first = extend_snapshot(spark, grid_of(spark, ("Acme", 2019), ("Acme", 2020), ("Bolt", 2019), ("Cora", 2019), ("Dora", 2019)), ask, f"{scratch}/1")
    assert rows(first) == [("acme", 2019, 1, 1, "A1", False), ("acme", 2019, 1, 2, "A1", False), ("cora", 2019, 4, 1, "C1", False)]
    newer = log.union(log_of(spark, (9, "Acme", 2019, 200, [{"model": "new"}]), (8, "Evo", 2021, 200, [{"model": "E1"}])).withColumn("fetched_at", F.current_timestamp()))
    grid = grid_of(spark, ("ACME", 2019), ("Acme", 2020), ("Bolt", 2019), ("Dora", 2019), ("Evo", 2021), ("Evo", 2022))
    second = extend_snapshot(spark, grid, lambda r: ask(r, newer), f"{scratch}/2", f"{scratch}/1")
    assert asked[1] == [("Bolt", 2019), ("Evo", 2021), ("Evo", 2022)]
    assert rows(second) == [("acme", 2019, 1, 1, "A1", True), ("acme", 2019, 1, 2, "A1", True), ("evo", 2021, 8, 1, "E1", False)]
    third = extend_snapshot(spark, grid, lambda r: ask(r, newer), f"{scratch}/3", f"{scratch}/2")
    assert asked[2] == [("Bolt", 2019), ("Evo", 2022)]
    assert [r[:5] for r in rows(third)] == [r[:5] for r in rows(second)]
    left = spark.read.parquet(f"{scratch}/3/unanswered").collect()
    assert sorted((r["make_key"], r["request_year"], r["status"]) for r in left) == [("bolt", 2019, 500), ("evo", 2022, None)]
    with pytest.raises(FileNotFoundError):
        extend_snapshot(spark, grid, ask, f"{scratch}/4", f"{scratch}/nowhere")


def test_slices_load_from_their_last_good_answer(spark, scratch):
    def record(make, model, year, weight=None, kind="Sport"):
        return {"make": make, "model": model, "year": year, "type": kind, "total_weight": weight}

    log = log_of(
        spark, (1, "Acme", 2019, 200, [record("Acme", "old", "2019")]), (2, "ACME ", 2019, 200, [record("acme", "good", "2019", "600.0 kg"), record("acme", "good", "2019", "600.0 kg")]),
        (3, "Acme", 2019, 200, [record("Acme", "heavy", "2019", "601 kg"), record("Acme", "light", "2019", "1 kg")]), (4, "Acme", 2019, 500, None),
        (5, "Bolt", 2020, 200, "null"), (6, "Cora", 2021, 200, [record("Cora", "light", "2021", "44.9 kg")]),
        (7, "Dora", 2022, 200, [record("Dora", "D1", "2022.0"), record("Dora", None, "2022"), record("Dora", "D2", "2021"), record(None, "D3", "2022"), record("Eva", "D4", "2022")]),
        (7, "Dora", 2022, 200, "[]"))
    log = log.where("NOT (response_id = 7 AND body = '[]')").union(log.where("response_id = 3"))
    table = sliced_table(spark, "good_answers", f"{scratch}/table")
    table.create_if_absent()
    table.replace_rows(conform(spark.createDataFrame(
        [("Acme", "gone", 2019, "x"), ("Acme", "stays", 2020, "x"), ("bolt", "gone", 2020, "x"), ("Cora", "stays", 2021, "x"), ("Dora", "gone", 2022, "x")],
        "make string, model string, year int, type string")))
    for _ in range(2):  # running again changes nothing
        load_last_good_answers(log, table, f"{scratch}/report")
        assert sorted((r["make"], r["model"], r["year"]) for r in table.read().collect()) == [
            ("Acme", "stays", 2020), ("Cora", "stays", 2021), ("Dora", "D1", 2022), ("acme", "good", 2019), ("acme", "good", 2019)]
    held = spark.read.parquet(f"{scratch}/report/held_back").collect()
    assert sorted((r["response_id"], r["n_below_min"], r["n_above_max"]) for r in held) == [(3, 1, 1), (6, 1, 0)]
    out = spark.read.parquet(f"{scratch}/report/left_out").collect()
    assert sorted((str(r["model"]), r["reason"]) for r in out) == [("D2", "other_slice"), ("D3", "missing_required"), ("D4", "other_slice"), ("None", "missing_required")]
    load_last_good_answers(log.limit(0), table, f"{scratch}/none")
    assert table.read().where(make_key("make") == "acme").count() == 3
