"""Paged answers, model histories, spec sheets, unit checks and doubtful types on rows made up for the tests."""

import datetime as dt
import json

from specflow.operators import catalogue, pages
from specflow.plans.extract import extract_paged_snapshot
from specflow.schema import RAW_FIELDS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
PAGES = "page_id long, run_id string, make string, year int, page_offset int, attempt int, status int, body string, fetched_at timestamp"


def page_log(spark, rows):
    """Pages from (run, make, offset, status, records or text), fetched a minute apart."""
    return spark.createDataFrame([
        (i, run, make, 2020, offset, 1, status, body if isinstance(body, str) else json.dumps(body), T0 + dt.timedelta(minutes=i))
        for i, (run, make, offset, status, body) in enumerate(rows)], PAGES)


def models(n, **fields):
    return [{"model": f"M{i}", **fields} for i in range(n)]


def test_only_complete_answers_are_extracted(spark, scratch):
    log = page_log(spark, [
        ("r1", "Acme", 0, 200, models(30)), ("r1", " ACME", 30, 200, models(2)), ("r1", "Acme", 60, 200, models(5)),
        ("r2", "Acme", 0, 200, models(30)), ("r2", "Acme", 30, 500, "busy"), ("r2", "Acme", 60, 200, models(1)),
        ("r1", "Bolt", 0, 200, models(3)), ("r1", "Bolt", 0, 200, "null"),
        ("r1", "Cora", 0, 502, "<html>"), ("r1", "Cora", 30, 200, "[]"),
        ("r1", "Dart", 0, 200, models(30)), ("r1", "Dart", 15, 200, models(1)),
    ])
    got = extract_paged_snapshot(spark, log, f"{scratch}/snapshot", f"{scratch}/errors").collect()
    assert sorted((r["make_key"], r["run_id"], r["pos"], r["model"]) for r in got) == sorted(
        ("acme", "r1", i + 1, f"M{i % 30}") for i in range(32))
    missing = spark.read.parquet(f"{scratch}/errors/incomplete_answers").collect()
    assert sorted((r["run_id"], r["make_key"], r["missing_offset"]) for r in missing) == [
        ("r1", "cora", 0), ("r1", "dart", 30), ("r2", "acme", 30)]
    unanswered = spark.read.parquet(f"{scratch}/errors/unanswered_requests").collect()
    assert sorted(r["make_key"] for r in unanswered) == ["cora", "dart"]


def test_history_and_changes_between_answers(spark):
    def answer(run, *records):
        return run, "Acme", 0, 200, list(records)

    log = page_log(spark, [
        answer("r1", {"model": "A", "power": "1"}, {"model": " A ", "power": "1"}, {"model": "B", "power": "1"}, {"type": "x"}),
        answer("r2", {"model": "A", "power": "1"}, {"model": "B", "power": "1"}, {"model": "B", "power": "2"}),
        answer("r3", {"model": "A", "power": "2", "type": "t"}, {"model": "B", "power": "1"}),
        answer("r4"),
        answer("r5", {"model": "A", "power": "2", "type": "t"}),
    ])
    at = [T0 + dt.timedelta(minutes=i) for i in range(5)]
    versions = [(r["model_key"], r["from_run_id"], r["valid_from"], r["valid_to"], r["n_answers"], r["power"])
                for r in pages.spec_history(log).orderBy("valid_from").collect()]
    assert versions == [("A", "r1", at[0], at[2], 2, "1"), ("A", "r3", at[2], at[3], 1, "2"), ("A", "r5", at[4], None, 1, "2")]
    changes = [(r["model_key"], r["run_id"], r["prev_run_id"], r["changed"]) for r in pages.attribute_changes(log).collect()]
    assert changes == [("A", "r3", "r2", ["type", "power"])]


def listing(i, **fields):
    return (i, *[fields.get(f) for f in RAW_FIELDS])


LISTINGS = "listing_id long, " + ", ".join(f"{f} string" for f in RAW_FIELDS)


def test_units_disagree_only_beyond_rounding(spark):
    rows = [listing(1, total_weight="186.0 kg (410.1 pounds)", dry_weight="186.0 kg (411.1 pounds)"),
            listing(2, seat_height=" 790 mm (31.1 inches) ", wheelbase="790 mm (30.0 inches)", top_speed="100 km/h (50 pounds)"),
            listing(3, displacement="1,000 ccm (1.0 cubic inches)", fuel_capacity="10 litres (9 us gallons)", power="9 kg (1 pounds)\n"),
            listing(4)]
    got = {(r["listing_id"], r["column_name"]): (r["metric"], r["imperial"], r["expected_imperial"])
           for r in catalogue.unit_mismatches(spark.createDataFrame(rows, LISTINGS)).collect()}
    assert got == {(1, "dry_weight"): (186.0, 411.1, 410.05932), (2, "wheelbase"): (790.0, 30.0, 31.1023)}


def test_spec_sheets_take_the_commonest_value(spark):
    rows = [listing(1, make="Acme", model="A", year="2020", type="b", power="1", clutch=" "),
            listing(2, make=" ACME", model="A ", year="2020.0", type="a", power=" 1 "),
            listing(3, make="acme", model="A", year="2020", type=None, power="2"),
            listing(4, make="acme", model="A", year="n/a"), listing(5, model="A", year="2020")]
    got = catalogue.model_spec_sheets(spark.createDataFrame(rows, LISTINGS)).collect()
    assert [(r["make_key"], r["model_key"], r["year"], r["n_records"], r["conflicts"], r["type"], r["power"], r["clutch"])
            for r in got] == [("acme", "A", 2020, 3, ["type", "power"], "a", "1", None)]


def test_gaps_are_filled_from_the_nearest_year(spark):
    rows = [listing(1, make="Acme", model="A", year="2015", power="15"), listing(2, make="Acme", model="A", year="2017", clutch="wet"),
            listing(3, make="Acme", model="A", year="2019", power="19", clutch="dry"), listing(4, make="Acme", model="A", year="2020"),
            listing(5, make="Acme", model="B", year="2017", frame="steel"), listing(6, make="Bolt", model="A", year="2017", power="1")]
    got = catalogue.complete_spec_sheets(catalogue.model_spec_sheets(spark.createDataFrame(rows, LISTINGS))).collect()
    assert {(r["make_key"], r["model_key"], r["year"]): (r["filled"], r["filled_from"], r["power"], r["clutch"], r["frame"]) for r in got} == {
        ("acme", "A", 2015): (["clutch"], [2017], "15", "wet", None), ("acme", "A", 2017): (["power"], [2015], "15", "wet", None),
        ("acme", "A", 2019): ([], [], "19", "dry", None), ("acme", "A", 2020): (["clutch", "power"], [2019, 2019], "19", "dry", None),
        ("acme", "B", 2017): ([], [], None, None, "steel"), ("bolt", "A", 2017): ([], [], "1", None, None)}


def test_types_are_judged_without_the_listing_and_its_copies(spark):
    light = [listing(i, type="Trial", total_weight=f"{70 + i % 7} kg", model=str(i)) for i in range(40)]
    heavy = [listing(100 + i, type=" touring", total_weight=f"{300 + i % 9} kg", model=str(i)) for i in range(40)]
    wrong = [listing(200 + i, type="Trial", total_weight="305 kg", model="same") for i in range(30)]  # copies of one listing
    rows = light + heavy + wrong + [listing(300, type=" "), listing(301, type="Trial")]
    got = {r["listing_id"]: r for r in catalogue.mislabelled_types(spark.createDataFrame(rows, LISTINGS)).collect()}
    assert len(got) == 111 and 300 not in got
    assert all(got[i]["predicted_type"] == "touring" and got[i]["suspect"] for i in range(200, 230))
    assert all(not got[100 + i]["suspect"] for i in range(40))
    assert all(0 <= r["confidence"] <= 1 for r in got.values())
    empty = spark.createDataFrame([], LISTINGS)
    assert catalogue.mislabelled_types(empty).count() == 0


def test_type_model_finds_most_types(spark, sf001):
    from specflow.jobs.catalogue import mislabelled_types
    got = mislabelled_types(spark, sf001).selectExpr("avg(int(NOT suspect))", "count(*)").first()
    assert got[1] >= 900 and got[0] >= 0.85
