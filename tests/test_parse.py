"""Weight and year text parsing, including malformed spellings."""

import pytest
from pyspark.sql import functions as F

from specflow.functions.parse import parse_int_text, parse_quantity

# Weight and year texts below are made up for the tests; malformed ones on purpose.
WEIGHTS = [
    ("186.0 kg (410.1 pounds)", 186.0), ("120.3 kg", 120.3), ("0 kg", 0.0), ("-5 kg", -5.0),
    ("150", 150.0), (" 99.5  kg", 99.5), ("1e2 kg", 100.0), ("10 kg / 12 kg", 10.0),
    ("", None), (None, None), (" ", None), ("150kg", None), ("150 KG", None), ("1,200 kg", None),
    ("330 pounds", None), ("n/a", None), ("12f kg", None), ("0x1p3 kg", None),
    ("nan kg", None), ("inf kg", None), ("1_000 kg", None), (".5 kg", 0.5), ("+7.25 kg", 7.25),
]

YEARS = [
    ("2015", 2015), (" 2016 ", 2016), ("+7", 7), ("2017.9", 2017), ("-3.9", -3), ("2018.", 2018),
    ("abc", None), ("", None), (None, None), ("1e3", None), ("2019-20", None), ("99999999999", None),
    (".5", None), ("19", 19), ("n/a", None), ("2019.0", 2019),
]


def test_weight_texts(spark):
    df = spark.createDataFrame(WEIGHTS, "text string, expected double")
    rows = df.select("text", "expected", parse_quantity("text").alias("got")).collect()
    for r in rows:
        assert r["got"] == r["expected"], r["text"]


def test_year_texts(spark):
    df = spark.createDataFrame(YEARS, "text string, expected int")
    rows = df.select("text", "expected", parse_int_text("text").alias("got")).collect()
    for r in rows:
        assert r["got"] == r["expected"], r["text"]


def test_other_units(spark):
    df = spark.createDataFrame([("649.0 ccm (39.6 cubic inches)",), ("67.0 HP (50.0 kW) @ 8000 RPM",),
                                ("180.0 km/h (111.8 mph)",), ("13.0 litres (3.43 US gallons)",)], "t string")
    got = df.select(parse_quantity("t", "ccm").alias("ccm"), parse_quantity("t", "HP").alias("hp"),
                    parse_quantity("t", "km/h").alias("kmh"), parse_quantity("t", "litres").alias("l")).collect()
    assert got[0]["ccm"] == 649.0 and got[1]["hp"] == 67.0 and got[2]["kmh"] == 180.0 and got[3]["l"] == 13.0
    # a text whose unit is another one is not a plain number
    assert got[0]["hp"] is None


def test_raise_on_malformed(spark):
    df = spark.createDataFrame([("150kg",)], "t string")
    with pytest.raises(Exception, match="malformed"):
        df.select(parse_quantity("t", on_error="raise")).collect()
    ok = spark.createDataFrame([("150 kg",), ("",), (None,)], "t string")
    assert [r[0] for r in ok.select(parse_quantity("t", on_error="raise")).collect()] == [150.0, None, None]


def test_unknown_error_mode():
    with pytest.raises(ValueError):
        parse_quantity("t", on_error="ignore")


def test_no_python_in_plan(spark):
    df = spark.createDataFrame(WEIGHTS, "text string, expected double").select(
        parse_quantity("text").alias("w"), parse_int_text(F.col("text")).alias("y"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
