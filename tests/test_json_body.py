"""Records of response bodies, value by value as written. All bodies are made up for the test."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from specflow.functions.json_body import body_records
from specflow.operators.responses import body_key_inventory, flatten_responses, propose_table_schema
from specflow.schema import RAW_FIELDS, RAW_RECORD_SCHEMA, RESPONSE_LOG_SCHEMA

FIELDS = ("make", "model", "year")


def read(spark, bodies):
    """make, model and year of every element of each body."""
    rows = spark.createDataFrame(list(enumerate(bodies)), "k int, body string").select("k", body_records("body").alias("r")).collect()
    return [[tuple(e[f] if e is not None else None for f in FIELDS) for e in r["r"]] for r in sorted(rows)]


def test_values_stay_as_written(spark):
    assert read(spark, [
        '[{"year": 2019.50, "make": 1.0e3, "model": -0.0}, {"year": 2019, "make": "1.50", "model": -0}]',
        '[{"year": 12345678901234567890123, "make": true, "model": null}]',
        '[{"make": {"n": 1.50, "t": "2.50", "l": [1.0, "x"]}, "model": "a \\\\" 3.10 \\"", "year": [2.0]}]'.replace('\\\\"', '\\"'),
        ' [ {"make" : "4.0 \\u0041\\n" , "other": 5.0} ] ', "[]",
    ]) == [
        [("1.0e3", "-0.0", "2019.50"), ("1.50", "-0", "2019")],
        [("true", None, "12345678901234567890123")],
        [('{"n":1.50,"t":"2.50","l":[1.0,"x"]}', 'a " 3.10 "', "[2.0]")],
        [("4.0 A\n", None, None)], [],
    ]


def test_only_objects_are_records(spark):
    none = (None, None, None)
    assert read(spark, [
        '["{\\"make\\":\\"zz\\"}", {"make": "a"}, 5, 5.50, null, [1], [{"make": "q"}], "", "x"]',
        '[{"make": "a", "model": "{\\"make\\":\\"zz\\"}"}, {"make": "b", "make": "c"}]',
        '["text", {"make": 1.50}]', '["{\\"make\\":\\"zz\\"}"]', '[{"make": "a"}, null]',
    ]) == [
        [none, ("a", None, None), none, none, none, none, none, none, none],
        [("a", '{"make":"zz"}', None), ("c", None, None)],
        [none, ("1.50", None, None)], [none], [("a", None, None), none],
    ]


class Number(str):
    """A number token as written."""


def as_text(value):
    """The text of one value, nested ones as JSON without spaces."""
    def nested(v):
        if isinstance(v, Number):
            return str(v)
        if isinstance(v, dict):
            return "{" + ",".join(f"{json.dumps(k)}:{nested(x)}" for k, x in v.items()) + "}"
        return "[" + ",".join(map(nested, v)) + "]" if isinstance(v, list) else json.dumps(v)

    return value if value is None or type(value) is str else nested(value)


TEXT = st.text("ab {}[]:,\\\"'1.0e-", max_size=8)
SCALAR = st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20), st.floats(allow_nan=False, allow_infinity=False), TEXT)
VALUE = st.recursive(SCALAR, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(TEXT, inner, max_size=3)), max_leaves=5)
ELEMENT = st.one_of(st.dictionaries(st.sampled_from((*FIELDS, "other")), VALUE), SCALAR)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(ELEMENT, max_size=4), min_size=40, max_size=40))
def test_records_equal_python(spark, bodies):
    texts = [json.dumps(b) for b in bodies]
    expected = [[tuple(as_text(e.get(f)) if isinstance(e, dict) else None for f in FIELDS)
                 for e in json.loads(t, parse_float=Number, parse_int=Number)] for t in texts]
    assert read(spark, texts) == expected


def log_of(spark, *bodies):
    rows = [(k, "run", "a", 2020, 1, 200, body, None, None) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_LOG_SCHEMA)


def test_flattened_and_counted_alike(spark):
    log = log_of(spark, '["{\\"make\\":\\"zz\\"}", {"make": "a", "year": 2019.50}]')
    flat = flatten_responses(log).select("pos", *FIELDS).orderBy("pos").collect()
    assert list(map(tuple, flat)) == [(1, None, None, None), (2, "a", None, "2019.50")]
    assert {r["key_name"]: r["n_numeric"] for r in body_key_inventory(log).collect()} == {"make": 0, "year": 1}


def test_proposed_columns(spark):
    log = log_of(spark, '[{"i": 1, "d": 2019.50, "m": 1, "b": true, "t": "\u00e9\\n", "big": 9223372036854775808, "n": null, "mix": 1.250}]',
                 '[{"i": -9223372036854775808, "d": 1, "m": "ab", "b": false, "t": "x", "big": 1, "o": {"a": 1.0}, "mix": true}, 5, "{\\"z\\": 1}", null]',
                 '[{"i": 1, "i": 2, "d": 1e3, "m": [1], "b": true, "t": "", "big": 2, "n": null, "mix": 12}]', "null", '{"error": "x"}')
    log = log.union(log.limit(2))
    got = {r["key_name"]: tuple(r)[1:] for r in propose_table_schema(log).collect()}
    assert got == {
        "i": (["integer"], "BIGINT", False, None), "d": (["decimal", "integer"], "DOUBLE", False, None),
        "m": (["integer", "nested", "text"], "STRING", False, 2), "b": (["boolean"], "BOOLEAN", False, None), "t": (["text"], "STRING", False, 3),
        "big": (["decimal", "integer"], "DOUBLE", False, None), "n": ([], "STRING", True, None), "o": (["nested"], "STRING", True, None),
        "mix": (["boolean", "decimal", "integer"], "STRING", False, 5)}
    assert propose_table_schema(log.limit(0)).collect() == []


@pytest.mark.parametrize("size", [300_000])
def test_long_bodies(spark, size):
    body = '[{"model": "' + "x1 \\\\" * size + '", "year": 2019.50}, {"make": ' + "9" * size + ".0}]"
    row = spark.createDataFrame([(body,)], "body string").select(F.inline(body_records("body", RAW_RECORD_SCHEMA))).select(
        F.length("model").alias("model"), "year", F.length("make").alias("make")).collect()
    assert [tuple(r) for r in row] == [(4 * size, "2019.50", None), (None, None, size + 2)]
    assert len(RAW_FIELDS) == 41
