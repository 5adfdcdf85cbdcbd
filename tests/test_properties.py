"""Property checks: the native parse agrees with a plain Python reading of the same rule,
round trips keep rows, and the checks partition the rows."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from specflow.functions.parse import parse_int_text, parse_quantity
from specflow.operators import quality
from specflow.schema import STAGED_SCHEMA
from specflow.sources.jsonio import read_jsonl, write_jsonl

NUMBER = re.compile(r"\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*")
INTEGER = re.compile(r"\s*([+-]?\d+)(\.\d*)?\s*")


def python_quantity(text, unit="kg"):
    """The weight rule written directly in Python, one value at a time."""
    if text is None or text == "":
        return None
    head = text.split(f" {unit}", 1)[0]
    m = NUMBER.fullmatch(head)
    return float(m.group(1)) if m else None


def python_year(text):
    if text is None:
        return None
    m = INTEGER.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


# Generated texts are made up: fragments of real spellings mixed with malformed ones.
pieces = st.sampled_from(["", " ", "  ", "1", "12", "186", ".", "0", "5", "e", "E3", "-", "+", "kg", " kg",
                          " KG", "kg ", " (", "410.1", " pounds)", ",", "n/a", "nan", "inf", "x", "\t"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=7).map("".join))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r["i"]: (r["w"], r["y"]) for r in df.select(
        "i", parse_quantity("t").alias("w"), parse_int_text("t").alias("y")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (python_quantity(v), python_year(v)), repr(v)


rows = st.lists(st.tuples(
    st.integers(min_value=0, max_value=10**12),
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.integers(min_value=1900, max_value=2100)),
    st.one_of(st.none(), st.floats(min_value=0, max_value=2000, allow_nan=False)),
), max_size=20)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_jsonl_round_trip_is_identity(spark, tmp_path_factory, data):
    uri = str(tmp_path_factory.mktemp("jsonl"))
    df = spark.createDataFrame([(r, m, y, w) for r, m, y, w in data],
                               "rec_id long, make string, year int, total_weight_kg double")
    write_jsonl(df, uri)
    back = read_jsonl(spark, uri, STAGED_SCHEMA).select(*df.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_rules_partition_rows(spark, sf001):
    from specflow.jobs.common import staged
    s = staged(spark, sf001)
    counts = quality.violation_counts(s).first()
    valid = s.where("total_weight_kg BETWEEN 45 AND 600").count()
    missing = s.where("total_weight_kg IS NULL").count()
    assert counts["n_below_min"] + counts["n_above_max"] + valid + missing == s.count()


def test_violation_counts_scan_once(spark, sf001):
    from specflow.jobs.common import staged
    df = quality.violation_counts(staged(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1


def test_normalize_keeps_every_row(spark, sf001):
    from specflow.jobs.common import records, staged
    assert staged(spark, sf001).count() == records(spark, sf001).count()


# Small made-up rows with repeats and nulls, for brute-force comparisons.
small_rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(small_rows, small_rows)
def test_multiset_diff_matches_counter(spark, left, right):
    from collections import Counter

    from specflow.operators.compare import multiset_diff
    schema = "k string, v int"
    got = {(r["k"], r["v"], r["side"]): r["n"] for r in multiset_diff(
        spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k", "v"]).collect()}
    a, b = Counter(left), Counter(right)
    expected = {}
    for row in set(a) | set(b):
        if a[row] > b[row]:
            expected[(*row, "added")] = a[row] - b[row]
        elif b[row] > a[row]:
            expected[(*row, "removed")] = b[row] - a[row]
    assert got == expected


# Made-up log rows: (make spelling, attempt, status, body, minute fetched).
log_rows = st.lists(st.tuples(st.sampled_from(["Acme", " acme", "Bolt"]), st.integers(min_value=1, max_value=4),
                              st.sampled_from([200, 500, None]), st.sampled_from(["[]", "null", '{"e": 1}', None]),
                              st.integers(min_value=0, max_value=5)), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log_rows)
def test_fetch_with_retries_matches_python(spark, rows):
    import datetime as dt

    from specflow.operators.responses import fetch_with_retries
    from specflow.schema import RESPONSE_LOG_SCHEMA
    t0 = dt.datetime(2026, 3, 1)
    full = [(i, "run", m, 2019, a, s, b, t0 + dt.timedelta(minutes=t), t0 + dt.timedelta(minutes=t))
            for i, (m, a, s, b, t) in enumerate(rows)]
    log = spark.createDataFrame(full, RESPONSE_LOG_SCHEMA)
    grid = spark.createDataFrame([("Acme", 2019), ("Bolt", 2019), ("Cora", 2019)], "make string, year int")
    got = {r["make"]: (r["rounds"], r["succeeded"], r["final_response_id"], r["final_status"])
           for r in fetch_with_retries(grid, log).collect()}

    def usable(status, body):
        return status == 200 and body is not None and body.strip() in ("[]", "null")

    expected = {}
    for make in ("Acme", "Bolt", "Cora"):
        answers = {}
        for k in (1, 2, 3):
            hits = [r for r in full if r[2].strip().lower() == make.lower() and r[4] == k]
            answers[k] = max(hits, key=lambda r: (r[7], r[0])) if hits else None
        rounds = 3
        for k in (1, 2):
            if answers[k] is not None and usable(answers[k][5], answers[k][6]):
                rounds = k
                break
        final = answers[rounds]
        expected[make] = (rounds, bool(final is not None and usable(final[5], final[6])),
                          None if final is None else final[0], None if final is None else final[5])
    assert got == expected


# Made-up records: make spelling, year, total weight (ties and out-of-range values included).
weight_rows = st.lists(st.tuples(st.sampled_from(["Acme", " ACME", "Bolt", None]), st.sampled_from([2019, 2020, None]),
                                 st.sampled_from([44.0, 45.0, 100.0, 100.0, 600.0, 601.0, None])), max_size=15)


# Made-up log rows: (run, status, number of records in an array body or None, minute fetched).
drift_rows = st.lists(st.tuples(st.sampled_from(["r1", "r2", "r3"]), st.sampled_from([200, 500]),
                                st.sampled_from([0, 1, 2, None]), st.integers(min_value=0, max_value=30)),
                      max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(drift_rows)
def test_record_count_drift_matches_python(spark, rows):
    import datetime as dt
    import json

    from specflow.operators.responses import record_count_drift
    from specflow.schema import RESPONSE_LOG_SCHEMA
    t0 = dt.datetime(2026, 3, 1)
    full = [(i, run, "Acme", 2019, 1, s, None if n is None else json.dumps([{}] * n),
             t0 + dt.timedelta(minutes=t), t0 + dt.timedelta(minutes=t)) for i, (run, s, n, t) in enumerate(rows)]
    got = sorted((r["run_id"], r["prev_run_id"], r["n_records"], r["prev_n_records"], r["change"])
                 for r in record_count_drift(spark.createDataFrame(full, RESPONSE_LOG_SCHEMA)).collect())
    latest = {}
    for r in full:
        if r[5] == 200 and r[6] is not None:
            key = (r[7], r[0])
            if r[1] not in latest or key > latest[r[1]][0]:
                latest[r[1]] = (key, len(json.loads(r[6])))
    ordered = sorted(latest.items(), key=lambda kv: kv[1][0])
    expected = sorted((run, prev_run, n, pn, n - pn)
                      for (prev_run, (_, pn)), (run, (_, n)) in zip(ordered, ordered[1:]))
    assert got == expected
