"""Range gate, required fields, quarantine and the rule table."""

import json
import os
import random

import pytest

from specflow.operators import quality
from specflow.operators.quality import RangeCheckError, RangeRule
from specflow.plans.stage import check_stage

# Records in these tests are made up; weights chosen to sit on and around the limits.
SCHEMA = "rec_id long, make string, model string, year int, type string, total_weight string, total_weight_kg double"


def weights_df(spark, values):
    rows = [(i, "A", "M", 2020, "Sport", None if v is None else f"{v} kg", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def report(spark, values):
    return {r["rule"]: r.asDict() for r in quality.range_report(weights_df(spark, values)).collect()}


@pytest.mark.parametrize("values, below, above", [
    ([45.0, 200.0, 600.0], 0, 0),
    ([600.0, 600.1], 0, 1),
    ([44.9, 200.0], 1, 0),
    ([10.0, 10.0, 700.0], 2, 1),
    ([None, 600.0], 0, 0),
    ([None, None], 0, 0),
    ([], 0, 0),
])
def test_gate_cases(spark, values, below, above):
    r = report(spark, values)
    assert r["below_min"]["n_rows"] == below and r["above_max"]["n_rows"] == above
    assert r["below_min"]["passed"] == (below == 0) and r["above_max"]["passed"] == (above == 0)


def test_maximum_is_not_inverted(spark):
    # weights under the maximum are valid; only weights above it break the rule
    r = report(spark, [100.0, 599.9])
    assert r["above_max"]["n_rows"] == 0


def test_samples_sorted_and_bounded(spark):
    r = report(spark, [5.0, 1.0, 3.0, 1.0] + [700.0 + i for i in range(20)])
    assert r["below_min"]["sample"] == [1.0, 1.0, 3.0, 5.0]
    assert r["above_max"]["sample"] == [700.0 + i for i in range(10)]
    assert r["below_min"]["limit"] == 45.0 and r["above_max"]["limit"] == 600.0


def test_enforce_writes_alerts_then_raises(spark, scratch):
    df = weights_df(spark, [10.0, 10.0, 700.0])
    alerts = os.path.join(scratch, "alerts")
    with pytest.raises(RangeCheckError) as err:
        check_stage(df, alerts_uri=alerts, run_id="manual__2026-05-01T00:00:00", raise_on_failure=True)
    assert {f["rule"] for f in err.value.failed} == {"below_min", "above_max"}
    written = [json.loads(line) for name in os.listdir(alerts) if name.endswith(".json")
               for line in open(os.path.join(alerts, name))]
    assert {a["rule"]: a["n_rows"] for a in written} == {"below_min": 2, "above_max": 1}
    assert all(a["run_id"] == "manual__2026-05-01T00:00:00" and a["task"] == "check_stage" for a in written)


def test_enforce_passes_clean_data(spark, scratch):
    rows = check_stage(weights_df(spark, [45.0, 600.0, None]), alerts_uri=os.path.join(scratch, "a"))
    assert rows.count() == 2
    assert not os.path.exists(os.path.join(scratch, "a"))


def test_rule_rejects_inverted_limits():
    with pytest.raises(ValueError):
        RangeRule("total_weight_kg", 500, 50)


def test_not_null_violations(spark):
    rows = [(1, None, "M", 2020, "T"), (2, "A", None, None, None), (3, "", "", 2020, " "), (4, "A", "M", 2020, "T")]
    df = spark.createDataFrame(rows, "rec_id long, make string, model string, year int, type string")
    got = {r["rec_id"]: r["missing"] for r in quality.not_null_violations(df).collect()}
    assert got == {1: ["make"], 2: ["model", "year", "type"]}


def test_quarantine_reasons(spark):
    rows = [(1, "A", "M", 2020, "T", "50 kg", 50.0), (2, None, "M", 2020, "T", "10 kg", 10.0),
            (3, "A", "M", 2020, "T", "150kg", None), (4, "A", "M", 2020, "T", "", None),
            (5, "A", "M", 2020, "T", "700 kg", 700.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["rec_id"]: (r["status"], r["reasons"]) for r in quality.quarantine(df).collect()}
    assert got[1] == ("loaded", [])
    assert got[2] == ("quarantined", ["missing_required", "below_min"])
    assert got[3] == ("quarantined", ["malformed_total_weight"])
    assert got[4] == ("loaded", [])
    assert got[5] == ("quarantined", ["above_max"])


def test_rule_table_report(spark):
    df = weights_df(spark, [10.0, 100.0, 700.0, None])
    rules = [dict(rule_id=1, column_name="total_weight_kg", lo=45.0, hi=600.0),
             dict(rule_id=2, column_name="total_weight_kg", lo=500.0, hi=50.0),
             dict(rule_id=3, column_name="year", lo=1990.0, hi=2030.0)]
    got = {r["rule_id"]: r.asDict() for r in quality.rule_table_report(df, rules).collect()}
    assert (got[1]["n_below"], got[1]["n_above"], got[1]["passed"]) == (1, 1, False)
    assert (got[2]["valid"], got[2]["n_below"], got[2]["passed"]) == (False, None, False)
    assert (got[3]["n_below"], got[3]["n_above"], got[3]["passed"]) == (0, 0, True)


def test_partition_counts_add_up(spark, sf001):
    from specflow.jobs.common import staged
    s = staged(spark, sf001)
    total = s.count()
    r = {x["rule"]: x["n_rows"] for x in quality.range_report(s).collect()}
    valid = s.where("total_weight_kg BETWEEN 45 AND 600").count()
    nulls = s.where("total_weight_kg IS NULL").count()
    assert r["below_min"] + r["above_max"] + valid + nulls == total


def test_rule_table_enforce_alerts_every_failed_rule(spark, scratch):
    from specflow.operators.quality import enforce_rule_table
    df = weights_df(spark, [10.0, 100.0])
    rules = [dict(rule_id=1, column_name="total_weight_kg", lo=45.0, hi=600.0),
             dict(rule_id=2, column_name="total_weight_kg", lo=500.0, hi=50.0)]
    alerts = os.path.join(scratch, "rule-alerts")
    with pytest.raises(RangeCheckError):
        enforce_rule_table(quality.rule_table_report(df, rules), alerts, "specflow", "run-1")
    written = [json.loads(line) for name in os.listdir(alerts) if name.endswith(".json")
               for line in open(os.path.join(alerts, name))]
    assert sorted(a["rule_id"] for a in written) == [1, 2]
    # an invalid rule alone is alerted but does not fail the data
    only_invalid = quality.rule_table_report(df, rules[1:])
    report = enforce_rule_table(only_invalid, os.path.join(scratch, "b"), "specflow", "run-2")
    assert report.first()["valid"] is False
    # of many broken rules the error names a few
    many = quality.rule_table_report(df, [dict(rules[0], rule_id=i) for i in range(50)])
    with pytest.raises(RangeCheckError, match="rule 0 .* and 30 more rules") as error:
        enforce_rule_table(many, os.path.join(scratch, "c"), "specflow", "run-3")
    assert error.value.n_failed == 50 and len(error.value.failed) == 20
    assert spark.read.json(os.path.join(scratch, "c")).count() == 50


def test_rule_table_takes_open_limits_no_rules_and_many_rules(spark):
    df = weights_df(spark, [10.0, 100.0, 100.0, 700.0, None])
    rule = lambda i, lo, hi: dict(rule_id=i, column_name="total_weight_kg", lo=lo, hi=hi)
    assert quality.rule_table_report(df, []).count() == 0
    got = {r["rule_id"]: (r["n_below"], r["n_above"], r["passed"]) for r in quality.rule_table_report(
        df, [rule(1, None, 100.0), rule(2, 100.0, None), rule(3, None, None)]).collect()}
    assert got == {1: (0, 1, False), 2: (1, 0, False), 3: (0, 0, True)}
    many = quality.rule_table_report(df, [rule(i, float(i % 800), 800.0) for i in range(20_000)])
    assert many.where("rule_id = 101").first()["n_below"] == 3
    assert many.count() == 20_000


def test_rule_table_counts_equal_plain_python(spark):
    """Values spread over many ranges, with ties at the limits."""
    drawn = random.Random(3)
    cells = [(drawn.choice([None, float(drawn.randrange(300)), drawn.uniform(0, 300)]), drawn.randrange(1990, 2030)) for _ in range(3000)]
    df = spark.createDataFrame(cells, "total_weight_kg double, year int").repartition(5)
    rules = [(k, drawn.choice(["total_weight_kg", "year"]), *sorted(drawn.choice([drawn.randrange(-5, 305), drawn.randrange(1985, 2035)]) for _ in range(2)))
             for k in range(200)]
    report = quality.rule_table_report(df, spark.createDataFrame([(k, c, float(a), float(b)) for k, c, a, b in rules],
                                                                 "rule_id long, column_name string, lo double, hi double"))
    values = {"total_weight_kg": [w for w, _ in cells if w is not None], "year": [y for _, y in cells]}
    assert sorted((r["rule_id"], r["n_below"], r["n_above"]) for r in report.collect()) == [
        (k, sum(v < a for v in values[c]), sum(v > b for v in values[c])) for k, c, a, b in rules]


def test_alerts_name_the_exact_weights(spark):
    report = quality.range_report(weights_df(spark, [44.96, 1200.0, 1300.5]))
    bodies = [r["body"] for r in quality.alert_records(report, "p", "r", "t").collect()]
    assert [b.rpartition(": ")[2] for b in bodies] == ["44.96", "1200.0, 1300.5"]


def test_quarantined_rows_stay_as_they_arrived(spark, sf0001, scratch):
    from specflow.jobs.common import records
    from specflow.plans.load import quarantine_load
    from specflow.sources.warehouse import CatalogTable

    raw = records(spark, sf0001)
    table = CatalogTable(spark, "quarantine_as_arrived", os.path.join(scratch, "table"))
    counts = {r["reason"]: r["n_rows"] for r in quarantine_load(raw, table, os.path.join(scratch, "q")).collect()}
    aside = spark.read.parquet(os.path.join(scratch, "q", "rows"))
    assert aside.drop("reasons").exceptAll(raw).isEmpty()
    assert aside.count() + table.read().count() == raw.count()
    assert sum(counts.values()) == sum(len(r["reasons"]) for r in aside.select("reasons").collect())
