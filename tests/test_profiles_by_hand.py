"""Profiles and comparisons against results worked out by hand, on records made up for the tests."""

import pytest

from specflow.operators import compare
from specflow.operators.quality import dry_exceeds_total
from specflow.plans.stage import normalized

COLUMNS = "rec_id long, make string, model string, year string, type string, total_weight string, dry_weight string, power string"
ROWS = [
    (1, "Acme", "A", "2019", "Sport", "100 kg", "90 kg", "50 HP"),
    (2, " acme", "A ", "2019", "sport ", "120 kg", "130 kg", "30 HP"),
    (3, "ACME", "A", "2020", "Sport", "140 kg", None, None),
    (4, "Bolt", "B", "2020", "", "50 kg", None, None),
    (5, "Bolt", "B", "2020", "", "50 kg", None, None),
    (6, None, "C", "n/a", "Trial", None, None, None),
]


@pytest.fixture(scope="module")
def staged(spark):
    return normalized(spark.createDataFrame(ROWS, COLUMNS)).cache()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_copies_and_changes(spark, staged):
    raw = spark.createDataFrame(ROWS, COLUMNS)
    fields = raw.columns[1:]
    assert rows(compare.duplicate_records(raw, fields)) == [(4, 2, [4, 5])]
    assert sorted(r["rec_id"] for r in compare.dedupe_snapshot(raw, fields).collect()) == [1, 2, 3, 4, 6]
    loaded = normalized(spark.createDataFrame([(9, "acme", "A", "2020", "Sport", "141 kg", None, None)], COLUMNS))
    assert rows(compare.new_models(staged, loaded)) == [("acme", "A", 2019, 2), ("bolt", "B", 2020, 2)]
    assert rows(compare.changed_attributes(staged, loaded)) == [("acme", "A", 2020, ["total_weight", "total_weight_kg"])]
