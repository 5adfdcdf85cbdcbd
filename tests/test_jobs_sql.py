"""Every job with a DuckDB statement of its result returns the same rows as DuckDB."""

import pytest

from specflow.jobs import catalogue, pages, records, responses, steps, streams, warehouse
from tests.conftest import assert_same_rows, duck

CASES = []
for module in (catalogue, pages, records, responses, warehouse, streams, steps):
    for name in dir(module):
        if name.endswith("_SQL") and name.lower()[:-4] in dir(module):
            fn = getattr(module, name.lower()[:-4])
            if callable(fn) and fn.__module__ == module.__name__:
                CASES.append(pytest.param(fn, getattr(module, name), id=name.lower()[:-4]))

EXTRA = [
    ("replace_make_year_partitions", warehouse.replace_make_year_slices, warehouse.REPLACE_MAKE_YEAR_PARTITIONS_SQL),
    ("upsert_target_by_model_year", warehouse.upsert_by_model_year, warehouse.UPSERT_TARGET_BY_MODEL_YEAR_SQL),
    ("parse_quantity", steps.parse_quantity_kg, steps.PARSE_QUANTITY_SQL),
]
CASES += [pytest.param(fn, sql, id=name) for name, fn, sql in EXTRA]


@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_every_job_has_a_case():
    names = {c.id for c in CASES}
    assert {"weight_range_violations", "flatten_responses", "staged_vs_target_diff",
            "stream_latest_response_state"} <= names
