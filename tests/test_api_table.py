"""The API as a table: filters reach the requests, failures are tried again. The API is made up for the test."""

from __future__ import annotations

import os

import pytest

from specflow.sources.api_table import api_records, api_table, requests_sent


def table_of(spark, scratch, name, **options):
    """An API that answers one record per request, fails for one make and leaves a note of every call."""
    grid = spark.createDataFrame([(m, y) for m in ("acme", "bolt", "cora", None) for y in range(2015, 2023)], "asked_make string, asked_year int")
    calls = os.path.join(scratch, name)
    os.makedirs(calls)

    def fetch(request):
        note = os.path.join(calls, f"{request['asked_make']}-{request['asked_year']}")
        tries = len(open(note).read()) if os.path.exists(note) else 0
        with open(note, "a") as out:
            out.write("x")
        if request["asked_make"] == "bolt" and tries < 2:
            raise TimeoutError("too slow")
        if request["asked_make"] == "cora":
            return 404, '{"error": "unknown"}'
        return 200, f'[{{"make": "{request["asked_make"]}", "type": "Touring", "year": {request["asked_year"]}.0}}]', request["asked_year"] * 10

    return grid, api_table(grid, fetch, name, first_pause=0.01, requests_uri=f"{scratch}/{name}-sent", **options), lambda: set(os.listdir(calls))


@pytest.mark.parametrize("name, condition, expected, found", [
    ("api_equal", "asked_make = 'acme' AND asked_year >= 2021", {"acme-2021", "acme-2022"}, {"acme-2021", "acme-2022"}),
    ("api_in", "asked_make IN ('acme', 'cora') AND asked_year < 2016 AND type = 'Touring'", {"acme-2015", "cora-2015"}, {"acme-2015"}),
    ("api_null", "asked_make IS NULL AND asked_year = 2020", {"None-2020"}, {"None-2020"}),
    ("api_text", "asked_make LIKE 'ac%' AND asked_year <=> 2019 AND pos = 1", {"acme-2019"}, {"acme-2019"}),
    ("api_either", "(asked_make = 'acme' OR type = 'x') AND asked_year > 2021", {"acme-2022", "bolt-2022", "cora-2022", "None-2022"}, {"acme-2022"}),
    ("api_none", "asked_year = 1900", set(), set()),
])
def test_filters_on_the_result_reduce_the_requests(spark, scratch, name, condition, expected, found):
    _, answers, called = table_of(spark, scratch, name)
    rows = api_records(answers, keep=("asked_make", "asked_year")).where(condition).collect()
    assert called() == expected
    assert {f"{r['asked_make']}-{r['asked_year']}" for r in rows} == found


def test_failures_are_tried_again_and_reported(spark, scratch):
    grid, answers, _ = table_of(spark, scratch, "api_retry", parallelism=3)
    got = {r["asked_make"]: r for r in answers.where("asked_year = 2020").collect()}
    assert (got["bolt"]["status"], got["bolt"]["tries"], got["bolt"]["answer_id"]) == (200, 3, 20200)
    assert (got["cora"]["status"], got["cora"]["tries"]) == (404, 1)
    sent = requests_sent(spark, f"{scratch}/api_retry-sent", grid).collect()
    assert sorted((str(r["asked_make"]), r["asked_year"], r["status"], r["tries"]) for r in sent) == [
        ("None", 2020, 200, 1), ("acme", 2020, 200, 1), ("bolt", 2020, 200, 3), ("cora", 2020, 404, 1)]


def test_last_error_stays_with_the_request(spark, scratch):
    _, answers, _ = table_of(spark, scratch, "api_error", most_tries=2)
    row = answers.where("asked_make = 'bolt' AND asked_year = 2015").first()
    assert (row["status"], row["body"], row["error"], row["tries"]) == (None, None, "TimeoutError: too slow", 2)
