"""REST source: one GET per row of a parameter grid, run on the executors.

The grid is split into ``parallelism`` partitions and each task sends its requests one
after the other, so at most ``parallelism`` requests are in flight at once, however
large the cluster. Credentials live inside the fetch function that Spark ships to the
tasks; they never become a column or a file. Each action on the result repeats the
requests, so callers store the responses once (``store_responses``) and derive every
later table from that copy.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

Fetch = Callable[[Mapping[str, Any]], tuple[int | None, str | None]]

# Answers a task holds before it passes them on.
ANSWERS_HELD = 64

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
]


class HttpFetch:
    """GET ``url`` with the grid row as query parameters and an API-key header."""

    def __init__(self, url: str, api_key: str | None = None,
                 key_header: str = "X-Api-Key", timeout: float = 30.0):
        self.url = url
        self._api_key = api_key
        self.key_header = key_header
        self.timeout = timeout

    def __repr__(self) -> str:
        return f"HttpFetch({self.url!r})"

    def __call__(self, params: Mapping[str, Any]) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        request = urllib.request.Request(f"{self.url}?{query}")
        if self._api_key:
            request.add_header(self.key_header, self._api_key)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def rest_scan(grid: DataFrame, fetch: Fetch, parallelism: int = 8) -> DataFrame:
    """Grid columns plus ``status``, ``body`` and ``error`` for every grid row.

    A failed connection gives null ``status`` and ``body`` and the error text; nothing
    is raised, so one bad request does not stop the others.
    """
    if parallelism < 1:
        raise ValueError("parallelism must be at least 1")
    schema = T.StructType(list(grid.schema.fields) + RESPONSE_FIELDS)
    names = grid.columns

    def ask(params: Mapping[str, Any]) -> tuple[int | None, str | None, str | None]:
        try:
            return *fetch(params), None
        except Exception as err:  # a request error is data, not a job failure
            return None, None, f"{type(err).__name__}: {err}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ANSWERS_HELD):
                part = batch.iloc[start:start + ANSWERS_HELD].copy()
                answers = [ask({k: (None if pd.isna(v) else v) for k, v in zip(names, row)})
                           for row in part[names].itertuples(index=False, name=None)]
                for name, dtype, values in zip(("status", "body", "error"), ("Int32", "string", "string"), zip(*answers)):
                    part[name] = pd.array(list(values), dtype=dtype)
                yield part

    return grid.repartition(parallelism).mapInPandas(run, schema)


def store_responses(responses: DataFrame, uri: str) -> DataFrame:
    """Write the responses once and return the stored copy, so no request is repeated."""
    responses.write.mode("overwrite").parquet(uri)
    spark = SparkSession.getActiveSession() or responses.sparkSession
    return spark.read.parquet(uri)
