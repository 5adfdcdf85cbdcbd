"""An API as a table that can be filtered: only requests that may contribute rows are sent.

``api_table`` registers a Python data source over a list of requests, such as makes crossed with
years. Spark passes it the filters on the request's columns, and the source leaves out the requests
they rule out before it deals the others to tasks. Filters on anything inside the answers are applied
by Spark as usual.

Lost connections, status 429 and server errors are tried again after growing pauses.
"""

from __future__ import annotations

import json
import operator
import time
import urllib.parse
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import types as T

from specflow.functions.json_body import is_usable
from specflow.operators.responses import flatten_records

ANSWER_FIELDS = [T.StructField("answer_id", T.LongType()), T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
                 T.StructField("error", T.StringType()), T.StructField("tries", T.IntegerType())]

_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    ds.EqualTo: operator.eq, ds.GreaterThan: operator.gt, ds.GreaterThanOrEqual: operator.ge, ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le, ds.In: lambda value, among: value in among, ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith, ds.StringContains: operator.contains}


def api_table(grid: DataFrame, fetch: Callable[[Mapping[str, Any]], tuple], name: str, parallelism: int = 8, most_tries: int = 3,
              first_pause: float = 1.0, requests_uri: str | None = None) -> DataFrame:
    """The answers to every row of ``grid`` as a table that takes filters on the grid's columns.

    Returns the grid's columns, ``answer_id`` (if ``fetch`` returns it after status and body, else null), ``status``,
    ``body``, ``error`` and ``tries``. Every action sends the requests again. At most ``parallelism`` requests are in
    flight. A request is tried up to ``most_tries`` times, after ``first_pause`` seconds, twice as many, and so on.
    With ``requests_uri``, a folder that ``pyarrow.fs`` can write to, each task reports there which requests it sent.

    The driver plans the requests, so it holds the grid: one small row for each request. ``name`` is that of the
    data source in the session; registering it turns on Spark's filter pushdown for Python sources.
    """
    if parallelism < 1 or most_tries < 1:
        raise ValueError("parallelism and most_tries must be at least 1")
    spark = grid.sparkSession
    requests = [r.asDict() for r in grid.collect()]
    columns = T.StructType([*grid.schema.fields, *ANSWER_FIELDS])

    class ApiSource(ds.DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> T.StructType:
            return columns

        def reader(self, schema: T.StructType) -> ds.DataSourceReader:
            return ApiReader(requests, fetch, parallelism, most_tries, first_pause, requests_uri)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ApiSource)
    return spark.read.format(name).load()


def api_records(answers: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per record of the usable answers of an ``api_table``, with ``keep`` of its columns and ``pos``.

    Filters on kept columns still reach the requests.
    """
    return flatten_records(answers.where(is_usable("status", "body", null_ok=False)), keep=keep)


class ApiReader(ds.DataSourceReader):
    def __init__(self, requests: list[dict], fetch: Callable, parallelism: int, most_tries: int, first_pause: float, requests_uri: str | None):
        self.requests, self.fetch, self.parallelism = requests, fetch, parallelism
        self.most_tries, self.first_pause, self.requests_uri = most_tries, first_pause, requests_uri

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.requests = [r for r in self.requests if all(_may_hold(f, r) for f in filters)]
        return filters  # Spark checks them again, which costs little and covers those not understood here

    def partitions(self) -> list[ds.InputPartition]:
        tasks = max(1, min(self.parallelism, len(self.requests)))
        return [ds.InputPartition((k, self.requests[k::tasks])) for k in range(tasks)]

    def read(self, partition: ds.InputPartition) -> Iterator[tuple]:
        task, requests = partition.value
        sent = []
        for request in requests:
            *answer, tries = self._ask(request)
            sent.append({**request, "status": answer[1], "tries": tries})
            yield (*request.values(), *answer, tries)
        if self.requests_uri:
            _write_lines(f"{self.requests_uri.rstrip('/')}/requests-{task:05d}.json", sent)

    def _ask(self, request: dict) -> tuple:
        """Number, status and body of the answer or an error, and how often the request was sent."""
        for tries in range(1, self.most_tries + 1):
            try:
                status, body, *number = self.fetch(request)
                answer = (number[0] if number else None, status, body, None)
            except Exception as err:  # a request error is data, not a job failure
                status, answer = None, (None, None, None, f"{type(err).__name__}: {err}")
            if tries == self.most_tries or not (status is None or status == 429 or status >= 500):
                return *answer, tries
            time.sleep(self.first_pause * 2 ** (tries - 1))
        raise AssertionError("unreachable")


def _may_hold(condition: ds.Filter, request: Mapping[str, Any]) -> bool:
    """Whether a row of this request may pass a filter. Only filters on one of the request's columns can say no."""
    attribute = getattr(condition, "attribute", ())
    if len(attribute) != 1 or attribute[0] not in request:
        return True
    value = request[attribute[0]]
    if isinstance(condition, ds.IsNull):
        return value is None
    if isinstance(condition, ds.IsNotNull):
        return value is not None
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    holds = _COMPARISONS.get(type(condition))
    return holds is None or (value is not None and bool(holds(value, condition.value)))


def _write_lines(uri: str, rows: list[dict]) -> None:
    """Write JSON Lines in one go; a repeated task replaces its own file."""
    files, path = pyarrow.fs.FileSystem.from_uri(uri if urllib.parse.urlparse(uri).scheme else f"file://{uri}")
    files.create_dir(path.rpartition("/")[0], recursive=True)
    with files.open_output_stream(path) as out:
        out.write("".join(json.dumps(row, default=str) + "\n" for row in rows).encode())


def requests_sent(spark: SparkSession, requests_uri: str, grid: DataFrame) -> DataFrame:
    """The requests that the last read of an ``api_table`` reported, with their final ``status`` and ``tries``."""
    return spark.read.schema(T.StructType([*grid.schema.fields, T.StructField("status", T.IntegerType()),
                                           T.StructField("tries", T.IntegerType())])).json(requests_uri)
