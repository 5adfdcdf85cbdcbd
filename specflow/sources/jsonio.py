"""JSON datasets: raw snapshots, staged JSON Lines and JSON-array documents.

Schemas are inferred at most once, at the raw edge; every later read passes an explicit
``StructType`` so types are stable and all-null columns do not vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.sources.scratch import path_exists

SUCCESS_MARKER = "_SUCCESS"


def write_jsonl(df: DataFrame, uri: str) -> str:
    """Replace the JSON Lines dataset at ``uri``; null fields are left out of each line."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(uri)
    return uri


def read_jsonl(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a JSON Lines dataset; with a schema, absent fields read as null columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(uri)


def read_json_array(spark: SparkSession, paths: str | list[str],
                    schema: T.StructType | None = None) -> DataFrame:
    """Documents whose root is a JSON array over any number of lines, one row per element.

    Each file is one document; files are read in parallel. A file that is no valid JSON raises
    an error instead of giving empty rows.
    """
    reader = spark.read.option("multiLine", "true").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def infer_records(spark: SparkSession, paths: str | list[str], multi_line: bool = False) -> DataFrame:
    """Records with differing keys as one table: columns are the union of keys.

    Inference runs on the executors; every leaf value is kept as text, so a ``year``
    that is sometimes a number and sometimes a string does not break the read.
    """
    reader = spark.read.option("primitivesAsString", "true")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.json(paths)


def snapshot_committed(spark: SparkSession, uri: str) -> bool:
    """A snapshot exists only when its completion marker does."""
    return path_exists(spark, f"{uri.rstrip('/')}/{SUCCESS_MARKER}")


def write_snapshot(records: DataFrame, uri: str) -> str:
    """Store raw records as JSON; the committer writes the marker only on success."""
    records.write.mode("overwrite").option("ignoreNullFields", "true").json(uri)
    return uri


def write_json_documents(df, column: str, uri: str) -> str:
    """Write one JSON document (e.g. a response body) per line of a text dataset.

    Line breaks in a valid document lie between its tokens, so they are written as spaces.
    """
    df.select(F.translate(column, "\r\n", "  ").alias(column)).write.mode("overwrite").text(uri)
    return uri


def read_json_array_lines(spark: SparkSession, uri: str, schema: T.StructType | None = None,
                          primitives_as_string: bool = True) -> DataFrame:
    """Rows from a text dataset whose lines are JSON arrays: one row per array element.

    Without a schema, columns are inferred on the executors as the union of keys, every
    value read as text.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    elif primitives_as_string:
        reader = reader.option("primitivesAsString", "true")
    return reader.json(uri)
