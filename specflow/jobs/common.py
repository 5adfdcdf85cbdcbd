"""Shared inputs of the jobs: the tables a job reads and the normalized snapshot.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet dataset per
table (``spec_records.parquet``, ``spec_target.parquet``, ``api_responses.parquet``,
``spec_makes.parquet``, ``range_rules.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specflow.plans.stage import normalized
from specflow.sources.tables import read_table


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw snapshot: ``rec_id`` and the 41 text fields."""
    return read_table(spark, base_dir, "spec_records")


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw snapshot normalized as the transform step does."""
    return normalized(records(spark, base_dir))


def target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the warehouse table as loaded by an earlier run."""
    return read_table(spark, base_dir, "spec_target")


def response_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of API requests: one row per logged response, copies included."""
    return read_table(spark, base_dir, "api_responses")


def response_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of paged API answers: one row per page fetched."""
    return read_table(spark, base_dir, "api_pages")


def catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue listings: ``listing_id`` and the 41 text fields."""
    return read_table(spark, base_dir, "spec_catalog")


def makes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The list of makes the request grid is built from."""
    return read_table(spark, base_dir, "spec_makes")


def range_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of range rules (column, lower and upper limit) to check."""
    return read_table(spark, base_dir, "range_rules")


# DuckDB SQL for the raw snapshot normalized like ``staged``: the first step of the
# DuckDB statements that describe the record jobs.
STAGED_SQL = r"""
staged AS (
  SELECT * REPLACE (TRY_CAST(regexp_extract(year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS year),
    TRY_CAST(NULLIF(regexp_extract(split_part(dry_weight, ' kg', 1),
      '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS dry_weight_kg,
    TRY_CAST(NULLIF(regexp_extract(split_part(total_weight, ' kg', 1),
      '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS total_weight_kg
  FROM spec_records
)"""
