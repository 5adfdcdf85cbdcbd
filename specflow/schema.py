"""Record layouts shared by every job.

A specification record describes one make, model and model year. It arrives from the
API as 41 optional text fields, is normalized to an integer ``year`` plus two kilogram
columns, and is loaded into a 43-column warehouse table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 text fields of a raw API record, in the order the warehouse declares them.
RAW_FIELDS: tuple[str, ...] = (
    "make", "model", "year", "type",
    "bore_stroke", "clutch", "compression", "cooling", "displacement", "dry_weight",
    "emission", "engine", "frame", "front_brakes", "front_suspension", "front_tire",
    "front_wheel_travel", "fuel_capacity", "fuel_consumption", "fuel_control",
    "fuel_system", "gearbox", "ground_clearance", "ignition", "lubrication", "power",
    "rear_brakes", "rear_suspension", "rear_tire", "rear_wheel_travel", "seat_height",
    "starter", "top_speed", "torque", "total_height", "total_length", "total_weight",
    "total_width", "transmission", "valves_per_cylinder", "wheelbase",
)

# The 37 descriptive attributes between ``type`` and the derived weights.
ATTRIBUTE_FIELDS: tuple[str, ...] = RAW_FIELDS[4:]

# Fields a warehouse row must carry (declared NOT NULL).
REQUIRED_FIELDS: tuple[str, ...] = ("make", "model", "year", "type")

# Text columns parsed into kilograms, and the names of their numeric twins.
WEIGHT_FIELDS: tuple[str, ...] = ("dry_weight", "total_weight")
WEIGHT_KG_FIELDS: tuple[str, ...] = tuple(f"{c}_kg" for c in WEIGHT_FIELDS)

# The warehouse table: the raw fields with an integer year, then the two weights.
TARGET_COLUMNS: tuple[str, ...] = RAW_FIELDS + WEIGHT_KG_FIELDS

RAW_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType(), True), T.StructField("pos", T.IntegerType(), True)]
    + list(RAW_RECORD_SCHEMA.fields)
)

# Records assembled from paged answers, with the request and run that they came from.
PAGED_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("make_key", T.StringType(), True), T.StructField("request_year", T.IntegerType(), True),
    T.StructField("run_id", T.StringType(), True), T.StructField("pos", T.IntegerType(), True),
    *RAW_RECORD_SCHEMA.fields])


# Records of a snapshot that can be extended, with their request and whether an earlier run had fetched them.
EXTENDED_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("make_key", T.StringType(), True), T.StructField("request_year", T.IntegerType(), True),
    T.StructField("response_id", T.LongType(), True), T.StructField("pos", T.IntegerType(), True),
    T.StructField("reused", T.BooleanType(), True), *RAW_RECORD_SCHEMA.fields])


def _target_field(name: str, nullable_everywhere: bool) -> T.StructField:
    if name == "year":
        dtype: T.DataType = T.IntegerType()
    elif name in WEIGHT_KG_FIELDS:
        dtype = T.DoubleType()
    else:
        dtype = T.StringType()
    nullable = nullable_everywhere or name not in REQUIRED_FIELDS
    return T.StructField(name, dtype, nullable)


# Declared warehouse contract: types plus the four NOT NULL columns.
TARGET_SCHEMA = T.StructType([_target_field(c, False) for c in TARGET_COLUMNS])

# Staged (normalized) records: rec_id, the contract columns, all nullable.
STAGED_SCHEMA = T.StructType(
    [T.StructField("rec_id", T.LongType(), True)]
    + [_target_field(c, True) for c in TARGET_COLUMNS]
)

# One row per logged HTTP request.
RESPONSE_LOG_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("make", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("logged_at", T.TimestampType(), True),
])


def target_ddl() -> str:
    """Column list of the warehouse table as SQL DDL, NOT NULL markers included."""
    parts = []
    for f in TARGET_SCHEMA.fields:
        parts.append(f"`{f.name}` {f.dataType.simpleString().upper()}{'' if f.nullable else ' NOT NULL'}")
    return ", ".join(parts)
