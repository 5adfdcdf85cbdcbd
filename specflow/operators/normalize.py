"""Row-wise normalization: one projection, no shuffle, no Python worker."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from specflow.functions.parse import parse_int_text, parse_quantity

# Unit-bearing attributes, the unit written after their number, and the numeric column
# each one becomes (its primary unit).
MEASURES: tuple[tuple[str, str, str], ...] = (
    ("displacement", "ccm", "displacement_ccm"),
    ("fuel_capacity", "litres", "fuel_capacity_l"),
    ("seat_height", "mm", "seat_height_mm"),
    ("wheelbase", "mm", "wheelbase_mm"),
    ("ground_clearance", "mm", "ground_clearance_mm"),
    ("top_speed", "km/h", "top_speed_kmh"),
    ("power", "HP", "power_hp"),
    ("torque", "Nm", "torque_nm"),
)


def cast_int(df: DataFrame, columns: Sequence[str] = ("year",)) -> DataFrame:
    """Replace text columns in place by their integer value (malformed text gives null)."""
    return df.withColumns({c: parse_int_text(c) for c in columns})


def derive_unit_columns(df: DataFrame, columns: Sequence[str] = ("dry_weight", "total_weight"),
                        unit: str = "kg", on_error: str = "null") -> DataFrame:
    """Append ``<c>_<unit>`` numbers for each text column, keeping the text."""
    return df.withColumns({f"{c}_{unit}": parse_quantity(c, unit, on_error) for c in columns})


def normalize_records(df: DataFrame, int_columns: Sequence[str] = ("year",),
                      unit_columns: Mapping[str, str] | None = None,
                      on_error: str = "null") -> DataFrame:
    """Integer ``year`` and kilogram weights; every row and every other column kept.

    ``unit_columns`` maps a text column to its unit (default: both weights in kg).
    """
    units = dict(unit_columns or {"dry_weight": "kg", "total_weight": "kg"})
    exprs = {c: parse_int_text(c) for c in int_columns}
    exprs.update({f"{c}_{u}": parse_quantity(c, u, on_error) for c, u in units.items()})
    return df.withColumns(exprs)


def derive_measure_columns(df: DataFrame, measures: Sequence[tuple[str, str, str]] = MEASURES,
                           keep: Sequence[str] = ("rec_id",)) -> DataFrame:
    """Numeric columns for unit-bearing texts, e.g. ``"649.0 ccm (39.6 cubic inches)"``."""
    return df.select(*keep, *[parse_quantity(src, unit).alias(out) for src, unit, out in measures])
