"""Native column expressions that turn spec texts into typed values.

Everything here is a ``Column`` builder: it stays inside Spark's generated code, so a
projection built from it runs without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number text with an optional fractional part, which is truncated away.
INT_RE = r"^\s*([+-]?\d+)(\.\d*)?\s*$"
# A plain decimal number: sign, digits with an optional point, optional exponent.
NUM_RE = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

ON_ERROR_CHOICES = ("null", "raise")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(c: str | Column) -> Column:
    """Integer part of a numeric text such as ``" 2016 "`` or ``"2017.9"``.

    Anything else (``"2019-20"``, ``"n/a"``, ``""``, ``"1e3"``) and values beyond the
    INT range give null. The session's ANSI flag does not matter: the cast is a try-cast.
    """
    digits = F.regexp_extract(_col(c), INT_RE, 1)
    return digits.try_cast("int")


def text_before(c: str | Column, unit: str) -> Column:
    """Text before the first ``" " + unit``, or the whole text if the unit is absent."""
    return F.substring_index(_col(c), f" {unit}", 1)


def parse_quantity(c: str | Column, unit: str = "kg", on_error: str = "null") -> Column:
    """Number written before a unit, e.g. ``"186.0 kg (410.1 pounds)"`` gives 186.0.

    Null or empty text gives null. The text before the first ``" <unit>"`` (all of it if
    the unit is absent) must be a plain decimal number once trimmed; commas, letters,
    ``nan``/``inf`` and hexadecimal forms are malformed. No unit conversion is applied.
    ``on_error="raise"`` fails the task on malformed text instead of returning null.
    """
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, got {on_error!r}")
    col = _col(c)
    # No match extracts "", which the try-cast turns into null: one regex per value.
    value = F.regexp_extract(text_before(col, unit), NUM_RE, 1).try_cast("double")
    if on_error == "null":
        return value
    malformed = is_present(col) & value.isNull()
    return F.when(
        malformed,
        F.raise_error(F.concat(F.lit(f"malformed {unit} quantity: "), col)).cast("double"),
    ).otherwise(value)


def is_present(c: str | Column) -> Column:
    """Not null and not the empty string."""
    col = _col(c)
    return col.isNotNull() & (col != "")


def is_blank(c: str | Column) -> Column:
    """Non-null text that is empty once white space is trimmed."""
    return _col(c).rlike(r"^\s*$")
