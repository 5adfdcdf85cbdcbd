"""Grouping keys that ignore how a name happens to be spelled.

Makes arrive as ``"Corvane"``, ``" corvane"`` or ``"CORVANE "``; comparisons use the
trimmed, Unicode lower-cased text while stored values keep their original spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_key(c: str | Column = "make") -> Column:
    """Make trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def model_key(c: str | Column = "model") -> Column:
    """Model trimmed; case is kept."""
    return F.trim(_col(c))


def folded_model_key(c: str | Column = "model") -> Column:
    """Model trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def type_key(c: str | Column = "type") -> Column:
    """Type trimmed and lower-cased; empty text counts as missing."""
    k = F.lower(F.trim(_col(c)))
    return F.when(k != "", k)
