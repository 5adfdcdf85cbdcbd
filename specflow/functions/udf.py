"""Applying user-supplied Python functions to columns.

For user logic only: built-in expressions stay the fast path. The function runs in
Arrow batches (``useArrow=True``), sees nulls as ``None``, and is applied to all chosen
columns in a single projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_udf(df: DataFrame, fn: Callable[[Any], Any], return_type: T.DataType | str,
              columns: Sequence[str], suffix: str | None = None) -> DataFrame:
    """Apply ``fn`` to each value of ``columns``.

    With ``suffix`` the results are appended as ``<column><suffix>``; otherwise they
    replace the columns in place.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumns({(c if suffix is None else f"{c}{suffix}"): udf(F.col(c)) for c in columns})
