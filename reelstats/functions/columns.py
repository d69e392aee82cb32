"""Small helpers for columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    """A column name turned into a Column; a Column is returned as it is."""
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once per row, even if ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]
