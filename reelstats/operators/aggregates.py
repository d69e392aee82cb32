"""Aggregation helpers.

Means are carried as (sum, count) pairs so they can be pre-aggregated below a
join and merged afterwards: averaging per-group averages would weight groups
instead of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_count(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "") -> DataFrame:
    """Per key: ``<prefix>sum`` and ``<prefix>n`` of the non-null ``value``."""
    return df.groupBy(*keys).agg(F.sum(value).alias(f"{prefix}sum"),
                                 F.count(value).alias(f"{prefix}n"))


def merged_mean(sum_col: str = "sum", n_col: str = "n") -> Column:
    """Mean from summed partial sums and counts (null when the count is 0)."""
    total_n = F.sum(n_col)
    return F.when(total_n > 0, F.sum(sum_col).cast("double") / total_n)


def share(count: str | Column, total: Column) -> Column:
    """count / total as a double, null when total is 0."""
    c = F.col(count) if isinstance(count, str) else count
    return F.when(total > 0, c / total)
