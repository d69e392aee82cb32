"""Top-k operators.

Per-group top-k uses ``row_number`` over a window followed by a filter on the
rank; Catalyst turns this into a ``WindowGroupLimit`` that keeps only k rows
per group before and after the shuffle, so a group never has to be sorted
whole. Global top-k uses ``orderBy(...).limit(k)``, planned as
``TakeOrderedAndProject``: each task keeps its own k best rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import checkpointed


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``min(k, size)`` rows of each group in ``order``; ties never add rows."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The limit runs first, so the rank window only ever sees ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank") -> DataFrame:
    """1-based row number inside each group in ``order``, for groups too large for one task.

    One range-partitioned sort by (groups, order) spreads every group over
    many tasks; dense global positions come from per-partition row counts,
    and a row's rank is its position minus the first position of its group.
    The sorted rows are written once, so positions and counts always agree.
    """
    from reelstats.operators.numbering import with_row_numbers

    ordered = checkpointed(df.orderBy(*[F.col(g) for g in groups], *order))
    numbered = with_row_numbers(ordered, "_pos")
    starts = numbered.groupBy(*groups).agg(F.min("_pos").alias("_start"))
    return (numbered.join(starts, list(groups))
                    .withColumn(rank_col, (F.col("_pos") - F.col("_start") + 1).cast("int"))
                    .drop("_pos", "_start"))
