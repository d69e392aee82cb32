"""Shuffles whose tasks stay equally large however much data there is.

A shuffle has a fixed number of partitions, so its tasks, and the hash tables
of aggregations in them, grow with the data.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from reelstats.session import new_work_dir

ROWS_PER_TASK = 1 << 19


def spread_by(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df``, of at most ``n_rows`` rows, partitioned by ``keys`` into tasks of about ``ROWS_PER_TASK`` rows.

    Where one round of tasks is enough for that, adaptive execution chooses their number.
    """
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    few = n_tasks <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(*keys) if few else df.repartition(n_tasks, *keys)


def write_buckets(df: DataFrame, path: str, n_buckets: int, *keys: str) -> str:
    """Writes ``df`` to the new folder ``path`` in buckets of ``keys``; returns the name of a table over it.

    Joins and aggregations by ``keys`` read the table without a shuffle. Dropping it leaves the files.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).option("path", path).saveAsTable(name, format="parquet")
    return name


@contextmanager
def bucketed(df: DataFrame, n_buckets: int, *keys: str) -> Iterator[DataFrame]:
    """``df``, stored in buckets of ``keys`` for as long as the context lasts."""
    spark = df.sparkSession
    name = write_buckets(df, new_work_dir(spark, "buckets"), n_buckets, *keys)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
