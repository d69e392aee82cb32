"""Shared steps of the document operators: reading, storing and streaming texts."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from reelstats.session import new_work_dir
from reelstats.sources.tables import table_path


T = TypeVar("T")
_ROWS_AT_ONCE = 200


def kept_in_worker(name: str, make: Callable[[], T]) -> T:
    """``make()``, built once per Python worker: Spark reuses workers, so later tasks find it again."""
    kept = sys.modules.setdefault("reelstats_kept", types.ModuleType("reelstats_kept")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The table ``name`` below ``data_dir``, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    A lost executor then costs a re-read instead of a recomputation, and the
    planner knows the table's real size when it chooses how to join it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    """A column name as Spark takes it whatever characters it has."""
    return f"`{name.replace('`', '``')}`"


def without_ids(docs: DataFrame, removed: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``removed``; rows without an id stay."""
    ids = stored(removed.select("doc_id").where(F.col("doc_id").isNotNull()).distinct(), name)
    return docs.join(ids, "doc_id", "left_anti").select(*map(quoted, docs.columns))


def portions(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from them stays small too."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def map_rows(df: DataFrame, make: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """One output row per input row: ``make()`` gives each task a function of the row's values.

    Rows are read one at a time from Arrow batches, so a task never holds more
    than one batch of texts and its results.
    """
    arrow_schema = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make()
        for batch in portions(batches, _ROWS_AT_ONCE):
            rows = [row(*(v.as_py() for v in values)) for values in zip(*batch.columns)]
            columns = zip(*rows) if rows else [[] for _ in arrow_schema]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

    return df.mapInArrow(run, schema)
