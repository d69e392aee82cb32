"""Typed access to the six catalogue tables stored as Parquet.

Each table is read with its declared column types so downstream code never
depends on what a writer happened to infer. Only the columns a query uses are
read: the projection below is pruned by Catalyst into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "movies": [("movie_id", "bigint"), ("title", "string"), ("genres", "string")],
    "ratings": [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"),
                ("ts", "bigint")],
    "user_tags": [("user_id", "bigint"), ("movie_id", "bigint"), ("tag", "string"),
                  ("ts", "bigint")],
    "genome_tags": [("tag_id", "bigint"), ("tag", "string")],
    "genome_scores": [("movie_id", "bigint"), ("tag_id", "bigint"), ("relevance", "double")],
    "catalogue_feed": [("line_id", "bigint"), ("file_name", "string"), ("line_no", "int"),
                       ("value", "string"), ("received_at", "timestamp")],
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``<data_dir>/<name>.parquet`` with its declared types."""
    columns = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Several tables at once, in the order named."""
    return [read_table(spark, data_dir, n) for n in names]
