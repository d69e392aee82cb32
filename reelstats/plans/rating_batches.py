"""A stored table of current ratings, kept up to date by merging batches of ratings into it.

Every merge adds one folder, ``batch=<number>-<attempt>``, with the new state of the pairs (user and
movie) that the batch holds; a pair's current state is the one from its latest batch. Spark adds the
``_SUCCESS`` marker last, and folders without one are overlooked, so a stopped merge leaves the table
as it was. The folders are in buckets of pairs, so a merge shuffles only its batch, not the stored table. Each row also tells the pair's state before the batch: the log of what a batch changed is
read from the same files, and can't disagree with them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.ratings import key_rating, key_ts, latest_key, utc_year
from reelstats.operators.spreading import write_buckets
from reelstats.plans.ratings import clean_ratings
from reelstats.session import new_work_dir
from reelstats.sources.files import HadoopFiles

PAIR = ["user_id", "movie_id"]
#: ``versions`` holds the pair's distinct ratings as sortable numbers, ``before`` the latest of them before the batch.
STATE = "user_id bigint, movie_id bigint, versions array<bigint>, before bigint, n_rows bigint, batch int"

#: Buckets of each batch; the same for all, since they are read together.
N_BUCKETS = 64

#: Batches are numbered by year, plus this number for each earlier delivery; the last number closes a delivery.
DELIVERY = 10_000


def merged_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Number and folder of every batch that was merged completely."""
    files = HadoopFiles(spark, root)
    names = sorted(n for n in files.list_names(root) if n.startswith("batch=") and files.exists(f"{root}/{n}/_SUCCESS"))
    return {int(n.removeprefix("batch=").split("-")[0]): f"{root}/{n}" for n in names}


def _states(spark: SparkSession, root: str) -> DataFrame:
    folders = list(merged_batches(spark, root).values())
    return spark.read.schema(STATE).parquet(*folders) if folders else spark.createDataFrame([], STATE)


@contextmanager
def _bucketed_states(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    """The states of all merged batches as one table in buckets of pairs, for as long as the context lasts."""
    name = f"merged_{uuid.uuid4().hex}"
    quoted = lambda path: "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"CREATE TABLE {name} ({STATE}, folder int) USING parquet PARTITIONED BY (folder) "
              f"CLUSTERED BY ({', '.join(PAIR)}) INTO {N_BUCKETS} BUCKETS LOCATION {quoted(new_work_dir(spark, 'no-rows'))}")
    try:
        for batch, folder in merged_batches(spark, root).items():
            spark.sql(f"ALTER TABLE {name} ADD PARTITION (folder = {batch}) LOCATION {quoted(folder)}")
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def merge_batch(clean: DataFrame, root: str, batch: int) -> None:
    """Merges clean ratings into the table at ``root`` as its latest batch; one merged before is skipped."""
    spark = clean.sparkSession
    merged = merged_batches(spark, root)
    if batch in merged:
        return
    if merged and batch < max(merged):
        raise ValueError(f"batch {batch} must have a number above {max(merged)}")
    arrived = (clean.repartition(N_BUCKETS, *PAIR).groupBy(*PAIR)
               .agg(F.collect_set(latest_key("ts", "rating")).alias("arrived"), F.count("*").alias("n_rows")))
    with _bucketed_states(spark, root) as states:
        earlier = states.select(*PAIR, F.col("versions").alias("stored"), F.col("batch").alias("stored_by"))
        latest = (arrived.hint("shuffle_hash").join(earlier, PAIR, "left").groupBy(*PAIR)
                  .agg(F.first("arrived").alias("arrived"), F.first("n_rows").alias("n_rows"), F.max_by("stored", "stored_by").alias("stored")))
        merged_pairs = latest.select(
            *PAIR, F.array_union("arrived", F.coalesce("stored", F.array().cast("array<bigint>"))).alias("versions"),
            F.array_max("stored").alias("before"), "n_rows", F.lit(batch).alias("batch"))
        spark.sql(f"DROP TABLE {write_buckets(merged_pairs, f'{root}/batch={batch}-{uuid.uuid4().hex[:8]}', N_BUCKETS, *PAIR)}")


def read_merged_ratings(spark: SparkSession, root: str) -> DataFrame:
    """user_id, movie_id, rating, ts, n_versions: the current rating of every pair in the table."""
    latest = _states(spark, root).groupBy(*PAIR).agg(F.max_by("versions", "batch").alias("versions"))
    winner = F.array_max("versions")
    return latest.select(*PAIR, key_rating(winner).alias("rating"), key_ts(winner).alias("ts"),
                         F.size("versions").cast("bigint").alias("n_versions"))


def merge_log(spark: SparkSession, root: str) -> DataFrame:
    """batch, n_rows, n_inserted, n_updated, n_revised, n_current: what each batch changed."""
    now, before = F.array_max("versions"), F.col("before")
    updated = key_ts(now) > key_ts(before)
    per_batch = _states(spark, root).groupBy("batch").agg(
        F.sum("n_rows").alias("n_rows"), F.count_if(before.isNull()).alias("n_inserted"),
        F.count_if(updated).alias("n_updated"),
        F.count_if(updated & (key_rating(now) != key_rating(before))).alias("n_revised"))
    return per_batch.withColumn("n_current", F.expr("sum(n_inserted) OVER (ORDER BY batch)"))


def merge_yearly(ratings: DataFrame, movies: DataFrame, root: str | None = None) -> DataFrame:
    """batch_year, n_rows, n_inserted, n_updated, n_revised, n_current: the log of merging a delivery year by year.

    Every call on the same ``root`` is a delivery of its own, so late rows of earlier years are merged too.
    After a stop, the next call finishes the stopped delivery and must get the same ratings; it goes on with
    the first year not yet merged.
    """
    spark = ratings.sparkSession
    root = root or new_work_dir(spark, "current-ratings")
    landing = new_work_dir(spark, "yearly-ratings")
    clean = clean_ratings(ratings, movies)
    clean.withColumn("year", utc_year("ts")).write.partitionBy("year").parquet(landing)
    last = max(merged_batches(spark, root), default=0)
    delivery = last // DELIVERY + (last % DELIVERY == DELIVERY - 1)
    years = HadoopFiles(spark, landing).list_names(landing)
    for year in sorted(int(n.removeprefix("year=")) for n in years if n.startswith("year=")):
        merge_batch(spark.read.parquet(f"{landing}/year={year}"), root, delivery * DELIVERY + year)
    merge_batch(clean.limit(0), root, delivery * DELIVERY + DELIVERY - 1)  # an empty batch tells that the delivery is complete
    log = merge_log(spark, root).where(F.floor(F.col("batch") / DELIVERY) == delivery)
    return log.withColumn("batch", F.col("batch") % DELIVERY).withColumnRenamed("batch", "batch_year")
