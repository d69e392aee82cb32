"""Streaming versions of the rating and catalogue analyses.

Sources are landing folders that receive Parquet files (one micro-batch per
``max_files_per_trigger`` files). State lives in the checkpoint folder, so a
stopped job resumes where it left off without double counting. Jobs run with
``availableNow``: they process everything that has landed, then stop; run
them on a schedule, or pass ``available_now=False`` for a continuous query.
State grows with the distinct rows seen, so executors keep it in RocksDB on
their disks rather than in memory. Every part of it is opened and committed
anew in each micro-batch and gets its share of one memory budget, so a job
starts with about two parts per core, and keeps that number for good.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.genres import genre_list
from reelstats.functions.ratings import key_rating, key_ts, latest_key, row_is_valid, row_problem, ts_in_range
from reelstats.plans import feed as feed_plans
from reelstats.sources.tables import TABLE_SCHEMAS
from reelstats.streaming.changelog import read_current, write_changes

RATING_KEY = ["user_id", "movie_id", "rating", "ts"]
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MIN_STATE_PARTITIONS = 16  # also for a cluster whose executors have yet to arrive


def _ddl(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in TABLE_SCHEMAS[table])


def landing_stream(spark: SparkSession, landing_dir: str, table: str,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the rows of the Parquet files that land in ``landing_dir``."""
    return (spark.readStream.schema(_ddl(table))
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .parquet(landing_dir))


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output table and its checkpoint."""
    output: str
    checkpoint: str


def _state_partitions(spark: SparkSession) -> int:
    """Two per core, but no more than the session's shuffles have."""
    wanted = max(MIN_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    return min(wanted, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _start(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Starts the query, which takes over the session's settings as they are at that moment."""
    writer = writer.trigger(availableNow=True) if available_now else writer
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(_state_partitions(spark))}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _changelog_sink(df: DataFrame, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update")
                .option("checkpointLocation", paths.checkpoint)
                .foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, paths.output)))
    return _start(df.sparkSession, writer, available_now)


def _append_sink(df: DataFrame, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("append").format("parquet")
                .option("path", paths.output).option("checkpointLocation", paths.checkpoint))
    return _start(df.sparkSession, writer, available_now)


# ---------------------------------------------------------------- genre means

def start_genre_avg_rating(ratings: DataFrame, movies: DataFrame, paths: StreamPaths,
                           available_now: bool = True) -> StreamingQuery:
    """Per-genre rating sums and counts kept as streaming state; changed genres logged per batch."""
    pieces = movies.select("movie_id", F.explode(genre_list("genres")).alias("genre"))
    sums = (ratings.where(F.col("rating").isNotNull()).join(pieces, "movie_id")
                   .groupBy("genre").agg(F.sum("rating").alias("sum"), F.count("rating").alias("n")))
    return _changelog_sink(sums, paths, available_now)


def read_genre_avg_rating(spark: SparkSession, output: str) -> DataFrame:
    """genre, avg_rating, n_ratings from the change log of :func:`start_genre_avg_rating`."""
    current = read_current(spark, output, ["genre"], "genre string, sum double, n bigint")
    return current.select("genre", (F.col("sum") / F.col("n")).alias("avg_rating"),
                          F.col("n").alias("n_ratings"))


# ---------------------------------------------------------------- de-duplication

def start_ratings_dedup(ratings: DataFrame, paths: StreamPaths,
                        available_now: bool = True) -> StreamingQuery:
    """Passes each distinct rating row on once, however late its copies arrive.

    The set of rows seen so far is the streaming state (keyed by the whole
    row, spread over the state partitions); the Parquet file sink commits each
    batch exactly once.
    """
    return _append_sink(ratings.dropDuplicates(RATING_KEY), paths, available_now)


# ---------------------------------------------------------------- daily counts

def _valid_known(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return (ratings.where(row_is_valid("rating", "ts"))
                   .join(movies.select("movie_id"), "movie_id", "left_semi"))


def start_daily_rating_counts(ratings: DataFrame, movies: DataFrame, paths: StreamPaths,
                              available_now: bool = True) -> StreamingQuery:
    """Counts and means of distinct valid ratings per UTC day; late rows update their day."""
    day_start = F.timestamp_seconds(F.floor(F.col("ts") / 86400) * 86400)
    daily = (_valid_known(ratings, movies).dropDuplicates(RATING_KEY)
             .groupBy(day_start.alias("window_start"))
             .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("sum")))
    return _changelog_sink(daily, paths, available_now)


def read_daily_rating_counts(spark: SparkSession, output: str) -> DataFrame:
    """window_start, n_ratings, mean_rating from the change log of :func:`start_daily_rating_counts`."""
    current = read_current(spark, output, ["window_start"], "window_start timestamp, n_ratings bigint, sum double")
    return current.select("window_start", "n_ratings", (F.col("sum") / F.col("n_ratings")).alias("mean_rating"))


# ---------------------------------------------------------------- hourly counts with a lateness bound

def start_windowed_counts(ratings: DataFrame, paths: StreamPaths, lateness: str = "2 hours",
                          window: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Rating counts per event-time window; a window is final once the watermark passes it.

    Rows later than ``lateness`` behind the largest event time seen are
    dropped; each closed window is appended once. Rows without a usable
    timestamp (null, zero, milliseconds) have no event time and are skipped.
    """
    timed = (ratings.where(ts_in_range("ts"))
                    .withColumn("event_time", F.timestamp_seconds("ts"))
                    .withWatermark("event_time", lateness))
    counts = (timed.groupBy(F.window("event_time", window).alias("w"))
                   .agg(F.count("*").alias("n_ratings"))
                   .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "n_ratings"))
    return _append_sink(counts, paths, available_now)


# ---------------------------------------------------------------- current ratings

def start_current_ratings(ratings: DataFrame, movies: DataFrame, paths: StreamPaths,
                          quarantine: StreamPaths, available_now: bool = True) -> list[StreamingQuery]:
    """Latest valid rating per (user, movie), merged by key; invalid rows go to a quarantine.

    The winner is the greatest (ts, rating), so a late row with an older ts
    never replaces a newer one. Two queries share the source: the merge and
    the quarantine, each with its own checkpoint.
    """
    current = (_valid_known(ratings, movies).dropDuplicates(RATING_KEY)
               .groupBy("user_id", "movie_id")
               .agg(F.max(latest_key("ts", "rating")).alias("w"), F.count("*").alias("n_versions"))
               .select("user_id", "movie_id", key_rating("w").alias("rating"), key_ts("w").alias("ts"),
                       "n_versions"))
    known = movies.select("movie_id", F.lit(True).alias("_known"))
    bad = (ratings.join(known, "movie_id", "left")
                  .select(*RATING_KEY, row_problem("rating", "ts", "_known").alias("reason"))
                  .where(F.col("reason").isNotNull()))
    return [_changelog_sink(current, paths, available_now), _append_sink(bad, quarantine, available_now)]


def read_current_ratings(spark: SparkSession, output: str) -> DataFrame:
    """user_id, movie_id, rating, ts, n_versions from the change log of :func:`start_current_ratings`."""
    return read_current(spark, output, ["user_id", "movie_id"],
                        "user_id bigint, movie_id bigint, rating double, ts bigint, n_versions bigint").select(
        "user_id", "movie_id", "rating", "ts", "n_versions")


# ---------------------------------------------------------------- catalogue upsert

def start_catalogue_upsert(feed: DataFrame, paths: StreamPaths, quarantine: StreamPaths,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Winning feed line per movie (latest received_at, then line_id) as streaming state."""
    winners = (feed_plans.parsed_feed_rows(feed)
               .groupBy("movie_id")
               .agg(F.max(F.struct("received_at", "line_id", "title", "genres_raw")).alias("w"))
               .select("movie_id", F.col("w.line_id").alias("line_id"), F.col("w.title").alias("title"),
                       F.col("w.genres_raw").alias("genres_raw")))
    bad = feed_plans.quarantine_catalogue_lines(feed)
    return [_changelog_sink(winners, paths, available_now), _append_sink(bad, quarantine, available_now)]


def read_upserted_catalogue(spark: SparkSession, movies: DataFrame, output: str) -> DataFrame:
    """The starting catalogue with the streamed winning feed lines applied."""
    winners = read_current(spark, output, ["movie_id"], "movie_id bigint, line_id bigint, title string, genres_raw string")
    return feed_plans.merge_catalogue(movies, winners)


# ---------------------------------------------------------------- ratings that wait for their movie

def start_held_ratings(ratings: DataFrame, movies: DataFrame, paths: StreamPaths,
                       available_now: bool = True) -> StreamingQuery:
    """Sets aside the usable ratings of movies that the catalogue doesn't know, each distinct row once."""
    held = (ratings.where(row_is_valid("rating", "ts"))
            .join(movies.select("movie_id"), "movie_id", "left_anti").dropDuplicates(RATING_KEY))
    return _append_sink(held.select(*RATING_KEY), paths, available_now)


def start_releases(held: DataFrame, feed: DataFrame, released: StreamPaths, first_lines: StreamPaths,
                   available_now: bool = True, spread: int = 16) -> list[StreamingQuery]:
    """Passes each held rating on, exactly once, when an update file has brought its movie.

    ``held`` is a stream of the table that :func:`start_held_ratings` writes. Both sides wait for
    each other in the join's state without a time limit, so either may be ahead. The ratings of one
    movie are spread over ``spread`` keys, as many wait for a popular one. A second query keeps the
    line that brought each movie; it may change when an older line arrives late, releases don't.
    """
    lines = feed_plans.parsed_feed_rows(feed)
    slots = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    known = lines.select("movie_id").dropDuplicates(["movie_id"]).withColumn("slot", slots)
    waiting = held.withColumn("slot", F.pmod(F.xxhash64("user_id", "ts"), F.lit(spread)).cast("int"))
    first = (lines.groupBy("movie_id").agg(F.min(F.struct("received_at", "line_id", "title")).alias("line"))
             .select("movie_id", "line.line_id", "line.title"))
    return [_append_sink(waiting.join(known, ["movie_id", "slot"]).select(*RATING_KEY), released, available_now),
            _changelog_sink(first, first_lines, available_now)]


def read_held_ratings(spark: SparkSession, held: str, first_lines: str) -> DataFrame:
    """user_id, movie_id, rating, ts, line_id, title: every held rating and the line that brought its movie.

    ``line_id`` and ``title`` are null while a rating waits.
    """
    lines = read_current(spark, first_lines, ["movie_id"], "movie_id bigint, line_id bigint, title string")
    return (spark.read.schema(_ddl("ratings")).parquet(held).join(lines, "movie_id", "left")
            .select(*RATING_KEY, "line_id", "title"))


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Waits for the queries to stop and raises if one of them failed."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
