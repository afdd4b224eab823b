"""Streaming jobs run to the end of the stored change log, each returning its final
table. Every run works in a fresh folder under the session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import scratch_path
from shelfmark.sinks.bucketed import read_buckets
from shelfmark.sinks.versioned import read_current
from shelfmark.sources.tables import read_changes, read_ratings
from shelfmark.streaming import changes as ST

CHANGE_COLUMNS = ["change_id", "op", "rating_id", "user_id", "book_id", "rate", "changed_at",
                  "received_at"]


def change_source(spark: SparkSession, data_dir: str,
                  bytes_per_batch: int | None = ST.BATCH_BYTES) -> DataFrame:
    """The stored change log of ``data_dir``, one file or a folder of them, as a file
    stream. A stream reads folders only, or else a pattern, which this path is made."""
    schema = read_changes(spark, data_dir).schema
    return ST.change_stream(spark, f"{data_dir}/rating_changes.parque[t]", schema,
                            bytes_per_batch).select(*CHANGE_COLUMNS)


def stream_dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change forwarded exactly once."""
    paths = ST.StreamPaths(scratch_path(spark, "stream-dedupe"))
    ST.run_dedupe(change_source(spark, data_dir), paths)
    return spark.read.parquet(paths.table("changes")).select(*CHANGE_COLUMNS)


def stream_book_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-book totals of accepted inserts after the whole stream."""
    paths = ST.StreamPaths(scratch_path(spark, "stream-totals"))
    ST.run_book_totals(change_source(spark, data_dir), paths)
    return read_current(spark, paths.table("totals"))


def stream_hourly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time counts per op of non-late changes after the whole stream.

    Windows the stream has closed come from its output table; the last windows, which
    the watermark has not closed because no later change arrived, are computed by the
    same aggregation over the same unique non-late changes."""
    paths = ST.StreamPaths(scratch_path(spark, "stream-hourly"))
    ST.run_hourly_activity(change_source(spark, data_dir, None), paths)
    closed = spark.read.parquet(paths.table("windows"))
    unique = read_changes(spark, data_dir).dropDuplicates(["change_id"]).where(~ST.is_late())
    last = unique.agg((F.max("changed_at") - F.expr(f"INTERVAL {ST.LATE_AFTER}")).alias("_mark"))
    open_windows = ST.hourly_counts(unique).join(
        F.broadcast(last), F.col("window_start") + F.expr(f"INTERVAL {ST.WINDOW}") > F.col("_mark")
    ).drop("_mark")
    return closed.select("window_start", "op", "changes", "mean_rate").unionByName(open_windows)


def stream_apply_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table after the whole change stream has been applied."""
    paths = ST.StreamPaths(scratch_path(spark, "stream-apply"))
    ratings_root = paths.table("ratings")
    ST.load_bucketed_ratings(read_ratings(spark, data_dir), ratings_root)
    ST.run_apply_changes(change_source(spark, data_dir), ratings_root, paths)
    return read_buckets(spark, ratings_root, ST.RATING_SCHEMA)


STREAM_DEDUPE_CHANGES_SQL = "SELECT DISTINCT * FROM rating_changes"

STREAM_BOOK_RATING_TOTALS_SQL = """
SELECT book_id, count(*) AS inserts, sum(rate) AS rate_sum, sum(rate) / count(*) AS mean_rate
FROM (SELECT DISTINCT * FROM rating_changes)
WHERE op = 'insert' AND rate > 0 AND rate <= 10 AND user_id IS DISTINCT FROM -1 GROUP BY book_id
"""

STREAM_HOURLY_RATING_ACTIVITY_SQL = """
SELECT CAST(date_trunc('hour', changed_at) AS TIMESTAMPTZ) AS window_start, op,
       count(*) AS changes, avg(rate) AS mean_rate
FROM (SELECT DISTINCT * FROM rating_changes)
WHERE received_at - changed_at <= INTERVAL 2 HOUR GROUP BY 1, 2
"""
