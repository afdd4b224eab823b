"""Structured Streaming jobs over the rating change log.

The log is read as a file stream; new files are new micro-batches. Files may come in any
order, so every job drops redelivered copies by ``change_id`` alone, without a watermark:
the ids seen stay in the state store, across micro-batches and restarts, and no change is
dropped for being old. The hourly windows are written once, when they can no longer change, so
they take all files that wait in one micro-batch, in whatever order these are; a file that
arrives after its windows were written is an error.

Every job has its own checkpoint folder, so a restarted job resumes where it stopped:
sinks are either Spark's exactly-once file sink, or ``foreachBatch`` writers that make
each micro-batch's output a new table version named after the batch id, so a batch
replayed after a failure is recognised and not applied twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators import changes as CH
from shelfmark.sinks import bucketed as B
from shelfmark.sinks.versioned import committed_versions, quarantine_rows, write_version

LATE_AFTER = "2 hours"
WINDOW = "1 hour"
BATCH_BYTES = 256 << 20


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and writes its tables."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def change_stream(spark: SparkSession, source: str, schema,
                  bytes_per_batch: int | None = BATCH_BYTES) -> DataFrame:
    """The change log files under ``source`` as a stream. Every micro-batch visits the whole
    state, so it takes as many files as ``bytes_per_batch`` allow, or all that wait if None."""
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(source)


def deduplicated(changes: DataFrame) -> DataFrame:
    """Each change id once, across micro-batches and restarts."""
    return changes.dropDuplicates(["change_id"])


def _trigger(writer, every: str | None):
    """Run until the available input is consumed (default), or every ``every`` (e.g.
    "1 minute") until stopped."""
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_dedupe(changes: DataFrame, paths: StreamPaths, every: str | None = None) -> StreamingQuery:
    """Append every new change once to the ``changes`` table (exactly-once file sink)."""
    q = _trigger(deduplicated(changes).writeStream.format("parquet")
                 .option("checkpointLocation", paths.checkpoint)
                 .option("path", paths.table("changes")).outputMode("append"), every).start()
    return _run(q)


def run_book_totals(changes: DataFrame, paths: StreamPaths, every: str | None = None) -> StreamingQuery:
    """Running per-book totals of accepted inserts. The aggregation state holds the
    totals; after every micro-batch the complete totals become a new version of the
    ``totals`` table (a replayed batch finds its version and is skipped)."""
    accepted = deduplicated(changes).where(
        (F.col("op") == "insert") & CH.reject_reason().isNull())
    totals = accepted.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("inserts"), F.sum("rate").alias("rate_sum"))
    root = paths.table("totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        if any(v.endswith(f"-b{batch_id:012d}") for v in committed_versions(batch.sparkSession, root)):
            return
        out = batch.select("book_id", "inserts", "rate_sum",
                           (F.col("rate_sum") / F.col("inserts")).alias("mean_rate"))
        write_version(out, root, suffix=f"b{batch_id:012d}")

    q = _trigger(totals.writeStream.outputMode("complete").foreachBatch(write)
                 .option("checkpointLocation", paths.checkpoint), every).start()
    return _run(q)


def is_late(received="received_at", changed="changed_at", after: str = LATE_AFTER):
    return F.col(received) > F.col(changed) + F.expr(f"INTERVAL {after}")


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Per UTC hour of ``changed_at`` and op: number of changes and mean non-null rate."""
    return rows.groupBy(F.window("changed_at", WINDOW).alias("w"), "op").agg(
        F.count(F.lit(1)).alias("changes"), F.avg("rate").alias("mean_rate")).select(
        F.col("w.start").alias("window_start"), "op", "changes", "mean_rate")


def run_hourly_activity(changes: DataFrame, paths: StreamPaths,
                        every: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries. Late changes (received more than two hours after they happened) are
    deduplicated and appended to the ``late`` table. The others are deduplicated and counted per
    event-time hour and op under a two-hour watermark on ``changed_at`` in append mode,
    so a window is written once, when it can no longer change. The watermark moves between
    micro-batches: files read in one of them may come in any order. If a change is behind
    the watermark, because its file came in a later micro-batch than newer ones, the job
    raises an error instead of losing it."""
    late = _trigger(deduplicated(changes.where(is_late())).writeStream.format("parquet")
                    .option("checkpointLocation", paths.checkpoint + "-late")
                    .option("path", paths.table("late")).outputMode("append"), every).start()
    on_time = (changes.where(~is_late()).withWatermark("changed_at", LATE_AFTER)
               .dropDuplicates(["change_id", "changed_at"]))
    windows = _trigger(hourly_counts(on_time).writeStream.format("parquet")
                       .option("checkpointLocation", paths.checkpoint + "-windows")
                       .option("path", paths.table("windows")).outputMode("append"), every).start()
    _run(late)
    _run(windows)
    dropped = sum(state.numRowsDroppedByWatermark for progress in windows.recentProgress
                  for state in progress.stateOperators)
    if dropped:
        raise RuntimeError(f"{dropped} rows came after their hourly window was written; "
                           "read the change log in order of received_at")
    return late, windows


RATING_SCHEMA = "rating_id string, user_id bigint, book_id bigint, rate double"


def load_bucketed_ratings(ratings: DataFrame, ratings_root: str,
                          rows_per_bucket: int = B.DEFAULT_ROWS_PER_BUCKET) -> int:
    """Store ratings in the bucketed layout the streamed application updates; the
    bucket count follows the table size and is fixed for the table's life."""
    spark = ratings.sparkSession
    buckets = B.buckets_for(ratings.count(), rows_per_bucket)
    B.save_layout(spark, ratings_root, buckets)
    rows = ratings.select("rating_id", "user_id", "book_id", "rate").withColumn(
        B.BUCKET, B.bucket_of(buckets, "user_id", "book_id"))
    touched = spark.createDataFrame([(b,) for b in range(buckets)], f"{B.BUCKET} int")
    B.write_buckets(rows, touched, ratings_root, "initial")
    return buckets


def run_apply_changes(changes: DataFrame, ratings_root: str, paths: StreamPaths,
                      every: str | None = None) -> StreamingQuery:
    """Apply each micro-batch of unique changes to the bucketed ratings: only buckets
    holding a reader-book pair that the batch addresses are read, folded and
    rewritten. Changes addressed by rating id are located by a narrow scan of the id
    column against the batch's ids. Rejected changes go to ``quarantine`` (one folder
    per batch, overwritten on replay); a replayed batch completes or skips its bucket
    switch (see ``sinks.bucketed``)."""
    quarantine = paths.table("quarantine")
    buckets = B.load_layout(changes.sparkSession, ratings_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"b{batch_id:012d}"
        if B.batch_done(spark, ratings_root, tag):
            return
        batch = batch.persist()
        quarantine_rows(CH.rejected_changes(batch), quarantine, f"batch-{batch_id}")
        accepted = CH.validate_changes(batch).where(F.col("reason").isNull())
        ids = (accepted.where(F.col("op").isin("update", "delete") & F.col("rating_id").isNotNull())
               .select("rating_id").distinct())
        stored = B.read_buckets(spark, ratings_root, RATING_SCHEMA)
        by_id = stored.select("rating_id", "user_id", "book_id").join(ids, "rating_id")
        by_pair = accepted.where((F.col("op") == "insert") | F.col("rating_id").isNull())
        pairs = by_id.select("user_id", "book_id").unionByName(by_pair.select("user_id", "book_id"))
        touched = pairs.select(B.bucket_of(buckets, "user_id", "book_id").alias(B.BUCKET)).distinct()
        touched_set = sorted(row[B.BUCKET] for row in touched.collect())
        current = B.read_buckets(spark, ratings_root, RATING_SCHEMA, set(touched_set))
        rows = CH.apply_changes(current, batch).withColumn(
            B.BUCKET, B.bucket_of(buckets, "user_id", "book_id"))
        touched_df = spark.createDataFrame([(b,) for b in touched_set], f"{B.BUCKET} int")
        B.write_buckets(rows, touched_df, ratings_root, tag)
        batch.unpersist()

    q = _trigger(deduplicated(changes).writeStream.foreachBatch(apply)
                 .option("checkpointLocation", paths.checkpoint), every).start()
    return _run(q)
