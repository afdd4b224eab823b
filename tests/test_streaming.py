"""Streaming jobs: results equal the batch jobs, and restarts do not repeat work."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from shelfmark.plans import streams
from shelfmark.session import scratch_path
from shelfmark.streaming import changes as ST
from tests.helpers import assert_same_rows, duckdb_query


def test_dedupe_forwards_each_change_once(spark, small_dir):
    out = streams.stream_dedupe_changes(spark, small_dir)
    distinct = pq.read_table(f"{small_dir}/rating_changes.parquet").to_pandas().drop_duplicates()
    assert out.count() == len(distinct)
    assert out.select("change_id").distinct().count() == len(distinct)


def test_restart_from_checkpoint_repeats_nothing(spark, small_dir):
    paths = ST.StreamPaths(scratch_path(spark, "restart"))
    ST.run_dedupe(streams.change_source(spark, small_dir), paths)
    first = spark.read.parquet(paths.table("changes")).count()
    ST.run_dedupe(streams.change_source(spark, small_dir), paths)
    assert spark.read.parquet(paths.table("changes")).count() == first


def test_hourly_windows_are_emitted_by_the_stream(spark, small_dir):
    paths = ST.StreamPaths(scratch_path(spark, "hourly"))
    ST.run_hourly_activity(streams.change_source(spark, small_dir), paths)
    closed = spark.read.parquet(paths.table("windows"))
    late = spark.read.parquet(paths.table("late"))
    assert closed.count() > 0
    assert late.where("received_at <= changed_at + INTERVAL 2 HOURS").count() == 0


@pytest.fixture(scope="module")
def parts(spark, small_dir):
    """The change log as a folder of six files, by time of arrival and the other way round."""
    log = pq.read_table(f"{small_dir}/rating_changes.parquet").sort_by("received_at")
    size = -(-log.num_rows // 6)
    made = {}
    for order in ("forward", "backward"):
        root = tempfile.mkdtemp(prefix=f"changes-{order}-")
        os.mkdir(f"{root}/rating_changes.parquet")
        for k in range(6):
            path = f"{root}/rating_changes.parquet/part-{k}.parquet"
            pq.write_table(log.slice(k * size, size), path)
            # files are read by modification time
            when = 1_700_000_000 + 60 * (k if order == "forward" else -k)
            os.utime(path, (when, when))
        shutil.copy(f"{small_dir}/book_ratings.parquet", root)
        made[order] = root
    return made


@pytest.mark.parametrize("order", ["forward", "backward"])
def test_no_change_is_lost_in_a_folder_of_files(spark, small_dir, parts, order):
    changes = streams.CHANGE_COLUMNS
    expected = duckdb_query(small_dir, streams.STREAM_DEDUPE_CHANGES_SQL)
    assert_same_rows(streams.stream_dedupe_changes(spark, parts[order]), expected, changes)
    totals = duckdb_query(small_dir, streams.STREAM_BOOK_RATING_TOTALS_SQL)
    assert_same_rows(streams.stream_book_rating_totals(spark, parts[order]), totals,
                     list(totals.columns))


def test_hourly_windows_need_files_in_order(spark, small_dir, parts):
    hourly = duckdb_query(small_dir, streams.STREAM_HOURLY_RATING_ACTIVITY_SQL)
    assert_same_rows(streams.stream_hourly_rating_activity(spark, parts["forward"]), hourly,
                     list(hourly.columns))
    assert_same_rows(streams.stream_hourly_rating_activity(spark, parts["backward"]), hourly,
                     list(hourly.columns))
    # one file a micro-batch: the newest closes the windows of all others
    one_by_one = streams.change_source(spark, parts["backward"], 1)
    with pytest.raises(RuntimeError, match="in order"):
        ST.run_hourly_activity(one_by_one, ST.StreamPaths(scratch_path(spark, "one-by-one")))


def test_waiting_files_are_read_together(spark, parts):
    paths = ST.StreamPaths(scratch_path(spark, "together"))
    query = ST.run_book_totals(streams.change_source(spark, parts["backward"]), paths)
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 1


def test_waiting_files_are_deduplicated_together(spark, parts):
    paths = ST.StreamPaths(scratch_path(spark, "dedupe-together"))
    query = ST.run_dedupe(streams.change_source(spark, parts["forward"]), paths)
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 1
