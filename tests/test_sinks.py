"""Versioned tables, keyed updates, parameter files and id assignment."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F


def test_bucketed_table_rewrites_only_touched_buckets(spark):
    from shelfmark.sinks import bucketed as B
    root = os.path.join(tempfile.mkdtemp(prefix="buckets-"), "t")
    schema = "k long, v string"
    rows = spark.createDataFrame([(i, f"a{i}") for i in range(20)], schema).withColumn(
        B.BUCKET, B.bucket_of(4, "k"))
    B.write_buckets(rows, rows.select(B.BUCKET), root, "initial")
    assert B.read_buckets(spark, root, schema).count() == 20
    first = B.current_versions(spark, root)
    target = first and sorted(first)[0]
    # batch 1 empties one bucket and leaves the others alone
    B.write_buckets(rows.limit(0), spark.createDataFrame([(target,)], f"{B.BUCKET} int"), root, "b1")
    versions = B.current_versions(spark, root)
    assert versions[target].startswith("b1.")
    assert all(versions[b].startswith("initial.") for b in versions if b != target)
    left = B.read_buckets(spark, root, schema).collect()
    assert len(left) == 20 - rows.where(F.col(B.BUCKET) == target).count()


def test_bucketed_switch_is_completed_on_replay(spark):
    from shelfmark.sinks import bucketed as B
    root = os.path.join(tempfile.mkdtemp(prefix="buckets-"), "t")
    schema = "k long, v string"
    rows = spark.createDataFrame([(i, "x") for i in range(8)], schema).withColumn(
        B.BUCKET, B.bucket_of(2, "k"))
    # rows and touched list written, markers not yet created: a stopped batch
    base = f"{root}/data/batch=b7.0a1b2c3d"
    rows.write.partitionBy(B.BUCKET).parquet(base)
    rows.select(B.BUCKET).distinct().write.parquet(f"{base}/_touched")
    assert B.current_versions(spark, root) == {}
    assert B.batch_done(spark, root, "b7")
    assert set(B.current_versions(spark, root).values()) == {"b7.0a1b2c3d"}
    assert B.read_buckets(spark, root, schema).count() == 8
    assert not B.batch_done(spark, root, "b8")


def test_full_import_job_is_restartable(spark, small_dir):
    from shelfmark.plans.jobs import current_table, full_import_job
    out = tempfile.mkdtemp(prefix="import-")
    counts = {r.table_name: r.written for r in full_import_job(spark, small_dir, out).collect()}
    ratings = current_table(spark, small_dir, out, "book_ratings").count()
    books = current_table(spark, small_dir, out, "book_catalog").count()
    full_import_job(spark, small_dir, out)
    assert current_table(spark, small_dir, out, "book_ratings").count() == ratings
    assert current_table(spark, small_dir, out, "book_catalog").count() == books
    stored = spark.read.parquet(f"{small_dir}/book_ratings.parquet").count()
    assert ratings == stored + counts["ratings"]
