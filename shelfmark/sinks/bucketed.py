"""A table split into hash buckets of a key, each bucket switched to new versions on its
own, so that a batch of changes rewrites only the buckets it touches.

Layout under ``root``::

    _layout/                                        the number of buckets (fixed at creation)
    data/batch=<tag>.<attempt>/bucket=<b>/part-*    rows of bucket b written by one attempt
    data/batch=<tag>.<attempt>/_touched/            the buckets that attempt rewrote
    _committed/bucket=<b>/v<time>-<tag>.<attempt>   marker: bucket b now reads that attempt

Every attempt of a batch writes into a folder of its own (nothing is ever overwritten or
deleted): first its rows, then its list of touched buckets, then one marker per touched
bucket; a bucket emptied by the batch gets a marker and no rows. On replay, a batch
with a finished attempt (one that has its touched list) only completes that attempt's
markers; an unfinished attempt is ignored and the batch is written again. Readers take
the newest marker of every bucket; listing uses one recursive listing of the markers.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


DEFAULT_ROWS_PER_BUCKET = 4_000_000


def save_layout(spark: SparkSession, root: str, buckets: int) -> None:
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode(
        "errorifexists").parquet(f"{root}/_layout")


def load_layout(spark: SparkSession, root: str) -> int:
    return spark.read.parquet(f"{root}/_layout").first()["buckets"]


def buckets_for(rows: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """Bucket count for a table of ``rows`` rows: about ``rows_per_bucket`` per bucket."""
    return max(1, -(-rows // rows_per_bucket))


def bucket_of(buckets: int, *cols: str) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def current_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Bucket -> ``<tag>.<attempt>`` of the batch attempt whose rows it reads."""
    fs, jvm = _fs(spark, root)
    markers = jvm.org.apache.hadoop.fs.Path(f"{root}/_committed")
    if not fs.exists(markers):
        return {}
    newest: dict[int, str] = {}
    files = fs.listFiles(markers, True)
    while files.hasNext():
        path = files.next().getPath()
        bucket = int(path.getParent().getName().split("=", 1)[1])
        version = path.getName()
        if bucket not in newest or version > newest[bucket]:
            newest[bucket] = version
    return {b: v.split("-", 1)[1] for b, v in newest.items()}


def read_buckets(spark: SparkSession, root: str, schema, buckets: set[int] | None = None) -> DataFrame:
    """Rows of the current version of the given buckets (default: all)."""
    fs, jvm = _fs(spark, root)
    paths = []
    for bucket, tag in sorted(current_versions(spark, root).items()):
        if buckets is not None and bucket not in buckets:
            continue
        path = f"{root}/data/batch={tag}/{BUCKET}={bucket}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
            paths.append(path)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _finished_attempt(spark: SparkSession, root: str, tag: str) -> str | None:
    fs, jvm = _fs(spark, root)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/data/batch={tag}.*/_touched"))
    folders = sorted(st.getPath().getParent().getName().split("=", 1)[1] for st in (found or []))
    return folders[0] if folders else None


def batch_done(spark: SparkSession, root: str, tag: str) -> bool:
    """True when an attempt of batch ``tag`` finished writing; its bucket switch is
    completed here if a stop interrupted it."""
    folder = _finished_attempt(spark, root, tag)
    if folder is None:
        return False
    _commit(spark, root, folder)
    return True


def _commit(spark: SparkSession, root: str, folder: str) -> None:
    fs, jvm = _fs(spark, root)
    current = current_versions(spark, root)
    stamp = int(time.time() * 1000)
    for row in spark.read.parquet(f"{root}/data/batch={folder}/_touched").collect():
        bucket = row[BUCKET]
        if current.get(bucket) != folder:
            marker = jvm.org.apache.hadoop.fs.Path(
                f"{root}/_committed/{BUCKET}={bucket}/v{stamp:015d}-{folder}")
            fs.create(marker, False).close()


def write_buckets(rows: DataFrame, touched: DataFrame, root: str, tag: str) -> None:
    """Replace the ``touched`` buckets (one-column DataFrame ``_bucket``) by ``rows``
    (which carry ``_bucket``), as a new attempt of batch ``tag``."""
    spark = rows.sparkSession
    folder = f"{tag}.{uuid.uuid4().hex[:8]}"
    base = f"{root}/data/batch={folder}"
    # rebalance: rows of a bucket go to few tasks (few files per bucket), while adaptive
    # execution still splits a bucket that is too large for one task
    rows.hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(base)
    touched.select(BUCKET).distinct().coalesce(1).write.mode("errorifexists").parquet(
        f"{base}/_touched")
    _commit(spark, root, folder)
