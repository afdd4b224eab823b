"""Choosing the documents that resemble a target collection, by importance resampling.

Every document gets a weight: the mean gain of its word runs, where a run's gain says how
much more frequent its bucket is in the target than in the documents. Random noise that
depends on the id alone is added, which makes the highest scores a sample drawn without
replacement in proportion to the weights.

The scores are ranked by sorting with regular samples. Each task sorts its own scores into
a run, every n-th of each run is a candidate for a splitter, and the splitters cut all runs
into segments. The number of rows in the segments before it gives a segment's first rank,
so only segments that hold drawn documents are exchanged, merged and ranked.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.llm.texts import map_texts, read_documents, text_runs
from shelfmark.session import scratch_path, work_partitions
from shelfmark.sources.tables import read_table

BUCKETS = 10_000
# Words in the longest run that counts as a feature.
RUN_WORDS = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Candidates for splitters, about, and rows of a segment.
SAMPLES = 200_000
SEGMENT_ROWS = 1_000_000
# Words whose buckets a task keeps.
_WORDS_KEPT = 400_000

# Bytes of a word: digits, a to z, and everything beyond ASCII; A to Z become a to z.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256))


class _Buckets(dict):
    """The bucket of each feature."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        bucket = self[feature] = crc32(feature) % BUCKETS
        return bucket


def _features(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """The number of words and all runs of 1 to ``longest`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    runs = list(words)
    for n in range(2, longest + 1):
        runs += [b" ".join(words[k:k + n]) for k in range(len(words) - n + 1)]
    return len(words), runs


def bucket_counts(documents: DataFrame, longest: int = RUN_WORDS) -> np.ndarray:
    """How many features of all texts fall into each bucket. A task sends one number for
    each bucket."""
    schema = "bucket int, n bigint"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, counts = _Buckets(), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, texts in text_runs(batch, 0):
                for text in texts:
                    found = [buckets[f] for f in _features(text, longest)[1]]
                    counts += np.bincount(found, minlength=BUCKETS) if found else 0
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], schema=target)

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for r in documents.select("text").mapInArrow(count, schema).groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the
    target, rounded down."""
    s, t = float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + BUCKETS) / ((a + 1.0) * (t + BUCKETS))))
                     for a, b in zip(source.tolist(), target.tolist())], dtype=np.int64)


def noise(doc_id, seed: int = SEED) -> int:
    """Gumbel noise that depends on the seed and the id; rows without an id share one value."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(documents: DataFrame, gain: np.ndarray, longest: int = RUN_WORDS,
                    seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    numbered = documents.select("doc_id", F.struct("text", "doc_id").alias("text"))

    def start():
        buckets = _Buckets()

        def score(row):
            n_words, runs = _features(row["text"], longest)
            total = int(gain[[buckets[f] for f in runs]].sum()) if runs else 0
            weight = total // len(runs) if runs else 0
            return n_words, len(runs), weight, weight + noise(row["doc_id"], seed)

        return lambda rows: [score(row) for row in rows]

    return map_texts(numbered, start, "n_words bigint, n_features bigint, weight bigint, score bigint")


def _sorted_runs(scored: DataFrame, least_words: int) -> DataFrame:
    """The rows, written task by task as sorted runs. ``_key`` orders the rows that can be
    drawn and is null for the others; its last field tells repeated rows apart. ``_nth`` is
    a row's place in its run."""
    # highest score first, then the smaller id; rows without an id come last
    key = F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("unnamed"),
                   F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc_id"),
                   F.monotonically_increasing_id().alias("row"))
    runs = scored.select("doc_id", "n_features", "weight", "score", F.when(
        F.col("n_words") >= least_words, key).alias("_key")).sortWithinPartitions("_key")
    path = scratch_path(scored.sparkSession, "sorted-runs")
    # consecutive within a task, and so along its run
    runs.withColumn("_nth", F.monotonically_increasing_id()).write.parquet(path)
    return scored.sparkSession.read.parquet(path)


def _splitters(runs: DataFrame, rows: int, segments: int) -> list[tuple]:
    """Keys that cut the rows into about equal segments, from regular samples of all runs."""
    step = max(1, rows // SAMPLES)
    samples = sorted(tuple(r["_key"]) for r in runs.where(
        F.col("_key").isNotNull() & (F.col("_nth") % step == 0)).select("_key").collect())
    return [samples[k * len(samples) // segments] for k in range(1, segments)] if samples else []


def draw(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``: of the documents with at least
    ``least_words`` words the ``percent`` with the highest scores are ranked from 1, equal
    scores by the smaller id. ``rank`` is null for all others. Repeated rows are ranked one
    after another."""
    runs = _sorted_runs(scored, least_words)
    rows = runs.where("_key IS NOT NULL").count()
    drawn = percent * rows // 100
    segments = max(work_partitions(scored.sparkSession), -(-rows // SEGMENT_ROWS))
    splitters = _splitters(runs, rows, segments)
    schema = StructType([*runs.schema.fields, *StructType.fromDDL("_segment int").fields])
    target, at = to_arrow_schema(schema), runs.columns.index("_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(at)
            fields = zip(keys.is_valid().to_pylist(), *(f.to_pylist() for f in keys.flatten()))
            found = [bisect_right(splitters, tuple(key)) if valid else None for valid, *key in fields]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], schema=target)

    cut_runs = runs.mapInArrow(cut, schema)
    # one number for each segment
    sizes = {r["_segment"]: r["count"] for r in cut_runs.where(
        "_segment IS NOT NULL").groupBy("_segment").count().collect()}
    before, first = 0, []
    for segment in range(segments):
        if before < drawn:
            first.append((segment, before))
        before += sizes.get(segment, 0)
    result = ["doc_id", "n_features", "weight", "score"]
    nobody = F.lit(None).cast("bigint").alias("rank")
    undrawn = cut_runs.where(F.coalesce(F.col("_segment") >= len(first), F.lit(True))).select(*result, nobody)
    if not first:
        return undrawn
    starts = scored.sparkSession.createDataFrame(first, "_segment int, _before bigint")
    nth = F.row_number().over(Window.partitionBy("_segment").orderBy("_key"))
    ranked = cut_runs.where(F.col("_segment") < len(first)).withColumn("_rank", nth).join(
        F.broadcast(starts), "_segment").withColumn("_rank", F.col("_rank") + F.col("_before"))
    return undrawn.union(ranked.select(*result, F.when(
        F.col("_rank") <= drawn, F.col("_rank")).cast("bigint").alias("rank")))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Scores every document by its likeness to the ``target`` texts and draws ``percent``
    of them. Null and empty texts have weight 0 and are never drawn; an empty target makes
    frequent words costly; an empty table stays empty."""
    gain = gains(bucket_counts(documents), bucket_counts(target))
    return draw(score_documents(documents, gain), percent)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that is drawn for its likeness to the benchmark texts."""
    return resample(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
