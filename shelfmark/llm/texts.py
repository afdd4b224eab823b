"""Whole-text functions run over Arrow batches, and the columns derived from text spans.

Every operator of this package reads ``doc_id`` and ``text`` and ignores further columns,
whatever their names.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shelfmark.sources.tables import read_table

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
# Texts are worked on in runs of about so many bytes, whatever the batch size is.
RUN_BYTES = 2_000_000
# Where a Python worker keeps what outlives a task.
_WORKER = "_shelfmark_worker"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def row_hash() -> Column:
    """A hash to draw samples by: that of ``doc_id``, or of the text where it is null."""
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))


def text_runs(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """A batch in parts with about RUN_BYTES of text, each with its texts as a list. Only
    one part at a time is held as Python strings."""
    texts = batch.column(column)
    sized = texts.field(0) if pa.types.is_struct(texts.type) else texts
    ends = np.cumsum(pc.fill_null(pc.binary_length(sized), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        limit = RUN_BYTES + (ends[start - 1] if start else 0)
        end = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        part = batch.slice(start, end - start)
        yield part, part.column(column).to_pylist()
        start = end
    # a worker lives on after its task, and its memory counts for the executor
    pa.default_memory_pool().release_unused()


def once_per_worker(name: str, key, make: Callable):
    """What ``make()`` returned when this Python worker first asked for ``key``.

    Spark reuses a worker for many tasks. The library's own modules are sent to it by
    value, so their globals end with the task; this is kept outside of them. One object is
    kept for each name."""
    kept = vars(sys.modules.setdefault(_WORKER, ModuleType(_WORKER)))
    if name not in kept or kept[name][0] != key:
        kept[name] = key, make()
    return kept[name][1]


def map_texts(documents: DataFrame, start: Callable[[], Callable], result: str,
              keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and new ones computed from each text, without a shuffle.

    ``start`` is called once per task and returns a function from a list of texts to one
    tuple per text, holding the values of the columns that ``result`` (DDL) names. A kept
    ``text`` is passed through as it came.
    """
    source = documents.select(*[c for c in keep if c != "text"], F.col("text").alias("_text"))
    at = [source.columns.index("_text" if c == "text" else c) for c in keep]
    last = len(source.columns) - 1
    schema = StructType([
        *(StructField(c, source.schema[k].dataType, source.schema[k].nullable)
          for c, k in zip(keep, at)), *StructType.fromDDL(result).fields])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for rows, texts in text_runs(batch, last):
                columns = list(zip(*work(texts)))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(k) for k in at),
                     *(pa.array(c, f.type) for c, f in zip(columns, list(target)[len(at):]))],
                    schema=target)

    return source.mapInArrow(run, schema)


def span_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_columns(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Per document: a count for each of ``kinds``, a digest of the spans of those kinds
    and all spans as text. ``spans`` is sorted already."""
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *[span_count("spans", k).alias(f"n_{k}") for k in kinds],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"))
