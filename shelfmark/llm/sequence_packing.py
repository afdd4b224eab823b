"""Packing tokenised documents into sequences of a fixed length.

Only the lengths of the pieces matter for the packing, and there are no more different
lengths than a sequence has tokens. So the plan is made from the number of pieces of each
length: a sequence is filled greedily, then its smallest piece gives way to two others
that fill the widened gap more tightly, and the same layout is used as often as the
pieces last. The pieces of each length are numbered, and every piece gets the place that
the plan holds for its number. The token ids stay with their piece throughout.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.llm.texts import read_documents, text_runs
from shelfmark.llm.tokens import read_tokenizer, worker_encoder
from shelfmark.session import scratch_path

SEQUENCE_TOKENS = 2048
# Follows the last token of each document.
END = (0).to_bytes(4, "little")
# Blocks whose earlier counts are broadcast: at most one number for each length and block,
# 50 MB in all. With more blocks the pieces are shuffled by block.
BROADCAST_BLOCKS = 1500
NUMBERS = "_block int, _nth bigint"


def token_pieces(documents: DataFrame, definition: str,
                 most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's token ids and the end id,
    cut into pieces of ``most`` tokens, of which the last may be shorter. A null or empty
    text consists of the end id. Two more columns number the pieces for ``pack``."""
    source = documents.select("doc_id", "text")
    schema = StructType([source.schema["doc_id"], *StructType.fromDDL(
        f"piece int, start bigint, length bigint, ids array<int>, {NUMBERS}").fields])
    target = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = worker_encoder(definition), _numbering()
        for batch in batches:
            for rows, texts in text_runs(batch, 1):
                encoded = [encoder.encode(text) + END for text in texts]
                tokens = np.array([len(ids) // len(END) for ids in encoded])
                pieces = -(-tokens // most)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(tokens[row] - piece * most, most)
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")),
                    type=target.field("ids").type)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                     pa.array(piece * most), pa.array(length), ids, *number(length)], schema=target)

    return source.mapInArrow(cut, schema)


def _numbering():
    """For the lengths of each batch of a task: the number of the task, and 0, 1, ... among
    its pieces of the same length."""
    block, seen = TaskContext.get().partitionId(), Counter()

    def number(lengths: np.ndarray) -> list[pa.Array]:
        order = np.argsort(lengths, kind="stable")
        values, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        before = np.array([seen[v] for v in values.tolist()], dtype=np.int64)
        nth = np.empty(len(lengths), dtype=np.int64)
        nth[order] = np.arange(len(lengths)) - np.repeat(first - before, counts)
        seen.update(dict(zip(values.tolist(), counts.tolist())))
        return [pa.array(np.full(len(lengths), block), pa.int32()), pa.array(nth)]

    return number


def _largest(lengths: np.ndarray, room: int) -> int | None:
    """The largest of the sorted lengths that fits."""
    at = np.searchsorted(lengths, room, "right")
    return int(lengths[at - 1]) if at else None


def _closest_pair(left: np.ndarray, room: int) -> tuple[int, int] | None:
    """Two unpacked pieces with the largest sum that fits; ``left``: how many there are of
    each length."""
    lengths = np.flatnonzero(left)
    partner = np.searchsorted(lengths, room - lengths, "right") - 1
    alone = (partner >= 0) & (lengths[partner] == lengths) & (left[lengths] < 2)
    partner = partner - alone
    sums = np.where(partner >= 0, lengths + lengths[partner], 0)
    if not len(sums) or not sums.max():
        return None
    best = int(sums.argmax())
    return int(lengths[best]), int(lengths[partner[best]])


def plan_layouts(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Layouts (lengths of the pieces in a sequence, longest first) and how many sequences
    use each, for ``counts`` pieces of each length."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    layouts = []
    while left.any():
        placed: list[int] = []
        gap = capacity
        while (length := _largest(np.flatnonzero(left), gap)) is not None:
            placed.append(length)
            left[length] -= 1
            gap -= length
        while gap:
            smallest = min(placed)
            pair = _closest_pair(left, gap + smallest)
            if pair is None or sum(pair) <= smallest:
                break
            placed.remove(smallest)
            placed += pair
            left[smallest] += 1
            np.subtract.at(left, list(pair), 1)
            gap += smallest - sum(pair)
        uses = Counter(placed)
        more = min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= more * n
        layouts.append((sorted(placed, reverse=True), more + 1))
    return layouts


def _places(layouts: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each length and layout that uses it: the first piece number it serves, how many
    pieces of that length a sequence holds, the first sequence, and where the offsets of
    those pieces stand in ``offsets``."""
    rows, offsets, taken, sequence = [], [], Counter(), 0
    for lengths, repeats in layouts:
        at = 0
        own: dict[int, list[int]] = {}
        for length in lengths:
            own.setdefault(length, []).append(at)
            at += length
        for length, starts in own.items():
            rows.append((length, taken[length], len(starts), sequence, len(offsets)))
            taken[length] += repeats * len(starts)
            offsets += starts
        sequence += repeats
    names = ("length", "first", "per_sequence", "sequence", "offsets_at")
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, len(names))
    return dict(zip(names, table.T)) | {"offsets": np.array(offsets, dtype=np.int64)}


def _stored(pieces: DataFrame) -> DataFrame:
    """The pieces, written to the checkpoint folder and read again, with ``_block``, the
    task that wrote them, and ``_nth``: 0, 1, ... among its pieces of the same length."""
    schema, path = pieces.schema, scratch_path(pieces.sparkSession, "pieces")
    if "_nth" not in pieces.columns:
        schema = StructType([*schema.fields, *StructType.fromDDL(NUMBERS).fields])
        target = to_arrow_schema(schema)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = _numbering()
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *number(batch.column("length").to_numpy())], schema=target)

        pieces = pieces.mapInArrow(count, schema)
    pieces.write.parquet(path)
    return pieces.sparkSession.read.schema(schema).parquet(path)


def _numbered(stored: DataFrame, n_blocks: int) -> DataFrame:
    """``number``: 0, 1, ... among all pieces of the same length, which is the number
    within the block after those of earlier blocks. Up to BROADCAST_BLOCKS blocks the ids
    are not shuffled for it."""
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = stored.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # one row for each block, with at most one number for each length
    blocks = earlier.groupBy("_block").agg(F.map_from_entries(F.collect_list(
        F.struct("length", "_before"))).alias("_earlier"))
    if n_blocks <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    return stored.join(blocks, "_block").withColumn(
        "number", F.col("_nth") + F.element_at("_earlier", F.col("length"))).drop(
        "_block", "_nth", "_earlier")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``capacity`` and the columns ``doc_id`` and ``piece``.

    Every piece gets a place of its own; repeated rows are packed as often as they occur,
    and an empty table stays empty. Further columns, such as the ids, are kept. The pieces
    are written to the checkpoint folder first, for their lengths are read before them.
    """
    kept = _stored(pieces)
    # at most one row for each length up to the capacity
    lengths = kept.groupBy("length").agg(
        F.count(F.lit(1)).alias("n"), F.max("_block").alias("block")).collect()
    counts = {r["length"]: r["n"] for r in lengths}
    places = _places(plan_layouts(counts, capacity))
    numbered = _numbered(kept, 1 + max((r["block"] for r in lengths), default=0))
    columns = [c for c in pieces.columns if c not in ("_block", "_nth")]
    schema = StructType([*numbered.drop("number").schema.fields, *StructType.fromDDL(
        "sequence_id bigint, offset bigint").fields])
    target = to_arrow_schema(schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places["length"] << 48 | places["first"]
        for batch in batches:
            number = batch.column("number").to_numpy()
            length = batch.column("length").to_numpy().astype(np.int64)
            row = np.searchsorted(keys, length << 48 | number, "right") - 1
            nth, slot = np.divmod(number - places["first"][row], places["per_sequence"][row])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in columns),
                 pa.array(places["sequence"][row] + nth),
                 pa.array(places["offsets"][places["offsets_at"][row] + slot])], schema=target)

    return numbered.mapInArrow(place, schema)


def _with_checksums(packed: DataFrame) -> DataFrame:
    """``ids_crc32``, of the ids as little-endian 32-bit integers, in place of ``ids``."""
    schema = StructType([StructType.fromDDL("ids_crc32 bigint")[0] if f.name == "ids" else f
                         for f in packed.schema.fields])
    target, columns = to_arrow_schema(schema), packed.columns

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [sums if name == "ids" else batch.column(name) for name in columns],
                schema=target)

    return packed.mapInArrow(check, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of the
    ids of each piece."""
    return _with_checksums(pack(token_pieces(read_documents(spark, data_dir), read_tokenizer())))
