"""Exact top-k search by inner product over a bit-sliced index.

The components of the vectors are whole numbers. The index holds the upper bits of each
component as one bitmap per bit, over all rows of a block. For a query these bitmaps are
added up, weighted, with bitwise arithmetic alone, which gives the slices of an
approximate score of every row at once. Walking the slices from the most significant one
down finds the k-th best approximate score; all rows that the lower bits could still lift
to it are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.sources.tables import read_table

SCALE = 256
TOP = 5
# Rows of an index block and queries that meet it in one task.
BLOCK_ROWS = 1 << 16
BLOCK_QUERIES = 256
# Lower bits of a component that the index leaves out.
DROPPED_BITS = 2


class BitSlicedIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._least = vectors.min(axis=0)
        self._upper = (vectors - self._least) >> DROPPED_BITS
        self._most = self._upper.max(axis=0)
        self._slices = [self._bitmaps(self._upper[:, d]) for d in range(vectors.shape[1])]
        # for negative weights, counted from the largest value down
        self._mirrored = [self._bitmaps(self._most[d] - self._upper[:, d])
                          for d in range(vectors.shape[1])]

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits)
        return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)

    def _bitmaps(self, values: np.ndarray) -> list[np.ndarray]:
        return [self._pack(values >> b & 1) for b in range(int(values.max()).bit_length())]

    def _scores(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of the sum of the weighted components, the least significant first."""
        columns: list[list[np.ndarray]] = [[] for _ in range(64)]
        for d, weight in enumerate(weights.tolist()):
            bitmaps = self._slices[d] if weight > 0 else self._mirrored[d]
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    for b, bitmap in enumerate(bitmaps):
                        columns[shift + b].append(bitmap)
        slices = []
        for k, column in enumerate(columns):
            while len(column) > 1:
                a, b = column.pop(), column.pop()
                half = a ^ b
                if column:
                    c = column.pop()
                    columns[k + 1].append(a & b | half & c)
                    half = half ^ c
                else:
                    columns[k + 1].append(a & b)
                column.insert(0, half)
            slices.append(column[0] if column else None)
        while slices and slices[-1] is None:
            slices.pop()
        return [np.zeros_like(self._alive) if s is None else s for s in slices]

    def search(self, query_id: int, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` best rows other than the query's own."""
        self._alive = self._pack(self.ids != query_id)
        rows = self._candidates(self._scores(weights), weights, top)
        scores = self.vectors[rows] @ weights
        best = np.lexsort((self.ids[rows], -scores))[:top]
        return self.ids[rows][best], scores[best]

    def _candidates(self, slices: list[np.ndarray], weights: np.ndarray, top: int) -> np.ndarray:
        above, level, bound = np.zeros_like(self._alive), self._alive, 0
        for k in reversed(range(len(slices))):
            upper = level & slices[k]
            if int(np.bitwise_count(above | upper).sum()) >= top:
                level, bound = upper, bound | 1 << k
            else:
                above, level = above | upper, level & ~slices[k]
        # what the dropped bits can add to one row and not to another
        slack = ((1 << DROPPED_BITS) - 1) * int(np.abs(weights).sum())
        bound = max(0, bound - -(-slack >> DROPPED_BITS))
        above, level = np.zeros_like(self._alive), self._alive
        for k in reversed(range(max(len(slices), bound.bit_length()))):
            bits = slices[k] if k < len(slices) else np.zeros_like(self._alive)
            if bound >> k & 1:
                level = level & bits
            else:
                above, level = above | level & bits, level & ~bits
        return np.flatnonzero(np.unpackbits((above | level).view(np.uint8))[:len(self.ids)])


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``values``, each component times 256 and rounded down. Vectors that
    are null or have a null, infinite or undefined component are left out."""
    scaled = vectors.select("vec_id", F.transform(
        "embedding", lambda x: x.cast("double") * SCALE).alias("_scaled"))
    unfit = F.exists("_scaled", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return scaled.where(F.col("vec_id").isNotNull() & F.col("_scaled").isNotNull()
                        & (F.size("_scaled") > 0) & ~unfit).select(
        "vec_id", F.transform("_scaled", lambda x: F.floor(x)).alias("values"))


def top_matches(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the candidates with the highest
    inner products, ties to the smaller id; all of them if there are fewer than ``top``.

    Both tables have ``vec_id`` and ``values``. A query is not matched with rows of its own
    id, nor with vectors of another length. Repeated candidates are returned as often as
    they occur; repeated queries count once.
    """
    def blocks(n: int, size: int) -> int:
        return max(1, -(-n // size))

    n_blocks = blocks(candidates.count(), BLOCK_ROWS)
    n_groups = blocks(queries.count(), BLOCK_QUERIES)
    size = F.size("values").alias("size")
    # block and part have one type on both sides: equal numbers of different types are dealt
    # to different tasks
    rows = candidates.select(
        "vec_id", "values", size,
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("part"))
    asked = queries.dropDuplicates(["vec_id"]).select(
        "vec_id", "values", size, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).cast("int").alias("part"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = np.concatenate([c.flatten().to_numpy() for c in table.column("values").chunks])
        return table.column("vec_id").to_numpy(), values.reshape(table.num_rows, -1)

    def search(wanted: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if wanted.num_rows and block.num_rows:
            index = BitSlicedIndex(*matrix(block))
            for query, weights in zip(*matrix(wanted)):
                found += [(query, *match) for match in zip(*index.search(query, weights, top))]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({name: pa.array(c, pa.int64())
                         for name, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["size", "block", "part"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_matches(vectors.where(F.col("vec_id") % 50 == 0), vectors)
