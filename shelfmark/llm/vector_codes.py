"""Short codes for vectors: every vector is cut into equal parts, and each part is replaced
by the number of the nearest entry in a codebook for its position.

The codebooks are fitted on all vectors. In each round the tasks assign the parts of their
vectors with a tree over the entries (see ``entry_tree``) and send one sum for each entry,
so a round shuffles an amount that depends on the codebooks and not on popular entries.
All arithmetic is on whole numbers, which makes the codes the same on any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.llm.entry_tree import EntryTree
from shelfmark.session import scratch_path
from shelfmark.sources.tables import read_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Larger components count as this one, so that sums over billions of vectors fit a long.
LARGEST = float(1 << 31)
# Labels whose sums are broadcast; with more of them both sides are dealt by label and salt.
BROADCAST_LABELS = 500_000
SALTS = 32


def _scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, values``: components times 1024, rounded down. Vectors that are null
    or have a null, infinite or undefined component are left out."""
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), x.cast("double") * SCALE))))
    return vectors.where(F.col("embedding").isNotNull() & fit).select(
        "vec_id", "label", bounded.alias("values"))


def _parts(values: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``size`` components, and their parts (position, vector, component)."""
    lengths = np.diff(values.offsets.to_numpy())
    fit = lengths == size
    flat = values.filter(pa.array(fit)).flatten().to_numpy(zero_copy_only=False)
    return fit, flat.reshape(-1, PARTS, size // PARTS).transpose(1, 0, 2)


def _first_codebooks(scaled: DataFrame, entries: int) -> list[np.ndarray]:
    """The parts of the vectors with the smallest ids, at most ``entries`` of them. Their
    length is that of the first."""
    first = [r["values"] for r in scaled.where("vec_id IS NOT NULL").orderBy(
        "vec_id", "values").limit(entries).collect()]
    size = len(first[0]) if first else 0
    if not size or size % PARTS:
        return []
    rows = np.array([v for v in first if len(v) == size], dtype=np.int64)
    return np.split(rows, PARTS, axis=1)


def _sums(scaled: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``part, entry, n, sums``: number and componentwise sum of the parts of each entry."""
    width = codebooks[0].shape[1]
    schema = "part int, entry int, n bigint, sums array<bigint>"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        counts = np.zeros((PARTS, len(codebooks[0])), dtype=np.int64)
        sums = np.zeros((*counts.shape, width), dtype=np.int64)
        for batch in batches:
            _, parts = _parts(batch.column(0), width * PARTS)
            for part, rows in enumerate(parts):
                entry = trees[part].nearest(rows)[0]
                counts[part] += np.bincount(entry, minlength=counts.shape[1])
                np.add.at(sums[part], entry, rows)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), target.field("sums").type)], schema=target)

    return scaled.select("values").mapInArrow(add, schema).groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums"))


def fit_codebooks(scaled: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A matrix of entries for each part position; none if there is no vector to start from.
    Entries that no part is nearest to stay as they are."""
    codebooks = _first_codebooks(scaled, entries)
    for _ in range(rounds if codebooks else 0):
        moved = [book.copy() for book in codebooks]
        # one row for each entry
        for r in _sums(scaled, codebooks).collect():
            moved[r["part"]][r["entry"]] = [total // r["n"] for total in r["sums"]]
        codebooks = moved
    return codebooks


def _assigned(scaled: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    schema = StructType([*scaled.drop("values").schema.fields,
                         *StructType.fromDDL("code string, error bigint").fields])
    target = to_arrow_schema(schema)
    size = codebooks[0].shape[1] * PARTS if codebooks else -1

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        for batch in batches:
            codes, errors = [None] * batch.num_rows, [None] * batch.num_rows
            if trees:
                fit, parts = _parts(batch.column("values"), size)
                found = [tree.nearest(rows) for tree, rows in zip(trees, parts)]
                numbers = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                squares = sum(square.astype(object) for _, square in found)
                for k, entry, square in zip(np.flatnonzero(fit), numbers, squares):
                    codes[k], errors[k] = entry.tobytes().hex(), int(square)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()),
                 pa.array(errors, pa.int64())], schema=target)

    return scaled.mapInArrow(assign, schema)


def _with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds the sum of the errors of all rows with the same label."""
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed(
        "label", "_label").persist()
    if sums.count() <= BROADCAST_LABELS:
        joined = coded.join(F.broadcast(sums), F.col("label").eqNullSafe(F.col("_label")))
    else:
        # a label that many rows share is dealt over several tasks
        salted = sums.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rows = coded.withColumn("_nth", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)))
        joined = rows.join(salted, F.col("label").eqNullSafe(F.col("_label"))
                           & (F.col("_nth") == F.col("_salt")))
    return joined.select("vec_id", "code", "error", "label_error")


def encode_vectors(vectors: DataFrame, entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, code, error, label_error`` for ``vec_id, embedding, label``, and the
    codebooks.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance of
    a vector to its entries. Vectors that are null or not finite are left out. Repeated rows
    are coded as often as they occur. The length of the vector with the smallest id counts:
    vectors of another length, and all if it is no multiple of four, have a null code and
    error. An empty table gives an empty one.
    """
    if entries > 256:
        raise ValueError("an entry's number has two hexadecimal digits, so at most 256 entries")
    spark = vectors.sparkSession
    path = scratch_path(spark, "vector-parts")
    _scaled(vectors).write.parquet(path)
    scaled = spark.read.parquet(path)
    codebooks = fit_codebooks(scaled, entries, rounds)
    path = scratch_path(spark, "vector-codes")
    _assigned(scaled, codebooks).write.parquet(path)
    return _with_label_errors(spark.read.parquet(path)), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """Digest of all entries, by part, entry and component."""
    return sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes of all embeddings, with a digest of the codebooks."""
    coded, codebooks = encode_vectors(read_table(spark, data_dir, "embeddings"))
    return coded.withColumn("codebooks_sha256", F.lit(codebook_digest(codebooks)))
