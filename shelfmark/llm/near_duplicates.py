"""Near-duplicate documents by minhash with tensored banding.

A document is the set of its distinct five-word shingles. Two small collections of minhash
bands are computed, and every pair of a band of the first and a band of the second forms a
table key, so that 2 x 20 bands of four hashes serve as 400 tables of eight. Two documents
are candidates if they share a key, which means a band of each collection. Shared bands
are found first; only documents that have one in both collections are paired up.

Candidates that hang together form a family. The shingle sets of each family meet in
groups of bounded size, links are confirmed on the full sets, and only the links that
connect new documents leave a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfmark.llm.components import connected_components
from shelfmark.llm.texts import map_texts, read_documents
from shelfmark.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 20
BAND_HASHES = 4
# Documents of a family that are compared in one task with as many others.
BLOCK_DOCUMENTS = 256
_ODD = np.random.default_rng(20).integers(1, 1 << 63, 2 * BANDS * BAND_HASHES,
                                          dtype=np.uint64) * 2 + 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """The same 64-bit hash for a word in every process."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) >= 500_000:
            self.clear()
        self[word] = found = xxh3_64_intdigest(word)
        return found


def shingles(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text. With fewer words than a shingle
    has, all of them form one; without words there is none."""
    # of bytes, these two take only A-Z as letters and only ASCII blanks as white space
    words = (text or "").encode("utf-8").lower().split()
    codes = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    if not len(codes):
        return codes
    size = min(SHINGLE_WORDS, len(codes))
    total = np.full(len(codes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = _mix(total * _STEP + codes[k:len(codes) - size + 1 + k])
    return np.unique(total)


def _bands(found: np.ndarray) -> list[int]:
    """Hashes of the bands of both collections, those of the first collection first."""
    least = np.full(len(_ODD), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(found), 256):
        least = np.minimum(least, (found[at:at + 256, None] * _ODD).min(axis=0))
    bands = np.zeros(2 * BANDS, dtype=np.uint64)
    for column in least.reshape(2 * BANDS, BAND_HASHES).T:
        bands = _mix(bands * _STEP + column)
    return bands.view(np.int64).tolist()


def _signatures(documents: DataFrame) -> DataFrame:
    """``n_shingles``, a fingerprint of the whole set and the band hashes."""
    def start():
        hashes = _WordHashes()

        def sign(text):
            from xxhash import xxh3_128_digest

            found = shingles(text, hashes)
            if not len(found):
                return 0, None, None
            return len(found), xxh3_128_digest(found.tobytes()), _bands(found)

        return lambda texts: [sign(text) for text in texts]

    return map_texts(documents, start,
                     "n_shingles bigint, same binary, bands array<bigint>")


def _shared_bands(distinct: DataFrame) -> DataFrame:
    """``doc_id, half, shared``: per document and collection, the shared bands; only
    documents that share a band in both collections."""
    bands = distinct.select("doc_id", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    return bands.join(shared, ["band", "value"]).select(
        "doc_id", "first", "band", "value", (F.col("band") >= BANDS).alias("second"))


def _candidate_edges(distinct: DataFrame) -> DataFrame:
    """Each document with the smallest id under each of its table keys."""
    rows = _shared_bands(distinct).groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("second"), F.struct("band", "value"))).alias("a"),
        F.collect_list(F.when(F.col("second"), F.struct("band", "value"))).alias("b"))
    keys = rows.where((F.size("a") > 0) & (F.size("b") > 0)).select(
        "doc_id", F.explode("a").alias("a"), "b").select(
        "doc_id", F.explode(F.transform("b", lambda b: F.xxhash64("a", b))).alias("key"))
    least = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n"))
    return keys.join(least.where("n > 1"), "key").where(F.col("doc_id") != F.col("b")).select(
        F.col("doc_id").alias("a"), "b").distinct()


def _confirm(documents: DataFrame, families: DataFrame) -> DataFrame:
    """Links ``a, b`` within families (``doc_id, family``), confirmed on full sets. A large
    family is cut into blocks, and every two blocks meet in a group of their own."""
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("_n")).select(
        "family", F.ceil(F.col("_n") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    members = families.join(sizes, "family").select(
        "doc_id", "family", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("own"))

    def start():
        hashes = _WordHashes()
        return lambda texts: [(shingles(t, hashes).view(np.int64),) for t in texts]

    texts = documents.select("doc_id", "text").join(
        members.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    sets = map_texts(texts, start, "found array<bigint>").join(members, "doc_id")
    groups = sets.select("doc_id", "family", "own", "found", F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "doc_id", "found")
    id_type = documents.schema["doc_id"].dataType
    links = StructType([StructField("a", id_type), StructField("b", id_type)])
    return groups.groupBy("family", "low", "high").applyInArrow(_links, links)


def _links(group: pa.Table) -> pa.Table:
    """Each document that has links within the group, with the smallest id it is linked to,
    directly or through others."""
    found = group.column("found").combine_chunks()
    ids = group.column("doc_id").to_numpy()
    starts = found.offsets.to_numpy()
    values = found.values.to_numpy()[starts[0]:starts[-1]]
    starts = (starts - starts[0])[:-1]
    _, values = np.unique(values, return_inverse=True)
    sizes = np.diff(np.append(starts, len(values)))
    held = np.zeros(values.max() + 1, dtype=np.int32)
    label = np.arange(len(ids))
    for k, (at, size) in enumerate(zip(starts, sizes)):
        if (label == label[k]).all():
            break
        held[values[at:at + size]] = 1
        both = np.add.reduceat(held[values], starts)
        held[values[at:at + size]] = 0
        near = 100 * both >= SIMILARITY_PERCENT * (sizes + size - both)
        label[np.isin(label, label[near])] = label[k]
    least = ids.copy()
    np.minimum.at(least, label, ids)
    linked = least[label] != ids
    id_type = group.schema.field("doc_id").type
    return pa.table({"a": pa.array(ids[linked], id_type),
                     "b": pa.array(least[label][linked], id_type)})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: documents are linked if the sets of
    their shingles have a Jaccard similarity of at least 0.75; a component takes its
    smallest id, and the document with that id is kept.

    Texts that are null or without words are linked with nothing. Repeated rows are
    returned as often as they occur, each with the result of its ``doc_id``; a row with a
    null ``doc_id`` stands for itself and is kept.
    """
    checkpoint_root(documents.sparkSession)
    signed = _signatures(documents).checkpoint()
    classes = signed.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same").agg(
        F.min(F.struct("doc_id", "bands")).alias("least")).select(
        "same", F.col("least.doc_id").alias("first"), "least.bands")
    distinct = classes.select(F.col("first").alias("doc_id"), "bands")
    families = connected_components(_candidate_edges(distinct)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"))
    linked = connected_components(_confirm(documents, families)).select(
        F.col("node").alias("first"), "component")
    result = signed.select("doc_id", "n_shingles", "same").join(
        classes.select("same", "first"), "same", "left").join(linked, "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_documents(spark, data_dir))
