"""Prepares a document collection for training: one function for each stage, in order.

Each stage takes (spark, docs, data folder) and works on all that the one before has kept.
``run`` writes the result of each stage to the shared checkpoint folder and reads it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (language_id, near_duplicates, personal_data, quality_rules,
                           sequence_packing)
from shelfmark.llm.texts import read_documents
from shelfmark.llm.tokens import read_tokenizer
from shelfmark.session import scratch_path, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _kept(spark: SparkSession, docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps. Where a ``doc_id`` is repeated or null, it does not tell
    the rows apart; they are then numbered, written and judged by their number."""
    unclear = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        return docs.select(*COLUMNS).join(judge(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)
    rows = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("_row")), "numbered")
    dropped = judge(rows.drop("doc_id").withColumnRenamed("_row", "doc_id")).where(
        "NOT kept").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(*COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no known language and gives the others their language."""
    model = language_id.fit_languages(docs)
    found = language_id.identify_languages(docs, model, [c for c in COLUMNS if c != "lang"])
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).withColumnRenamed(
        "lang_pred", "lang").select(*COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return _kept(spark, docs, quality_rules.judge)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, repeated rows included."""
    return _kept(spark, docs, near_duplicates.near_duplicates)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    cleaned = personal_data.redact(docs, personal_data.fit_field(docs), ["doc_id", "lang", "source"])
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokenised documents into training sequences."""
    return sequence_packing.pack(sequence_packing.token_pieces(docs, read_tokenizer()))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
