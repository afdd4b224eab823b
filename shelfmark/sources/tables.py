"""Readers for the stored tables of the rating service.

Each reader takes the folder that holds the tables and returns a DataFrame with the
documented columns and types. Only the parquet scan is declared here; Catalyst prunes
columns and pushes filters of later steps into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources.imports import read_text_lines

BOOK_CATALOG_COLUMNS = [
    "book_id", "isbn", "title", "author", "year", "publisher", "image_s", "image_m",
    "image_l", "subjects", "similar_books", "may_also_like", "number_of_rates",
    "global_rate", "description",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings: ``rating_id, user_id, book_id, rate`` (rate 0 = implicit)."""
    return read_table(spark, data_dir, "book_ratings").select(
        "rating_id",
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("book_id").cast("bigint").alias("book_id"),
        F.col("rate").cast("double").alias("rate"),
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book catalogue, one row per stored book."""
    return read_table(spark, data_dir, "book_catalog").select(*BOOK_CATALOG_COLUMNS)


def read_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers: ``user_id, location, age, email, personal_recommendations``."""
    return read_table(spark, data_dir, "readers").select(
        "user_id", "location", "age", "email", "personal_recommendations")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactive rating change log (inserts, updates, deletes)."""
    return read_table(spark, data_dir, "rating_changes").select(
        "change_id", "op", "rating_id", "user_id", "book_id", "rate", "changed_at",
        "received_at")


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The lines of an import file as ``file_name, line_no, line``: from the table
    ``<name>.parquet``, or from the text files in the folder ``<name>``. Rating files are in
    ISO-8859-1, so their lines are bytes."""
    if _exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name).select("file_name", "line_no", "line")
    return read_text_lines(spark, os.path.join(data_dir, name), as_bytes=name == "rating_lines")


def read_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isbns that the book import accepts, from a table or from text with one a line."""
    if _exists(spark, table_path(data_dir, "isbn_allowlist")):
        return read_table(spark, data_dir, "isbn_allowlist").select("isbn")
    return spark.read.text(os.path.join(data_dir, "isbn_allowlist")).withColumnRenamed("value", "isbn")
