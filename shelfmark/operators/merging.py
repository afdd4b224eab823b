"""Merging books that repeated imports stored under several ids.

Catalogue rows with the same isbn are one book, and the row with the smallest id stays. The
ids that go are a table of their own (``removed_id, kept_id``), usually a small one. Every
other table is joined with it, so only rows that name such an id are looked at closely.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOOK_LISTS = ["similar_books", "may_also_like"]
READER_LISTS = ["personal_recommendations"]


class MergedTables(NamedTuple):
    catalog: DataFrame
    ratings: DataFrame
    readers: DataFrame


def removed_ids(catalog: DataFrame) -> DataFrame:
    """``removed_id, kept_id`` of every book that is stored under a smaller id as well. An
    empty or null isbn says nothing, so such books stay as they are."""
    books = catalog.where(F.col("isbn") != "").select("isbn", "book_id")
    kept = books.groupBy("isbn").agg(
        F.min("book_id").alias("kept_id"), F.max("book_id").alias("_last")).where("_last > kept_id")
    return books.join(kept, "isbn").where(F.col("book_id") > F.col("kept_id")).select(
        F.col("book_id").alias("removed_id"), "kept_id").distinct()


def redirect_lists(rows: DataFrame, key: str, lists: list[str], removed: DataFrame) -> DataFrame:
    """``rows`` with the kept id wherever a list names a removed one. Null entries and
    repeats after the first go; the order and all other ids stay."""
    named = F.array_distinct(F.flatten(F.array(*[
        F.coalesce(F.col(c), F.array().cast("array<bigint>")) for c in lists])))
    moved = rows.select(key, F.explode(named).alias("removed_id")).join(removed, "removed_id").groupBy(
        key).agg(F.map_from_entries(F.collect_set(F.struct("removed_id", "kept_id"))).alias("_moved"))

    def redirected(name: str):
        ids = F.transform(name, lambda x: F.coalesce(F.try_element_at("_moved", x), x))
        return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))

    return rows.join(moved, key, "left").select(
        *[redirected(c).alias(c) if c in lists else F.col(c) for c in rows.columns])


def redirect_ratings(ratings: DataFrame, removed: DataFrame) -> DataFrame:
    """Every rating row, naming the kept book."""
    return ratings.join(removed, ratings.book_id == removed.removed_id, "left").select(
        *[F.coalesce("kept_id", "book_id").alias(c) if c == "book_id" else F.col(c) for c in ratings.columns])


def merge_books(catalog: DataFrame, ratings: DataFrame, readers: DataFrame,
                removed: DataFrame) -> MergedTables:
    """The three tables after the merge. Fields other than ids stay as the kept row has them."""
    kept = catalog.join(removed, catalog.book_id == removed.removed_id, "left_anti")
    books = redirect_lists(kept, "book_id", BOOK_LISTS, removed)
    for name in BOOK_LISTS:
        books = books.withColumn(name, F.filter(name, lambda x: x != F.col("book_id")))
    return MergedTables(books, redirect_ratings(ratings, removed),
                        redirect_lists(readers, "user_id", READER_LISTS, removed))


def merge_report(catalog: DataFrame, ratings: DataFrame, removed: DataFrame) -> DataFrame:
    """``book_id, merged_ids, ratings``: all ids that became a kept book, and how many rating
    rows name it now. Ratings are counted by their old id first, so a popular book sends one
    row a task."""
    ids = removed.groupBy(F.col("kept_id").alias("book_id")).agg(
        F.array_sort(F.collect_set("removed_id")).alias("_removed"))
    counts = redirect_ratings(ratings.groupBy("book_id").agg(F.count(F.lit(1)).alias("_n")), removed).groupBy(
        "book_id").agg(F.sum("_n").alias("ratings"))
    return catalog.select("book_id").join(
        removed, F.col("book_id") == F.col("removed_id"), "left_anti").join(ids, "book_id", "left").join(
        counts, "book_id", "left").select(
        "book_id", F.concat(F.array("book_id"), F.coalesce("_removed", F.array().cast("array<bigint>"))).alias(
            "merged_ids"), F.coalesce("ratings", F.lit(0)).alias("ratings"))
