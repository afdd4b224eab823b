"""Merged books, recovered ratings and full recommendation pages, with the jobs that write them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import merging as M
from shelfmark.plans import jobs
from tests.helpers import rows_of

TABLES = ["book_catalog", "book_ratings", "readers"]


def test_merged_books(spark):
    catalog = spark.createDataFrame(
        [(5, "A", [9, 7, 2, None], [5, 7]), (7, "A", [1], []), (2, "B", [7, 5, 2], [8, 7]), (3, "", [], []),
         (4, "", [4, 3], [3, 3]), (8, "b", [], []), (9, "A", [], [])],
        "book_id bigint, isbn string, similar_books array<bigint>, may_also_like array<bigint>")
    ratings = spark.createDataFrame([("r1", 7, 3.0), ("r2", 5, 3.0), ("r3", 99, 1.0)],
                                    "rating_id string, book_id bigint, rate double")
    readers = spark.createDataFrame([(1, [9, 3, 5, 99]), (2, []), (3, None)],
                                    "user_id bigint, personal_recommendations array<bigint>")
    removed = M.removed_ids(catalog)
    assert rows_of(removed, removed.columns) == [(7, 5), (9, 5)]
    merged = M.merge_books(catalog, ratings, readers, removed)
    assert {r.book_id: (r.similar_books, r.may_also_like) for r in merged.catalog.collect()} == {
        5: ([2], []), 2: ([5], [8, 5]), 3: ([], []), 4: ([3], [3]), 8: ([], [])}
    assert rows_of(merged.ratings, ["rating_id", "book_id"]) == [("r1", 5), ("r2", 5), ("r3", 99)]
    assert {r.user_id: r.personal_recommendations for r in merged.readers.collect()} == {
        1: [5, 3, 99], 2: [], 3: None}
    report = {r.book_id: (r.merged_ids, r.ratings) for r in M.merge_report(catalog, ratings, removed).collect()}
    assert report == {5: ([5, 7, 9], 2), 2: ([2], 0), 3: ([3], 0), 4: ([4], 0), 8: ([8], 0)}
    assert M.removed_ids(merged.catalog).isEmpty()
