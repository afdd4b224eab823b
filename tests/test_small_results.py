"""Results worked out by hand for jobs whose rule fits in a few rows."""

from __future__ import annotations

import math

import pytest

from shelfmark.operators import catalogue as C
from shelfmark.operators import ratings as RT
from shelfmark.sources import lookups as L
from tests.helpers import rows_of


def test_normalised_rates(spark):
    ratings = spark.createDataFrame([(1, 1, 2.0), (1, 2, 6.0), (1, 2, 6.0), (1, 3, 0.0), (1, 3, 7.0), (2, 1, 4.0)],
                                    "user_id bigint, book_id bigint, rate double")
    assert {(r.user_id, r.book_id): r.centred for r in RT.mean_centre(ratings).collect()} == {
        (1, 1): -3.0, (1, 2): 1.0, (1, 3): 2.0, (2, 1): 0.0}
    dev = math.sqrt((9 + 1 + 4) / 3)
    # the second reader gives all books the same rate, so no row of that reader is left
    assert {(r.user_id, r.book_id): r.z for r in RT.z_score(ratings).collect()} == {
        (1, b): pytest.approx(x / dev) for b, x in ((1, -3), (2, 1), (3, 2))}
    assert rows_of(RT.rate_count_mean(ratings), ["book_id", "count", "mean_rate"]) == [
        (1, 2, 3.0), (2, 2, 6.0), (3, 2, 3.5)]


def test_lists_as_records(spark):
    catalog = spark.createDataFrame([(1, "a", "i"), (2, "b", "i"), (3, "c", "I")],
                                    "book_id bigint, title string, isbn string")
    owners = spark.createDataFrame([(9, [3, 44, 1]), (8, []), (7, None)], "user_id bigint, ids array<bigint>")
    found = C.resolve_id_lists(owners, "user_id", ["ids"], catalog, {"name": "title"})
    assert rows_of(found, ["user_id", "list_name", "position", "ref_id", "name"]) == [
        (9, "ids", 1, 3, "c"), (9, "ids", 3, 1, "a")]
    assert rows_of(C.books_by_ids(spark, catalog, [2, 50, 2], ["title"]), ["position", "book_id", "title"]) == [
        (1, 2, "b"), (3, 2, "b")]
    assert rows_of(C.duplicate_isbns(catalog), ["isbn", "book_ids", "books"]) == [("i", (1, 2), 2)]


def test_descriptions(spark):
    columns = "book_id bigint, isbn string, description string, year int, publisher string, image_s string, " \
              "image_m string, image_l string"
    catalog = spark.createDataFrame(
        [(i, isbn, text, 1990, "p", "s", "m", "l") for i, isbn, text in (
            (1, "A", None), (2, "B", None), (3, "C", None), (4, "D", None), (5, "A", "own text"))], columns)
    found = spark.createDataFrame([("A", "one"), ("B", "two"), ("B", "three"), ("C", ""), ("d", "other case")],
                                  "isbn string, description string")
    assert rows_of(L.fill_descriptions(catalog, found), ["book_id", "description"]) == [
        (1, "one"), (2, "No description."), (3, "No description."), (4, "No description."), (5, "own text")]
    assert rows_of(L.export_descriptions(catalog, found), ["book_id", "description", "year"]) == [
        (1, "one", 1990), (3, "", 1990), (5, "one", 1990)]
