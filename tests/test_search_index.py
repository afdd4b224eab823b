"""Searches through the index equal the scans of the catalogue."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfmark.operators import catalogue as C
from shelfmark.plans.jobs import build_search_index_job, search_job
from shelfmark.sources.tables import read_catalog


@pytest.fixture(scope="module")
def built(spark, small_dir):
    out = tempfile.mkdtemp(prefix="index-")
    build_search_index_job(spark, small_dir, out)
    return out


def _values(book):
    return [("ID", str(book.book_id)), ("ID", f"+0{book.book_id}"), ("ID", "x1"), ("ISBN", book.isbn),
            ("AUTHOR", book.author), ("PUBLISHER", book.publisher), ("YEAR", str(book.year)), ("YEAR", "0"),
            ("SUBJECT", "Fiction"), ("SUBJECT", "fiction")]


def test_searches_equal_scans(spark, small_dir, built):
    catalog = read_catalog(spark, small_dir)
    for field, value in _values(catalog.orderBy("book_id").first()):
        got = search_job(spark, small_dir, built, field, value).collect()
        assert got == C.search_by_field(catalog, field, value).collect(), (field, value)


def test_title_searches_equal_scans(spark, small_dir, built):
    catalog = read_catalog(spark, small_dir)
    title = catalog.orderBy("book_id").first().title
    for query in (title, title.upper() + " " + title, "the of!", " ", "nosuchword"):
        got = search_job(spark, small_dir, built, "TITLE", query).collect()
        assert got == C.search_by_title(catalog, query).collect(), query
