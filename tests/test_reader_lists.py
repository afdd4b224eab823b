"""Lists from liked books, neighbours and popular books against plain versions."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest
from shelfmark.operators.ratings import active_user_ratings
from shelfmark.plans import jobs
from shelfmark.sources.tables import read_catalog, read_ratings, read_readers
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [(u, (u * b * 7) % 23, float((u + b) % 11)) for u in range(1, 40) for b in range(1, 4 + u % 9)]
    return spark.createDataFrame(rows + rows[:9], "user_id bigint, book_id bigint, rate double")


def _best(scores, n=3):
    return [b for _, b in sorted((-round(s, 11), b) for b, s in scores.items())[:n]]


def _lists(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        found[r.user_id].append(r.book_id)
        assert r.rank == len(found[r.user_id])
    return dict(found)


def test_every_reader_gets_a_full_page(spark, small_dir):
    out = tempfile.mkdtemp(prefix="pages-")
    jobs.fill_recommendation_pages_job(spark, small_dir, out)
    before = read_readers(spark, small_dir)
    after = jobs.current_table(spark, small_dir, out, "readers")
    fields = ["user_id", "location", "age", "email"]
    assert rows_of(after, fields) == rows_of(before, fields)
    books = {r.book_id for r in read_catalog(spark, small_dir).select("book_id").collect()}
    rated = {(r.user_id, r.book_id) for r in read_ratings(spark, small_dir).collect()}
    for r in after.collect():
        page = r.personal_recommendations
        left = len(books - {b for u, b in rated if u == r.user_id}) if len(page) < 5 else 5
        assert len(page) == len(set(page)) == min(5, left)
        assert set(page) <= books and not any((r.user_id, b) in rated for b in page)
