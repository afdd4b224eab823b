"""Catalogue jobs: search, generic find, id-list resolution and isbn checks.

The look-ups take their parameters as arguments; the ``(spark, data_dir)`` jobs run
them with the parameters of a typical page request, stated as module constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import catalogue as C
from shelfmark.operators.merging import merge_books, merge_report, removed_ids
from shelfmark.operators.search_index import index_terms
from shelfmark.sources.tables import read_catalog, read_ratings, read_readers

# Parameters of the example page requests.
FIELD_SEARCH = ("SUBJECT", "Mystery")
TITLE_QUERY = "Tenwyncor, BEL!"
FIND_CRITERIA = {"year": 0, "global_rate": None}
FIND_LIMIT = 25
HOME_PAGE_IDS = [7, 1, 3, 1, 123456789, 2, 16]


def search_books_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search form: books having a given subject, at most 100 by ascending id."""
    field, value = FIELD_SEARCH
    return C.search_by_field(read_catalog(spark, data_dir), field, value)


def search_books_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title word search, at most 100 books by ascending id."""
    return C.search_by_title(read_catalog(spark, data_dir), TITLE_QUERY)


def find_books_by_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic find: books of unknown year that have no global rating, first 25."""
    return C.find_by(read_catalog(spark, data_dir), FIND_CRITERIA, FIND_LIMIT)


def books_by_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue records of the home page's ordered id list."""
    return C.books_by_ids(spark, read_catalog(spark, data_dir), HOME_PAGE_IDS)


def resolve_personal_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reader's stored recommendation list as book records in list order."""
    out = C.resolve_id_lists(read_readers(spark, data_dir), "user_id",
                             ["personal_recommendations"], read_catalog(spark, data_dir),
                             {"title": "title", "author": "author"})
    return out.select("user_id", "position", out.ref_id.alias("book_id"), "title", "author")


def resolve_related_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book's similar and you-may-also-like lists as book records in order."""
    catalog = read_catalog(spark, data_dir)
    out = C.resolve_id_lists(catalog, "book_id", ["similar_books", "may_also_like"],
                             catalog, {"related_title": "title"})
    return out.select("book_id", "list_name", "position",
                      out.ref_id.alias("related_id"), "related_title")


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term of every book by search field, the content of the search index."""
    return index_terms(read_catalog(spark, data_dir))


def duplicate_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: isbns held by more than one catalogue book."""
    return C.duplicate_isbns(read_catalog(spark, data_dir))


def merge_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book that stays when rows with the same isbn are merged, with the ids that became
    this book, its ratings and its redirected lists."""
    catalog, ratings = read_catalog(spark, data_dir), read_ratings(spark, data_dir)
    removed = removed_ids(catalog)
    books = merge_books(catalog, ratings, read_readers(spark, data_dir), removed).catalog
    return books.join(merge_report(catalog, ratings, removed), "book_id").select(
        "book_id", "isbn", "merged_ids", "ratings", "similar_books", "may_also_like")


SEARCH_BOOKS_BY_FIELD_SQL = """
SELECT book_id, isbn, title, author, year, publisher FROM book_catalog
WHERE list_contains(subjects, 'Mystery') ORDER BY book_id LIMIT 100
"""

SEARCH_BOOKS_BY_TITLE_SQL = """
WITH q AS (SELECT list_distinct(list_filter(
             regexp_split_to_array(lower('Tenwyncor, BEL!'), '[^\\p{L}\\p{N}]+'),
             lambda w: w <> '')) AS terms),
b AS (SELECT book_id, title, list_filter(regexp_split_to_array(lower(title), '[^\\p{L}\\p{N}]+'),
             lambda w: w <> '') AS ws FROM book_catalog)
SELECT book_id, title, CAST(len(list_intersect(list_distinct(ws), terms)) AS INTEGER) AS shared_words
FROM b, q WHERE len(list_intersect(list_distinct(ws), terms)) > 0 ORDER BY book_id LIMIT 100
"""

FIND_BOOKS_BY_CRITERIA_SQL = """
SELECT book_id, isbn, title, author, year, publisher FROM book_catalog
WHERE year = 0 AND global_rate IS NULL ORDER BY book_id LIMIT 25
"""

BOOKS_BY_ID_LIST_SQL = """
WITH ids AS (SELECT CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS book_id
             FROM (SELECT [7, 1, 3, 1, 123456789, 2, 16]::BIGINT[] AS l))
SELECT ids.position, ids.book_id, c.title, c.author, c.image_m
FROM ids JOIN book_catalog c USING (book_id) ORDER BY position
"""

RESOLVE_PERSONAL_RECOMMENDATIONS_SQL = """
WITH e AS (SELECT user_id, CAST(generate_subscripts(personal_recommendations, 1) AS INTEGER) AS position,
                  unnest(personal_recommendations) AS book_id FROM readers)
SELECT e.user_id, e.position, e.book_id, c.title, c.author FROM e JOIN book_catalog c USING (book_id)
"""

RESOLVE_RELATED_BOOKS_SQL = """
WITH e AS (
  SELECT book_id, 'similar_books' AS list_name,
         CAST(generate_subscripts(similar_books, 1) AS INTEGER) AS position,
         unnest(similar_books) AS related_id FROM book_catalog
  UNION ALL
  SELECT book_id, 'may_also_like', CAST(generate_subscripts(may_also_like, 1) AS INTEGER),
         unnest(may_also_like) FROM book_catalog)
SELECT e.book_id, e.list_name, e.position, e.related_id, c.title AS related_title
FROM e JOIN book_catalog c ON c.book_id = e.related_id
"""

DUPLICATE_ISBNS_SQL = """
SELECT isbn, list_sort(list(book_id)) AS book_ids, count(*) AS books
FROM book_catalog GROUP BY isbn HAVING count(*) >= 2
"""

BUILD_SEARCH_INDEX_SQL = """
SELECT 'ID' AS field, CAST(book_id AS VARCHAR) AS term, book_id FROM book_catalog
UNION SELECT 'YEAR', CAST(year AS VARCHAR), book_id FROM book_catalog WHERE year IS NOT NULL
UNION SELECT 'ISBN', isbn, book_id FROM book_catalog WHERE isbn IS NOT NULL
UNION SELECT 'AUTHOR', author, book_id FROM book_catalog WHERE author IS NOT NULL
UNION SELECT 'PUBLISHER', publisher, book_id FROM book_catalog WHERE publisher IS NOT NULL
UNION SELECT * FROM (SELECT 'SUBJECT', unnest(subjects) AS term, book_id FROM book_catalog)
      WHERE term IS NOT NULL
UNION SELECT * FROM (SELECT 'TITLE', lower(unnest(regexp_split_to_array(title, '[^\\p{L}\\p{Nd}]+'))) AS term,
                            book_id FROM book_catalog) WHERE term <> ''
"""

_REDIRECTED_SQL = """
SELECT book_id, list(id ORDER BY place) AS ids FROM (
  SELECT e.book_id, coalesce(m.kept, e.id) AS id, min(place) AS place
  FROM (SELECT book_id, unnest({0}) AS id, generate_subscripts({0}, 1) AS place FROM book_catalog) e
  LEFT JOIN m ON m.book_id = e.id WHERE e.id IS NOT NULL GROUP BY 1, 2)
WHERE id <> book_id GROUP BY book_id
"""

MERGE_DUPLICATE_BOOKS_SQL = f"""
WITH k AS (SELECT isbn, min(book_id) AS kept FROM book_catalog WHERE isbn <> '' GROUP BY isbn),
m AS (SELECT c.book_id, coalesce(k.kept, c.book_id) AS kept FROM book_catalog c LEFT JOIN k USING (isbn)),
i AS (SELECT kept AS book_id, list(book_id ORDER BY book_id) AS merged_ids FROM m GROUP BY kept),
n AS (SELECT m.kept AS book_id, count(*) AS ratings FROM book_ratings r JOIN m USING (book_id) GROUP BY m.kept),
s AS ({_REDIRECTED_SQL.format("similar_books")}), a AS ({_REDIRECTED_SQL.format("may_also_like")})
SELECT i.book_id, c.isbn, i.merged_ids, coalesce(n.ratings, 0) AS ratings,
       coalesce(s.ids, []) AS similar_books, coalesce(a.ids, []) AS may_also_like
FROM i JOIN book_catalog c USING (book_id) LEFT JOIN n USING (book_id) LEFT JOIN s USING (book_id)
LEFT JOIN a USING (book_id)
"""
