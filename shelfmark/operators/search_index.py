"""An inverted index behind the search form.

The index is a table of terms: one row for each field, term and book that a search for the
term finds. It is laid out in folders by field and by a hash of the term, sorted by term
within each file, so a look-up reads one folder and skips most of it. Common terms are
spread over several files of their folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import parse_long, words
from shelfmark.operators.catalogue import (
    INTEGER_FIELDS, SEARCH_COLUMNS, SEARCH_LIMIT, TEXT_FIELDS)

# Folders of each field. A look-up must use the number the index was laid out with.
PARTS = 16
FIELDS = [*INTEGER_FIELDS, *TEXT_FIELDS, "SUBJECT", "TITLE"]


def index_terms(catalog: DataFrame) -> DataFrame:
    """``field, term, book_id``: every term of every book, once for each field."""
    def terms(field: str, values):
        return F.transform(values, lambda v: F.struct(F.lit(field).alias("field"), v.alias("term")))

    found = F.concat(
        *[terms(f, F.array(F.col(c).cast("string"))) for f, c in {**INTEGER_FIELDS, **TEXT_FIELDS}.items()],
        terms("SUBJECT", F.coalesce("subjects", F.array().cast("array<string>"))),
        terms("TITLE", F.coalesce(words("title"), F.array().cast("array<string>"))))
    return catalog.select("book_id", F.inline(found)).where(
        "term IS NOT NULL AND book_id IS NOT NULL").select("field", "term", "book_id").distinct()


def _part(parts: int):
    return F.pmod(F.xxhash64("field", "term"), F.lit(parts)).cast("int")


def laid_out(terms: DataFrame, parts: int = PARTS) -> DataFrame:
    """The terms with their ``part``, dealt and sorted for writing by ``field`` and
    ``part``. Spark splits parts that become too large for one task."""
    return terms.withColumn("part", _part(parts)).hint(
        "rebalance", F.col("field"), F.col("part")).sortWithinPartitions(
        "field", "part", "term", "book_id")


def _wanted(index: DataFrame, field: str, value: str, parts: int) -> list:
    """The terms of a search value and their parts, by the rules that made the index."""
    if field not in FIELDS:
        raise ValueError(f"unknown search field: {field}")
    if field == "TITLE":
        terms = F.array_distinct(words(F.lit(value)))
    else:
        terms = F.array(parse_long(F.lit(value)).cast("string") if field in INTEGER_FIELDS else F.lit(value))
    return index.sparkSession.range(1).select(F.lit(field).alias("field"), F.explode(terms).alias("term")).where(
        "term IS NOT NULL").select("term", _part(parts).alias("part")).collect()


def look_up(index: DataFrame, field: str, value: str, limit: int = SEARCH_LIMIT,
            parts: int = PARTS) -> DataFrame:
    """``book_id, shared_words`` of the books found, the ``limit`` smallest ids. A title
    search finds books with any of the words; ``shared_words`` counts them."""
    wanted = _wanted(index, field, value, parts)
    hits = index.where((F.col("field") == field) & F.col("part").isin([r["part"] for r in wanted])
                       & F.col("term").isin([r["term"] for r in wanted]))
    return hits.groupBy("book_id").agg(F.count(F.lit(1)).cast("int").alias("shared_words")).orderBy(
        "book_id").limit(limit)


def search(index: DataFrame, catalog: DataFrame, field: str, value: str,
           limit: int = SEARCH_LIMIT, parts: int = PARTS) -> DataFrame:
    """The books of a look-up with the columns of the search page; for TITLE with the title
    and the number of shared words. At most ``limit`` ids are read from the catalogue."""
    found = look_up(index, field, value, limit, parts).collect()
    books = catalog.where(F.col("book_id").isin([r["book_id"] for r in found]))
    if field != "TITLE":
        return books.select(*SEARCH_COLUMNS).orderBy("book_id")
    shared = index.sparkSession.createDataFrame(
        [tuple(r) for r in found], "book_id bigint, shared_words int")
    return books.select("book_id", "title").join(F.broadcast(shared), "book_id").orderBy("book_id")
