"""Field splitting, number parsing, lookup answers and searches, with results by hand."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from shelfmark.functions.columns import (is_integer_text, parse_decimal_number, parse_long,
                                         split_fields, words)
from shelfmark.operators.catalogue import find_by, search_by_field, search_by_title
from shelfmark.sources.lookups import parse_subject_answers
from tests.test_ratings import CATALOG_SCHEMA, catalog_rows


def _value(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize("line,fields", [
    ("a^b^^\r", ["a", "b", "", "\r"]), ("a^b^^", ["a", "b"]), ("^^", []), ('"a"^^b', ["a", "", "b"])])
def test_only_empty_fields_at_the_end_are_dropped(spark, line, fields):
    assert _value(spark, split_fields(F.lit(line), r"\^")) == fields


def test_a_line_break_is_part_of_a_value(spark):
    assert _value(spark, parse_long(F.lit("9\r"))) is None
    assert _value(spark, parse_long(F.lit("-9"))) == -9
    assert _value(spark, is_integer_text(F.lit("9\n"))) is False
    assert _value(spark, parse_decimal_number(F.lit("5.5\n"))) is None


def test_words_are_cut_before_letter_case_changes(spark):
    # the small form of the dotted capital is two characters, of which one is no letter
    assert _value(spark, words(F.lit("İstanbul, 2nd"))) == ["i̇stanbul", "2nd"]


@pytest.mark.parametrize("answer,subjects", [
    ('{"docs": [{"subject": ["a", "b, c", "a"]}]}', ["a", "b, c", "a"]),
    ('{"docs": [{"subject": []}]}', []),
    ('{"docs": [{"subject": ["a"]}, 5]}', ["a"]),
    ('{"docs": [{"subject": ["a"]}]} and more', None),
    ('{"docs": [{"subject": ["a"]}]}, {}', None),
    ('{"docs": [{"subject": ["a", 3]}]}', None),
    ('{"docs": [{"title": "t"}]}', None), ('{"docs": []}', None), ("<html>", None), ("", None),
    (None, None)])
def test_subject_answers(spark, answer, subjects):
    rows = parse_subject_answers(spark.createDataFrame(
        [("1", answer)], "isbn string, answer string")).collect()
    assert [r["subjects"] for r in rows] == ([] if subjects is None else [subjects])


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(catalog_rows(
        [(1, "İstanbul nights", ["x"], 0, None), (2, "Stanbul", ["x", "y"], 0, None)]), CATALOG_SCHEMA)


def test_searches(catalog):
    ids = lambda df: [r["book_id"] for r in df.collect()]
    first = catalog.where("book_id = 1").first()
    for field, column in {"ISBN": "isbn", "AUTHOR": "author", "PUBLISHER": "publisher",
                          "YEAR": "year", "ID": "book_id"}.items():
        expected = [r["book_id"] for r in catalog.orderBy("book_id").collect()
                    if r[column] == first[column]]
        assert ids(search_by_field(catalog, field, str(first[column]))) == expected
    assert ids(search_by_field(catalog, "SUBJECT", "y")) == [2]
    assert ids(search_by_field(catalog, "YEAR", "70000")) == []
    assert ids(search_by_title(catalog, "stanbul")) == [2]
    with pytest.raises(ValueError):
        search_by_field(catalog, "year", "0")


def test_a_number_beyond_the_column_matches_nothing(catalog):
    assert find_by(catalog, {"year": 70000}).count() == 0
    assert find_by(catalog, {"book_id": 2}).count() == 1
