"""Importers on hand-written lines, and the rating import against a line-by-line
version over whole stored files."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from shelfmark.sources import lookups as L

LINE_SCHEMA = "file_name string, line_no long, line string"


def _lines(spark, texts, name="f.txt"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def _book_line(isbn, title, subjects, year="1999"):
    return "^".join([isbn, title, "Author", year, "Pub", "s", "m", "l", subjects])


def test_subject_answers(spark):
    # made-up lookup answers, including an error page and an answer without subjects
    answers = spark.createDataFrame([
        ("0000000001", '{"docs": [{"subject": ["In library", "A, B"]}, {"subject": ["x"]}]}'),
        ("0000000002", "<html>upstream timeout</html>"),
        ("0000000003", '{"docs": [{"title": "no subject"}]}'),
        ("0000000004", '{"docs": [{"subject": []}]}'),
        ("0000000005", '{"docs": []}')], "isbn string, answer string")
    parsed = {r.isbn: (list(r.subjects), r.subjects_text)
              for r in L.parse_subject_answers(answers).collect()}
    assert parsed == {"0000000001": (["In library", "A, B"], "In library,A, B"),
                      "0000000004": ([], "")}
    raw = _lines(spark, ['"ISBN";"Title"', '"0000000001";"T &amp; U";"A"', '"0000000001";"T &amp; U";"A"',
                         '"0000000004";"T";"A"', '"000000001-3";"T";"A"'])
    enriched = [tuple(r) for r in L.enrich_subjects(raw, answers).collect()]
    assert enriched == [("0000000001", "0000000001^T &amp; U^A^In library,A, B")]


def _line_by_line_rating_import(data_dir):
    """Line-by-line import of the rating file, written out plainly for comparison."""
    catalog = pq.read_table(os.path.join(data_dir, "book_catalog.parquet"),
                            columns=["book_id", "isbn"]).to_pylist()
    isbn_to_id = {}
    for row in catalog:
        if row["isbn"] not in isbn_to_id or row["book_id"] < isbn_to_id[row["isbn"]]:
            isbn_to_id[row["isbn"]] = row["book_id"]
    out, bad = [], []
    for row in pq.read_table(os.path.join(data_dir, "rating_lines.parquet")).to_pylist():
        text = row["line"].decode("latin-1")
        fields = re.split('";', text)
        while fields and fields[-1] == "":
            fields.pop()
        fields = [f.replace('"', "") for f in fields]
        key = (row["file_name"], row["line_no"])
        if len(fields) != 3:
            bad.append(key)
            continue
        if fields[1] not in isbn_to_id:
            continue
        if not re.fullmatch(r"[+-]?[0-9]+", fields[0]) or \
                not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", fields[2]):
            bad.append(key)
            continue
        out.append((*key, int(fields[0]), isbn_to_id[fields[1]], float(fields[2])))
    return sorted(out), sorted(bad)
