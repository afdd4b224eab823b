"""Book lookup answers stored as tables: subject answers (JSON documents keyed by
isbn) and description candidates (volumes keyed by isbn). Malformed documents parse to
null and are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_DESCRIPTION = "No description."


def first_doc_subjects(answer: str = "answer"):
    """Subjects of the first returned document, null when the answer is not one JSON
    value, has no ``docs`` array, no first document or no ``subject`` array of strings."""
    # text after the first value is an error, or a second element, within an array
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(answer), F.lit("]")))
    single = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    subject = F.try_variant_get(parsed, "$[0].docs[0].subject", "variant")
    strings = F.schema_of_variant(subject).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(single & strings, F.try_variant_get(
        parsed, "$[0].docs[0].subject", "array<string>"))


def parse_subject_answers(answers: DataFrame) -> DataFrame:
    """``isbn, subjects, subjects_text`` per usable answer (empty lists kept)."""
    parsed = answers.select("isbn", first_doc_subjects().alias("subjects"))
    return parsed.where(F.col("subjects").isNotNull()).select(
        "isbn", "subjects", F.array_join("subjects", ",").alias("subjects_text"))


def enriched_lines(raw_lines: DataFrame, answers: DataFrame) -> DataFrame:
    """``file_name, line_no, isbn, line``: raw book lines (double-quoted fields joined by
    ``;``) enriched with the first answer's subjects as a ninth ``^``-separated field.

    Identical lines count once, at their first place; the isbn (first field) must be 10
    characters long and have an answer whose first document lists at least one subject."""
    lines = raw_lines.groupBy("line").agg(F.min(F.struct("file_name", "line_no")).alias("_at"))
    isbn = F.regexp_replace(F.substring_index("line", '";', 1), '"', "")
    keyed = lines.select("_at.*", isbn.alias("isbn"), "line").where(F.length("isbn") == 10)
    subjects = parse_subject_answers(answers).where(F.size("subjects") > 0)
    body = F.regexp_replace(F.replace(F.col("line"), F.lit('";"'), F.lit("^")), '"', "")
    return keyed.join(subjects, "isbn").select(
        "file_name", "line_no", "isbn", F.concat(body, F.lit("^"), F.col("subjects_text")).alias("line"))


def enrich_subjects(raw_lines: DataFrame, answers: DataFrame) -> DataFrame:
    """``isbn, line`` of the enriched lines."""
    return enriched_lines(raw_lines, answers).select("isbn", "line")


def single_candidates(descriptions: DataFrame) -> DataFrame:
    """``isbn, description`` for isbns with exactly one candidate volume (exact isbn)."""
    return (descriptions.groupBy("isbn")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("description").alias("description"))
            .where(F.col("_n") == 1).select("isbn", "description"))


def fill_descriptions(catalog: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The catalogue with missing descriptions filled: the single candidate's text when
    it is neither null nor empty, else ``No description.``; present descriptions stay."""
    found = single_candidates(descriptions).select(
        "isbn", F.col("description").alias("_found"))
    j = catalog.join(found, "isbn", "left")
    filled = F.coalesce(F.col("description"), F.nullif(F.col("_found"), F.lit("")),
                        F.lit(NO_DESCRIPTION))
    return j.select(*[filled.alias(c) if c == "description" else F.col(c)
                      for c in catalog.columns])


def export_descriptions(catalog: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Books with exactly one candidate volume, with its description beside the
    publishing fields (title and author are not exported)."""
    return catalog.drop("description").join(single_candidates(descriptions), "isbn").select(
        "book_id", "isbn", "description", "year", "publisher", "image_s", "image_m", "image_l")
