"""Column expressions shared by the operators; all are built-in Spark functions.

Everything here returns a ``Column``, so it runs inside whole-stage code generation
and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subject labels that are library holdings notes rather than subjects; the book import
# removes one occurrence of each.
NOISE_SUBJECT_LABELS = ["Accessible book", "Protected DAISY", "In library", "etc", "OverDrive"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int = 3) -> Column:
    """Round half away from zero on the decimal text of the value (1.0005 -> 1.001)."""
    return F.round(col(c), digits)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null (no ANSI error, no NaN or infinity)."""
    den = col(den)
    return F.when(den != 0, col(num) / den)


def valid_rate(rate: str | Column) -> Column:
    """An interactive rating must satisfy 0 < rate <= 10."""
    rate = col(rate)
    return rate.isNotNull() & (rate > 0) & (rate <= 10)


def split_fields(line: str | Column, delimiter_regex: str) -> Column:
    """Split a delimited line like the JVM's ``String.split``: empty fields at the end
    of the line are discarded, then every double quote is removed from every field.

    A line that consists only of delimiters gives an empty array.
    """
    line = col(line)
    stripped = F.regexp_replace(line, f"(?:{delimiter_regex})+\\z", "")
    parts = F.split(stripped, delimiter_regex, -1)
    parts = F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(parts)
    return F.transform(parts, lambda x: F.regexp_replace(x, '"', ""))


def is_integer_text(c: str | Column) -> Column:
    """Whole text is an optionally signed run of ASCII digits."""
    return col(c).rlike(r"^[+-]?[0-9]+\z")


def parse_long(c: str | Column) -> Column:
    """Integer text to bigint; null when not an integer or out of range."""
    c = col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def parse_smallint(c: str | Column) -> Column:
    """Integer text to smallint; null when not an integer or outside -32768..32767."""
    value = parse_long(c)
    return F.when(value.between(-32768, 32767), value.cast("smallint"))


def parse_decimal_number(c: str | Column) -> Column:
    """Decimal text such as ``5``, ``-1`` or ``5.5`` to double; null otherwise."""
    c = col(c)
    return F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), c.try_cast("double"))


def remove_one_of_each(values: str | Column, labels: Iterable[str]) -> Column:
    """Drop the first occurrence of each label from an array, keeping order and all
    other entries (repeats of a label after its first occurrence stay)."""
    values = col(values)
    label_array = F.array(*[F.lit(x) for x in labels])
    return F.filter(
        values,
        lambda x, i: ~(F.array_contains(label_array, x)
                       & (F.array_position(values, x) == i + 1)),
    )


def clean_subjects(text: str | Column) -> Column:
    """Subject list of a book line: split on ``,`` and remove the holdings labels."""
    return remove_one_of_each(F.split(col(text), ",", -1), NOISE_SUBJECT_LABELS)


def words(text: str | Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits, in order."""
    tokens = F.split(col(text), r"[^\p{L}\p{Nd}]+", -1)
    return F.transform(F.filter(tokens, lambda t: t != ""), F.lower)


def dot(x: str | Column, y: str | Column) -> Column:
    """Dot product of two equally long numeric arrays, in double precision."""
    return F.aggregate(
        F.zip_with(col(x), col(y), lambda p, q: p.cast("double") * q.cast("double")),
        F.lit(0.0), lambda acc, z: acc + z)
