"""Catalogue look-ups: field search, title word search, generic equality find, ordered
id-list resolution and the related-books lists, all set-wise over DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions.columns import parse_long, words

SEARCH_LIMIT = 100
SEARCH_COLUMNS = ["book_id", "isbn", "title", "author", "year", "publisher"]
TEXT_FIELDS = {"ISBN": "isbn", "AUTHOR": "author", "PUBLISHER": "publisher"}
INTEGER_FIELDS = {"ID": "book_id", "YEAR": "year"}


def search_by_field(catalog: DataFrame, field: str, value: str,
                    limit: int = SEARCH_LIMIT) -> DataFrame:
    """Search form look-up by one field. ID and YEAR compare the value read as an
    integer (a non-integer value matches nothing); ISBN, AUTHOR and PUBLISHER compare
    text exactly; SUBJECT matches an exactly equal subject entry. Returns the matching
    books with the smallest ``limit`` ids, ascending. Unknown fields raise; the title
    word search is ``search_by_title``."""
    key = field
    if key in INTEGER_FIELDS:
        number = parse_long(F.lit(value))
        cond = F.col(INTEGER_FIELDS[key]).cast("bigint") == number
    elif key in TEXT_FIELDS:
        cond = F.col(TEXT_FIELDS[key]) == F.lit(value)
    elif key == "SUBJECT":
        cond = F.array_contains("subjects", F.lit(value))
    else:
        raise ValueError(f"unknown search field: {field}")
    return catalog.where(F.coalesce(cond, F.lit(False))).select(*SEARCH_COLUMNS) \
        .orderBy("book_id").limit(limit)


def search_by_title(catalog: DataFrame, query: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Books whose title shares at least one word (a maximal run of Unicode letters or
    digits, case-insensitive) with ``query``; the smallest ``limit`` ids, with the
    number of distinct shared words."""
    terms = F.array_distinct(words(F.lit(query)))
    shared = F.size(F.array_intersect(words("title"), terms))
    return (catalog.select("book_id", "title", shared.cast("int").alias("shared_words"))
            .where(F.col("shared_words") > 0).orderBy("book_id").limit(limit))


def _literal_for(dtype: T.DataType, value: Any, name: str) -> Column:
    if isinstance(value, bool):
        if not isinstance(dtype, T.BooleanType):
            raise TypeError(f"{name}: boolean value for a {dtype.simpleString()} column")
        return F.lit(value)
    if isinstance(value, int):
        if not isinstance(dtype, T.IntegralType):
            raise TypeError(f"{name}: integer value for a {dtype.simpleString()} column")
        return F.lit(value)  # of its own width: a number beyond the column's range matches nothing
    if isinstance(value, float):
        if not isinstance(dtype, T.FractionalType):
            raise TypeError(f"{name}: decimal value for a {dtype.simpleString()} column")
        return F.lit(value).cast(dtype)
    if isinstance(value, str):
        if not isinstance(dtype, T.StringType):
            raise TypeError(f"{name}: text value for a {dtype.simpleString()} column")
        return F.lit(value)
    if isinstance(value, (list, tuple)):
        if not isinstance(dtype, T.ArrayType):
            raise TypeError(f"{name}: list value for a {dtype.simpleString()} column")
        items = [_literal_for(dtype.elementType, v, name) for v in value]
        return F.array(*items) if items else F.array().cast(dtype)
    raise TypeError(f"{name}: unsupported value type {type(value).__name__}")


def _condition(column: Column, dtype: T.DataType, value: Any, name: str) -> Column:
    if value is None:
        return column.isNull()
    if isinstance(value, Mapping):
        if not isinstance(dtype, T.StructType):
            raise TypeError(f"{name}: nested criteria for a {dtype.simpleString()} column")
        fields = {f.name: f.dataType for f in dtype.fields}
        cond = F.lit(True)
        for sub, sub_value in value.items():
            if sub not in fields:
                raise ValueError(f"unknown field {name}.{sub}")
            cond = cond & _condition(column.getField(sub), fields[sub], sub_value,
                                     f"{name}.{sub}")
        return cond
    return F.coalesce(column == _literal_for(dtype, value, name), F.lit(False))


def find_by(catalog: DataFrame, criteria: Mapping[str, Any], limit: int | None = None,
            columns: Sequence[str] = SEARCH_COLUMNS) -> DataFrame:
    """Conjunction of field equalities; a null value matches only null, text compares
    exactly, a list compares as a whole array, a mapping compares fields of a struct
    column. Unknown names and values of another type raise. Ascending by book id,
    the first ``limit`` rows when given."""
    types = {f.name: f.dataType for f in catalog.schema.fields}
    cond = F.lit(True)
    for name, value in criteria.items():
        if name not in types:
            raise ValueError(f"unknown column: {name}")
        cond = cond & _condition(F.col(name), types[name], value, name)
    out = catalog.where(cond).select(*columns).orderBy("book_id")
    return out.limit(limit) if limit is not None else out


def books_by_ids(spark: SparkSession, catalog: DataFrame, ids: Sequence[int],
                 columns: Sequence[str] = ("title", "author", "image_m")) -> DataFrame:
    """Catalogue records for an ordered id list: one row per 1-based list position
    whose id is in the catalogue; unknown ids vanish without renumbering."""
    schema = T.StructType([T.StructField("position", T.IntegerType(), False),
                           T.StructField("book_id", T.LongType(), True)])
    wanted = spark.createDataFrame([(i + 1, int(b)) for i, b in enumerate(ids)], schema)
    return (wanted.join(catalog.select("book_id", *columns), "book_id")
            .select("position", "book_id", *columns).orderBy("position"))


def resolve_id_lists(owners: DataFrame, owner_key: str, list_columns: Sequence[str],
                     catalog: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Explode stored id lists into ``owner_key, list_name, position, book_id`` and
    attach catalogue columns (``columns`` maps output name -> catalogue column).
    Positions are 1-based list positions; ids missing from the catalogue vanish."""
    parts = [owners.select(owner_key, F.lit(name).alias("list_name"),
                           F.posexplode(name).alias("_pos", "_id"))
             for name in list_columns]
    exploded = parts[0]
    for p in parts[1:]:
        exploded = exploded.unionByName(p)
    exploded = exploded.select(owner_key, "list_name",
                               (F.col("_pos") + 1).cast("int").alias("position"),
                               F.col("_id").alias("_ref"))
    lookup = catalog.select(F.col("book_id").alias("_ref"),
                            *[F.col(src).alias(dst) for dst, src in columns.items()])
    return exploded.join(lookup, "_ref").select(
        owner_key, "list_name", "position", F.col("_ref").alias("ref_id"), *columns.keys())


def duplicate_isbns(catalog: DataFrame) -> DataFrame:
    """Isbns (exact text) held by at least two catalogue books."""
    return (catalog.groupBy("isbn")
            .agg(F.array_sort(F.collect_list("book_id")).alias("book_ids"),
                 F.count(F.lit(1)).alias("books"))
            .where(F.col("books") >= 2))


def find_by_id(catalog: DataFrame, book_id) -> DataFrame:
    """The catalogue row with this id, at most one row; a value that is not an integer
    matches nothing."""
    number = parse_long(F.lit(str(book_id)))
    return catalog.where(F.col("book_id") == number).orderBy("book_id").limit(1)
