"""Quality rules by the divergence of a document's histograms from those of its language.

Two histograms of each document, of character classes and of common words, are compared
with the histograms of all documents of the same language by Jensen-Shannon distance.
By chance alone, the distance of a text falls with the square root of its length. So common
words are judged by the distance times that root, against its spread within the language.
Texts too short for a histogram to mean anything are not judged by it. Everything here is
made of DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.texts import read_documents
from shelfmark.session import checkpoint_root

BLANK = r"[\x20\x09-\x0D]+"
REPEAT_WORDS = 5
# A histogram of fewer characters or words than this is not compared.
LEAST_CHARS = 200
LEAST_WORDS = 20
# The Jensen-Shannon distance (0 to 1) of character classes that rejects a document.
CLASS_DISTANCE = 0.33
# Word distances are outliers from so many interquartile ranges above the upper quartile.
OUTLIER_RANGES = 1.5
# Character classes, the most frequent first. All further characters form a last class.
CLASSES = {"lower": "[a-z]+", "blank": BLANK, "upper": "[A-Z]+", "stop": r"[.,;:!?'\"()-]+",
           "symbol": "[#*$%&|<>]+", "mark": r"[@\[\]{}\\/^_`~+=]+", "digit": "[0-9]+"}
# The most common function words of English, German, French and Spanish.
COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "that", "der", "die", "und", "den", "von",
                "das", "mit", "le", "la", "les", "et", "des", "un", "est", "el", "los", "que",
                "de", "en", "se", "del"]
# The mean distance times root of length of texts drawn from a histogram with even shares.
# No less rejects, so that a language made of copies of one text keeps its other texts.
CHANCE_DISTANCE = math.sqrt(len(COMMON_WORDS) / (8 * math.log(2)))


def _with_classes(texts: DataFrame) -> DataFrame:
    """Adds ``classes``, the number of characters of each class. Each class is taken out
    of what the earlier ones have left, which soon is little."""
    left, counts = texts.withColumn("_left", F.col("text")), []
    for name, pattern in CLASSES.items():
        left = left.withColumn(f"_{name}", F.regexp_replace("_left", pattern, "")).select(
            *left.columns[:-1], (F.length("_left") - F.length(f"_{name}")).alias(f"_n_{name}"),
            F.col(f"_{name}").alias("_left"))
        counts.append(f"_n_{name}")
    return left.withColumn("classes", F.array(*counts, F.length("_left"))).drop("_left", *counts)


def _with_common(texts: DataFrame) -> DataFrame:
    """Adds ``common``, the number of times that each common word occurs in ``words``, and
    the number of other words."""
    spelt = [*COMMON_WORDS, *(w.capitalize() for w in COMMON_WORDS), *map(str.upper, COMMON_WORDS)]
    hits = texts.withColumn("_hits", F.filter("words", lambda w: w.isin(spelt))).withColumn(
        "_joined", F.lower(F.concat(F.lit(" "), F.array_join("_hits", "  "), F.lit(" "))))
    size = F.length("_joined")
    counts = [((size - F.length(F.replace("_joined", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2))
              .cast("int") for w in COMMON_WORDS]
    return hits.withColumn("common", F.array(*counts, F.size("words") - F.size("_hits"))).drop(
        "_hits", "_joined")


def _with_repeats(texts: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``, the words within windows that occur twice or more."""
    n = F.size("words")
    windows = texts.withColumn("_windows", F.when(n >= REPEAT_WORDS, F.transform(
        F.sequence(F.lit(0), n - REPEAT_WORDS),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(REPEAT_WORDS)])))
        .otherwise(F.array().cast("array<bigint>")))
    # windows are sorted only in texts that repeat one at all
    placed = windows.withColumn("_placed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), F.array_sort(F.transform(
            "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(
        F.array().cast("array<struct<h: bigint, i: int>>")))

    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.get("_placed", k)["h"] == x["h"], F.lit(False))

    again = placed.withColumn("_again", F.array_sort(F.transform(F.filter(
        "_placed", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    # a repeated window adds its words up to the start of the next one
    return again.withColumn("n_repeat_words", F.aggregate(F.transform(
        "_again", lambda i, k: F.least(F.lit(REPEAT_WORDS), F.coalesce(
            F.get("_again", k + 1) - i, F.lit(REPEAT_WORDS)))), F.lit(0), lambda a, x: a + x)).drop(
        "_windows", "_placed", "_again")


def measures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the counts that the fixed rules need and the two histograms
    ``classes`` and ``common`` of each text (null: empty)."""
    texts = documents.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    lines = texts.withColumn("_lines", F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    counted = _with_classes(lines.select(
        "doc_id", "lang", "text",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines")))
    words = counted.select(
        "doc_id", "lang", "n_dup_lines", "classes",
        F.array_remove(F.split("text", BLANK), "").alias("words"))
    at = list(CLASSES)
    return _with_repeats(_with_common(words)).select(
        "doc_id", "lang", F.size("words").cast("bigint").alias("n_words"),
        (F.aggregate("classes", F.lit(0), lambda a, x: a + x)
         - F.get("classes", F.lit(at.index("blank")))).cast("bigint").alias("word_chars"),
        F.get("classes", F.lit(at.index("symbol"))).cast("bigint").alias("n_symbols"),
        F.col("n_dup_lines").cast("bigint"), F.col("n_repeat_words").cast("bigint"),
        "classes", "common")


def references(measured: DataFrame) -> DataFrame:
    """The summed histograms of each language."""
    def total(name: str, n: int) -> Column:
        return F.array(*[F.sum(F.get(name, F.lit(k))) for k in range(n)])

    return measured.where("lang IS NOT NULL").groupBy("lang").agg(
        total("classes", len(CLASSES) + 1).alias("lang_classes"),
        total("common", len(COMMON_WORDS) + 1).alias("lang_common"))


def js_distance(a: str, b: str) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms; null if either is empty."""
    def share(name: str) -> Column:
        total = F.aggregate(name, F.lit(0).cast("bigint"), lambda s, x: s + x)
        return F.transform(name, lambda x: x / F.nullif(total, F.lit(0)))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(p)

    terms = F.zip_with(share(a), share(b), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(
        terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0) * F.get(terms, F.lit(0))))


def word_limits(compared: DataFrame) -> DataFrame:
    """Per language ``usual_distance``, the upper quartile of ``word_distance``, and
    ``most_scaled``, the largest ``scaled_distance`` that is no outlier."""
    low, high = (F.percentile_approx("scaled_distance", q) for q in (0.25, 0.75))
    return compared.where("lang IS NOT NULL").groupBy("lang").agg(
        F.percentile_approx("word_distance", 0.75).alias("usual_distance"),
        F.greatest(high + OUTLIER_RANGES * (high - low), F.lit(CHANCE_DISTANCE))
        .alias("most_scaled"))


def judge(documents: DataFrame) -> DataFrame:
    """Per document its counts, ``base_failed``, ``kept`` and both distances.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated windows.
    A distance is null, and does not reject, if the text is shorter than the least length
    or its language is null. Repeated rows are judged alike; an empty table gives none.
    The measures are written to the checkpoint folder, as they are read twice.
    """
    checkpoint_root(documents.sparkSession)
    measured = measures(documents).checkpoint()
    # one row for each language
    joined = measured.join(F.broadcast(references(measured)), "lang", "left")
    compared = joined.select(
        "*", F.when(F.col("word_chars") >= LEAST_CHARS, js_distance("classes", "lang_classes"))
        .alias("class_distance"),
        F.when(F.col("n_words") >= LEAST_WORDS, js_distance("common", "lang_common"))
        .alias("word_distance"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .alias("base_failed")).withColumn(
        "scaled_distance", F.col("word_distance") * F.sqrt("n_words"))
    judged = compared.join(F.broadcast(word_limits(compared)), "lang", "left")
    # long texts differ by more than chance, so they also have to be unusually far
    odd_words = (F.col("scaled_distance") > F.col("most_scaled")) & (
        F.col("word_distance") > F.col("usual_distance"))
    far = (F.coalesce(F.col("class_distance") >= CLASS_DISTANCE, F.lit(False))
           | F.coalesce(odd_words, F.lit(False)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~far).alias("kept"), "class_distance",
        "word_distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge(read_documents(spark, data_dir))
