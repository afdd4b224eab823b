"""License notices in documents, found by diagonal voting.

The hashes of all runs of three words of the documents are joined to the positions of the
same runs in license templates. Matches of one notice lie on one diagonal (position in the
document minus position in the template) or, where words were added or left out, on
neighbouring ones. Votes are counted by diagonal, neighbours are merged, and the span that
they cover is held against the length of the template. Last, the words that tell licenses
apart, such as versions, have to be the same in the span as in the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.texts import read_documents

GRAM_WORDS = 3
# Diagonals at most so far apart belong to one notice.
NEAR_DIAGONALS = 3
# The least share of a template's word runs that has to be found.
LEAST_SHARE = 0.6
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that count wherever their words stand together, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices by which licenses are declared, with the labels they get.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain "
                   "a copy of the license at"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files to deal in the software without "
            "restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license as published by the free software foundation"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4 0 international "
                     "license"),
    ("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international "
                     "license"),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2"),
]
# Words that tell a license from its neighbours. Digits do so where the template has any.
DIGITS = list("0123456789")
TELLING = ["noncommercial", "non", "nc", "sharealike", "share", "sa", "noderivatives", "noderivs",
           "derivatives", "nd", "lesser", "library", "affero"]


def _gram(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(size)])


def _grams(words: str, size: int) -> Column:
    n = F.size(words)
    return F.when(n >= size, F.transform(
        F.sequence(F.lit(0), n - size), lambda i: _gram(words, i, size)))


def _template_grams(spark: SparkSession) -> DataFrame:
    """``gram, template, label, phrase, at, grams`` for every word run of the templates; a
    phrase is one run of its own length."""
    rows = [(k, label, True, text.split()) for k, (text, label) in enumerate(PHRASES.items())]
    rows += [(k, label, False, text.split())
             for k, (label, text) in enumerate(TEMPLATES, start=len(rows))]
    table = spark.createDataFrame(
        rows, "template int, label string, phrase boolean, words array<string>")
    runs = F.when(F.col("phrase") & (F.size("words") < GRAM_WORDS), _grams("words", 2)).otherwise(
        _grams("words", GRAM_WORDS))
    return table.withColumn("runs", runs).select(
        "template", "label", "phrase", F.size("runs").alias("grams"),
        F.posexplode("runs").alias("at", "gram"))


def _matches(words: DataFrame) -> DataFrame:
    """Votes by document, template and diagonal."""
    runs = words.select("doc_id", "same", F.posexplode(_grams("words", GRAM_WORDS)).alias("pos", "gram"))
    short = [p.split() for p in PHRASES if len(p.split()) < GRAM_WORDS]
    # runs of two words are formed only where the words of a short phrase occur
    holds = F.lit(False)
    for phrase in short:
        holds = holds | F.forall(F.array(*map(F.lit, phrase)), lambda w: F.array_contains("words", w))
    pairs = words.where(holds).select(
        "doc_id", "same", F.posexplode(_grams("words", 2)).alias("pos", "gram"))
    # some two hundred rows, however many documents there are
    templates = F.broadcast(_template_grams(words.sparkSession))
    return runs.union(pairs).join(templates, "gram").groupBy(
        "doc_id", "same", "template", "label", "phrase", "grams",
        (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("found"), F.min("pos").alias("first"), F.max("pos").alias("last"))


def _notices(votes: DataFrame) -> DataFrame:
    """Merged diagonals that cover enough of their template."""
    key = ["doc_id", "same", "template"]
    order = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > NEAR_DIAGONALS
    telling = F.array(*[F.lit("")] * len(PHRASES), *[
        F.lit(" ".join(w for w in text.split() if w in TELLING + DIGITS)) for _, text in TEMPLATES])
    spans = votes.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_notice", F.sum("_new").over(order)).groupBy(*key, "label", "grams", "_notice").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n"),
        (F.max("last") - F.min("first") + 1).alias("length"),
        F.min_by("diagonal", "first").alias("start"),
        (F.max_by("diagonal", "last") + F.col("grams") + GRAM_WORDS - 1).alias("end"))
    return spans.select("*", (F.col("n") / F.col("grams")).alias("share"),
                        F.get(telling, F.col("template")).alias("telling")).where(
        (F.col("share") >= LEAST_SHARE) & (F.col("length") <= 2 * F.col("grams") + GRAM_WORDS))


def _agrees(notice: Column, marks: str) -> Column:
    """Whether the telling words between start and end are those of the template."""
    inside = F.filter(marks, lambda m: (m["at"] >= notice["start"]) & (m["at"] < notice["end"]) & (
        notice["telling"].rlike("[0-9]") | ~m["word"].isin(DIGITS)))
    return F.array_join(F.transform(inside, lambda m: m["word"]), " ") == notice["telling"]


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Per document ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start), ``base_labels``, ``labels`` (also
    those of notices) and ``score``, the best share of a template found, 1 for a phrase.

    A null or empty text has no words and no labels. Repeated rows have equal results; an
    empty table gives none.
    """
    words = documents.select(
        "doc_id", F.xxhash64("text").alias("same"), F.array_remove(F.split(
            F.lower(F.coalesce("text", F.lit(""))), NOT_WORD), "").alias("words"))
    votes = _matches(words)
    phrases = votes.where("phrase").select(
        "doc_id", "same", "label", F.col("diagonal").alias("place"), F.lit(None).alias("notice"))
    notices = _notices(votes.where("NOT phrase")).select(
        "doc_id", "same", F.lit(None).alias("label"), F.lit(None).alias("place"),
        F.struct("label", "share", "start", "end", "telling").alias("notice"))
    found = phrases.union(notices).groupBy(
        F.col("doc_id").alias("_id"), F.col("same").alias("_same")).agg(
        F.count("place").alias("n_base"), F.min("place").cast("bigint").alias("first_word"),
        F.max("place").cast("bigint").alias("last_word"), F.collect_set("label").alias("_base"),
        F.collect_list("notice").alias("_notices"))
    marks = F.array_compact(F.transform("words", lambda w, i: F.when(
        w.isin(TELLING + DIGITS), F.struct(i.alias("at"), w.alias("word")))))
    counts = words.select(
        "doc_id", "same", F.size("words").cast("bigint").alias("n_words"), marks.alias("_marks"))
    # null-safe, so that rows without an id keep what was found in them
    matched = counts["doc_id"].eqNullSafe(found["_id"]) & (counts["same"] == found["_same"])
    verified = counts.join(found, matched, "left").withColumn(
        "_notices", F.filter("_notices", lambda n: _agrees(n, "_marks")))
    labels = lambda names: F.coalesce(F.array_join(F.array_sort(F.array_distinct(names)), ","), F.lit(""))
    return verified.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"),
        "first_word", "last_word", labels(F.col("_base")).alias("base_labels"),
        labels(F.concat("_base", F.transform("_notices", lambda n: n["label"]))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform(
            "_notices", lambda n: n["share"])), F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(read_documents(spark, data_dir))
