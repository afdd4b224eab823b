"""Language identification by known words first, character n-grams second.

A word that the model knows counts with its logarithmic frequency in each language. For an
unseen word the longest n-grams of it that are known take its place: first those of four
characters, then three, two and one. Word ends count as characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.texts import map_texts, read_documents, row_hash

# Documents to learn from (about so many; all if there are fewer).
SAMPLE_DOCUMENTS = 6_000
# Kept of each language, most frequent first.
WORDS_PER_LANGUAGE = 30_000
GRAMS_PER_LANGUAGE = 30_000
GRAM_SIZES = (4, 3, 2, 1)
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
# Unseen words whose weights a task keeps.
_UNSEEN_KEPT = 60_000


class LanguageModel(NamedTuple):
    """``words`` and ``grams`` map to rows of ``weights``, which has a column of log
    frequencies for each of ``languages``."""
    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray


def _most_frequent(counts: DataFrame, item: str, most: int) -> dict[tuple[str, str], int]:
    """Counts of the most frequent items of each language, at most ``most`` a language.
    Items of the same count are all kept or all left out, so only the numbers of items per
    count have to be put in order."""
    down = Window.partitionBy("lang").orderBy(F.desc("n"))
    least = counts.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("_items")).select(
        "lang", "n", F.sum("_items").over(down).alias("_kept")).where(
        F.col("_kept") <= most).groupBy("lang").agg(F.min("n").alias("_least"))
    # a row for each language of the sample
    rows = counts.join(F.broadcast(least), "lang").where(F.col("n") >= F.col("_least"))
    return {(r[item], r["lang"]): r["n"] for r in rows.select(item, "lang", "n").collect()}


def _weights(counts: dict[tuple[str, str], int], languages: list[str]):
    items = sorted({item for item, _ in counts})
    rows = {item: k for k, item in enumerate(items)}
    table = np.full((len(items), len(languages)), 0.5)
    for (item, language), n in counts.items():
        table[rows[item], languages.index(language)] += n
    return rows, np.log(table / table.sum(axis=0)) if items else table


def _shares(counts: dict[str, int], sample: int) -> dict[str, float]:
    """The share of each language's documents to take, about ``sample`` in all. Rare
    languages are taken whole, and what they leave of their part goes to the others."""
    shares, left = {}, sample
    for taken, (language, n) in enumerate(sorted(counts.items(), key=lambda x: x[1])):
        part = min(n, left / (len(counts) - taken))
        shares[language] = part / n
        left -= part
    return shares


def fit_languages(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of documents that have both. Of more than
    ``sample`` documents about so many are taken, as evenly over the languages as their
    documents allow, chosen by a hash of ``doc_id``."""
    labelled = documents.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    # a row for each language
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = documents.sparkSession.createDataFrame(
        list(_shares(counts, sample).items()), "lang string, share double")
    chosen = labelled.join(F.broadcast(shares), "lang").where(
        F.pmod(row_hash(), F.lit(1 << 40)) < F.col("share") * (1 << 40))
    words = (chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where(F.col("word") != "").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
             .persist())
    bounded = F.concat(F.lit(" "), "word", F.lit(" "))
    # looking ahead finds overlapping n-grams in time linear in the word
    grams = words.select("lang", "n", F.explode(F.concat(*[
        F.regexp_extract_all(bounded, F.lit(f"(?=(.{{{size}}}))"), F.lit(1)) for size in GRAM_SIZES]))
        .alias("gram")).where(F.col("gram") != " ")
    known = _most_frequent(words.where(F.col("n") > 1), "word", WORDS_PER_LANGUAGE)
    parts = _most_frequent(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram",
                           GRAMS_PER_LANGUAGE)
    words.unpersist()
    languages = sorted({language for _, language in [*known, *parts]})
    word_rows, word_weights = _weights(known, languages)
    gram_rows, gram_weights = _weights(parts, languages)
    return LanguageModel(languages, word_rows,
                         {g: k + len(word_rows) for g, k in gram_rows.items()},
                         np.vstack([word_weights, gram_weights]))


class _Scorer:
    def __init__(self, model: LanguageModel):
        self.model = model
        # the row of words without any known n-gram, in favour of no language
        self._neutral = len(model.weights)
        self._start()

    def _start(self):
        self._rows = dict(self.model.words)
        self._table = np.vstack(
            [self.model.weights, np.zeros((1 + _UNSEEN_KEPT, len(self.model.languages)))])
        self._used = self._neutral + 1

    def _add_unseen(self, words: list[str]):
        """Gives each word the mean weights of its longest known n-grams."""
        grams, found, starts = self.model.grams, [], []
        for word in words:
            text, rows = f" {word} ", []
            for size in GRAM_SIZES:
                rows = [grams[g] for k in range(len(text) - size + 1)
                        if (g := text[k:k + size]) in grams]
                if rows:
                    break
            starts.append(len(found))
            found += rows or [self._neutral]
        sums = np.add.reduceat(self._table[found], starts)
        end = self._used + len(words)
        self._table[self._used:end] = sums / np.diff([*starts, len(found)])[:, None]
        self._rows.update(zip(words, range(self._used, end)))
        self._used = end

    def predict(self, text: str | None) -> tuple[str, float]:
        languages = self.model.languages
        if not text or not languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = Counter(_WORD.findall(text.lower()))
        total = np.zeros(len(languages))
        words = list(counts)
        for at in range(0, len(words), _UNSEEN_KEPT // 2):
            part = words[at:at + _UNSEEN_KEPT // 2]
            if self._used + len(part) > len(self._table):
                self._start()
            unseen = [w for w in part if w not in self._rows]
            if unseen:
                self._add_unseen(unseen)
            rows = [self._rows[w] for w in part]
            total += np.array([counts[w] for w in part]) @ self._table[rows]
        likely = np.exp(total - total.max())
        best = int(total.argmax())
        return languages[best], float(likely[best] / likely.sum())


def identify_languages(documents: DataFrame, model: LanguageModel,
                       keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language of each whole text and its
    probability. ``und`` with score 0 stands for a null text, one without letters, and
    for every text if the model has learnt no language. Of equally likely languages the
    first by name is taken. ``keep`` names columns to carry over."""
    def start():
        scorer = _Scorer(model)
        return lambda texts: [scorer.predict(t) for t in texts]

    return map_texts(documents, start, "lang_pred string, score double", keep)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that has not seen the held-out ones."""
    documents = read_documents(spark, data_dir)
    model = fit_languages(documents.where(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
