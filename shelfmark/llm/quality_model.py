"""A quality score from a generalised additive model with pairwise interactions.

Each text is described by a few shares and counts. The model holds a lookup table for each
of them and for some pairs of them. The tables are learnt by boosting: again and again, one
feature after the other gets a small tree that corrects what the sum of all tables still
misses, and the tree is added to the feature's table. A score is the sum of the looked-up
numbers, so every feature's part in it can be read off its table.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.texts import map_texts, read_documents
from shelfmark.sources.tables import read_table

# Labelled documents to learn from (about so many; all if there are fewer).
SAMPLE_DOCUMENTS = 20_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 120, 40, 6
RATE, SMOOTHING = 0.15, 2.0
LEAVES = 3
# Scores from here on count as good.
GOOD_FROM = 0.3

CHARACTERS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small_letters": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "stops": b".,;:'\"?()-",
    "exclamations": b"!",
    "symbols": b"#*$%&|<>@^~_=+/\\{}[]`",
    "blanks": b" \t",
    "line_breaks": b"\n\r",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = [*CHARACTERS, "words", "word_length", "distinct_words", "commonest_word",
            "repeated_pairs", "repeated_lines", "longest_word"]
_CLASSES = np.stack([np.isin(np.arange(256), list(c)) for c in CHARACTERS.values()], axis=1).astype(float)


def describe(text: str | None) -> list[float]:
    """The features of a whole text; all 0 for a null or empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    if not words:
        return [0.0] * len(FEATURES)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / len(data)
    counts = Counter(words)
    pairs = set(zip(words, words[1:]))
    return [*shares.tolist(), float(np.log1p(len(words))), sum(map(len, words)) / len(words),
            len(counts) / len(words) ** 0.8, max(counts.values()) / len(words),
            1 - (len(pairs) + 1) / len(words), 1 - len(set(lines)) / len(lines),
            float(np.log1p(max(map(len, counts))))]


class QualityModel(NamedTuple):
    """``edges`` cut each feature into the bins of its ``tables``; ``pairs`` holds two
    features, their coarser edges and the table of each interaction."""
    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row of features belongs to a good text."""
        total = np.full(len(rows), self.start)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, rows[:, k], "right")]
        for a, b, cuts_a, cuts_b, table in self.pairs:
            total += table[np.searchsorted(cuts_a, rows[:, a], "right"),
                           np.searchsorted(cuts_b, rows[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else values


def _worth(slope, curve):
    """What a leaf gains, from the sums of the slopes and curvatures of its rows."""
    return slope * slope / (curve + SMOOTHING)


def _best_cut(slope: np.ndarray, curve: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut between two bins, and the first bin after it."""
    if len(slope) < 2:
        return 0.0, 0
    left, left_curve = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    whole, whole_curve = slope.sum(), curve.sum()
    gain = _worth(left, left_curve) + _worth(whole - left, whole_curve - left_curve) - _worth(
        whole, whole_curve)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """The correction of each bin by a tree with at most LEAVES leaves."""
    leaves = [(0, len(slope))]
    while len(leaves) < LEAVES:
        cuts = [(*_best_cut(slope[a:b], curve[a:b]), a, b) for a, b in leaves]
        gain, at, a, b = max(cuts)
        if gain <= 1e-9:
            break
        leaves.remove((a, b))
        leaves += [(a, a + at), (a + at, b)]
    values = np.zeros(len(slope))
    for a, b in leaves:
        values[a:b] = slope[a:b].sum() / (curve[a:b].sum() + SMOOTHING)
    return values


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """Cuts a grid along one feature and each side along the other; the gain over the
    whole and the correction of each cell."""
    best = 0.0, np.zeros_like(slope)
    for turned in (False, True):
        s, c = (slope.T, curve.T) if turned else (slope, curve)
        for at in range(1, len(s)):
            gain, values = -_worth(s.sum(), c.sum()), np.zeros_like(s)
            for side in (slice(0, at), slice(at, None)):
                rows, weights = s[side].sum(axis=0), c[side].sum(axis=0)
                cut = _best_cut(rows, weights)[1] or len(rows)
                for part in (slice(0, cut), slice(cut, None)):
                    total, weight = rows[part].sum(), weights[part].sum()
                    gain += _worth(total, weight)
                    values[side, part] = total / (weight + SMOOTHING)
            if gain > best[0]:
                best = gain, values.T if turned else values
    return best


def fit_tables(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """Learns from features and labels (1 good, 0 bad). Without rows every text scores 0.5;
    with one label only, the score is the smoothed share of that label."""
    share = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    edges = [_edges(rows[:, k], BINS) for k in range(len(FEATURES))]
    tables = [np.zeros(len(e) + 1) for e in edges]
    bins = [np.searchsorted(e, rows[:, k], "right") for k, e in enumerate(edges)]
    total = np.full(len(rows), start)

    def correction():
        likely = 1 / (1 + np.exp(-total))
        return good - likely, likely * (1 - likely)

    if 0 < good.sum() < len(good):
        for _ in range(ROUNDS):
            for table, at in zip(tables, bins):
                slope, curve = correction()
                step = RATE * _tree(np.bincount(at, slope, len(table)), np.bincount(at, curve, len(table)))
                table += step
                total += step[at]
    coarse = [_edges(rows[:, k], PAIR_BINS) for k in range(len(FEATURES))]
    cells = [np.searchsorted(e, rows[:, k], "right") for k, e in enumerate(coarse)]

    def grid(a, b, values):
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        return np.bincount(cells[a] * shape[1] + cells[b], values, shape[0] * shape[1]).reshape(shape)

    slope, curve = correction()
    gains = {(a, b): _pair_tree(grid(a, b, slope), grid(a, b, curve))[0]
             for a, b in combinations(range(len(FEATURES)), 2)} if len(rows) else {}
    pairs = [(a, b, coarse[a], coarse[b], np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)))
             for a, b in sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS] if gains[a, b] > 1e-9]
    for _ in range(PAIR_ROUNDS):
        for a, b, _, _, table in pairs:
            slope, curve = correction()
            step = RATE * _pair_tree(grid(a, b, slope), grid(a, b, curve))[1]
            table += step
            total += step[cells[a], cells[b]]
    return QualityModel(start, edges, tables, pairs)


def _described(documents: DataFrame, keep: list[str]) -> DataFrame:
    def start():
        return lambda texts: [(describe(text),) for text in texts]

    return map_texts(documents, start, "features array<double>", keep)


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learns ``labels.quality`` from the texts of the labelled documents. Of more than
    ``sample`` labels about so many are taken, chosen by a hash of ``doc_id``. Rows without
    an id or a label teach nothing."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        "doc_id", F.col("quality").cast("double").alias("good"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share * (1 << 40))
    # about ``sample`` rows of two numbers
    rows = _described(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
                      ["good"]).orderBy("good", "features").collect()
    features = np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES))
    return fit_tables(features, np.array([r["good"] for r in rows]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: how likely each whole text is to be good. Null texts score like
    empty ones; repeated rows are scored as often as they occur."""
    def start():
        return lambda texts: [(s,) for s in model.score(
            np.array([describe(text) for text in texts])).tolist()]

    return map_texts(documents, start, "score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a model that has not seen the held-out ones."""
    documents = read_documents(spark, data_dir)
    model = fit_quality(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
