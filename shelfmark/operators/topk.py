"""Symmetric expansion of scored pairs and per-key top-k lists.

Ties: scores are compared after rounding to ``TIE_DIGITS`` significant digits, so values
that differ only by floating-point summation order rank as equal, and equal scores are
broken by the smaller other id. The ``row_number() <= k`` filter over a window lets
Spark insert a partial ``WindowGroupLimit`` before the shuffle, so at most k rows per
key and input partition are exchanged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIE_DIGITS = 12


def tie_key(score: str) -> Column:
    """The score rounded to ``TIE_DIGITS`` significant digits."""
    value = F.col(score)
    scale = F.pow(F.lit(10.0), TIE_DIGITS - 1 - F.floor(F.log10(F.abs(value))))
    return F.when(value == 0, 0.0).otherwise(F.rint(value * scale) / scale)


def tie_keys(scores: np.ndarray) -> np.ndarray:
    """``tie_key`` for an array; scores that are 0 or not finite stay as they are."""
    plain = np.isfinite(scores) & (scores != 0)
    scale = 10.0 ** (TIE_DIGITS - 1 - np.floor(np.log10(np.abs(np.where(plain, scores, 1.0)))))
    return np.where(plain, np.rint(np.where(plain, scores, 1.0) * scale) / scale, scores)


def symmetric(pairs: DataFrame, left: str, right: str, score: str = "score",
              key: str = "key", other: str = "other_id") -> DataFrame:
    """Each scored pair (a, b, s) counts for both ends: (a, b, s) and (b, a, s).

    One pass over the pairs through an exploded two-element array."""
    both = F.explode(F.array(
        F.struct(F.col(left).alias(key), F.col(right).alias(other)),
        F.struct(F.col(right).alias(key), F.col(left).alias(other))))
    return pairs.select(both.alias("_e"), F.col(score).alias("score")).select(
        f"_e.{key}", f"_e.{other}", "score")


def top_k(scored: DataFrame, key: str, other: str, k: int, score: str = "score",
          rank: str = "rank") -> DataFrame:
    """Per ``key`` the ``k`` rows with the highest score, ranked 1..k."""
    w = Window.partitionBy(key).orderBy(tie_key(score).desc(), F.col(other).asc())
    return (scored.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= k))


def ranked_list(top: DataFrame, key: str, other: str, rank: str = "rank",
                name: str = "ids") -> DataFrame:
    """Turn long top-k rows into one id array per key, in rank order."""
    return (top.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(rank), F.col(other)))).alias("_l"))
            .select(key, F.col(f"_l.{other}").alias(name)))
