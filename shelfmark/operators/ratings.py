"""Filters and aggregates over rating rows ``(user_id, book_id, rate)``.

Rate 0 is implicit feedback. Ratings imported from files were never range-checked, so
out-of-range rates are kept unless an operator says otherwise. All aggregates are
plain ``groupBy`` aggregations, so Spark combines partial results before the shuffle;
a popular book or a very active reader is therefore pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import round_half_up

RATING_KEY = ["user_id", "book_id", "rate"]


def drop_implicit(ratings: DataFrame) -> DataFrame:
    """Keep explicit ratings only (rate <> 0)."""
    return ratings.where(F.col("rate") != 0)


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Set semantics over (user, book, rate): identical rows collapse, while the same
    pair with another rate stays as a second row."""
    return ratings.select(*RATING_KEY).dropDuplicates(RATING_KEY)


def explicit_distinct(ratings: DataFrame) -> DataFrame:
    return distinct_ratings(drop_implicit(ratings))


def active_user_ratings(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Distinct explicit ratings of readers having at least ``min_ratings`` of them:
    the training input of the factorisation model."""
    rows = explicit_distinct(ratings)
    active = (rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= min_ratings).select("user_id"))
    return rows.join(active, "user_id", "left_semi").select(*RATING_KEY)


def global_ratings(ratings: DataFrame, min_count: int = 10) -> DataFrame:
    """Per book over explicit rows (repeats counted): ``number_of_rates`` and the mean
    rounded half-up to 3 decimals when at least ``min_count`` rows support it."""
    agg = (drop_implicit(ratings).groupBy("book_id")
           .agg(F.count(F.lit(1)).alias("number_of_rates"), F.avg("rate").alias("_mean")))
    return agg.select(
        "book_id", "number_of_rates",
        F.when(F.col("number_of_rates") >= min_count, round_half_up("_mean", 3))
        .cast("double").alias("global_rate"))


def rate_count_mean(ratings: DataFrame, key: str = "book_id") -> DataFrame:
    """Per key: number of rows and unrounded mean rate."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("count"),
                                    F.avg("rate").alias("mean_rate"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per reader over the distinct explicit (book, rate) pairs: number, mean and
    population standard deviation, used to normalise rates."""
    return (explicit_distinct(ratings).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rate").alias("mean_rate"),
                 F.stddev_pop("rate").alias("dev_rate")))


def mean_centre(ratings: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Each distinct explicit rating minus its reader's mean rate."""
    rows = explicit_distinct(ratings)
    stats = stats if stats is not None else user_rating_stats(ratings)
    return rows.join(stats.select("user_id", "mean_rate"), "user_id").select(
        *RATING_KEY, (F.col("rate") - F.col("mean_rate")).alias("centred"))


def z_score(ratings: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Each distinct explicit rating standardised by its reader's mean and deviation;
    readers whose deviation is 0 give no rows."""
    rows = explicit_distinct(ratings)
    stats = stats if stats is not None else user_rating_stats(ratings)
    stats = stats.where(F.col("dev_rate") != 0).select("user_id", "mean_rate", "dev_rate")
    return rows.join(stats, "user_id").select(
        *RATING_KEY, ((F.col("rate") - F.col("mean_rate")) / F.col("dev_rate")).alias("z"))


def conflicting_pairs(ratings: DataFrame) -> DataFrame:
    """Reader-book pairs stored with more than one different rate."""
    return (ratings.groupBy("user_id", "book_id")
            .agg(F.array_sort(F.collect_set("rate")).alias("rates"),
                 F.count(F.lit(1)).alias("stored_rows"))
            .where(F.size("rates") >= 2))


def current_rating_per_pair(ratings: DataFrame, guest_user: int = -1) -> DataFrame:
    """One row per reader-book pair: the row with the smallest rating id (byte order)
    and the number of stored rows of the pair. The guest user is excluded."""
    agg = (ratings.where(F.col("user_id") != guest_user)
           .groupBy("user_id", "book_id")
           .agg(F.min(F.struct("rating_id", "rate")).alias("_first"),
                F.count(F.lit(1)).alias("stored_rows")))
    return agg.select("user_id", "book_id", F.col("_first.rating_id").alias("rating_id"),
                      F.col("_first.rate").alias("rate"), "stored_rows")


def book_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per book: all, implicit and explicit rows, distinct raters, distinct
    (rater, rate) pairs and the sum of explicit rates.

    Computed in three aggregation levels (book-user-rate, book-user, book) so that a
    book rated by very many readers is reduced before the last shuffle and no
    distinct-count expansion is needed.
    """
    level1 = ratings.groupBy("book_id", "user_id", "rate").agg(F.count(F.lit(1)).alias("_n"))
    level2 = level1.groupBy("book_id", "user_id").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(F.col("rate") == 0, F.col("_n")).otherwise(0)).alias("_implicit"),
        F.sum(F.when(F.col("rate") != 0, F.col("_n")).otherwise(0)).alias("_explicit"),
        F.sum(F.when(F.col("rate") != 0, F.col("rate") * F.col("_n")).otherwise(0.0))
        .alias("_rate_sum"),
        F.count(F.lit(1)).alias("_user_rates"))
    return level2.groupBy("book_id").agg(
        F.sum("_rows").alias("rows"), F.sum("_implicit").alias("implicit"),
        F.sum("_explicit").alias("explicit"), F.count(F.lit(1)).alias("raters"),
        F.sum("_user_rates").alias("distinct_user_rates"),
        F.sum("_rate_sum").alias("rate_sum"))


def rating_of(ratings: DataFrame, user_id: int, book_id: int, guest_user: int = -1) -> DataFrame:
    """The rating row a reader shows for one book (the smallest rating id when the pair
    has several rows); the guest user has none."""
    if user_id == guest_user:
        return ratings.limit(0)
    return (ratings.where((F.col("user_id") == user_id) & (F.col("book_id") == book_id))
            .orderBy("rating_id").limit(1))
