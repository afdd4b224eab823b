"""Global ratings with the stale-value rule, statistics and rounding."""

from __future__ import annotations


from shelfmark.functions.columns import round_half_up
from shelfmark.operators import ratings as R

CATALOG_SCHEMA = ("book_id long, isbn string, title string, author string, year short, "
                  "publisher string, image_s string, image_m string, image_l string, "
                  "subjects array<string>, similar_books array<long>, may_also_like array<long>, "
                  "number_of_rates int, global_rate double, description string")


def catalog_rows(spec):
    """spec: (book_id, title, subjects, number_of_rates, global_rate)."""
    return [(b, f"isbn{b}", t, "a", 2000, "p", "s", "m", "l", subj, [], [], n, g, None)
            for b, t, subj, n, g in spec]


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.0005,), (2.0625,), (17.0125,), (8.1665,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 3)).collect()] == [1.001, 2.063, 17.013, 8.167]


def test_user_stats_use_distinct_explicit_pairs(spark):
    rows = [(1, 1, 4.0), (1, 1, 4.0), (1, 2, 6.0), (1, 3, 0.0), (2, 1, 5.0)]
    df = spark.createDataFrame(rows, "user_id long, book_id long, rate double")
    stats = {r.user_id: (r.ratings, r.mean_rate, r.dev_rate) for r in R.user_rating_stats(df).collect()}
    assert stats == {1: (2, 5.0, 1.0), 2: (1, 5.0, 0.0)}
    assert R.z_score(df).select("user_id").distinct().collect()[0].user_id == 1
    centred = {(r.book_id, r.centred) for r in R.mean_centre(df).where("user_id = 1").collect()}
    assert centred == {(1, -1.0), (2, 1.0)}


def test_book_rating_counts(spark):
    rows = [(1, 7, 0.0), (1, 7, 0.0), (2, 7, 5.0), (2, 7, 6.0), (3, 7, 5.0)]
    df = spark.createDataFrame([("r%d" % i, *r) for i, r in enumerate(rows)],
                               "rating_id string, user_id long, book_id long, rate double")
    c = R.book_rating_counts(df).first()
    assert (c.rows, c.implicit, c.explicit, c.raters, c.distinct_user_rates, c.rate_sum) == \
        (5, 2, 3, 3, 4, 16.0)


def test_current_rating_and_conflicts(spark):
    rows = [("b", 1, 7, 5.0), ("a", 1, 7, 6.0), ("c", 2, 7, 5.0), ("d", -1, 7, 3.0)]
    df = spark.createDataFrame(rows, "rating_id string, user_id long, book_id long, rate double")
    cur = {(r.user_id, r.rating_id, r.rate, r.stored_rows) for r in R.current_rating_per_pair(df).collect()}
    assert cur == {(1, "a", 6.0, 2), (2, "c", 5.0, 1)}
    conflicts = [(r.user_id, list(r.rates)) for r in R.conflicting_pairs(df).collect()]
    assert conflicts == [(1, [5.0, 6.0])]


def test_active_users_threshold(spark):
    rows = [(1, b, 5.0) for b in range(5)] + [(2, b, 5.0) for b in range(4)] + [(2, 9, 0.0)]
    df = spark.createDataFrame(rows, "user_id long, book_id long, rate double")
    assert {r.user_id for r in R.active_user_ratings(df, 5).collect()} == {1}
