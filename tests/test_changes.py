"""Rating change application against a one-change-at-a-time version."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

RATING_SCHEMA = "rating_id string, user_id bigint, book_id bigint, rate double"
CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("rating_id", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("book_id", T.LongType()), T.StructField("rate", T.DoubleType()),
    T.StructField("changed_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
])


def sequential_apply(ratings: list[tuple], changes: list[dict]) -> list[tuple]:
    """Apply changes one by one in (received_at, change_id) order."""
    rows = {r[0]: [r[1], r[2], r[3]] for r in ratings}
    seen = set()
    unique = []
    for c in changes:
        if c["change_id"] not in seen:
            seen.add(c["change_id"])
            unique.append(c)
    unique.sort(key=lambda c: (c["received_at"], c["change_id"]))
    for c in unique:
        op, rate = c["op"], c["rate"]
        if op not in ("insert", "update", "delete"):
            continue
        if op in ("insert", "update") and (rate is None or not 0 < rate <= 10):
            continue
        if op == "insert":
            if c["user_id"] == -1:
                continue
            if not any(v == [c["user_id"], c["book_id"], rate] for v in rows.values()):
                rows["n" + str(c["change_id"]).rjust(23, "0")] = [c["user_id"], c["book_id"], rate]
            continue
        if c["rating_id"] is not None:
            targets = [c["rating_id"]] if c["rating_id"] in rows else []
        else:
            targets = [k for k, v in rows.items()
                       if v[0] == c["user_id"] and v[1] == c["book_id"]]
        for t in targets:
            if op == "update":
                rows[t][2] = rate
            else:
                del rows[t]
    return [(k, *v) for k, v in rows.items()]


def _ts(minute: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1, 0, 0) + dt.timedelta(minutes=minute)


def test_point_lookups(spark):
    from shelfmark.operators.ratings import rating_of
    ratings = spark.createDataFrame([("b", 1, 7, 5.0), ("a", 1, 7, 6.0)], RATING_SCHEMA)
    assert [r.rating_id for r in rating_of(ratings, 1, 7).collect()] == ["a"]
    assert rating_of(ratings, -1, 7).count() == 0
