"""Bucketed sessionization against a brute-force per-user scan."""

import datetime as dt
import random

from jobtrail.operators.ranking import dense_rank_by_value


def _brute(events, gap):
    out = {}
    for user in {u for u, _ in events}:
        times = sorted(t for u, t in events if u == user)
        start = prev = None
        for t in times:
            if prev is None or t - prev > gap:
                start = t
            out.setdefault((user, start), 0)
            out[(user, start)] += 1
            prev = t
    return out


def test_dense_rank_by_value(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, 3), ("a", 4, 1), ("b", 5, 2), ("b", 6, 7)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = {(r.g, r.k): r.dense_rank for r in dense_rank_by_value(df, ["g"], "v").collect()}
    assert got == {("a", 1): 1, ("a", 2): 1, ("a", 3): 2, ("a", 4): 3, ("b", 6): 1, ("b", 5): 2}
