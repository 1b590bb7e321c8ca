"""Estimates against exact answers, within the bounds each report promises."""

import math

from pyspark.sql import functions as F

from jobtrail.plans import activity as A
from jobtrail.plans import labelled as L
from jobtrail.plans.actions import usable_actions
from jobtrail.plans.dimensions import current_job_regions
from jobtrail.sources.tables import Tables


def _usable(spark, d):
    return usable_actions(Tables(spark, d).action_lines())


def test_distinct_users_by_region_within_5_percent(spark, sf001):
    u = _usable(spark, sf001)
    exact = dict(u.join(current_job_regions(Tables(spark, sf001).job_lines()), "job_id", "left")
                 .groupBy("region_id").agg(F.count_distinct("user_id")).collect())
    est = dict(A.run_approx_distinct_users_by_region(spark, sf001).collect())
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_users_within_5_percent(spark, sf001):
    exact = dict(A.run_daily_active_users(spark, sf001).select("event_date", "users").collect())
    est = dict(A.run_approx_daily_active_users(spark, sf001).collect())
    assert set(est) == set(exact) and all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_users_bounds(spark, sf001):
    u = _usable(spark, sf001)
    counts = dict(u.groupBy("user_id").count().collect())
    total = sum(counts.values())
    got = dict(A.run_approx_heavy_users(spark, sf001).collect())
    assert all(c / total < 0.01 or k in got for k, c in counts.items())
    assert all(counts[k] / total >= 0.005 and abs(v - counts[k]) <= 0.05 * counts[k] for k, v in got.items())


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    lo, hi = (q - 0.01) * n, (q + 0.01) * n
    ranks = [i + 1 for i, x in enumerate(sorted_values) if x == value]
    return any(lo <= r <= hi for r in ranks) or (ranks and ranks[0] <= hi and ranks[-1] >= lo)


def test_actions_per_user_quantiles(spark, sf001):
    c = sorted(r[0] for r in _usable(spark, sf001).groupBy("user_id").count().select("count").collect())
    got = A.run_approx_actions_per_user_quantiles(spark, sf001).collect()
    assert sorted(r.quantile for r in got) == [0.5, 0.9, 0.99, 0.999]
    assert all(_rank_ok(c, r.value, r.quantile) for r in got)


def test_feature_quantiles(spark, sf001):
    ex = L.example_rows(Tables(spark, sf001).train_lines()).collect()
    got = L.run_approx_feature_quantiles(spark, sf001).collect()
    assert len(got) == 45
    for r in got:
        vals = sorted(x[r.feature] for x in ex if not math.isnan(x[r.feature]))
        assert _rank_ok(vals, r.value, r.quantile), (r.feature, r.quantile)


def test_stratified_sample_is_repeatable_and_in_bounds(spark, sf001):
    u = _usable(spark, sf001)
    n = dict(u.groupBy("action").count().collect())
    a = A.sample_actions_by_action(u, 0.1, seed=7)
    b = A.sample_actions_by_action(_usable(spark, sf001), 0.1, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    got = dict(a.groupBy("action").count().collect())
    for action, total in n.items():
        k = got.get(action, 0)
        assert abs(k - 0.1 * total) <= 4 * math.sqrt(0.1 * total) + 1, action
