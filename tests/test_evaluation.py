"""Threshold report, AUC, KS and bands against brute-force counts."""

import itertools
import math
import random


from jobtrail.operators.evaluation import auc, cumulative_counts, ks, score_bands, score_class_counts, threshold_report

NAN = float("nan")
ROWS = [(1.0, 0.9), (1.0, 0.5), (1.0, 0.0), (0.0, 0.5), (0.0, 0.2), (0.0, -0.1), (0.0, NAN), (1.5, 0.7), (2.0, 0.8)]


def _df(spark, rows):
    return spark.createDataFrame(rows, "label double, score double")


def test_threshold_report_exact(spark):
    got = {round(r.threshold, 1): r for r in threshold_report(_df(spark, ROWS), "score").collect()}
    assert len(got) == 10
    for t in (0.0, 0.1):
        assert (got[t].tp, got[t].fn, got[t].fp, got[t].tn) == (2, 1, 2, 2)
        assert got[t].precision == 0.5 and abs(got[t].recall - 2 / 3) < 1e-15
    for t in (0.2, 0.3, 0.4):
        assert (got[t].tp, got[t].fn, got[t].fp, got[t].tn) == (2, 1, 1, 3)
    for t in (0.5, 0.6, 0.7, 0.8):
        assert (got[t].tp, got[t].fn, got[t].fp, got[t].tn) == (1, 2, 0, 4) and got[t].precision == 1.0
    assert (got[0.9].tp, got[0.9].fn, got[0.9].fp, got[0.9].tn) == (0, 3, 0, 4)
    assert got[0.9].precision is None and got[0.9].recall == 0.0


def test_threshold_report_truncate_and_empty(spark):
    got = {round(r.threshold, 1): r for r in threshold_report(_df(spark, ROWS), "score", label_mode="truncate").collect()}
    assert got[0.0].tp + got[0.0].fn == 4
    empty = threshold_report(_df(spark, []), "score").collect()
    assert len(empty) == 10 and all(r.tp == 0 and r.precision is None and r.recall is None for r in empty)


def _brute_auc(rows):
    pos = [s for l, s in rows if l == 1.0 and not math.isnan(s)]
    neg = [s for l, s in rows if l == 0.0 and not math.isnan(s)]
    if not pos or not neg:
        return None, len(pos), len(neg)
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg)), len(pos), len(neg)


def _brute_ks(rows):
    pos = [s for l, s in rows if l == 1.0 and not math.isnan(s)]
    neg = [s for l, s in rows if l == 0.0 and not math.isnan(s)]
    best = None
    for s in sorted(set(pos + neg)):
        gap = sum(p >= s for p in pos) / len(pos) - sum(n >= s for n in neg) / len(neg)
        if best is None or gap > best[0]:
            best = (gap, s)
    return best


def test_auc_and_ks_match_brute_force(spark):
    rng = random.Random(7)
    # Made-up scores for the test: coarse values so that ties are common.
    rows = [(float(rng.random() < 0.4), round(rng.random(), 2)) for _ in range(3000)]
    rows += [(1.0, NAN), (0.0, NAN), (2.0, 0.5), (-1.0, 0.3)]
    df = _df(spark, rows)
    want = _brute_auc(rows)
    got = auc(df, "score").first()
    assert abs(got.auc - want[0]) < 1e-12 and (got.positives, got.negatives) == want[1:]
    k = ks(df, "score").first()
    wk = _brute_ks(rows)
    assert abs(k.ks - wk[0]) < 1e-12 and k.at_score == wk[1]


def test_cumulative_counts_over_many_ranges(spark):
    rows = [(float(i % 3 == 0), float(i % 997)) for i in range(20000)]
    cum = cumulative_counts(score_class_counts(_df(spark, rows), "score"), ranges=16).orderBy("score").collect()
    running_p = running_n = 0
    for r in cum:
        running_p += r.pos
        running_n += r.neg
        assert (r.cum_pos, r.cum_neg) == (running_p, running_n)


def test_auc_of_one_class_is_null(spark):
    got = auc(_df(spark, [(1.0, 0.3), (1.0, 0.4)]), "score").first()
    assert got.auc is None and got.positives == 2 and got.negatives == 0


def test_score_bands_put_one_in_top_band(spark):
    rows = [(1.0, 1.0), (0.0, 0.95), (0.0, 0.05), (1.0, NAN), (2.0, 0.5)]
    got = {r.band: r for r in score_bands(_df(spark, rows), "score").collect()}
    assert sorted(got) == [0, 9] and got[9].rows == 2 and got[9].positives == 1
    assert got[9].positive_rate == 0.5 and abs(got[9].mean_probability - 0.975) < 1e-12
