"""Labelled lines on hand-made rows, and profiles against brute force."""

import math
import os

import pytest

from jobtrail.plans import labelled as L
from jobtrail.sources.tables import Tables

# Made-up labelled lines for the test: header, short, wide, dirty numbers.
LINES = [
    "uid\tlabel\tfeature1\tfeature2\tfeature3\tfeature4\tfeature5\tfeature6\tfeature7\tfeature8\tfeature9",
    "u1\t1\t 2.5 \t+.5\t1e0\t2.5E-1\tinf\t-INFINITY\tnan\t1,5\t0x10",
    "9007199254740993\t0\t1\t2\t3\t4\t5\t6\t7\t8\t9\textra",
    "7\tyes\t1\t2",
    "8\t1.0\t-\tNULL\t\t1d\t7.\t-0\t1e400\t3\t4",
]


def _df(spark, lines, file_name="train/p00/part-00000.tsv"):
    return spark.createDataFrame([(v, file_name) for v in lines], "value string, file_name string")


def test_example_rows(spark):
    got = {r.uid: r for r in L.example_rows(_df(spark, LINES)).collect()}
    assert set(got) == {"uid", "u1", "9007199254740993", "8"}
    assert got["uid"].label == 0.0 and all(got["uid"][f] == 0.0 for f in L.FEATURES)
    u1 = got["u1"]
    assert [u1.feature1, u1.feature2, u1.feature3, u1.feature4] == [2.5, 0.5, 1.0, 0.25]
    assert u1.feature5 == math.inf and u1.feature6 == -math.inf and math.isnan(u1.feature7)
    assert u1.feature8 == 0.0 and u1.feature9 == 0.0
    eight = got["8"]
    assert [eight.feature1, eight.feature2, eight.feature3, eight.feature4, eight.feature5] == [0.0, 0.0, 0.0, 0.0, 7.0]
    assert eight.feature7 == math.inf


def test_training_examples_need_clean_labels_and_finite_features(spark):
    got = sorted(r.uid for r in L.training_examples(_df(spark, LINES)).collect())
    assert got == ["9007199254740993", "uid"]


def test_labelled_vectors_any_width(spark):
    got = {r.uid: r.features for r in L.labelled_vectors(_df(spark, LINES + ["x\t1", "y"])).collect()}
    assert len(got["9007199254740993"]) == 10 and got["7"] == [1.0, 2.0]
    assert "x" not in got and "y" not in got


def test_line_audit(spark):
    got = L.labelled_line_audit(_df(spark, LINES), _df(spark, LINES[:2], "test/p00/part-00000.tsv")).collect()
    train = [r for r in got if r.source == "train"][0]
    assert (train.lines, train.header_lines, train.short_lines, train.wide_lines, train.bad_labels) == (5, 1, 1, 1, 0)
    assert train.coerced_fields == 9 + 2 + 0 + 4


def test_conflicts_and_overlap(spark):
    train = _df(spark, ["1\t1\t0\t0\t0\t0\t0\t0\t0\t0\t0", "1\t0\t0\t0\t0\t0\t0\t0\t0\t0\t0",
                        "2\t1\t1\t0\t0\t0\t0\t0\t0\t0\t0", "2\t1.0\t1\t0\t0\t0\t0\t0\t0\t0\t0",
                        "3\tnan", "3\tNaN", "uid\tx", "uid\ty"])
    got = {r.uid: (r.versions, r.labels, r.conflicting) for r in L.conflicting_training_uids(train).collect()}
    assert got == {"1": (2, 2, True), "2": (2, 1, False), "3": (2, 1, False)}
    test = _df(spark, ["1\t0", "01\t0", "uid\t0"])
    over = {r.uid: (r.train_lines, r.test_lines) for r in L.train_test_uid_overlap(train, test).collect()}
    assert over == {"1": (2, 1)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feature_profile_brute_force(spark, data_root, which):
    d = os.path.join(data_root, which)
    t = Tables(spark, d)
    ex = L.example_rows(t.train_lines()).collect()
    prof = {r.feature: r for r in L.feature_profile(t.train_lines(), t.test_lines()).collect() if r.source == "train"}
    for f in L.FEATURES:
        vals = [r[f] for r in ex]
        fin = [v for v in vals if not math.isnan(v) and abs(v) != math.inf]
        p = prof[f]
        assert p.rows == len(vals)
        assert p.nans == sum(math.isnan(v) for v in vals)
        assert p.infinities == sum(abs(v) == math.inf for v in vals)
        assert p.min == min(fin) and p.max == max(fin)
        assert abs(p.mean - sum(fin) / len(fin)) <= 1e-9 * max(1.0, abs(p.mean))


def test_feature_drift_is_the_largest_gap_of_shares(spark):
    def lines(values):
        return spark.createDataFrame([("\t".join(["u", "1", *[str(v)] * 8, "nan"]), "f") for v in values], "value string, file_name string")

    old, new = [1, 2, 2, 5, "inf", "nan"], [2, 3, "-inf", "x"]
    got = {r.feature: tuple(r)[1:] for r in L.feature_drift(lines(old), lines(new)).collect()}
    a, b = [1, 2, 2, 5, math.inf], [2, 3, -math.inf, 0]
    gap = max(abs(sum(x <= v for x in a) / 5 - sum(x <= v for x in b) / 4) for v in a + b)
    assert got["feature1"] == (5, 4, pytest.approx(gap)) and got["feature9"] == (0, 0, None) and len(got) == 9
    assert {r.ks for r in L.feature_drift(lines(old), lines(old)).collect()} == {0.0, None}


def test_training_examples_parse_each_field_once(spark):
    lines = spark.createDataFrame([("u\t1\t" + "\t".join("123456789"),), ("u\t0\tinf" + "\t1" * 8,)], "value string")
    examples = L.training_examples(lines)
    assert [r.feature9 for r in examples.collect()] == [9.0]
    plan = examples._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 10
