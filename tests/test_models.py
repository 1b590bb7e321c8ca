"""Model fits against an independent Newton solver, and scoring round trips."""

import numpy as np
import pytest

from jobtrail.plans import models as M
from jobtrail.plans.labelled import FEATURES, example_rows, training_examples
from jobtrail.sources.tables import Tables


def newton_logistic(X, y, reg=0.0, intercept=False, iters=50):
    """Minimise mean log loss + reg/2 * sum((sd_j w_j)^2) by Newton's method."""
    n, k = X.shape
    sd = X.std(axis=0, ddof=1)
    A = np.hstack([np.ones((n, 1)), X]) if intercept else X
    pen = np.concatenate([[0.0], reg * sd**2]) if intercept else reg * sd**2
    w = np.zeros(A.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ w))
        g = A.T @ (p - y) / n + pen * w
        H = (A.T * (p * (1 - p))) @ A / n + np.diag(pen)
        w -= np.linalg.solve(H, g)
    return w


@pytest.fixture(scope="module")
def train_xy(spark, sf001):
    rows = training_examples(Tables(spark, sf001).train_lines()).select("label", *FEATURES).collect()
    arr = np.array([[r[c] for c in ["label", *FEATURES]] for r in rows], dtype=float)
    return arr[:, 1:], arr[:, 0]


def _close(got, want):
    assert np.all(np.abs(got - want) <= np.maximum(1e-4 * np.abs(want), 1e-6)), (got, want)


def test_plain_logistic_matches_newton(spark, sf001, train_xy):
    X, y = train_xy
    want = newton_logistic(X, y)
    got = dict(M.run_logistic_plain_coefficients(spark, sf001).collect())
    _close(np.array([got[f] for f in FEATURES]), want)


def test_l2_logistic_matches_newton(spark, sf001, train_xy):
    X, y = train_xy
    want = newton_logistic(X, y, reg=0.01, intercept=True)
    got = dict(M.run_logistic_l2_coefficients(spark, sf001).collect())
    _close(np.array([got["intercept"]] + [got[f] for f in FEATURES]), want)


def test_saved_model_scores_identically(spark, sf001, tmp_path):
    out = str(tmp_path / "l2")
    written = M.logistic_l2_job(spark, f"{sf001}/train_lines.parquet", f"{sf001}/test_lines.parquet", out)
    again = M.score_with_saved_model(spark, f"{out}/target/model/lrModel",
                                     Tables(spark, sf001).test_lines(), str(tmp_path / "saved"))
    def key(r):
        return (r.uid, repr(r.label), repr(r.probability), r.prediction)

    a = sorted(key(r) for r in written.collect())
    b = sorted(key(r) for r in again.collect())
    assert a == b


def test_plain_job_writes_headerless_tsv(spark, sf001, tmp_path):
    out = str(tmp_path / "plain")
    scores = M.logistic_plain_job(spark, f"{sf001}/train_lines.parquet", f"{sf001}/test_lines.parquet", out)
    n_test = example_rows(Tables(spark, sf001).test_lines()).count()
    assert scores.count() == n_test
    first = spark.read.text(f"{out}/target/output").first().value
    assert len(first.split("\t")) == 3
    report = spark.read.option("header", True).csv(f"{out}/target/report")
    assert report.count() == 10


def test_boosted_job_quality_and_reload(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from jobtrail.operators.evaluation import auc

    out = str(tmp_path / "gbt")
    scores = M.boosted_trees_job(spark, f"{sf001}/train_lines.parquet", f"{sf001}/test_lines.parquet", out)
    labelled = scores.where(F.col("label").isin(0.0, 1.0))
    assert auc(labelled, "prediction").first().auc >= 0.70
    train = training_examples(Tables(spark, sf001).train_lines())
    mean = train.where(~M.holdout_flag()).agg(F.avg("label")).first()[0]
    rmse = labelled.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    base = labelled.agg(F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2))).first()[0]
    assert rmse < base
    rounds = spark.read.option("header", True).option("inferSchema", True).csv(f"{out}/target/holdout_rmse").collect()
    last = max(rounds, key=lambda r: r["round"])
    hold_std = train.where(M.holdout_flag()).agg(F.stddev_pop("label")).first()[0]
    assert len(rounds) == 50 and last.holdout_rmse < hold_std
    again = M.score_boosted(M.load_model(f"{out}/target/model/gbtModel"), example_rows(Tables(spark, sf001).test_lines()))
    def key(r):
        return (r.uid, repr(r.label), repr(r.prediction))

    assert sorted(map(key, scores.collect())) == sorted(map(key, again.collect()))


def test_boosted_fit_is_repeatable(spark, sf0001):
    t = Tables(spark, sf0001)
    test = example_rows(t.test_lines())
    a = M.score_boosted(M.fit_boosted_trees(training_examples(t.train_lines()), rounds=5), test).collect()
    b = M.score_boosted(M.fit_boosted_trees(training_examples(t.train_lines()), rounds=5), test).collect()
    assert sorted((r.uid, r.prediction) for r in a) == sorted((r.uid, r.prediction) for r in b)


def test_plain_model_reloads_with_same_probabilities(spark, sf0001, tmp_path):
    out = str(tmp_path / "plain")
    scores = M.logistic_plain_job(spark, f"{sf0001}/train_lines.parquet", f"{sf0001}/test_lines.parquet", out)
    again = M.score_logistic(M.load_model(f"{out}/target/model/lrPlain"), example_rows(Tables(spark, sf0001).test_lines()))

    def key(r):
        return (r.uid, repr(r.label), repr(r.probability))

    assert sorted(map(key, scores.collect())) == sorted(map(key, again.collect()))


def test_trees_fitted_on_kept_vectors_equal_those_of_a_whole_pipeline(spark):
    rows = spark.range(300).selectExpr("double(id % 7 > 3) AS label", "double(id % 7) AS a", "double(id % 3) AS b").coalesce(1)
    trees = M.boosted_trees(rounds=3, depth=2)
    with M.feature_vectors(rows, ["a", "b"], 0.0) as vectors:
        kept = M.fit_on_vectors(vectors, ["a", "b"], 0.0, trees)
        assert vectors.is_cached
    whole = M.fit_pipeline(rows, [*M.boosted_preparation(["a", "b"], 0.0), trees])
    assert [r.prediction for r in kept.transform(rows).collect()] == [r.prediction for r in whole.transform(rows).collect()]
