"""Searches for model settings against an independent solver, and the models they save."""

import numpy as np
import pytest

from jobtrail.plans import models
from jobtrail.plans.labelled import FEATURES, example_rows, training_examples
from jobtrail.sources.tables import Tables


def losses(margins, labels):
    return np.logaddexp(0, -margins * (2 * labels - 1))


def test_missing_values_are_set_low_and_high(spark):
    rows = spark.createDataFrame([(0.0,), (float("nan"),), (2.5,), (-9.0,)], "a double")
    low, high = models.MISSING_LOW, models.MISSING_HIGH
    assert [(r.a_lo, r.a_hi) for r in models.encode_missing(["a"]).transform(rows).collect()] == [(low, high), (low, high), (2.5, 2.5), (-9.0, -9.0)]
    assert [r.a_lo for r in models.encode_missing(["a"], -9.0).transform(rows).collect()] == [0.0, low, 2.5, low]


def test_reports_hold_the_class_totals(spark, sf0001, tmp_path):
    models.logistic_l2_job(spark, f"{sf0001}/train_lines.parquet", f"{sf0001}/test_lines.parquet", str(tmp_path))
    labels = [r.label for r in example_rows(Tables(spark, sf0001).test_lines()).collect()]
    report = spark.read.option("header", True).csv(f"{tmp_path}/target/report").collect()
    assert {(int(r.P), int(r.N)) for r in report} == {(labels.count(1.0), labels.count(0.0))} and len(report) == 10
