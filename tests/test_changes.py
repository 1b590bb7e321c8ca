"""Class totals, region moves, region names, and fits that don't depend on the cluster."""

import os
import subprocess
import sys

from jobtrail.operators.evaluation import class_counts
from jobtrail.plans import dimensions, models
from jobtrail.sources.tables import Tables

FIT = """
import sys
from pyspark.sql import SparkSession
from jobtrail.plans import labelled, models
from jobtrail.sources.tables import Tables
spark = SparkSession.builder.master(f"local[{sys.argv[1]}]").config("spark.ui.enabled", "false").getOrCreate()
tables = Tables(spark, sys.argv[2])
train = labelled.training_examples(tables.train_lines())
model = models.fit_boosted_trees(train.repartition(int(sys.argv[1])), rounds=4)
rows = models.score_boosted(model, labelled.example_rows(tables.test_lines())).selectExpr("bit_xor(xxhash64(uid, prediction))").first()
print("scores", rows[0])
"""


def test_class_counts_under_both_rules(spark):
    labels = spark.createDataFrame([(x,) for x in [1.0, 1.5, 0.0, -0.5, 2.0, float("nan"), float("inf")]], "label double")
    assert {tuple(r) for r in class_counts(labels).collect()} == {("exact", 1, 1, 5), ("truncate", 2, 2, 3)}


def test_region_moves_are_counted(spark):
    def line(job, region, day, title="t"):
        return ("\t".join([job, title, region, "c", f"2026-03-{day:02d} 00:00:00"] + ["x"] * 46),)

    lines = [line("7", "A", 1), line("007", "B", 2), line("7", "", 3), line("7", "B", 4), line("7", "A", 5), line("8", "A", 1),
             line("8", "A", 2), line("9", "A", 1, "a"), line("9", "B", 1, "b"), line("9", "B", 2)]
    got = dimensions.job_version_churn(spark.createDataFrame(lines * 2, "value string")).collect()
    assert [tuple(r) for r in got] == [(7, 2)]


def test_boosted_scores_do_not_depend_on_cores(sf0001):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root}
    found = {subprocess.run([sys.executable, "-c", FIT, cores, sf0001], env=env, capture_output=True, text=True, check=True).stdout.split()[-1]
             for cores in ("2", "4")}
    assert len(found) == 1


def test_fits_take_any_features(spark):
    rows = [(str(i), float(i % 2), float(i % 2) + i / 100, 1.0 * (i % 5)) for i in range(60)]
    train = spark.createDataFrame(rows, "uid string, label double, a double, b double")
    logistic = models.fit_logistic_l2(train, features=["a", "b"])
    assert [name for name, _ in models.logistic_coefficients(logistic, intercept=True)] == ["intercept", "a", "b"]
    trees = models.fit_boosted_trees(train, rounds=2, features=["a", "b"], depth=2)
    assert trees.stages[-1].getMaxDepth() == 2
