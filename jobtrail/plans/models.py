"""Training, saving and applying the user-scoring models.

Three models are trained on the labelled examples, all with ``pyspark.ml``:

* a plain logistic regression: no intercept, no penalty;
* an L2-penalised logistic regression with intercept, the penalty applied to
  standardised coefficients (regParam 0.01);
* gradient-boosted regression trees on the 0/1 label (50 rounds, depth 6,
  row and feature sampling 0.7, seed 123) whose output is used as a score.

Each is a ``Pipeline`` that takes the raw feature columns, so a saved model
scores new examples on its own. Training reads only examples with label 0 or
1 and finite features; scoring covers every example of the test table.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from jobtrail.operators.evaluation import threshold_report
from jobtrail.plans.labelled import FEATURES, example_rows, short_lines, training_examples
from jobtrail.plans.scoring import class_of
from jobtrail.session import run_folder
from jobtrail.sources.sinks import csv_sink, tsv_sink
from jobtrail.sources.tables import Tables

log = logging.getLogger(__name__)

@contextmanager
def parsed_training(tables: Tables):
    """Training examples parsed once and kept for the estimator's passes.

    An estimator reads its input several times (statistics, then iterations);
    without this every pass would parse the text lines again. The cache is
    released when the block ends.
    """
    train = training_examples(tables.train_lines()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield train
    finally:
        train.unpersist()


MISSING_LOW = -1e30
MISSING_HIGH = 1e30


def assemble_features(columns: list[str], output: str = "features") -> VectorAssembler:
    """Pack columns, in order, into one vector; NaN is kept so scoring gives NaN."""
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid="keep")


def fit_pipeline(train: DataFrame, stages: list) -> PipelineModel:
    """Fit a pipeline of feature stages and an estimator."""
    return Pipeline(stages=stages).fit(train)


def logistic_plain(max_iter: int = 100, tol: float = 1e-10) -> LogisticRegression:
    """Binary logistic regression with no intercept and no penalty."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.0, fitIntercept=False,
        maxIter=max_iter, tol=tol, family="binomial",
    )


def logistic_l2(reg: float = 0.01, max_iter: int = 100, tol: float = 1e-10) -> LogisticRegression:
    """Logistic regression with intercept and an L2 penalty on standardised weights."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, standardization=True,
        fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial",
    )


def fit_logistic_plain(train: DataFrame, features: list[str] = FEATURES) -> PipelineModel:
    """Fit the plain logistic pipeline on the named feature columns."""
    return fit_pipeline(train, [assemble_features(features), logistic_plain()])


def fit_logistic_l2(train: DataFrame, reg: float = 0.01, features: list[str] = FEATURES) -> PipelineModel:
    """Fit the L2 logistic pipeline on the named feature columns."""
    return fit_pipeline(train, [assemble_features(features), logistic_l2(reg)])


def score_logistic(model: PipelineModel, df: DataFrame, with_class: bool = False) -> DataFrame:
    """uid, label, probability of class 1 (and prediction when ``with_class``)."""
    p = vector_to_array(F.col("probability"))[1]
    scored = model.transform(df).select("uid", "label", p.alias("probability"))
    if with_class:
        return scored.select("uid", "label", class_of(F.col("probability")).alias("prediction"), "probability")
    return scored


def vector_element(df: DataFrame, column: str = "probability", index: int = 1, name: str | None = None) -> DataFrame:
    """Add one element of a vector column as a double (by default P(class 1))."""
    return df.withColumn(name or f"{column}_{index}", vector_to_array(F.col(column))[index])


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> None:
    """Persist a fitted pipeline; it keeps every stage, so it scores raw columns."""
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)


def logistic_coefficients(model: PipelineModel, intercept: bool) -> list[tuple[str, float]]:
    """(term, weight) pairs of a fitted logistic pipeline, the intercept first when asked."""
    lr = model.stages[-1]
    rows = [(name, float(w)) for name, w in zip(model.stages[0].getInputCols(), lr.coefficients.toArray())]
    return ([("intercept", float(lr.intercept))] if intercept else []) + rows


# Boosted trees ----------------------------------------------------------------


def encode_missing(columns: list[str], missing: float = 0.0) -> SQLTransformer:
    """Treat ``missing`` (and NaN) as missing so a split may send it either way.

    Each feature becomes two columns with the missing value set very low and
    very high; a tree splitting on either copy routes missing rows to the side
    that fits best. As a pipeline stage it is saved with the model.
    """
    parts = []
    for c in columns:
        miss = f"({c} = {missing!r} OR isnan({c}))"
        parts.append(f"CASE WHEN {miss} THEN {MISSING_LOW!r} ELSE {c} END AS {c}_lo")
        parts.append(f"CASE WHEN {miss} THEN {MISSING_HIGH!r} ELSE {c} END AS {c}_hi")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def encoded_columns(columns: list[str]) -> list[str]:
    """Names of the missing-aware copies of the given features."""
    return [f"{c}_{side}" for c in columns for side in ("lo", "hi")]


def boosted_trees(rounds: int = 50, depth: int = 6, subsample: float = 0.7, colsample: float = 0.7,
                  seed: int = 123, step: float = 0.15) -> GBTRegressor:
    """Squared-error regression trees. Spark fits each tree to twice the
    residual, so a step of 0.15 moves the score by 0.3 of the residual."""
    return GBTRegressor(
        featuresCol="features", labelCol="label", predictionCol="prediction", lossType="squared",
        maxIter=rounds, maxDepth=depth, subsamplingRate=subsample, featureSubsetStrategy=str(colsample),
        seed=seed, stepSize=step,
    )


def holdout_flag(seed: int = 123, train_ratio: float = 0.9, features: list[str] = FEATURES):
    """True for rows held out of fitting: a seeded hash of the example, so the
    split is the same on every run and partitioning."""
    h = F.pmod(F.xxhash64(F.lit(seed), "uid", "label", *features), F.lit(1000))
    return h >= int(round(train_ratio * 1000))


def fixed_layout(df: DataFrame, rows_per_partition: int = 100_000) -> DataFrame:
    """The same rows in partitions and an order that follow from the rows alone.

    Row sampling draws by partition and position, so a fit on this layout does
    not depend on how many cores or input files there are.
    """
    order = F.xxhash64(*df.columns)
    return df.repartition(df.count() // rows_per_partition + 1, order).sortWithinPartitions(order, *df.columns)


def boosted_preparation(features: list[str], missing: float) -> list:
    """Pipeline stages before the trees: features in which ``missing`` means missing, as one vector."""
    return [encode_missing(features, missing), assemble_features(encoded_columns(features))]


@contextmanager
def feature_vectors(rows: DataFrame, features: list[str], missing: float):
    """Labels and prepared vectors of ``rows``, kept for the passes of one or more fits and released afterwards."""
    prepared = PipelineModel(stages=boosted_preparation(features, missing)).transform(rows)
    prepared = prepared.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield prepared
    finally:
        prepared.unpersist()


def fit_on_vectors(vectors: DataFrame, features: list[str], missing: float, trees: GBTRegressor) -> PipelineModel:
    """Fit ``trees`` to ``feature_vectors``; the pipeline returned takes the raw feature columns."""
    return PipelineModel(stages=[*boosted_preparation(features, missing), trees.fit(vectors)])


def fit_boosted_trees(train: DataFrame, rounds: int = 50, seed: int = 123, train_ratio: float = 0.9,
                      features: list[str] = FEATURES, missing: float = 0.0, **settings) -> PipelineModel:
    """Fit the boosted-tree pipeline on the training rows outside the seeded holdout.

    ``features`` names the feature columns, ``missing`` is the value that means
    missing, and ``settings`` are those of ``boosted_trees``.
    """
    fit_part = fixed_layout(train.where(~holdout_flag(seed, train_ratio, features)).select("label", *features))
    with feature_vectors(fit_part, features, missing) as vectors:
        return fit_on_vectors(vectors, features, missing, boosted_trees(rounds, seed=seed, **settings))


def score_boosted(model: PipelineModel, df: DataFrame) -> DataFrame:
    """uid, label and the unclipped boosted score of each example."""
    return model.transform(df).select("uid", "label", "prediction")


def holdout_rmse(model: PipelineModel, train: DataFrame, seed: int = 123, train_ratio: float = 0.9) -> list[tuple]:
    """(round, train_rmse, holdout_rmse) after each round, from the per-round
    squared error that Spark evaluates in one pass per part."""
    prep = PipelineModel(stages=model.stages[:-1])
    gbt = model.stages[-1]
    flag = holdout_flag(seed, train_ratio)
    fit_err = gbt.evaluateEachIteration(prep.transform(train.where(~flag)), "squared")
    hold_err = gbt.evaluateEachIteration(prep.transform(train.where(flag)), "squared")
    return [(i + 1, float(a) ** 0.5, float(b) ** 0.5) for i, (a, b) in enumerate(zip(fit_err, hold_err))]


def boosted_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Split importance per original feature (both encoded copies summed)."""
    imp = model.stages[-1].featureImportances.toArray()
    cols = encoded_columns(FEATURES)
    per = {f: 0.0 for f in FEATURES}
    for name, v in zip(cols, imp):
        per[name.rsplit("_", 1)[0]] += float(v)
    return list(per.items())


# Jobs -------------------------------------------------------------------------


def _set_aside_short(spark: SparkSession, t: Tables, out: str) -> None:
    short = short_lines(t.train_lines()).withColumn("source", F.lit("train")).unionByName(
        short_lines(t.test_lines()).withColumn("source", F.lit("test"))
    )
    short.write.mode("overwrite").parquet(f"{out}/target/short_lines")


def _write_report(spark: SparkSession, scores: DataFrame, score: str, out: str, label_mode: str) -> None:
    """Write the ten-row threshold report with the class totals P and N, in one pass over the scores."""
    report = threshold_report(scores, score, label_mode=label_mode)
    report = report.withColumn("P", F.col("tp") + F.col("fn")).withColumn("N", F.col("fp") + F.col("tn"))
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/target/report")


def training_tables(spark: SparkSession, train: str, test: str) -> Tables:
    """The labelled inputs from their own locations (Parquet line tables or text)."""
    return Tables(spark, paths={"train_lines": train, "test_lines": test})


def _labelled_inputs(tables_dir: str) -> tuple[str, str]:
    t = Tables(None, tables_dir)
    return t.path("train_lines"), t.path("test_lines")


def logistic_plain_job(spark: SparkSession, train: str, test: str, out: str) -> DataFrame:
    """Train the plain model, write scores as headerless TSV, report, save.

    Writes ``out/target/output`` (uid, label, probability), the threshold
    report with labels truncated toward zero in ``out/target/report``, the
    model in ``out/target/model/lrPlain`` and short lines aside. Returns the
    written scores.
    """
    t = training_tables(spark, train, test)
    with parsed_training(t) as train:
        model = fit_logistic_plain(train)
    scores = score_logistic(model, example_rows(t.test_lines()))
    tsv_sink(scores, f"{out}/target/output", mode="overwrite")
    written = _read_tsv_scores(spark, f"{out}/target/output")
    _write_report(spark, written, "probability", out, "truncate")
    save_model(model, f"{out}/target/model/lrPlain")
    _set_aside_short(spark, t, out)
    return written


def _read_tsv_scores(spark: SparkSession, path: str) -> DataFrame:
    f = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        F.get(f, 0).alias("uid"), F.get(f, 1).cast("double").alias("label"), F.get(f, 2).cast("double").alias("probability")
    )


def logistic_l2_job(spark: SparkSession, train: str, test: str, out: str) -> DataFrame:
    """Train the L2 model, write scores as CSV, report, save the model.

    Writes ``out/target/output`` (uid, label, prediction, probability, with a
    header), the report in ``out/target/report`` (exact labels, one pass over
    the written scores) and the model in ``out/target/model/lrModel``.
    """
    t = training_tables(spark, train, test)
    with parsed_training(t) as train:
        model = fit_logistic_l2(train)
    scores = score_logistic(model, example_rows(t.test_lines()), with_class=True)
    save_model(model, f"{out}/target/model/lrModel")
    scores.write.mode("overwrite").parquet(f"{out}/target/scores")
    written = spark.read.parquet(f"{out}/target/scores")
    csv_sink(written, f"{out}/target/output")
    _write_report(spark, written, "probability", out, "exact")
    _set_aside_short(spark, t, out)
    return written


def score_with_saved_model(spark: SparkSession, model_path: str, test_lines: DataFrame, out: str) -> DataFrame:
    """Standalone batch scoring: load a saved logistic pipeline and score examples."""
    model = load_model(model_path)
    scores = score_logistic(model, example_rows(test_lines), with_class=True)
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    written = spark.read.parquet(f"{out}/scores")
    csv_sink(written, f"{out}/output")
    return written


def boosted_trees_job(spark: SparkSession, train: str, test: str, out: str, seed: int = 123, train_ratio: float = 0.9,
                      **settings) -> DataFrame:
    """Train the boosted trees, write scores as CSV, report, record held-out
    error per round, save the model. Returns the written scores.

    ``settings`` are those of ``fit_boosted_trees``: rounds, depth, step, row
    and feature sampling, and the value that means missing."""
    t = training_tables(spark, train, test)
    with parsed_training(t) as train:
        model = fit_boosted_trees(train, seed=seed, train_ratio=train_ratio, **settings)
        rounds = holdout_rmse(model, train, seed, train_ratio)
    save_model(model, f"{out}/target/model/gbtModel")
    scores = score_boosted(model, example_rows(t.test_lines()))
    scores.write.mode("overwrite").parquet(f"{out}/target/scores")
    written = spark.read.parquet(f"{out}/target/scores")
    csv_sink(written, f"{out}/target/output")
    _write_report(spark, written, "prediction", out, "exact")
    rmse = spark.createDataFrame(rounds, "round int, train_rmse double, holdout_rmse double")
    rmse.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/target/holdout_rmse")
    _set_aside_short(spark, t, out)
    return written


def run_logistic_plain_job(spark, d):
    return logistic_plain_job(spark, *_labelled_inputs(d), run_folder(spark, "logistic_plain_job"))


def run_logistic_l2_job(spark, d):
    return logistic_l2_job(spark, *_labelled_inputs(d), run_folder(spark, "logistic_l2_job"))


def run_boosted_trees_job(spark, d):
    return boosted_trees_job(spark, *_labelled_inputs(d), run_folder(spark, "boosted_trees_job"))


def run_logistic_plain_coefficients(spark, d):
    with parsed_training(Tables(spark, d)) as train:
        model = fit_logistic_plain(train)
    return spark.createDataFrame(logistic_coefficients(model, intercept=False), "feature string, weight double")


def run_logistic_l2_coefficients(spark, d):
    with parsed_training(Tables(spark, d)) as train:
        model = fit_logistic_l2(train)
    return spark.createDataFrame(logistic_coefficients(model, intercept=True), "term string, weight double")


def run_l2_test_auc(spark, d):
    from jobtrail.operators.evaluation import auc

    t = Tables(spark, d)
    with parsed_training(t) as train:
        model = fit_logistic_l2(train)
    return auc(score_logistic(model, example_rows(t.test_lines())), "probability")


def run_boosted_holdout_rmse(spark, d):
    with parsed_training(Tables(spark, d)) as train:
        model = fit_boosted_trees(train)
        rounds = holdout_rmse(model, train)
    return spark.createDataFrame(rounds, "round int, train_rmse double, holdout_rmse double")


def run_boosted_feature_importance(spark, d):
    with parsed_training(Tables(spark, d)) as train:
        model = fit_boosted_trees(train)
    return spark.createDataFrame(boosted_importance(model), "feature string, importance double")


def run_score_with_saved_model(spark, d):
    """Train and save the L2 model, then score the test table from the saved copy."""
    out = run_folder(spark, "score_with_saved_model")
    logistic_l2_job(spark, *_labelled_inputs(d), out)
    return score_with_saved_model(spark, f"{out}/target/model/lrModel", Tables(spark, d).test_lines(), f"{out}/saved")


def run_scores_with_activity(spark, d):
    from jobtrail.functions.text import integer_value, is_integer_text
    from jobtrail.plans.actions import usable_actions

    t = Tables(spark, d)
    with parsed_training(t) as train:
        model = fit_logistic_l2(train)
    scores = score_logistic(model, example_rows(t.test_lines()))
    per_uid = scores.where(is_integer_text(F.col("uid"))).groupBy("uid").agg(F.avg("probability").alias("probability"))
    per_uid = per_uid.withColumn("user_id", integer_value(F.col("uid")))
    per_user = usable_actions(t.action_lines()).groupBy("user_id").agg(F.count(F.lit(1)).alias("actions"))
    joined = per_uid.join(per_user, "user_id", "left")
    return joined.select("uid", "probability", F.coalesce("actions", F.lit(0)).cast("bigint").alias("actions"))


REPORT_SCHEMA = "threshold double, tp bigint, fn bigint, fp bigint, tn bigint, precision double, recall double"


def _report_of(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).option("header", True).csv(f"{out}/target/report")


def run_logistic_plain_report(spark, d):
    """The plain job's threshold report (labels truncated toward zero)."""
    out = run_folder(spark, "logistic_plain_report")
    logistic_plain_job(spark, *_labelled_inputs(d), out)
    return _report_of(spark, out)


def run_logistic_l2_report(spark, d):
    """The L2 job's threshold report (exact labels)."""
    out = run_folder(spark, "logistic_l2_report")
    logistic_l2_job(spark, *_labelled_inputs(d), out)
    return _report_of(spark, out)


def run_boosted_trees_report(spark, d):
    """The boosted-tree job's threshold report (exact labels)."""
    out = run_folder(spark, "boosted_trees_report")
    boosted_trees_job(spark, *_labelled_inputs(d), out)
    return _report_of(spark, out)
