"""Batch scoring with a logistic model of known weights, and its evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.operators.evaluation import auc, ks, score_bands, threshold_report
from jobtrail.plans.labelled import FEATURES, example_rows
from jobtrail.sources.tables import Tables

# The known scoring model: intercept, then the weights of feature1..feature9.
FIXED_INTERCEPT = -1.0
FIXED_WEIGHTS = [0.8, 0.05, 0.01, -0.45, 0.9, 0.35, 0.01, 0.5, -0.01]


def logistic_probability(features: list[Column], weights: list[float], intercept: float) -> Column:
    """1 / (1 + exp(-(b + w.x))) as one SQL expression; NaN stays NaN."""
    z = F.lit(float(intercept))
    for x, w in zip(features, weights):
        z = z + F.lit(float(w)) * x
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def class_of(probability: Column) -> Column:
    """1.0 when probability > 0.5, else 0.0 (NaN gives 0.0)."""
    return F.when(~F.isnan(probability) & (probability > 0.5), F.lit(1.0)).otherwise(F.lit(0.0))


def score_fixed_logistic(test: DataFrame, weights: list[float] | None = None, intercept: float | None = None) -> DataFrame:
    """uid, label, class and probability of each test example under a known logistic model."""
    ex = example_rows(test)
    p = logistic_probability([F.col(c) for c in FEATURES], weights or FIXED_WEIGHTS,
                             FIXED_INTERCEPT if intercept is None else intercept)
    scored = ex.select("uid", "label", p.alias("probability"))
    return scored.select("uid", "label", class_of(F.col("probability")).alias("prediction"), "probability")


def _scored(spark, d: str) -> DataFrame:
    return score_fixed_logistic(Tables(spark, d).test_lines())


def run_score_fixed_logistic(spark, d):
    return _scored(spark, d)


def run_fixed_model_threshold_report(spark, d):
    return threshold_report(_scored(spark, d), "probability")


def run_fixed_model_score_bands(spark, d):
    return score_bands(_scored(spark, d), "probability")


def run_fixed_model_ks(spark, d):
    return ks(_scored(spark, d), "probability")


def run_fixed_model_auc(spark, d):
    return auc(_scored(spark, d), "probability")


# DuckDB statements of the fixed-model reports over the raw test lines.
_NUM = r"(?i)^ *([+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan) *$"


def _duck_num(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '{_NUM}') THEN TRY_CAST(trim({x}, ' ') AS DOUBLE) ELSE 0.0 END"
    )


def _duck_z() -> str:
    terms = [f"{FIXED_INTERCEPT}"] + [f"({w}) * {_duck_num(f'f[{i + 3}]')}" for i, w in enumerate(FIXED_WEIGHTS)]
    return " + ".join(terms)


FIXED_SCORES_DUCKDB = (
    "WITH ex AS (SELECT f[1] AS uid, " + _duck_num("f[2]") + " AS label, 1.0 / (1.0 + exp(-(" + _duck_z() + ")))"
    " AS probability FROM (SELECT string_split(value, chr(9)) AS f FROM test_lines) WHERE len(f) >= 11)\n"
)
SCORE_FIXED_LOGISTIC_DUCKDB = FIXED_SCORES_DUCKDB + (
    "SELECT uid, label, CASE WHEN NOT isnan(probability) AND probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction,"
    " probability FROM ex"
)
FIXED_MODEL_THRESHOLD_REPORT_DUCKDB = FIXED_SCORES_DUCKDB + (
    ", t AS (SELECT CAST(i AS DOUBLE) / 10 AS threshold FROM range(10) r(i)),"
    " c AS (SELECT threshold,"
    " count(*) FILTER (WHERE label = 1.0 AND probability > threshold AND NOT isnan(probability)) AS tp,"
    " count(*) FILTER (WHERE label = 1.0) AS P,"
    " count(*) FILTER (WHERE label = 0.0 AND probability > threshold AND NOT isnan(probability)) AS fp,"
    " count(*) FILTER (WHERE label = 0.0) AS N FROM t LEFT JOIN ex ON true GROUP BY threshold)"
    " SELECT threshold, tp, P - tp AS fn, fp, N - fp AS tn, tp / nullif(tp + fp, 0) AS precision,"
    " tp / nullif(P, 0) AS recall FROM c"
)
FIXED_MODEL_SCORE_BANDS_DUCKDB = FIXED_SCORES_DUCKDB + (
    "SELECT CAST(least(floor(probability * 10), 9) AS INTEGER) AS band, count(*) AS rows,"
    " count(*) FILTER (WHERE label = 1.0) AS positives, avg(probability) AS mean_probability,"
    " count(*) FILTER (WHERE label = 1.0) / count(*) AS positive_rate"
    " FROM ex WHERE label IN (0.0, 1.0) AND NOT isnan(probability) GROUP BY 1"
)
FIXED_MODEL_AUC_DUCKDB = FIXED_SCORES_DUCKDB + (
    ", k AS (SELECT * FROM ex WHERE label IN (0.0, 1.0) AND NOT isnan(probability)),"
    " s AS (SELECT probability, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg"
    " FROM k GROUP BY 1),"
    " c AS (SELECT *, sum(pos) OVER (ORDER BY probability DESC ROWS UNBOUNDED PRECEDING) - pos AS above FROM s)"
    " SELECT sum(neg * (above + pos / 2.0)) / nullif(sum(pos) * sum(neg), 0) AS auc,"
    " CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives FROM c"
)
FIXED_MODEL_KS_DUCKDB = FIXED_SCORES_DUCKDB + (
    ", k AS (SELECT * FROM ex WHERE label IN (0.0, 1.0) AND NOT isnan(probability)),"
    " s AS (SELECT probability, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg"
    " FROM k GROUP BY 1),"
    " c AS (SELECT probability, sum(pos) OVER (ORDER BY probability DESC ROWS UNBOUNDED PRECEDING) AS gp,"
    " sum(neg) OVER (ORDER BY probability DESC ROWS UNBOUNDED PRECEDING) AS gn FROM s),"
    " g AS (SELECT probability, gp / (SELECT sum(pos) FROM s) - gn / (SELECT sum(neg) FROM s) AS gap FROM c)"
    " SELECT max(gap) AS ks, arg_min(probability, (-gap, probability)) AS at_score FROM g"
)
