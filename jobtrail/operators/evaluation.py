"""Evaluation of binary scores: confusion counts at thresholds, AUC, KS, bands.

Counts at every threshold come from one aggregate over the scored rows. Rank
statistics (AUC, KS) need cumulative class counts in score order; they are
computed on the distinct scores with a two-level prefix sum (within score
ranges, then across ranges), so no single task ever sorts the whole input.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.operators.records import label_flags
from jobtrail.session import shared_root

DEFAULT_THRESHOLDS = [i / 10 for i in range(10)]


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Positives, negatives and other rows under both label rules, from one scan.

    The rule ``exact`` takes labels as they are, ``truncate`` cuts them toward
    zero first. Always two rows.
    """
    counts, rows = [], []
    for rule in ("exact", "truncate"):
        pos, neg = label_flags(F.col(label), rule)
        counts.append(F.struct(F.lit(rule).alias("rule"), F.count_if(pos).alias("positives"), F.count_if(neg).alias("negatives"),
                               F.count_if(~pos & ~neg).alias("others")).alias(rule))
        rows.append(F.col(rule))
    return df.agg(*counts).select(F.inline(F.array(*rows)))


def threshold_confusion(
    df: DataFrame, score: str, label: str = "label", thresholds: list[float] | None = None, label_mode: str = "exact"
) -> DataFrame:
    """tp, fn, fp, tn at each threshold from a single aggregate over ``df``.

    tp and fp count positives and negatives scoring strictly above the
    threshold (NaN and NULL never do); fn = P - tp and tn = N - fp. Empty input
    still gives one row per threshold.
    """
    thresholds = thresholds if thresholds is not None else DEFAULT_THRESHOLDS
    pos, neg = label_flags(F.col(label), label_mode)
    s = F.col(score)
    valid = s.isNotNull() & ~F.isnan(s)
    aggs = [F.count_if(pos).alias("P"), F.count_if(neg).alias("N")]
    for i, t in enumerate(thresholds):
        above = valid & (s > F.lit(float(t)))
        aggs += [F.count_if(pos & above).alias(f"tp{i}"), F.count_if(neg & above).alias(f"fp{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"tp{i}").alias("tp"),
            (F.col("P") - F.col(f"tp{i}")).alias("fn"),
            F.col(f"fp{i}").alias("fp"),
            (F.col("N") - F.col(f"fp{i}")).alias("tn"),
        )
        for i, t in enumerate(thresholds)
    ])
    return one.select(F.inline(rows), F.col("P"))


def precision_recall(confusion: DataFrame) -> DataFrame:
    """Add precision = tp / (tp + fp) and recall = tp / P, NULL on zero division."""
    tp = F.col("tp").cast("double")
    return confusion.select(
        "threshold", "tp", "fn", "fp", "tn",
        F.try_divide(tp, F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(tp, F.col("tp") + F.col("fn")).alias("recall"),
    )


def threshold_report(
    df: DataFrame, score: str, label: str = "label", thresholds: list[float] | None = None, label_mode: str = "exact"
) -> DataFrame:
    """Confusion counts, precision and recall at each threshold, in one pass."""
    return precision_recall(threshold_confusion(df, score, label, thresholds, label_mode))


def log_loss(margin: Column, label: Column) -> Column:
    """-ln of the probability that a logistic model of this ``margin`` gives to a label of 0 or 1."""
    toward = margin * (2 * label - 1)
    return F.greatest(-toward, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def score_class_counts(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Positives and negatives per distinct non-NaN score (exact labels 1 and 0)."""
    pos, neg = label_flags(F.col(label), "exact")
    s = F.col(score)
    kept = df.where((pos | neg) & s.isNotNull() & ~F.isnan(s))
    return kept.groupBy(s.alias("score")).agg(F.count_if(pos).alias("pos"), F.count_if(neg).alias("neg"))


def _reduced_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """Per-score counts written once to the shared checkpoint folder.

    Rank statistics read them twice (range cuts, then sums); the checkpoint
    scores the input a single time and cuts the lineage.
    """
    shared_root(df.sparkSession)
    return score_class_counts(df, score, label).checkpoint(eager=True)


def cumulative_counts(counts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add inclusive running sums cum_pos, cum_neg in ascending score order,
    and the class totals P and N.

    Distinct scores are cut into about ``ranges`` score ranges (by default one
    for every 100,000 distinct scores, at most 10,000) at approximate
    quantiles; running sums are taken within each range, and each range is
    offset by the totals of the ranges below it. The offsets table has one
    row per range, so broadcasting it is bounded by ``ranges``.
    """
    if ranges is None:
        ranges = min(10_000, counts.count() // 100_000 + 1)
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(counts.approxQuantile("score", probs, 0.001))) if ranges > 1 else []
    inner = [c for c in cuts if c not in (float("-inf"), float("inf"))] or [0.0]
    splits = [float("-inf"), *inner, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="_range").transform(counts)
    totals = bucketed.groupBy("_range").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    below = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_rp").over(below), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_rn").over(below), F.lit(0)).alias("_on"),
        F.sum("_rp").over(whole).alias("P"),
        F.sum("_rn").over(whole).alias("N"),
    )
    w = Window.partitionBy("_range").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = bucketed.withColumn("_cp", F.sum("pos").over(w)).withColumn("_cn", F.sum("neg").over(w))
    joined = within.join(F.broadcast(offsets), "_range")
    return joined.select(
        "score", "pos", "neg",
        (F.col("_cp") + F.col("_op")).alias("cum_pos"),
        (F.col("_cn") + F.col("_on")).alias("cum_neg"),
        "P", "N",
    )


def auc(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Exact ROC AUC with ties counting one half, and the class counts used.

    Each distinct score s contributes neg(s) * (positives above s + pos(s) / 2);
    summed, that is P*N - sum(neg * cum_pos) + sum(neg * pos) / 2, one
    aggregate over the distinct scores.
    """
    cum = cumulative_counts(_reduced_counts(df, score, label))

    def d(c: str):
        return F.col(c).cast("double")

    agg = cum.agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(d("neg") * d("cum_pos")).alias("_a"), F.sum(d("neg") * d("pos")).alias("_b"),
    )
    pn = d("P") * d("N")
    value = (pn - F.col("_a") + F.col("_b") / 2.0) / pn
    return agg.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), value).alias("auc"),
        F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def ks(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Largest gap between the positive and negative shares scoring at least s.

    ``at_score`` is the smallest score reaching the gap. With an empty class
    the gap is 0 and ``at_score`` is the smallest score.
    """
    cum = cumulative_counts(_reduced_counts(df, score, label))
    P, N = F.col("P"), F.col("N")
    ge_pos = (P - F.col("cum_pos") + F.col("pos")).cast("double")
    ge_neg = (N - F.col("cum_neg") + F.col("neg")).cast("double")
    gap = F.when((P > 0) & (N > 0), ge_pos / P - ge_neg / N).otherwise(F.lit(0.0))
    best = cum.withColumn("_gap", gap).agg(
        F.max("_gap").alias("ks"),
        F.min_by("score", F.struct(-F.col("_gap"), F.col("score"))).alias("at_score"),
    )
    return best.select(F.coalesce(F.col("ks"), F.lit(0.0)).alias("ks"), "at_score")


def score_bands(df: DataFrame, score: str, label: str = "label", bands: int = 10) -> DataFrame:
    """Rows, positives, mean score and positive rate per score band floor(bands * s).

    A score of exactly 1.0 falls in the top band.
    """
    pos, neg = label_flags(F.col(label), "exact")
    s = F.col(score)
    kept = df.where((pos | neg) & s.isNotNull() & ~F.isnan(s))
    band = F.least(F.floor(s * bands), F.lit(bands - 1)).cast("int")
    return kept.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pos).alias("positives"),
        F.avg(s).alias("mean_probability"),
    ).withColumn("positive_rate", F.col("positives") / F.col("rows"))
