"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

Besides a weight per feature, the model gives each one a short vector, and the
product of two vectors is the weight of that pair of features. All pairs are
summed in linear time as half of (square of the sum - sum of the squares),
which is how ``pyspark.ml`` scores its factorisation machines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.storage import saved

STRUCTURE = [
    "log_words", "word_length", "distinct_share", "repeated_share", "symbol_share", "upper_share", "digit_share", "line_words", "log_bytes",
]


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.when(whole > 0, whole), F.lit(0.0)).cast("double")


def _described(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Words of each text and numbers that describe its structure, all between 0 and about 1."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select(*keep, text.alias("text"), F.array_remove(F.split(F.lower(text), r"\s+"), "").alias("words"))
    chars, n = F.length("text"), F.size("words")
    kept = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    return words.select(
        *keep, "words",
        (F.log1p(n) / 10).alias("log_words"),
        (_share(chars, n) / 20).alias("word_length"),
        _share(F.size(F.array_distinct("words")), n).alias("distinct_share"),
        _share(F.size(F.filter("words", lambda word, k: word == F.get("words", k - 1))), n).alias("repeated_share"),
        _share(kept(r"[\p{L}\p{N}\s]+"), chars).alias("symbol_share"),
        _share(kept(r"[^\p{Lu}]+"), chars).alias("upper_share"),
        _share(kept(r"[^\p{N}]+"), chars).alias("digit_share"),
        (F.log1p(_share(n, F.size(F.split("text", "\n")))) / 10).alias("line_words"),
        (F.log1p(F.octet_length("text")) / 20).alias("log_bytes"),
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 3_000, buckets: int = 1_024, factors: int = 4,
                      rounds: int = 60) -> PipelineModel | None:
    """Learn ``quality`` (0 or 1) of ``labels`` from the texts of ``docs`` with the same doc_id.

    Of each quality with more than ``max_rows`` labels a repeatable random sample
    of about that many is used, so a rare one is learned too; ``score_quality``
    makes up for the changed proportion. Labels other than 0 and 1 and documents without a doc_id are
    left out. Without examples of both classes there is no model.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = {row.quality: min(1.0, max_rows / row["count"]) for row in usable.groupBy("quality").count().collect()}
    if len(share) < 2:
        return None
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.when(F.col("quality") == 1, share[1]).otherwise(share[0]) * 1_000_000)
    # bounded by max_rows for each quality, so the documents stay where they are
    joined = docs.join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("double").alias("label"))
    train = saved(_described(joined, ["label"]), "quality-examples")
    if train.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=buckets),
        Normalizer(inputCol="counts", outputCol="hashed"),
        VectorAssembler(inputCols=["hashed", *STRUCTURE], outputCol="features"),
        FMClassifier(featuresCol="features", labelCol="label", factorSize=factors, maxIter=rounds, stepSize=0.1, regParam=1e-4,
                     initStd=0.05, seed=7),
        SQLTransformer(statement=f"SELECT *, {share[0] / share[1]!r}D AS odds FROM __THIS__"),
    ]).fit(train)


def score_quality(docs: DataFrame, model: PipelineModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability that quality is 1, from the whole text.

    Null and empty texts are scored as a text without words. Without a model
    every score is 0.5. Repeated rows get the same score.
    """
    if model is None:
        return docs.select(*keep, F.lit(0.5).alias("score"))
    named = [F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep)]
    rows = _described(docs.select(*named, "text"), [f"kept_{k}" for k in range(len(keep))])
    # good texts count as often as all their labels do, not only those in the sample
    chance = vector_to_array("probability")
    scored = model.transform(rows).withColumn("score", chance[1] * F.col("odds") / (chance[1] * F.col("odds") + chance[0]))
    return scored.select(*[F.col(f"kept_{k}").alias(c) for k, c in enumerate(keep)], "score")


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit_quality_model(docs, labels.where(fold != 2))
    scored = score_quality(docs.withColumn("held_out", F.coalesce(fold == 2, F.lit(False))), model, ("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
