"""Labelled example lines: parsing, profiles and audits before training.

An example line is tab-separated: 0 uid (text), 1 label, 2-10 feature1..feature9.
Numbers are read with the numeric-text rule; any other text reads as 0.0, so a
header line becomes an all-zero example. Lines with fewer than 11 fields are
not examples and are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.functions.text import field, field_count, fields_of, is_numeric_text, numeric_value, raw_field
from jobtrail.operators.evaluation import class_counts, cumulative_counts
from jobtrail.operators.records import not_numeric_count
from jobtrail.session import shared_root
from jobtrail.sources.tables import Tables

FEATURES = [f"feature{i}" for i in range(1, 10)]
EXAMPLE_COLUMNS = ["uid", "label", *FEATURES]
MIN_EXAMPLE_FIELDS = 11
HEADER_UID = "uid"


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", fields_of(F.col("value")))


def example_rows(lines: DataFrame, source: str | None = None) -> DataFrame:
    """Typed examples of lines with at least 11 fields; fields after 10 are ignored."""
    v = F.col("value")
    wide = lines.where(field_count(v) >= MIN_EXAMPLE_FIELDS)
    cols = [raw_field(v, 0).alias("uid"), numeric_value(raw_field(v, 1)).alias("label")]
    cols += [numeric_value(raw_field(v, i + 2)).alias(name) for i, name in enumerate(FEATURES)]
    if source is not None:
        cols = [F.lit(source).alias("source"), *cols]
    return wide.select(*cols)


def feature_table(lines: DataFrame) -> DataFrame:
    """uid, label and feature1..feature9 of lines with at least 11 fields."""
    return example_rows(lines)


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than 11 fields, which are not examples."""
    return lines.where(field_count(F.col("value")) < MIN_EXAMPLE_FIELDS)


def parse_labelled_lines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Typed examples of both tables, tagged with their source."""
    return example_rows(train, "train").unionByName(example_rows(test, "test"))


def training_examples(train: DataFrame) -> DataFrame:
    """Examples fit to train on: label exactly 0.0 or 1.0 and every feature finite.

    Rows are packed and unpacked before the checks. Otherwise Spark would move
    the checks below the parsing and parse each field again for every check.
    """
    ex = example_rows(train).select(F.inline(F.array(F.struct(*EXAMPLE_COLUMNS))))
    ok = F.col("label").isin(0.0, 1.0)
    for c in FEATURES:
        ok = ok & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return ex.where(ok)


def labelled_vectors(lines: DataFrame) -> DataFrame:
    """uid, label and every remaining field as a list of doubles, for any width."""
    split = _split(lines.where(field_count(F.col("value")) >= 3))
    f = F.col("_f")
    rest = F.slice(f, 3, F.size(f) - 2)
    return split.select(
        field(f, 0).alias("uid"),
        numeric_value(field(f, 1)).alias("label"),
        F.transform(rest, lambda x: numeric_value(x)).alias("features"),
    )


def _feature_cells(lines: DataFrame, source: str) -> DataFrame:
    """One row per (example, feature) with the raw text and the parsed value."""
    v = F.col("value")
    wide = lines.where(field_count(v) >= MIN_EXAMPLE_FIELDS)
    cells = F.array(*[
        F.struct(F.lit(name).alias("feature"), raw_field(v, i + 2).alias("text")) for i, name in enumerate(FEATURES)
    ])
    exploded = wide.select(F.lit(source).alias("source"), numeric_value(raw_field(v, 1)).alias("label"),
                           F.inline(cells))
    return exploded.withColumn("x", numeric_value(F.col("text")))


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def feature_profile(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per (source, feature): rows, unparsable fields, NaNs, infinities and finite-value statistics."""
    cells = _feature_cells(train, "train").unionByName(_feature_cells(test, "test"))
    x = F.col("x")
    fin = F.when(_finite(x), x)
    return cells.groupBy("source", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_numeric_text(F.col("text"))).alias("unparsed"),
        F.count_if(F.isnan(x)).alias("nans"),
        F.count_if(~F.isnan(x) & (F.abs(x) == F.lit(float("inf")))).alias("infinities"),
        F.avg(fin).alias("mean"),
        F.stddev_samp(fin).alias("stddev"),
        F.min(fin).alias("min"),
        F.max(fin).alias("max"),
    )


def feature_label_correlation(train: DataFrame) -> DataFrame:
    """Per feature: rows with a finite value, Pearson correlation with the label, class means.

    Only rows labelled exactly 0 or 1 count; a constant column gives NULL.
    """
    cells = _feature_cells(train, "train").where(F.col("label").isin(0.0, 1.0) & _finite(F.col("x")))
    corr = F.corr("x", "label")
    return cells.groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(~F.isnan(corr), corr).alias("correlation"),
        F.avg(F.when(F.col("label") == 1.0, F.col("x"))).alias("positive_mean"),
        F.avg(F.when(F.col("label") == 0.0, F.col("x"))).alias("negative_mean"),
    )


def feature_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """How far each feature's distribution differs between two tables: feature, train_values, test_values, ks.

    ``ks`` is the largest difference between the shares of values at or below
    any number; NULL if a table has no values. NaN values are left out. Both
    tables are read once, into counts per distinct value.
    """
    shared_root(train.sparkSession)
    cells = _feature_cells(train, "train").unionByName(_feature_cells(test, "test")).where(~F.isnan("x"))
    is_train = F.col("source") == "train"
    counts = cells.groupBy("feature", F.col("x").alias("score")).agg(F.count_if(is_train).alias("pos"), F.count_if(~is_train).alias("neg")).checkpoint()
    found = []
    for name in FEATURES:
        sums = cumulative_counts(counts.where(F.col("feature") == name).select("score", "pos", "neg"))
        gap = F.abs(F.try_divide("cum_pos", "P") - F.try_divide("cum_neg", "N"))
        row = sums.agg(F.max("P"), F.max("N"), F.max(gap)).first()
        found.append((name, row[0] or 0, row[1] or 0, row[2]))
    return train.sparkSession.createDataFrame(found, "feature string, train_values bigint, test_values bigint, ks double")


def approx_feature_quantiles(
    train: DataFrame, quantiles: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per-feature quantiles of the non-NaN values from mergeable sketches."""
    cells = _feature_cells(train, "train").where(~F.isnan("x"))
    qs = cells.groupBy("feature").agg(F.percentile_approx("x", list(quantiles), accuracy).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in quantiles])
    return qs.select("feature", F.posexplode("v").alias("i", "value")).select(
        "feature", F.element_at(qarr, F.col("i") + 1).alias("quantile"), "value"
    )


def labelled_line_audit(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per (source, file): lines, headers, short and wide lines, bad labels, coerced fields."""
    def audit(lines: DataFrame, source: str) -> DataFrame:
        v = F.col("value")
        n = field_count(v)
        label = numeric_value(F.when(n >= 2, raw_field(v, 1)))
        coerced = F.when(n >= MIN_EXAMPLE_FIELDS, not_numeric_count([raw_field(v, i) for i in range(2, 11)])).otherwise(0)
        return lines.groupBy(F.lit(source).alias("source"), "file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(raw_field(v, 0) == HEADER_UID).alias("header_lines"),
            F.count_if(n < MIN_EXAMPLE_FIELDS).alias("short_lines"),
            F.count_if(n > MIN_EXAMPLE_FIELDS).alias("wide_lines"),
            F.count_if(~label.isin(0.0, 1.0) | F.isnan(label)).alias("bad_labels"),
            F.sum(coerced).cast("bigint").alias("coerced_fields"),
        )

    return audit(train, "train").unionByName(audit(test, "test"))


def _uids(lines: DataFrame) -> DataFrame:
    uid = raw_field(F.col("value"), 0)
    return lines.select(uid.alias("uid")).where(F.col("uid") != HEADER_UID)


def train_test_uid_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """uids present in both tables (exact text), with their row counts in each."""
    a = _uids(train).groupBy("uid").agg(F.count(F.lit(1)).alias("train_lines"))
    b = _uids(test).groupBy("uid").agg(F.count(F.lit(1)).alias("test_lines"))
    return a.join(b, "uid", "inner")


def conflicting_training_uids(train: DataFrame) -> DataFrame:
    """Training uids with two or more distinct lines, and whether their labels disagree."""
    v = F.col("value")
    label = numeric_value(F.when(field_count(v) >= 2, raw_field(v, 1)))
    rows = train.select(raw_field(v, 0).alias("uid"), "value", label.alias("label"))
    rows = rows.where(F.col("uid") != HEADER_UID)
    per_uid = rows.groupBy("uid").agg(
        F.count_distinct("value").alias("versions"), F.count_distinct("label").alias("labels")
    )
    return per_uid.where(F.col("versions") >= 2).withColumn("conflicting", F.col("labels") > 1)


def run_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feature_drift(t.train_lines(), t.test_lines())


def run_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class totals of the training and the test examples under both label rules."""
    tables = Tables(spark, tables_dir)
    parts = [class_counts(example_rows(lines)).select(F.lit(source).alias("source"), "*")
             for source, lines in (("train", tables.train_lines()), ("test", tables.test_lines()))]
    return parts[0].unionByName(parts[1])


def run_parse_labelled_lines(spark, d: str, out: str | None = None) -> DataFrame:
    """Typed examples of both tables; short lines are written to ``out/short_lines``
    and counted per source in ``out/short_line_counts``."""
    from jobtrail.session import run_folder

    t = Tables(spark, d)
    out = out or run_folder(spark, "parse_labelled_lines")
    short = short_lines(t.train_lines()).withColumn("source", F.lit("train")).unionByName(
        short_lines(t.test_lines()).withColumn("source", F.lit("test"))
    )
    short.write.mode("overwrite").parquet(f"{out}/short_lines")
    counts = spark.read.parquet(f"{out}/short_lines").groupBy("source").agg(F.count(F.lit(1)).alias("lines"))
    counts.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/short_line_counts")
    return parse_labelled_lines(t.train_lines(), t.test_lines())


def run_labelled_vectors(spark, d):
    return labelled_vectors(Tables(spark, d).train_lines())


def run_feature_profile(spark, d):
    t = Tables(spark, d)
    return feature_profile(t.train_lines(), t.test_lines())


def run_feature_label_correlation(spark, d):
    return feature_label_correlation(Tables(spark, d).train_lines())


def run_approx_feature_quantiles(spark, d):
    return approx_feature_quantiles(Tables(spark, d).train_lines())


def run_labelled_line_audit(spark, d):
    t = Tables(spark, d)
    return labelled_line_audit(t.train_lines(), t.test_lines())


def run_train_test_uid_overlap(spark, d):
    t = Tables(spark, d)
    return train_test_uid_overlap(t.train_lines(), t.test_lines())


def run_conflicting_training_uids(spark, d):
    return conflicting_training_uids(Tables(spark, d).train_lines())


# DuckDB statements over the raw labelled tables.
_DUCK_NUM = r"(?i)^ *([+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan) *$"


def _duck_num(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_DUCK_NUM}') THEN TRY_CAST(trim({x}, ' ') AS DOUBLE) ELSE 0.0 END"


def _duck_examples(table: str, source: str) -> str:
    feats = ", ".join(f"{_duck_num(f'f[{i + 3}]')} AS {name}" for i, name in enumerate(FEATURES))
    return (
        f"SELECT '{source}' AS source, f[1] AS uid, {_duck_num('f[2]')} AS label, {feats}"
        f" FROM (SELECT string_split(value, chr(9)) AS f FROM {table}) WHERE len(f) >= 11"
    )


PARSE_LABELLED_LINES_DUCKDB = _duck_examples("train_lines", "train") + " UNION ALL " + _duck_examples("test_lines", "test")


def _duck_audit(table: str, source: str) -> str:
    coerced = " + ".join(
        f"CASE WHEN regexp_matches(f[{i}], '{_DUCK_NUM}') THEN 0 ELSE 1 END" for i in range(3, 12)
    )
    label = f"CASE WHEN len(f) >= 2 THEN {_duck_num('f[2]')} ELSE 0.0 END"
    return (
        f"SELECT '{source}' AS source, file_name, count(*) AS lines,"
        " count(*) FILTER (WHERE f[1] = 'uid') AS header_lines,"
        " count(*) FILTER (WHERE len(f) < 11) AS short_lines, count(*) FILTER (WHERE len(f) > 11) AS wide_lines,"
        f" count(*) FILTER (WHERE isnan({label}) OR {label} NOT IN (0.0, 1.0)) AS bad_labels,"
        f" CAST(coalesce(sum(CASE WHEN len(f) >= 11 THEN {coerced} ELSE 0 END), 0) AS BIGINT) AS coerced_fields"
        f" FROM (SELECT file_name, string_split(value, chr(9)) AS f FROM {table}) GROUP BY file_name"
    )


LABELLED_LINE_AUDIT_DUCKDB = _duck_audit("train_lines", "train") + " UNION ALL " + _duck_audit("test_lines", "test")

TRAIN_TEST_UID_OVERLAP_DUCKDB = (
    "WITH a AS (SELECT string_split(value, chr(9))[1] AS uid, count(*) AS train_lines FROM train_lines GROUP BY 1),"
    " b AS (SELECT string_split(value, chr(9))[1] AS uid, count(*) AS test_lines FROM test_lines GROUP BY 1)"
    " SELECT uid, train_lines, test_lines FROM a JOIN b USING (uid) WHERE uid <> 'uid'"
)
CONFLICTING_TRAINING_UIDS_DUCKDB = (
    "SELECT uid, count(DISTINCT value) AS versions, count(DISTINCT label) AS labels,"
    " count(DISTINCT label) > 1 AS conflicting FROM ("
    " SELECT f[1] AS uid, value, CASE WHEN len(f) >= 2 THEN " + _duck_num("f[2]") + " ELSE 0.0 END AS label"
    " FROM (SELECT value, string_split(value, chr(9)) AS f FROM train_lines)) WHERE uid <> 'uid'"
    " GROUP BY uid HAVING count(DISTINCT value) >= 2"
)
