"""Text-file inputs and the file sinks."""

from jobtrail.plans import models


def _as_text(spark, parquet_path, folder):
    spark.read.parquet(parquet_path).select("value").write.text(folder)
    return folder


def test_plain_job_reads_text_files(spark, sf0001, tmp_path):
    train = _as_text(spark, f"{sf0001}/train_lines.parquet", str(tmp_path / "train"))
    test = _as_text(spark, f"{sf0001}/test_lines.parquet", str(tmp_path / "test"))
    scores = models.logistic_plain_job(spark, train, test, str(tmp_path / "out"))
    assert scores.count() > 0 and scores.columns == ["uid", "label", "probability"]
