"""Corpus stages on odd rows, and reading work that is spread over tasks; all rows are made up for the tests."""

import os
import random
from array import array
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from jobtrail.llm import language, source_mix, token_records, warc
from jobtrail.session import run_folder

CLASHING = ["copies", "col", "score", "lang_pred", "text_key", "leaked_key", "row", "class_id", "row_key"]


def prose(pick, n):
    return " ".join(pick.choice(["the", "house", "stands", "by", "a", "river", "and", "trees", "grow", "near", "walls", "of", "stone"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(1)
    rows = [(k, prose(pick, pick.randint(20, 80)), "en", pick.choice(["a", "b", None]), 1) for k in range(60)]
    rows += [(60, None, "en", "a", 1), (61, "", None, None, None), (62, "½ ² 7", "en", "a", 1), rows[0], (63, rows[1][1], "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({name: F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                             for name in CLASHING})


def test_columns_of_any_name_pass_all_stages(spark, docs, tmp_path):
    spark.createDataFrame([("q1", "none of the documents asks which planet of the many has the longest day of all")],
                          "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
        assert after.select([(F.col(c) == F.concat(F.lit(f"{c} of "), "doc_id")).alias(c) for c in CLASHING]).distinct().collect() == [
            tuple([True] * len(CLASHING))], name
        docs = after.cache()
        assert not {60, 61, 62} & {r.doc_id for r in docs.collect()}
    records = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert Counter(r.doc_id for r in records.collect()) == Counter(r.doc_id for r in docs.collect())


def test_mix_of_texts_without_words_ends(spark):
    blank = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, " \n", None)], "doc_id long, text string, source string")
    assert {tuple(r) for r in source_mix.mix_sources(blank).select("doc_id", "size", "target", "copies").collect()} == {
        (1, 0, 0.0, 0), (2, 0, 0.0, 0), (3, 0, 0.0, 0)}
    assert source_mix.take_mix(blank).count() == 0


def test_signs_that_are_no_letters_have_no_language(spark):
    known = spark.createDataFrame([(k, f"the house number {k}", "en") for k in range(5)], "doc_id long, text string, lang string")
    model = language.fit_language_model(known)
    asked = spark.createDataFrame([(1, "½"), (2, "² ①"), (3, "½ a"), (4, "_ 12"), (5, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict_language(asked, model).collect()} == {
        1: "und", 2: "und", 3: "en", 4: "und", 5: "und"}


def test_language_stage_hands_on_columns_that_only_spark_can_hold(spark):
    known = spark.createDataFrame([(k, f"the house number {k}", "en") for k in range(5)], "doc_id long, text string, lang string")
    model = language.fit_language_model(known)
    docs = known.unionByName(spark.createDataFrame([(5, None, "en"), (6, "12", "en")], known.schema)).withColumn(
        "kept_for", F.expr("make_interval(0, 0, 0, int(doc_id))"))
    kept = language.in_known_language(docs, model)
    assert {(r.doc_id, r.days) for r in kept.select("doc_id", F.col("kept_for").cast("string").alias("days")).collect()} == {
        (0, "0 seconds"), *[(k, f"{k} days") for k in range(1, 5)]}


def tasks_with_rows(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a.example/"), "id").alias("url"),
                                    F.concat_ws(" ", *[F.sha2(F.concat(F.lit(str(k)), F.col("id").cast("string")), 512) for k in range(6)]).alias("html"))
    archives = warc.write_warc(pages, run_folder(spark, "archives"))
    records = warc.read_warc(archives, range_bytes=20_000)
    assert records.count() == 400 and tasks_with_rows(records) > 3


def test_records_are_read_by_several_tasks_and_keep_special_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_records, "TASK_BYTES", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [f"text {k} <|endoftext|> goes  on<|endoftext|>" if k % 3 else f"plain {k}" for k in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    records = token_records.read_token_records(token_records.write_token_records(docs, run_folder(spark, "records"), path))
    own = Tokenizer.from_file(path)
    want = {k: array("I", own.encode(text, add_special_tokens=False).ids + [0]).tobytes() for k, text in enumerate(texts)}
    assert {r.doc_id: bytes(r.ids) for r in records.collect()} == want and tasks_with_rows(records) > 3


def test_record_ids_widen_again():
    ids = array("I", [0, 7, 50_256]).tobytes()
    for width in (2, 4):
        record = token_records.frame(5, ids, width)
        assert token_records.unframe(record) == (5, ids) and len(record) == 32 + 3 * width
