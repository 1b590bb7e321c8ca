"""Language identification by known words, backing off to character n-grams.

The model holds, per language, how often common words and character n-grams
occur. A known word adds its log frequency in each language. An unseen word is
judged by its longest n-grams that are known: of four characters, else three,
two or one. The language with the highest total wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
LONGEST = 4
_LETTERS = re.compile(r"[^\W\d_]+").findall


@dataclass
class LanguageModel:
    """Log frequencies by language; ``rows`` maps a word or (length, n-gram) to its row."""

    languages: list[str]
    rows: dict
    table: np.ndarray

    def of_word(self, word: str) -> np.ndarray:
        """Log frequency of one word in each language."""
        row = self.rows.get(word)
        if row is not None:
            return self.table[row]
        marked = f"<{word}>"
        for n in range(min(LONGEST, len(marked)), 0, -1):
            found = [r for k in range(len(marked) - n + 1) if (r := self.rows.get((n, marked[k:k + n]))) is not None]
            if found:
                return self.table[found].sum(axis=0) / len(found)
        return np.zeros(len(self.languages), np.float32)


def fit_language_model(labelled: DataFrame, max_rows: int = 3_000, words: int = 20_000, ngrams: int = 20_000) -> LanguageModel:
    """Learn from the columns text and lang; rows that lack either are left out.

    Of a language with more than ``max_rows`` rows a repeatable random sample of
    about that many is used, so rare languages are learned however large the
    others are. The model keeps the most frequent ``words`` words and, of each
    length, ``ngrams`` n-grams per language (ties: smallest first), so its size
    doesn't grow with the corpus.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    shares = known.groupBy("lang").agg((max_rows / F.count(F.lit(1))).alias("share"))
    sample = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    word = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("piece")).where("piece != ''")
    counted = word.groupBy("lang", "piece").agg(F.count(F.lit(1)).alias("n"))
    marked = F.concat(F.lit("<"), "piece", F.lit(">"))
    lengths = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length(marked))))
    starts = F.explode(F.sequence(F.lit(1), F.length("marked") - F.col("length") + 1))
    grams = (counted.select("lang", "n", marked.alias("marked"), lengths.alias("length"))
             .select("lang", "n", "length", "marked", starts.alias("at"))
             .groupBy("lang", "length", F.col("marked").substr(F.col("at"), F.col("length")).alias("piece"))
             .agg(F.sum("n").alias("n")))
    pieces = counted.select("lang", F.lit(0).alias("length"), "piece", "n").unionByName(grams)
    order = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "piece")
    most = F.when(F.col("length") == 0, words).otherwise(ngrams)
    kept = pieces.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max(words, ngrams)).where(
        F.col("rank") <= most).select("lang", "length", "piece", "n").toArrow()

    languages = sorted(set(kept["lang"].to_pylist()))
    rows: dict = {}
    keys = [piece if not n else (n, piece) for n, piece in zip(kept["length"].to_pylist(), kept["piece"].to_pylist())]
    for key in sorted(set(keys), key=str):
        rows[key] = len(rows)
    table = np.zeros((len(rows), len(languages)))
    column = {lang: k for k, lang in enumerate(languages)}
    table[[rows[k] for k in keys], [column[lang] for lang in kept["lang"].to_pylist()]] = kept["n"].to_numpy()
    length = np.array([key[0] if isinstance(key, tuple) else 0 for key in rows], int)
    for n in range(LONGEST + 1):
        part = length == n
        if part.any():
            table[part] = np.log((table[part] + 0.5) / (table[part].sum(axis=0) + 0.5 * part.sum()))
    return LanguageModel(languages, rows, table.astype(np.float32))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    size = 400_000
    seen: dict[str, int] = {}
    table = np.zeros((size, len(model.languages)), np.float32)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            best, scores = [], []
            for text in part.column(0).to_pylist():
                words = _LETTERS(text.lower()) if text and model.languages else []
                # signs such as ½ and ² count as parts of words, but are no letters
                if not any(sign.isalpha() for word in words for sign in word):
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = np.zeros(len(model.languages))
                for start in range(0, len(words), 100_000):
                    some = words[start:start + 100_000]
                    distinct = set(some)
                    new = [w for w in distinct if w not in seen]
                    if len(seen) + len(new) > size:
                        seen.clear()
                        new = distinct
                    for word in new:
                        table[len(seen)] = model.of_word(word)
                        seen[word] = len(seen)
                    total += table[np.fromiter(map(seen.__getitem__, some), np.int64, len(some))].sum(axis=0, dtype=float)
                chance = np.exp(total - total.max())
                best.append(model.languages[int(total.argmax())])
                scores.append(float(1 / chance.sum()))
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*part.schema.names[1:], "lang_pred", "score"])


def predict_language(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, the predicted language ``lang_pred`` and its ``score``.

    Only the text is looked at, and all of it. The score is the probability of
    the language among those learned, 0 to 1. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if nothing was learned.
    Ties go to the language that sorts first. Repeated rows are judged alike.
    """
    kept = docs.select(*keep)
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(F.col("text").alias("judged_text"), *keep).mapInArrow(partial(_predict, model=model), schema)


def in_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """``docs`` whose language is recognised with a score of ``least`` or more.

    Null texts and those without a letter go. Other columns, of any name and
    type, are handed on.
    """
    # only the text goes to Python, and only the judgement comes back
    @F.arrow_udf("lang_pred string, score double")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for judged in _predict((pa.RecordBatch.from_arrays([text], names=["text"]) for text in texts), model):
            yield judged.to_struct_array()

    rows = docs.select(F.struct("*").alias("row"), judge("text").alias("judged"))
    return rows.where((F.col("judged.lang_pred") != UNKNOWN) & (F.col("judged.score") >= least)).select("row.*")


def run_language_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = fit_language_model(docs.where(fold != 1))
    return predict_language(docs.withColumn("held_out", F.coalesce(fold == 1, F.lit(False))), model, ("doc_id", "held_out")).select(
        "doc_id", "held_out", "lang_pred", "score")
