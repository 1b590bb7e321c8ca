"""Periodic runs of words: stretches in which a phrase is said again and again.

Words are appended one at a time. Whenever a block of 1, 2, 4, 8, ... words is
complete, a catcher watches for it: a square (a phrase twice in a row) whose
phrase has ``p`` words holds in its first half a whole block of ``b`` words with
2b - 1 <= p <= 4b - 2, and the block comes again ``p`` words later. For each
appended word, the words ending there are compared with the blocks of growing
size, as long as they equal one. A block that comes again within its catcher's
distances opens a repetition, which every further word continues or ends. What
has then lasted for two phrases is a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _comes_again(coded: np.ndarray, width: int) -> bool:
    """Whether some ``width`` words may stand in two places, as half of any run does."""
    hashes = coded[:len(coded) - width + 1].astype(np.uint64)
    for k in range(1, width):
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + coded[k:len(coded) - width + 1 + k].astype(np.uint64)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def runs_of(words: list, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All maximal runs of at least two periods and ``shortest`` words: start, length, smallest period."""
    codes: dict = {}
    text = [codes.setdefault(word, len(codes)) for word in words]
    if len(text) < max(shortest, 2):
        return []
    coded = np.array(text)
    if not _comes_again(coded, max(1, shortest // 2)):
        return []
    pairs = (coded[:-1] * len(codes) + coded[1:]).tolist()

    names: list[dict] = [{}]  # by level: the name of each distinct block, by its halves
    blocks: list[list] = [[]]  # by level: the names of the completed blocks in order
    ending: list[dict] = [{}]  # by level: where words equal to some block end, and its name
    going: dict[int, int] = {}  # distance of each repetition that still goes on, and its first word
    runs = []

    def end(period: int, at: int) -> None:
        start = going.pop(period)
        if at - start >= max(shortest, 2 * period):
            runs.append((start, at - start, period))

    def caught(block: int, period: int) -> None:
        if period in going:
            return
        for shorter, start in going.items():
            if start <= block and period % shorter == 0:
                return  # the same run, with a multiple of its period
        while block and text[block - 1] == text[block - 1 + period]:
            block -= 1
        going[period] = block

    before, last = -1, text[0]
    for at, pair in enumerate(pairs, 1):
        word = text[at]
        if going:
            for period in [p for p in going if text[at - p] != word]:
                end(period, at)
        if word == last:
            caught(at - 1, 1)
        if word == before:
            caught(at - 2, 2)
        before, last = last, word

        name = names[0].get(pair)
        if name is not None:
            level, size, known = 0, 2, name
            while True:
                ending[level][at] = known
                first = at - size + 1
                completed = blocks[level]
                for k in range((first - 2 * size + 1) // size, max(-1, (first - 4 * size + 1) // size), -1):
                    if completed[k] == known:
                        caught(k * size, first - k * size)
                half = ending[level].get(at - size)
                level, size = level + 1, 2 * size
                if half is None or level == len(names):
                    break
                known = names[level].get((half, known))
                if known is None:
                    break
        if at & 1:
            if name is None:
                name = names[0][pair] = len(names[0])
            blocks[0].append(name)
            level, size = 1, 4
            while (at + 1) % size == 0:
                if level == len(names):
                    names.append({})
                    blocks.append([])
                    ending.append({})
                halves = (blocks[level - 1][-2], blocks[level - 1][-1])
                blocks[level].append(names[level].setdefault(halves, len(names[level])))
                level, size = level + 1, 2 * size
    for period in list(going):
        end(period, len(text))
    return sorted(runs)


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that only repeat a run's first period."""
    if not runs:
        return words
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(drop[:-1]) == 0).tolist()]


def _runs_of_texts(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            found, texts = [], []
            for text in part["text"].to_pylist():
                words = text.encode().split()
                runs = runs_of(words, shortest)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(b" ".join(collapsed(words, runs)).decode())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, _RUNS), pa.array(texts, pa.string())],
                                             names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Runs of each document and its text without the repetitions: doc_id, runs, collapsed.

    ``runs`` lists start (word number from 0), length and smallest period of
    every stretch of at least two periods and ``shortest`` words that can't be
    made longer, by start and period. ``collapsed`` holds the words, joined by
    single blanks, without those after the first period of a run. Words are
    parted by ASCII white space and compared exactly. A null, empty or blank
    text has no runs and an empty ``collapsed``. Repeated rows give repeated
    results, an empty table an empty one; other columns are not read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_runs_of_texts, shortest=shortest),
                           f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        F.col("longest.length").alias("length"), F.col("longest.period").alias("period"),
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
