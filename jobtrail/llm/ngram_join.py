"""Join of documents whose word n-grams overlap, with Bayesian pruning of candidates.

1. Every text becomes its set of five-word shingles and a MinHash signature.
   Texts with equal sets are copies and go on as one text.
2. Texts that agree in all values of some signature band share a bucket. Of
   buckets with the same members one is kept. One row of each text that is in a
   bucket is read again for its shingles; other texts never move.
3. Within a bucket, signatures are compared a few values at a time. A pair is
   dropped as soon as the posterior probability that its similarity reaches
   the threshold is below a tolerance. What remains is verified exactly on the
   shingle sets. A pair that meets in several buckets counts in the first.
4. Each bucket returns the number of links per text and only as many links as
   hold its groups together, so results grow with the texts, not with pairs.
   Connected texts form a class.

Large buckets are cut into blocks, and each pair of blocks is one piece of
work, so no task ever holds a whole bucket.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.batches import runs
from jobtrail.llm.bitset import bits_of, may_hold
from jobtrail.llm.components import connected_components
from jobtrail.llm.storage import saved

BANDS, ROWS = 30, 5
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 1_000_000
_WORDS = re.compile(r"\w+").findall
_FACTORS = np.random.default_rng(5).integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str, words: int, hashes: dict) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; a shorter text is one n-gram."""
    found = _WORDS(text.lower())
    codes = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(codes))
    if not width:
        return codes
    grams = codes[:len(codes) - width + 1].copy()
    for k in range(1, width):
        grams = (grams ^ grams >> np.uint64(29)) * _STEP + codes[k:len(codes) - width + 1 + k]
    grams = (grams ^ grams >> np.uint64(32)) * _STEP
    grams.sort()
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = (_FACTORS * values[:2048]).min(axis=1)
    for at in range(2048, len(values), 2048):
        np.minimum(low, (_FACTORS * values[at:at + 2048]).min(axis=1), out=low)
    return low


def _texts_of(batches: Iterator[pa.RecordBatch], words: int, wanted: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """Per row: digest of the shingle set and band keys or, for rows that may be ``wanted`` only, signature and shingles."""
    hashes = _WordHashes()
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        if wanted is not None:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch["row_key"].to_numpy().view(np.uint64))))
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            digests, counts, first, second = [], [], [], []
            for text in part["text"].to_pylist():
                shingles = shingle_set(text or "", words, hashes)
                counts.append(len(shingles))
                if not len(shingles):
                    for column in (digests, first, second):
                        column.append(None)
                    continue
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                values = signature(shingles)
                if wanted is not None:
                    first.append(values.tobytes())
                    second.append(shingles.tobytes())
                else:
                    key = band
                    for column in values.reshape(BANDS, ROWS).T:
                        key = (key ^ key >> np.uint64(31)) * _STEP + column
                    first.append(key.astype(np.int64))
            if wanted is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), pa.array(first, pa.binary()), pa.array(second, pa.binary())],
                    names=["text_id", "signature", "shingles"])
            else:
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(digests, pa.binary()), pa.array(counts, pa.int64()),
                     pa.array(first, pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "text_id", "n_shingles", "keys"])


def fewest_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After how many compared values a pair needs how many equal ones to stay.

    With a uniform prior, a pair with ``m`` of ``n`` equal values reaches the
    threshold with the probability that at most ``m`` of ``n + 1`` draws of
    chance ``threshold`` succeed.
    """
    steps = []
    for n in range(ROWS * BANDS // 5, ROWS * BANDS + 1, ROWS * BANDS // 5):
        chance, m = (1 - threshold) ** (n + 1), 0
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def _links_of(batches: Iterator[pa.RecordBatch], threshold: float, tolerance: float) -> Iterator[pa.RecordBatch]:
    """Links within each block pair: their number per text, and a spanning set of them."""
    steps = fewest_matches(threshold, tolerance)
    for group in runs(batches, ["key", "left", "right"]):
        if group.num_rows < 2:
            continue
        ids, copies = group["text_id"].to_pylist(), group["copies"].to_numpy()
        left, right, band = (group[c][0].as_py() for c in ("left", "right", "band"))
        block = group["block"].to_numpy()
        values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)
        shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in shingles])
        links, parent, kept = np.zeros(len(ids), np.int64), list(range(len(ids))), []

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for i in range(len(ids)) if left == right else np.flatnonzero(block == left):
            others = np.arange(i + 1, len(ids)) if left == right else np.flatnonzero(block == right)
            equal, done = np.zeros(len(others), np.int64), 0
            for compared, needed in steps:
                equal += (values[others, done:compared] == values[i, done:compared]).sum(axis=1)
                stays = equal >= needed
                others, equal, done = others[stays], equal[stays], compared
                if not len(others):
                    break
            if not len(others):
                continue
            same = (values[others] == values[i]).reshape(len(others), BANDS, ROWS).all(axis=2)
            others = others[same.argmax(axis=1) == band]
            if not len(others):
                continue
            own, theirs = shingles[i], np.concatenate([shingles[j] for j in others])
            found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            common = np.add.reduceat(found.astype(np.int64), np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
            others = others[common / (len(own) + sizes[others] - common) >= threshold]
            links[i] += copies[others].sum()
            links[others] += copies[i]
            for j in others.tolist():
                if root(i) != root(j):
                    parent[root(i)] = root(j)
                    kept.append((ids[i], ids[j]))
        counted = np.flatnonzero(links).tolist()
        if counted:
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in counted] + [a for a, _ in kept], pa.binary()),
                 pa.array([None] * len(counted) + [b for _, b in kept], pa.binary()),
                 pa.array(links[counted].tolist() + [0] * len(kept), pa.int64())],
                names=["text_id", "other", "links"])


def _classed(docs: DataFrame, words: int = 5, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """As ``ngram_classes``, with the hash of each text and a key that tells classes of the same class_id apart."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    row_key = F.xxhash64("doc_id", "text_key")
    sketches = saved(rows.mapInArrow(
        partial(_texts_of, words=words),
        "doc_id long, text_key long, text_id binary, n_shingles long, keys array<long>"), "sketches")
    texts = saved(sketches.where("text_id is not null").groupBy("text_id").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.min(row_key).alias("row_key"),
        F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "distinct-texts")
    bands = texts.select("text_id", "copies", "row_key", "n_shingles", F.posexplode("keys").alias("band", "key"))

    members = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("text_id")), F.bit_xor(F.xxhash64("text_id", F.lit(1))))
    pieces = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES))
    buckets = (bands.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"), members.alias("members"), pieces.alias("blocks"))
               .where("n > 1").groupBy("members").agg(F.min(F.struct("band", "key", "blocks")).alias("b")).select("b.*"))
    block = F.pmod(F.xxhash64("text_id", F.lit(2)), F.col("blocks"))
    found = saved(bands.join(buckets, ["band", "key"]).select("band", "key", "text_id", "copies", "row_key", "blocks",
                                                               block.alias("block")), "buckets")

    wanted = docs.sparkSession.sparkContext.broadcast(bits_of(found, "row_key"))
    contents = rows.select("text", row_key.alias("row_key")).mapInArrow(
        partial(_texts_of, words=words, wanted=wanted), "text_id binary, signature binary, shingles binary").dropDuplicates(["text_id"])
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    work = (found.withColumn("partner", partner)
            .withColumn("left", F.least("block", "partner")).withColumn("right", F.greatest("block", "partner"))
            .join(contents, "text_id")
            .select("key", "left", "right", "band", "block", "text_id", "copies", "signature", "shingles")
            .repartition("key", "left", "right").sortWithinPartitions("key", "left", "right"))
    links = saved(work.mapInArrow(partial(_links_of, threshold=threshold, tolerance=tolerance),
                                  "text_id binary, other binary, links long"), "links")

    roots = connected_components(links.where("other is not null").select("text_id", "other"))
    counts = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    placed = (texts.select("text_id", "first_id", "copies").join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
              .join(counts, "text_id", "left")
              .select("text_id", "first_id", F.coalesce("root", "text_id").alias("root"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    names = placed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = placed.join(names, "root").select("text_id", "root", "class_id", "n_links")
    return sketches.select("doc_id", "text_key", "text_id").join(classes, "text_id", "left").select(
        "doc_id", "text_key", F.coalesce("root", F.hex("text_key").cast("binary")).alias("class_key"),
        F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def ngram_classes(docs: DataFrame, words: int = 5, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """Class and number of links of each document: doc_id, class_id, n_links.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles (lower case, words of letters, digits and
    underscores) is at least ``threshold``. Linked documents and those linked
    through others form a class, named by its smallest doc_id. ``n_links``
    counts all other documents linked to this one, copies included. A text with
    fewer words is one shingle. Null texts and texts without any word have no
    links and stand alone. Repeated rows are copies of each other. An empty
    table gives an empty result. The chance to miss a pair is about 1e-5 at a
    similarity of 0.8 from banding, plus ``tolerance`` from pruning.
    """
    return _classed(docs, words, threshold, tolerance).select("doc_id", "class_id", "n_links")


def one_of_each_class(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with the row of the smallest doc_id of each class; copies of that row are dropped.

    Different texts may share a doc_id: each class keeps a text of its own.
    Rows without a doc_id can't be told apart and all stay. Other columns, of
    any name, are handed on.
    """
    kept = _classed(docs, **settings).where("doc_id = class_id").groupBy("doc_id", "class_key").agg(F.min("text_key").alias("text_key"))
    keyed = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    named = keyed.join(kept, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")
    return named.unionByName(docs.where("doc_id is null"))


def run_ngram_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of similar documents over the whole corpus."""
    return ngram_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
