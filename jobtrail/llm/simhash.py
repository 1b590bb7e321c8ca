"""Near-duplicate documents by SimHash, found through the Golay code.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in
at most four bits, then two of the segments differ in at most two bits
together, so there is a value in between that is one flipped bit away from
either. The perfect binary Golay code puts every 23-bit word next to exactly
one of 4096 codewords. A fingerprint therefore gets, for each pair of segments,
the codeword indices of its own value and of all values one bit away, about ten
keys, and similar fingerprints share at least one. What shares a key is compared
in full.

Fingerprints under a common key are the work of one task only up to a size;
beyond it they are cut into blocks, and each pair of blocks is work of its own.
Only as many links as hold a group together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.components import connected_components
from jobtrail.llm.storage import saved

MOST_BITS = 4
BLOCK = 2000
GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width


def simhash(text: str, words: int = 4) -> int:
    """The bits that are set in over half of the hashes of all ``words``-word shingles.

    Words are parted by ASCII white space, A-Z count as a-z. A shorter text is
    one shingle; one without words has no bit set.
    """
    data = b" ".join(text.encode().lower().split())
    if not data:
        return 0
    blanks = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = [0, *(blanks + 1).tolist()], [*blanks[words - 1:].tolist(), len(data)]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), 50_000):
        hashes = np.array([digest(data[a:b], 42) for a, b in zip(starts[at:at + 50_000], ends[at:at + 50_000])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def _fingerprints_of(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            prints = np.array([simhash(text, words) for text in part["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "print"])


@cache
def nearest_codewords() -> np.ndarray:
    """For each 23-bit word the index of the only codeword within three bits."""
    codewords = np.zeros(1, np.int32)
    for k in range(12):
        codewords = np.concatenate([codewords, codewords ^ (GENERATOR << k)])
    flips = np.array([sum(1 << bit for bit in bits) for n in range(4) for bits in combinations(range(23), n)], np.int32)
    index = np.empty(2**23, np.int16)
    for flip in flips:
        index[codewords ^ flip] = np.arange(4096)
    return index


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints, and for each key the place of its fingerprint."""
    nearest, own, near = nearest_codewords(), [], []
    for first, width in SEGMENTS:
        segment = (prints >> np.uint64(first) & np.uint64(2**width - 1)).astype(np.int32)
        own.append(nearest[segment].astype(np.int64)[:, None])
        near.append(nearest[segment[:, None] ^ (1 << np.arange(width, dtype=np.int32))].astype(np.int64))
    keys, owners = [], []
    for k, (a, b) in enumerate(combinations(range(3), 2)):
        found = np.concatenate([own[a] << 12 | own[b], near[a] << 12 | own[b], own[a] << 12 | near[b]], axis=1) | k << 24
        found.sort(axis=1)
        new = np.ones(found.shape, bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        keys.append(found[new])
        owners.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _keys_of_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        keys, owners = keys_of(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[owners])], names=["key", "print"])


def linked_to(work: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For each unsigned fingerprint the place of the first one that it hangs together with, within equal, adjacent ``work``."""
    root, at, step = np.arange(len(prints)), np.arange(len(prints)), 0
    while True:
        step += 1
        at = at[:np.searchsorted(at, len(prints) - step)]
        at = at[work[at] == work[at + step]]
        if not len(at):
            return root
        similar = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= most_bits]
        a, b = root[similar], root[similar + step]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]


def _links_of(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that hold the similar fingerprints of each piece of work together."""
    def found(work: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        root = linked_to(work, prints.view(np.uint64), most_bits)
        more = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(prints[more]), pa.array(prints[root[more]])], names=["print", "other"])

    held, rows = [], 0
    for batch in batches:
        held.append((batch["work"].to_numpy(), batch["print"].to_numpy()))
        rows += batch.num_rows
        if rows >= 200_000:
            work, prints = (np.concatenate(column) for column in zip(*held))
            # the last piece of work may go on in the next batch
            cut = np.searchsorted(work, work[-1])
            yield found(work[:cut], prints[:cut])
            held, rows = [(work[cut:], prints[cut:])], len(work) - cut
    if rows:
        yield found(*(np.concatenate(column) for column in zip(*held)))


def simhash_components(docs: DataFrame, words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and group of each document: doc_id, print, component_id.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    (up to 4) of 64 bits. ``component_id`` is the smallest doc_id that links
    lead to, the document's own included. Null, empty and blank texts have the
    fingerprint 0 and are linked like all others. Repeated rows are copies of
    each other. A row without doc_id belongs to its group but can't name it. An
    empty table gives an empty result; other columns are not read.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = saved(rows.mapInArrow(partial(_fingerprints_of, words=words), f"doc_id {kind}, print long"), "fingerprints")
    prints = saved(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")

    keyed = saved(prints.select("print").mapInArrow(_keys_of_prints, "key long, print long"), "fingerprint-keys")
    # only keys of very many fingerprints are looked up, so the rows of all others move once
    large = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK).select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("print"), F.col("blocks"))
    # a block meets every other one; both are then compared whole
    partner = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != F.col("block")))
    work = (keyed.join(large, "key", "left").withColumn("block", block).withColumn("partner", F.explode(partner))
            .select(F.xxhash64("key", F.least("block", "partner"), F.greatest("block", "partner")).alias("work"), "print")
            .repartition("work").sortWithinPartitions("work"))
    links = saved(work.mapInArrow(partial(_links_of, most_bits=most_bits), "print long, other long"), "fingerprint-links")

    roots = connected_components(links).withColumnRenamed("node", "print")
    placed = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(names, "root").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def run_simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with similar fingerprints, the fingerprint in hexadecimal digits."""
    found = simhash_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
