"""Token ids of documents as framed binary records with an offset index.

File format: records stand one after another. Each is

    length    unsigned 64-bit, bytes of the payload
    checksum  unsigned 32-bit, masked CRC-32 of the eight length bytes
    payload   bytes per token id (32-bit), id flag (32-bit, 1 if the document
              has an id), document id (signed 64-bit), then the token ids
    checksum  unsigned 32-bit, masked CRC-32 of the payload

all little-endian. Token ids take two bytes where the vocabulary allows, else
four. A checksum is masked by rotating it right by 15 bits and
adding 0xA282EAD8, so that checksums of data that holds checksums stay useful.
The index is a Parquet table with one row per record: its file, byte offset
and token offset. Readers may take records in any order through it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.llm.encoding import shared_encoder
from jobtrail.llm.storage import attempt_file, open_location
from jobtrail.session import run_folder

INDEX = "shard int, position long, file string, byte_offset long, byte_length long, token_offset long, n_tokens long"
INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
INDEX_TYPES = [{"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[c.split()[1]] for c in INDEX.split(", ")]
TASK_BYTES, MOST_TASKS = 16 << 20, 100_000  # records that one task reads
_HEAD = struct.Struct("<QI")
_IDS = struct.Struct("<IIq")
_SUM = struct.Struct("<I")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int = 4) -> bytes:
    """One record holding a document's id and its token ids, given as 32-bit integers and kept in ``width`` bytes each."""
    if width != 4:
        ids = np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()
    payload = _IDS.pack(width, doc_id is not None, doc_id or 0) + ids
    length = len(payload).to_bytes(8, "little")
    return length + _SUM.pack(masked_checksum(length)) + payload + _SUM.pack(masked_checksum(payload))


def unframe(record: bytes) -> tuple[int | None, bytes]:
    """Document id and token ids (32-bit) of one record; damaged records are an error."""
    length, check = _HEAD.unpack_from(record)
    if masked_checksum(record[:8]) != check or length + 16 != len(record):
        raise ValueError("damaged record length")
    payload = record[12:-4]
    if masked_checksum(payload) != _SUM.unpack(record[-4:])[0]:
        raise ValueError("damaged record payload")
    width, has_id, doc_id = _IDS.unpack_from(payload)
    ids = payload[_IDS.size:]
    return (doc_id if has_id else None), ids if width == 4 else np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to a file of its own and list its records."""
    encoder = shared_encoder(tokenizer_file, plain=False)
    width = 2 if max(*encoder.tokenizer.get_vocab().values(), end_id) < 1 << 16 else 4
    end = _SUM.pack(end_id)
    shard, out, target = TaskContext.get().partitionId(), None, ""
    position = byte_offset = token_offset = 0
    for batch in batches:
        entries = []
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            for doc_id, text in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                if out is None:
                    target = attempt_file(folder, "records", ".bin")
                    fs, path = open_location(target)
                    fs.create_dir(path.rpartition("/")[0], recursive=True)
                    out = fs.open_output_stream(path, compression=None)
                ids = encoder.encode(text) + end
                record = frame(doc_id, ids, width)
                out.write(record)
                entries.append((shard, position, target, byte_offset, len(record), token_offset, len(ids) // 4))
                position, byte_offset, token_offset = position + 1, byte_offset + len(record), token_offset + len(ids) // 4
        if entries:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*entries), INDEX_TYPES)], names=INDEX_NAMES)
    if out is not None:
        out.close()


def _read_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records that index rows point to."""
    source, name = None, None
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids_of, ids = [], []
            for file, offset, length in zip(*(part[c].to_pylist() for c in ("file", "byte_offset", "byte_length"))):
                if file != name:
                    fs, path = open_location(file)
                    source, name = fs.open_input_file(path), file
                doc_id, tokens = unframe(source.read_at(length, offset))
                ids_of.append(doc_id)
                ids.append(tokens)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids_of, pa.int64()), part["start"], part["n_tokens"], pa.array(ids, pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and write records in ascending id order.

    Each document ends with ``end_id``. A null text is empty, so it yields the
    end id alone. Rows without an id come first; rows that share an id are
    ordered by text. Documents are range-partitioned by id, each task writes
    one shard, and shards are numbered in id order. An empty input writes an
    empty index. Returns the committed index.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")

    write = partial(_write_shard, folder=folder, tokenizer_file=tokenizer_file, end_id=end_id)
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_token_records(index: DataFrame) -> DataFrame:
    """The records an index lists: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all records before this one, in id order.
    ``ids`` are the token ids as little-endian unsigned 32-bit integers. Any
    subset or order of index rows may be read; ``start`` is then relative to
    the records listed.
    """
    # one row per shard, so this running sum is as small as the list of files
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start"))
    listed = index.join(F.broadcast(starts), "shard").select(
        "file", "byte_offset", "byte_length", "n_tokens", (F.col("shard_start") + F.col("token_offset")).alias("start"))

    # the index says little about the size of the records, so tasks are cut by their bytes
    total = index.agg(F.sum("byte_length")).first()[0] or 0
    tasks = min(-(-total // TASK_BYTES), MOST_TASKS) or 1
    listed = listed.repartitionByRange(tasks, "start").sortWithinPartitions("start")
    return listed.mapInArrow(_read_listed, "doc_id long, start long, n_tokens long, ids binary")


def token_record_digests(docs: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token records, read them back and digest each one.

    Returns doc_id, start, n_tokens and ids_crc32, the CRC-32 of the ids.
    """
    records = read_token_records(write_token_records(docs, folder, tokenizer_file))
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token records of the whole corpus, with the vocabulary in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_record_digests(docs, run_folder(spark, "token-records"), tokenizer_file)
