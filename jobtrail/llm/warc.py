"""Write web pages as WARC archives and read archives in byte ranges.

Every record is a gzip member of its own. A reading task gets a byte range,
looks for the gzip magic in it and takes a place for the start of a record only
if the bytes there decode to a WARC header. It owns the records that start
inside its range, including one that runs past the end. So a large archive is
read by many tasks without an index.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.storage import attempt_file, open_location
from jobtrail.session import run_folder

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
MOST_TASKS = 100_000
RECORD = ("record_id string, record_type string, refers_to string, uri string, payload_digest string, "
          "payload_length long, payload binary")


def warc_record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names the page with the same payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + (html if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _write_archive(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    out, target, size, count = None, "", 0, 0
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            for row in batch.slice(at, 200).to_pylist():
                if out is None:
                    target = attempt_file(folder, "pages", ".warc.gz")
                    fs, path = open_location(target)
                    fs.create_dir(path.rpartition("/")[0], recursive=True)
                    out = fs.open_output_stream(path, compression=None)
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                record = warc_record(row["page_id"], row["url"], row["html"].encode(), digest, row["refers_to"], date)
                out.write(record)
                size, count = size + len(record), count + 1
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_pydict({"file": [target], "bytes": [size], "records": [count]})


def write_warc(pages: DataFrame, folder: str, fewest_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Write a record per page; returns the committed archives: file, bytes, records.

    Of pages with equal payloads of at least ``fewest_bytes`` bytes, the one with
    the smallest page_id becomes a response and the others revisit it; smaller
    payloads are always responses. Null html is an empty payload. Rows that
    repeat the smallest page_id are responses too, and so are equal payloads
    none of which has a page_id. An empty table writes no archive.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    large = F.octet_length("html") >= fewest_bytes
    # only payloads that occur again are looked up
    first = rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").select("digest", "first_id")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    linked = rows.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    schema = "file string, bytes long, records long"
    linked.mapInArrow(partial(_write_archive, folder=folder, date=stamp), schema).write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema(schema).parquet(f"{folder}/archives")


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class _Window:
    """Bytes of a file from a moving position on, read in chunks."""

    def __init__(self, source, start: int):
        self.source, self.start, self.data = source, start, b""

    def grow(self) -> bool:
        more = self.source.read_at(CHUNK, self.start + len(self.data))
        self.data += more
        return bool(more)

    def skip(self, n: int) -> None:
        self.start, self.data = self.start + n, self.data[n:]


def _member(source, start: int) -> tuple[bytes, int] | None:
    """Content of the WARC record that starts at ``start`` and the position after it; None if none does."""
    unpack, content, at = zlib.decompressobj(wbits=31), bytearray(), start
    try:
        while not unpack.eof:
            data = source.read_at(CHUNK, at)
            if not data:
                return None
            content += unpack.decompress(data)
            at += len(data)
            if len(content) >= 5 and not content.startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return (bytes(content), at - len(unpack.unused_data)) if content.startswith(b"WARC/") else None


def records_in(source, start: int, end: int) -> Iterator[bytes]:
    """Contents of the records that start in the byte range [start, end)."""
    window = _Window(source, start)
    while window.start < end:
        found = window.data.find(MAGIC)
        if found < 0:
            # the magic may continue in the next chunk
            window.skip(max(0, len(window.data) - 2))
            if not window.grow():
                return
            continue
        window.skip(found)
        if window.start >= end:
            return
        record = _member(source, window.start)
        if record is None:
            window.skip(1)
            continue
        yield record[0]
        if record[1] <= window.start + len(window.data):
            window.skip(record[1] - window.start)
        else:
            window = _Window(source, record[1])


def _page_of(name: str | None) -> str | None:
    return name[1:-1] if name else None


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                        for c in RECORD.split(", ")])
    for batch in batches:
        for task in batch.to_pylist():
            fs, path = open_location(task["file"])
            rows, held = [], 0
            with fs.open_input_file(path) as source:
                for content in records_in(source, task["start"], task["end"]):
                    head, _, block = content.partition(b"\r\n\r\n")
                    warc = _headers(head)
                    http, _, payload = block[:int(warc["content-length"])].partition(b"\r\n\r\n")
                    revisit = warc["warc-type"] == "revisit"
                    rows.append({
                        "record_id": _page_of(warc.get("warc-record-id")), "record_type": warc["warc-type"],
                        "refers_to": _page_of(warc.get("warc-refers-to")), "uri": warc.get("warc-target-uri"),
                        "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:"),
                        "payload_length": int(_headers(http).get("content-length", len(payload))) if revisit else len(payload),
                        "payload": None if revisit else payload,
                    })
                    held += len(payload)
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(archives: DataFrame, range_bytes: int = 8 << 20) -> DataFrame:
    """Records of the archives in ``archives`` (columns file, bytes), each range of ``range_bytes`` read by itself.

    ``payload`` is null for revisits; their ``payload_length`` and digest are
    those of the page they refer to. Bytes that are no record are passed over.
    """
    starts = archives.where("bytes > 0").select("file", "bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = starts.select("file", "start", F.least("bytes", F.col("start") + range_bytes).alias("end"))
    # the list of ranges is short, so Spark would merge it into one task if the number of tasks were left open
    total = archives.agg(F.sum("bytes")).first()[0] or 0
    tasks = min(-(-total // range_bytes), MOST_TASKS) or 1
    return ranges.repartitionByRange(tasks, "file", "start").mapInArrow(_read_ranges, RECORD)


def run_warc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    archives = write_warc(spark.read.parquet(f"{tables_dir}/pages.parquet"), run_folder(spark, "warc"))
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d*)$", 1).try_cast("long")
    return read_warc(archives).select(
        number("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
