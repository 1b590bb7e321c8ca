r"""Format conversations for training, on the level of token ids.

A turn reads ``### role: text </turn>`` and a line feed. The markers are not
encoded as text: each is one reserved id above the vocabulary, and role and
text are encoded separately between them. A text can therefore never produce a
marker. So that the written form is unambiguous too, a backslash goes in front
of marker strings inside texts (and in front of the backslashes before them),
and is taken away when reading.

The loss mask covers the text of assistant turns. It is kept as a range of
token positions per turn, from running sums of the lengths of the turns before.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from jobtrail.llm.encoding import TextEncoder
from jobtrail.llm.storage import saved

MARKERS = ("### ", ": ", " </turn>\n")  # start of a turn, end of its role, end of the turn
_IN_TEXT = r"###|</turn>"
_IN_ROLE = rf"{_IN_TEXT}|:"
DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
          "n_tokens long")


def escape(text: str, controls: str = _IN_TEXT) -> str:
    return re.sub(rf"(\\*)({controls})", r"\\\1\2", text)


def unescape(text: str, controls: str = _IN_TEXT) -> str:
    return re.sub(rf"\\(\\*)({controls})", r"\1\2", text)


def _encode_turns(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(tokenizer_file)
    start, colon, end = (array("I", [encoder.vocabulary + k]).tobytes() for k in range(3))
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids, heads = [], []
            for role, text in zip(part["role"].to_pylist(), part["text"].to_pylist()):
                head = start + encoder.encode(escape(role or "", _IN_ROLE)) + colon
                ids.append(head + encoder.encode(escape(text or "")) + end)
                heads.append(len(head) // 4)
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in part.schema.names if c != "text"), pa.array(ids, pa.binary()), pa.array(heads, pa.int64())],
                names=[*(c for c in part.schema.names if c != "text"), "ids", "head"])


def format_conversations(turns: DataFrame, tokenizer_file: str, learned_role: str = "assistant") -> DataFrame:
    """Token ids and loss ranges of each turn: conv_id, position, token_start, ids, loss_start, loss_end.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn (null
    first); ties are ordered by role and text. ``ids`` are little-endian unsigned
    32-bit integers. All positions count from the start of the conversation, and
    the loss range is empty for turns of other roles. Null roles and texts are
    empty. Rows without a conv_id form one conversation, and repeated rows are
    turns of their own. An empty table gives an empty result.
    """
    rows = turns.select("conv_id", "turn", "role", F.xxhash64("text").alias("text_key"), "text")
    kept = [f for f in rows.schema if f.name != "text"]
    encoded = rows.mapInArrow(partial(_encode_turns, tokenizer_file=tokenizer_file),
                              StructType([*kept, StructField("ids", BinaryType()), StructField("head", LongType())]))
    n = (F.octet_length("ids") / 4).cast("long")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text_key")
    token_start = F.coalesce(F.sum(n).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = encoded.withColumn("position", F.row_number().over(order)).withColumn("token_start", token_start)
    loss_start = F.col("token_start") + F.col("head")
    loss_end = F.when(F.col("role") == learned_role, F.col("token_start") + n - 1).otherwise(loss_start)
    return placed.select("conv_id", "position", "token_start", "ids", loss_start.alias("loss_start"), loss_end.alias("loss_end"))


def _digest(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """Read turns back from their ids; rows of a conversation follow each other in order."""
    encoder = TextEncoder(tokenizer_file)
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in DIGEST.split(", ")])
    start, colon, end = (encoder.vocabulary + k for k in range(3))
    current, done, conv_id = None, [], object()

    def close() -> None:
        if current:
            done.append({**current, "turns_sha256": current["turns_sha256"].hexdigest(),
                         "loss_sha256": current["loss_sha256"].hexdigest()})

    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            for row in batch.slice(at, 500).to_pylist():
                if row["conv_id"] != conv_id:
                    close()
                    conv_id = row["conv_id"]
                    current = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                               "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "n_tokens": 0}
                ids = array("I", row["ids"])
                middle = ids.index(colon)
                if ids[0] != start or ids[-1] != end:
                    raise ValueError("a turn lacks its markers")
                role, text = encoder.decode(ids[1:middle]), encoder.decode(ids[middle + 1:-1])
                current["n_turns"] += 1
                current["n_tokens"] += len(ids)
                current["formatted_chars"] += len(role) + len(text) + sum(map(len, MARKERS))
                current["turns_sha256"].update(f"{unescape(role, _IN_ROLE)}\n{unescape(text)}\n".encode())
                first, last = row["loss_start"] - row["token_start"], row["loss_end"] - row["token_start"]
                if last > first:
                    learned = unescape(encoder.decode(ids[first:last]))
                    current["loss_chars"] += len(learned)
                    current["loss_sha256"].update(learned.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done.clear()
    close()
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def conversation_digests(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format all conversations, write them, and describe each one as read back from its ids.

    A conversation's rows pass through one task one at a time, as a digest of
    the whole needs them in order; none is held as a whole.
    """
    written = saved(format_conversations(turns, tokenizer_file), "conversations")
    ordered = written.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(partial(_digest, tokenizer_file=tokenizer_file), DIGEST)
