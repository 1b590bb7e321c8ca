"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on the characters around
them: deterministic coin tossing gives neighbouring symbols small, different
labels, and a phrase starts at each local minimum. Phrases get names by their
content, and the names are parsed again. Equal substrings are therefore cut
alike wherever they stand, except near their ends. The fingerprint is a MinHash
of the phrase names of one level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SLOTS, DIGITS, LEVELS = 64, 4, 3
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(10).integers(0, 2**31, (SLOTS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_LONGEST = 64  # labels stay below 8 after three rounds, so phrases are far shorter
_POWERS = np.array([pow(int(_ODD), k, 2**64) for k in range(_LONGEST)], np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def phrase_names(names: np.ndarray) -> np.ndarray:
    """One level of parsing: names of the phrases that the symbols ``names`` form."""
    if len(names) < 2:
        return _mix(names + _ODD)
    # a run of equal symbols becomes one symbol, so neighbours differ
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    lengths = np.diff(np.append(starts, len(names))).astype(np.uint64)
    symbols = _mix(names[starts] + lengths)
    labels = symbols
    for _ in range(3):
        # position of the lowest bit in which a symbol differs from the one before, and that bit
        before = np.concatenate([~labels[:1], labels[:-1]])
        differs = labels ^ before
        place = np.bitwise_count((differs & (~differs + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        labels = place * np.uint64(2) + (labels >> place & np.uint64(1))
    cut = np.zeros(len(labels), bool)
    cut[0] = True
    cut[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    first = np.flatnonzero(cut)
    within = np.arange(len(symbols)) - np.repeat(first, np.diff(np.append(first, len(symbols))))
    return _mix(np.add.reduceat(_mix(symbols) * _POWERS[within % _LONGEST], first))


def fingerprint(text: str | None) -> str:
    """Hexadecimal fingerprint of a text; null is like an empty text."""
    names = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(names):
        return "0" * SLOTS * DIGITS
    names = _mix(names + np.uint64(1))
    for _ in range(LEVELS):
        names = phrase_names(names)
    values = np.unique(names >> np.uint64(32)).astype(np.uint32)
    low = (_FACTORS * values[:4096]).min(axis=1)
    for at in range(4096, len(values), 4096):
        np.minimum(low, (_FACTORS * values[at:at + 4096]).min(axis=1), out=low)
    return (low * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(">u2").tobytes().hex()


def _fingerprint_columns(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    recent: dict[str | None, str] = {}

    def of(text: str | None) -> str:
        # neighbouring rows and columns often repeat a text
        found = recent.get(text)
        if found is None:
            if len(recent) >= 8:
                del recent[next(iter(recent))]
            found = recent[text] = fingerprint(text)
        return found

    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            rows = [tuple(map(of, texts)) for texts in zip(*(part.column(k).to_pylist() for k in range(n)))]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in zip(*rows)), *part.columns[n:]],
                                             names=[*(f"f{k}" for k in range(n)), *part.schema.names[n:]])


def with_fingerprints(df: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and a fingerprint of each whole text: ``texts`` maps a text column to its new column.

    Null and empty texts have the same fingerprint, which no other text is
    likely to share a value with. Repeated rows stay.
    """
    named = df.select(*[F.col(c).alias(f"f{k}") for k, c in enumerate(texts)], *keep)
    schema = StructType([*(StructField(f"f{k}", StringType()) for k in range(len(texts))), *named.schema[len(texts):]])
    prints = named.mapInArrow(partial(_fingerprint_columns, n=len(texts)), schema)
    return prints.select(*keep, *[F.col(f"f{k}").alias(c) for k, c in enumerate(texts.values())])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal values of two fingerprints, which estimates the share of phrases in common, 0 to 1."""
    places = F.sequence(F.lit(1), F.lit(SLOTS * DIGITS), F.lit(DIGITS))
    same = F.filter(places, lambda i: F.substring(a, i, DIGITS) == F.substring(b, i, DIGITS))
    return F.size(same) / F.lit(float(SLOTS))
