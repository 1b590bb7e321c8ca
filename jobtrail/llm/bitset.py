"""Bit sets of fixed size that tell which keys may be in a table.

A key that is in the table is always found; one that isn't is found by chance
now and then. So a set may only thin out rows before an exact join or count:
its size decides how much traffic is saved, never what comes out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 26  # bits of a hash that choose a place: 64 million places, 8 MB


def bits_of(keys: DataFrame, column: str) -> np.ndarray:
    """The set of the 64-bit hashes in ``column``, 64 places to an item."""
    place = F.shiftrightunsigned(F.col(column), 64 - SIZE)
    one = F.expr(f"shiftleft(1L, int(shiftrightunsigned({column}, {64 - SIZE}) & 63))")
    items = keys.groupBy(F.shiftright(place, 6).alias("item")).agg(F.bit_or(one).alias("bits")).toArrow()
    found = np.zeros(2 ** (SIZE - 6), np.uint64)
    found[items["item"].to_numpy()] = items["bits"].to_numpy().view(np.uint64)
    return found


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` the set may hold."""
    place = hashes >> np.uint64(64 - SIZE)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
