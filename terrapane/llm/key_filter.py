"""A bit set of fixed size over 64-bit keys, to leave out rows before a join.

A row whose bit is not set has no partner and need not be shuffled.  The set
is 16 MB at any table size; with very many keys it lets more rows through,
and the join that follows drops them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in the set, as a power of two.
BITS = 27


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bit set of the single column of ``keys``, as 2**BITS / 64 words."""
    key = F.col(keys.columns[0])
    place = key.bitwiseAND((1 << BITS) - 1)
    words = (keys.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast({keys.columns[0]} & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys (int64) that are surely not in the set."""
    place = keys & ((1 << BITS) - 1)
    return (words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
