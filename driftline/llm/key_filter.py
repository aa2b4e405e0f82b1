"""A filter of 64-bit keys that is small enough to send to every task, however many keys there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the largest filter (8 MB). More keys fill it up, and it then only lets more other keys through.
MOST_BITS = 1 << 26
BITS_A_KEY = 16


class KeyFilter:
    """Tells which keys are certainly not among those it was built from. Keys should be hashes with well mixed bits."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._bytes = words.astype("<u8").tobytes()

    def __contains__(self, key: int) -> bool:
        """Whether a single key may be held; faster than an array of one."""
        last = len(self._bytes) * 8 - 1
        a, b = key & last, key >> 32 & last
        return bool(self._bytes[a >> 3] >> (a & 7) & 1 and self._bytes[b >> 3] >> (b & 7) & 1)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        last = np.uint64(len(self.words) * 64 - 1)
        held = np.ones(len(keys), bool)
        for k in (keys, keys >> np.uint64(32)):
            at = k & last
            held &= (self.words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return held


def key_filter(keys: DataFrame, key: str, most_bits: int = MOST_BITS) -> KeyFilter:
    """The filter of the values of ``key`` (long). Its bits are set on the cluster; the driver gets ``most_bits`` at most."""
    n = keys.count()
    bits = min(most_bits, 1 << max(10, (n * BITS_A_KEY).bit_length()))

    def place(value: Column) -> Column:
        return value.bitwiseAND(F.lit(bits - 1))

    places = keys.select(F.explode(F.array(place(F.col(key)), place(F.shiftrightunsigned(key, 32)))).alias("at"))
    words = places.groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(bits // 64, np.int64)
    out[words.word.to_numpy(np.int64)] = words.bits.to_numpy(np.int64)
    return KeyFilter(out.view(np.uint64))
