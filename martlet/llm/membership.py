"""A small filter that tells which rows surely have no match in another table.

Joining long texts with a list of ids moves all texts.  If few of them match, it is
better to leave the others out first, where they are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

BITS = 1 << 25  # 4 MB for every task, however many keys there are


class LikelyMembers:
    """A test for longs: false only for those that are not in the one column of ``keys``.

    Keys are hashed to a bitmap of fixed size.  With more keys than a fraction of
    ``bits`` more rows pass for nothing, so an exact join must follow.
    """

    def __init__(self, keys: DataFrame, bits: int = BITS):
        self.bits = bits
        parts = keys.select(self.place(F.col(keys.columns[0])).alias("at")).groupBy(
            F.bitmap_bucket_number("at").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("marks")).collect()
        self.marks = np.zeros(max(1, bits // 32768) * 4096, np.uint8)
        for part, found in parts:
            self.marks[(part - 1) * 4096:part * 4096] = np.frombuffer(found, np.uint8)

    def place(self, key: Column) -> Column:
        """Where a key stands in the bitmap."""
        return F.pmod(F.xxhash64(key), F.lit(self.bits)) + 1  # Spark's bitmaps count from 1

    def marked(self, places: np.ndarray) -> np.ndarray:
        """Which of the places are taken, for use within a task."""
        at = places - 1
        return (self.marks[at >> 3] >> (at & 7) & 1).astype(bool)

    def likely(self, key: Column) -> Column:
        """The test as a column."""
        test = F.pandas_udf(lambda places: pd.Series(self.marked(places.to_numpy())), "boolean")
        return test(self.place(key))
