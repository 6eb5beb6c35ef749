"""Tell which rows of a large table have one of many given keys, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most bits of a filter: 32 MB.
FILTER_BITS = 1 << 28


class Members:
    """A filter of bounded size that lets all given whole numbers through, and few others.

    It has a bit for each number's lowest bits. With very many numbers it lets
    more of the others through, so whoever uses it still has to compare exactly.
    """

    def __init__(self, rows: DataFrame, column: str) -> None:
        """At most FILTER_BITS / 64 rows come to the driver."""
        rows = rows.where(F.col(column).isNotNull())
        number = F.col(column).cast("bigint")
        bits = 1 << 16
        wanted = 16 * rows.count()
        while bits < min(wanted, FILTER_BITS):
            bits *= 2
        place = number.bitwiseAND(F.lit(bits - 1))
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
        found = rows.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        table = np.zeros(bits // 64, np.uint64)
        table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
        self.sent = rows.sparkSession.sparkContext.broadcast(table)

    def has(self, numbers: np.ndarray) -> np.ndarray:
        """Whether each 64-bit number may be one of the given ones."""
        return self._test()(numbers)

    def _test(self) -> Callable[[np.ndarray], np.ndarray]:
        """The test as a function that tasks can run without this package."""
        sent = self.sent

        def test(numbers: np.ndarray) -> np.ndarray:
            table = sent.value
            place = numbers.view(np.uint64) & np.uint64(64 * len(table) - 1)
            return (table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1

        return test

    def may_hold(self, column: str) -> Column:
        """False where ``column`` is certainly none of the given numbers. NULL may be among them."""
        test = self._test()
        has = F.pandas_udf(lambda numbers: pd.Series(test(numbers.to_numpy())), "boolean")
        return F.col(column).isNull() | has(F.coalesce(F.col(column).cast("bigint"), F.lit(0)))
