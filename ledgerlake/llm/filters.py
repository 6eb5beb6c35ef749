"""Leave out most rows of a large table before a shuffle that would drop them anyway."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.operators.members import Members


def _only(members: Members, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(members.has(batch.column(column).to_numpy())))

    return kept


def only_members(rows: DataFrame, members: Members, column: str) -> DataFrame:
    """The rows whose ``column``, a bigint without NULLs, may be one of ``members``."""
    return rows.mapInArrow(_only(members, column), rows.schema)
