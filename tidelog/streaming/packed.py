"""Many records in one row, as an Arrow table.

Spark hands rows to a stateful processor one by one, with all their columns,
which takes longer than most processors do. Packed records come as whole tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Spark sends some thousand rows at a time, so a row must not get large.
RECORDS_IN_ROW = 256
# Bytes of records that are packed at a time.
PORTION = 64 * 2**20


def _to_bytes(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, records.schema) as stream:
        stream.write_table(records)
    return sink.getvalue().to_pybytes()


def pack(records: pa.Table, by: list[str]) -> pa.Table:
    """Rows of the columns ``by`` and ``records``; those of a row are equal in ``by``."""
    groups = records.select(by).to_pandas().groupby(by, sort=False, dropna=False).ngroup().to_numpy()
    order = np.argsort(groups, kind="stable")
    groups, records = groups[order], records.take(order).combine_chunks()
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])).tolist()
    ends = [*starts[1:], len(groups)]
    rows = [(n, min(RECORDS_IN_ROW, end - n)) for start, end in zip(starts, ends) for n in range(start, end, RECORDS_IN_ROW)]
    packed = pa.array([_to_bytes(records.slice(*row)) for row in rows], pa.binary())
    return records.select(by).take([n for n, _ in rows]).append_column("records", packed)


def unpack(rows: Iterable[pd.DataFrame]) -> Iterator[pa.Table]:
    for frame in rows:
        for records in frame["records"]:
            yield pa.ipc.open_stream(records).read_all()


def portions(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """The same records in tables of about :data:`PORTION` bytes."""
    some: list[pa.Table] = []
    size = 0
    for table in tables:
        some.append(table)
        size += table.nbytes
        if size >= PORTION:
            yield pa.concat_tables(some)
            some, size = [], 0
    if some:
        yield pa.concat_tables(some)


def packed(records: DataFrame, by: str) -> DataFrame:
    """``records`` packed by the columns that ``by`` names with their types."""
    names = [column.split()[0] for column in by.split(", ")]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from pack(pa.Table.from_batches([batch]), names).to_batches()

    return records.mapInArrow(pack_batches, f"{by}, records binary")


class Unpacked(StatefulProcessor):
    """Hands packed records to ``processor`` as they were."""

    def __init__(self, processor: StatefulProcessor):
        self.processor = processor

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.processor.init(handle)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        records = pa.concat_tables(unpack(rows)).to_pandas()
        yield from self.processor.handleInputRows(key, iter([records]), timerValues)

    def close(self) -> None:
        self.processor.close()
