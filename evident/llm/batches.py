"""Reading and writing Arrow batches inside tasks, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc

# Rows are sent back to the JVM once about so many bytes have gathered.
FLUSH_BYTES = 8 << 20


def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of the batches as tuples; one row's values exist in Python at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(v.as_py() for v in row)


def gathered(rows: Iterable[tuple], schema: pa.Schema, flush_bytes: int = FLUSH_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches of ``schema`` from ``rows``, each of about ``flush_bytes`` at most (or one row)."""
    columns: list[list] = [[] for _ in schema]
    held = 0
    for row in rows:
        for column, value in zip(columns, row):
            column.append(value)
            held += len(value) if isinstance(value, (str, bytes, list)) else 8
        if held >= flush_bytes:
            yield _batch(columns, schema)
            columns, held = [[] for _ in schema], 0
    if columns[0]:
        yield _batch(columns, schema)


def _batch(columns: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], least_bytes: int = FLUSH_BYTES) -> Iterator[pa.Table]:
    """Tables of about ``least_bytes`` or more that split no group; rows come sorted by ``keys``, which hold no nulls."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= least_bytes:
            table = pa.Table.from_batches(held).combine_chunks()
            last = reduce(pc.and_, (pc.equal(table[k], table[k][-1]) for k in keys))
            start = table.num_rows - pc.sum(last).as_py()
            if start:
                yield table.slice(0, start)
            # A group that goes on is looked at again once as much has been added.
            held, size = table.slice(start).to_batches(), 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
