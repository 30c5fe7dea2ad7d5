"""Sums of numpy arrays over all partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PART = 2048


def summed(df: DataFrame, part_of: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum over partitions of the arrays that ``part_of`` makes of their batches.

    Arrays are cut into parts that are added up on the executors; only the
    total, of the fixed size ``shape``, comes back.
    """
    partial = pa.schema([("part", pa.int32()), ("numbers", pa.list_(pa.float64()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.asarray(part_of(batches), np.float64).ravel()
        parts = [flat[i : i + PART] for i in range(0, len(flat), PART)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.list_(pa.float64()))], schema=partial
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers = numbers.values.to_numpy()
                totals[part] = totals[part] + numbers if part in totals else numbers
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(totals, pa.int32()), pa.array(totals.values(), pa.list_(pa.float64()))], schema=partial
            )

    kind = "part int, numbers array<double>"
    total = np.zeros(int(np.prod(shape)))
    for part, numbers in df.mapInArrow(cut, kind).repartition("part").mapInArrow(add, kind).collect():
        total[part * PART : part * PART + len(numbers)] += numbers
    return total.reshape(shape)
