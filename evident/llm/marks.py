"""A bitmap of fixed size that tells which hashes can be in a table.

Tasks drop what is surely not wanted before it is sent anywhere.  However large the
table grows, the bitmap keeps its size: more hashes then share a mark with one of
the table, so that less is dropped, and an exact join must follow in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 1 << 26
# Bits that are put together in one task.
PIECE = 1 << 20


def _places(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) % np.uint64(BITS)).astype(np.int64)


def marks(hashes: DataFrame) -> np.ndarray:
    """The bitmap of the only column of ``hashes`` (long)."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(_places(batch.column(0).to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array((found // PIECE).astype(np.int32)), pa.array((found % PIECE).astype(np.int32))], ["piece", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[int, np.ndarray] = {}
        for batch in batches:
            piece, at = (c.to_numpy() for c in batch.columns)
            for p in np.unique(piece).tolist():
                pieces.setdefault(p, np.zeros(PIECE, bool))[at[piece == p]] = True
        packed = [np.packbits(b).tobytes() for b in pieces.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(pieces), pa.int32()), pa.array(packed, pa.binary())], ["piece", "bits"])

    bits = np.zeros(BITS // 8, np.uint8)
    packed = hashes.mapInArrow(place, "piece int, place int").repartition("piece").mapInArrow(pack, "piece int, bits binary")
    for piece, part in packed.collect():  # BITS bits at most
        bits[piece * PIECE // 8 : (piece + 1) * PIECE // 8] = np.frombuffer(part, np.uint8)
    return bits


def is_marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned ``hashes`` has a mark."""
    places = _places(hashes)
    return ((bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).astype(bool)
