"""Removing long passages that occur more than once in a corpus.

Every byte is removed that lies in a string of 200 bytes which also starts
elsewhere.  Each such string is led by an anchor, the 32 bytes in it whose hash
is smallest: equal strings have equal anchors, so only suffixes behind anchors
that occur twice are indexed.  Stretches of text around an anchor that recur as a
whole need no index; what is left goes into a family of suffix arrays.  New
batches are sorted into an array of their own and scanned against the arrays
that exist; arrays of like size are merged, so that each suffix is merged a
logarithmic number of times.

Suffixes are ordered by a 64-bit hash of their first 200 bytes, which is all that
matters for a match; a second hash, made independently, has to agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from evident.llm.batches import cells, gathered
from evident.llm.storage import interim, written

LENGTH = 200
ANCHOR = 32
FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SHIFT = np.uint64(32)
PLACE_BITS = np.uint64(31)
PLACE_MASK = np.uint64((1 << 31) - 1)
# Strings of a text that are hashed at once.
CHUNK = 1 << 20
# Rows sent back at once.
ROWS = 100_000
# Stretches with one anchor that a task indexes; beyond it their suffixes are dealt out by hash.
CROWDED = 20_000
# Suffixes that are added to the index at once, and at which it is given up between two anchors.
ADDED = 1 << 18


def _mixed(a: np.ndarray, b: np.ndarray, factor: np.uint64) -> np.ndarray:
    mixed = (a ^ (a >> SHIFT)) * factor
    mixed += b
    return mixed


def string_hashes(data: np.ndarray, length: int, factor: np.uint64 = FACTORS[0]) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes, put together from those of half the length."""
    whole, at = None, 0
    part, size = (data.astype(np.uint64) + np.uint64(1)) * factor, 1
    n = len(data) - length + 1
    while size <= length:
        if length & size:
            piece = part[at : at + n]
            whole = piece if whole is None else _mixed(whole, piece, factor)
            at += size
        if size * 2 <= length:
            part = _mixed(part[:-size], part[size:], factor)
        size *= 2
    return whole ^ (whole >> SHIFT)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """(anchor, content, start, strings) of each stretch: strings that start one after the other and share an anchor.

    The last of equal anchors in a string counts, so that no string comes twice in a stretch.
    """
    for offset in range(0, len(text) - LENGTH + 1, CHUNK):
        part = text[offset : offset + CHUNK + LENGTH - 1]
        hashes = string_hashes(np.frombuffer(part, np.uint8), ANCHOR)
        places = PLACE_MASK - np.arange(len(hashes), dtype=np.uint64)
        leading = _smallest((hashes >> PLACE_BITS << PLACE_BITS) | places, LENGTH - ANCHOR + 1)
        start = np.flatnonzero(np.concatenate([[True], leading[1:] != leading[:-1]]))
        anchors = hashes[(PLACE_MASK - (leading[start] & PLACE_MASK)).astype(np.int64)]
        ends = np.append(start[1:], len(leading))
        contents = [xxh3_128_digest(part[a : b + LENGTH - 1]) for a, b in zip(start.tolist(), ends.tolist())]
        yield anchors.view(np.int64), contents, start + offset, ends - start


def all_stretches(texts: DataFrame) -> DataFrame:
    """The stretches of every row of ``texts`` (doc_id, digest, text)."""
    schema = pa.schema([
        *((n, pa.int64()) for n in ("doc_id", "digest", "anchor")), ("content", pa.binary()), ("start", pa.int32()), ("strings", pa.int32()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def ready() -> pa.RecordBatch:
            return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

        for doc_id, digest, text in cells(batches):
            for found in stretches(text):
                n = len(found[0])
                same = [pa.array([v], pa.int64()).take(pa.array(np.zeros(n, np.int32))) for v in (doc_id, digest)]
                held.append(pa.RecordBatch.from_arrays([*same, *(pa.array(f, t.type) for f, t in zip(found, list(schema)[2:]))], schema=schema))
                size += n
                if size >= ROWS:
                    yield ready()
                    held, size = [], 0
        if held:
            yield ready()

    return texts.mapInArrow(cut, "doc_id long, digest long, anchor long, content binary, start int, strings int")


def suffix_hashes(data: np.ndarray) -> np.ndarray:
    """Both hashes of the suffixes of ``data``, one row each."""
    return np.stack([string_hashes(data, LENGTH, factor) for factor in FACTORS])


class SuffixIndex:
    """Suffix arrays of growing size that tell which suffixes have been seen twice.

    A suffix is given by two hashes: the first orders the arrays, and suffixes
    match if both are equal.
    """

    def __init__(self):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []  # hashes in order of the first, and the suffixes' numbers
        self.twice = np.zeros(0, bool)

    def add(self, hashes: np.ndarray) -> None:
        """Number the new suffixes on from the last, and mark them and those that they match."""
        n = hashes.shape[1]
        numbers = len(self.twice) + np.arange(n)
        self.twice = np.append(self.twice, np.zeros(n, bool))
        order = np.argsort(hashes[0], kind="stable")
        hashes, numbers = hashes[:, order], numbers[order]
        same = (hashes[:, 1:] == hashes[:, :-1]).all(axis=0)
        self.twice[numbers[1:][same]] = self.twice[numbers[:-1][same]] = True
        new = np.concatenate([[True], ~same])  # one suffix stands for all equal ones
        for level, known in self._levels:
            at = np.minimum(np.searchsorted(level[0], hashes[0]), level.shape[1] - 1)
            match = (level[:, at] == hashes).all(axis=0)
            self.twice[numbers[match]] = self.twice[known[at[match]]] = True
            new &= ~match
        self._levels.append((hashes[:, new], numbers[new]))
        while len(self._levels) > 1 and len(self._levels[-2][1]) <= 2 * len(self._levels[-1][1]):
            hashes, numbers = (np.concatenate(pair, axis=-1) for pair in zip(self._levels.pop(), self._levels.pop()))
            order = np.argsort(hashes[0], kind="stable")
            self._levels.append((hashes[:, order], numbers[order]))
        self._levels = [level for level in self._levels if len(level[1])]


SUFFIXES = "anchor long, share int, doc_id long, digest long, single boolean, start int, piece binary, places binary, hashes binary"


def _suffixes(texts: DataFrame) -> DataFrame:
    """Suffixes of the stretches ``wanted`` in each text.

    A stretch travels as the ``piece`` of text that holds it, which is smaller
    than its hashes.  Where its anchor is crowded, its suffixes are dealt out by
    hash, as ``places`` and ``hashes``.
    """
    schema = pa.schema([
        ("anchor", pa.int64()), ("share", pa.int32()), ("doc_id", pa.int64()), ("digest", pa.int64()),
        ("single", pa.bool_()), ("start", pa.int32()), ("piece", pa.binary()), ("places", pa.binary()), ("hashes", pa.binary()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, digest, text, wanted in cells(batches):
                for w in wanted:
                    start, size = w["start"], w["strings"] + LENGTH - 1
                    if w["shares"] == 1:
                        yield w["anchor"], 0, doc_id, digest, w["single"], start, text[start : start + size], None, None
                        continue
                    hashes = suffix_hashes(np.frombuffer(text, np.uint8, size, start))
                    shares = hashes[0] % np.uint64(w["shares"])
                    for share in np.unique(shares):
                        places = np.flatnonzero(shares == share).astype(np.int32)
                        yield w["anchor"], int(share), doc_id, digest, w["single"], start, None, places.tobytes(), hashes[:, places].tobytes()

        yield from gathered(rows(), schema)

    return texts.mapInArrow(cut, SUFFIXES)


def _matched(suffixes: DataFrame) -> DataFrame:
    """(doc_id, digest, start, end) of suffixes that occur twice, in stretches that don't recur as a whole."""
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(index: SuffixIndex, owners: list[tuple]):
            at = 0
            for doc_id, digest, single, start, places, n in owners:
                found = np.flatnonzero(index.twice[at : at + n])
                at += n
                if single and len(found):
                    found = start + (found if places is None else np.frombuffer(places, np.int32)[found])
                    breaks = np.flatnonzero(np.diff(found) > LENGTH) + 1
                    for run in np.split(found, breaks):
                        yield doc_id, digest, int(run[0]), int(run[-1]) + LENGTH

        def rows():
            index, owners, waiting, size, last = SuffixIndex(), [], [], 0, None
            for anchor, share, doc_id, digest, single, start, piece, places, hashes in cells(batches):
                if size >= ADDED or (len(index.twice) >= ADDED and (anchor, share) != last):
                    index.add(np.concatenate(waiting, axis=1))
                    waiting, size = [], 0
                    if (anchor, share) != last:  # nothing to come can match what is in the index
                        yield from results(index, owners)
                        index, owners = SuffixIndex(), []
                new = np.frombuffer(hashes, np.uint64).reshape(2, -1) if piece is None else suffix_hashes(np.frombuffer(piece, np.uint8))
                waiting.append(new)
                size += new.shape[1]
                owners.append((doc_id, digest, single, start, places, new.shape[1]))
                last = anchor, share
            if waiting:
                index.add(np.concatenate(waiting, axis=1))
            yield from results(index, owners)

        yield from gathered(rows(), schema)

    keys = ["anchor", "share"]
    return suffixes.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(scan, "doc_id long, digest long, start int, end int")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(doc_id, digest, spans) of the rows of ``texts`` (doc_id, digest, text) with bytes to remove."""
    with interim(all_stretches(texts)) as every:
        # Written first: Spark can split a common anchor only in a join of two tables, not beside an aggregate.
        shared = written(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
        recurring = written(every.join(shared, "anchor", "left_semi"))
    place = F.struct("doc_id", "digest", "start", "strings")
    contents = written(recurring.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")))
    whole = recurring.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(
        "doc_id", "digest", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end")
    )
    differing = written(contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1"))
    wanted = (
        contents.join(differing, "anchor")
        .select(
            F.col("first.doc_id").alias("d"), F.col("first.digest").alias("h"),
            F.struct(
                "anchor", F.col("first.start").alias("start"), F.col("first.strings").alias("strings"), (F.col("n") == 1).alias("single"),
                F.ceil(F.col("different") / CROWDED).cast("int").alias("shares"),
            ).alias("w"),
        )
        .groupBy("d", "h").agg(F.collect_list("w").alias("wanted"))
    )
    own = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("digest") == F.col("h"))
    # Rows that are copies of each other get the same spans: one of them is enough here.
    parts = _matched(_suffixes(texts.join(wanted, own).select("doc_id", "digest", "text", "wanted")))
    return whole.unionByName(parts).groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeated_text(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without the strings of 200 bytes that occur elsewhere.

    ``docs`` has doc_id and text; other columns are left out.  Returns one row
    per input row: doc_id, n_bytes (of the text in UTF-8), n_removed, n_spans
    (removed pieces) and kept (the bytes left over, which may be cut within a
    character).  Null texts count as empty; shorter texts stay whole.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    # The digest tells rows of one doc_id, and those without any, apart.
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), text.alias("text"))
    spans = written(repeated_spans(texts)).withColumnsRenamed({"doc_id": "d", "digest": "h"})
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, text, spans in cells(batches):
                kept, at, removed = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > at or not removed:
                        kept.append(text[at:start])
                        removed += 1
                    at = max(at, end)
                kept.append(text[at:])
                rest = b"".join(kept)
                yield doc_id, len(text), len(text) - len(rest), removed, rest

        yield from gathered(rows(), schema)

    own = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("digest") == F.col("h"))
    return texts.join(spans, own, "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def kept_text_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the whole table ``documents`` without repeated passages, with its digest."""
    kept = without_repeated_text(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
