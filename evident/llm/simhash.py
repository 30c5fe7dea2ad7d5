"""Near-duplicate documents by SimHash fingerprints joined in a binary trie.

Two fingerprints that differ in at most three bits agree in at least one of
four blocks of 16 bits.  The fingerprints are therefore arranged in four
tries, each with another block at the top.  Below a node of that block the
trie is joined with itself: pairs of nodes are followed down together, each
step adds the bits in which they differ, and a pair is dropped once it has more
than the allowed number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from evident.llm.batches import cells, gathered
from evident.llm.components import component_roots
from evident.llm.storage import saved

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Shingles whose bits are counted at once.
COUNTED = 1 << 15

# A top node with more fingerprints than this is dealt out in groups, a task for each two groups.
GROUP = 100_000
# Fingerprints that a task joins at once, whole top nodes together, and node pairs that it follows at once.
JOINED = 200_000
FOLLOWED = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the word shingles; zero for a text without words."""
    words = text.lower().split()  # of bytes: A-Z, and ASCII white space
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 or len(words) == shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, COUNTED):
        part = hashes[at : at + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) for every row of ``docs``; a null text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("print", pa.int64())])

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from gathered(((i, fingerprint(text or b"", shingle_words)) for i, text in cells(batches)), schema)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(prints, "doc_id long, print long")


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each a and b; ``root`` leads every element to the smallest of its set."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := root[root], root):
            root[:] = further


def trie_sets(keys: np.ndarray, tops: np.ndarray, top_bits: int, max_bits: int) -> np.ndarray:
    """For each key the first key that it is linked with, directly or through others.

    ``keys`` are unsigned, sorted below each top node; ``tops`` has the start of
    each top node and the end of the last.  Keys are linked if they share a top
    node and differ in at most ``max_bits`` bits.
    """
    root = np.arange(len(keys))
    ones: dict[int, np.ndarray] = {}

    def middle(start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
        """Where the keys with the bit set begin."""
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int32)]).astype(np.int32)
        return end - (ones[bit][end] - ones[bit][start])

    # Pairs of nodes as columns: start and end of one, start and end of the other, bits that differ so far.
    start, end = tops[:-1], tops[1:]
    todo = [(BITS - top_bits - 1, np.stack([start, end, start, end, np.zeros_like(start)]))]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > FOLLOWED:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a0, a1, b0, b1, bits = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
            _unite(root, a[near], b[near])
            a0, a1, b0, b1, bits = pairs[:, ~single]
        if bit < 0 or not len(a0):
            continue  # keys are distinct, so that at the last bit only single keys are left
        am, bm = middle(a0, a1, bit), middle(b0, b1, bit)
        alike = a0 == b0
        below = np.concatenate(
            [
                np.stack([a0, am, b0, bm, bits]),
                np.stack([am, a1, bm, b1, bits]),
                np.stack([a0, am, bm, b1, bits + 1]),
                np.stack([am, a1, b0, bm, bits + 1])[:, ~alike],
            ],
            axis=1,
        )
        a0, a1, b0, b1, bits = below
        kept = (a1 > a0) & (b1 > b0) & (bits <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        if kept.any():
            todo.append((bit - 1, below[:, kept]))
    return root


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS, group: int = GROUP) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values within ``max_bits`` bits.

    Every two such fingerprints are connected through links, not each two by a
    link of their own: a task returns at most one link for each of its rows.
    """
    width = BITS // (max_bits + 1)
    tries = prints.select(F.explode(F.array(*(_turned(k * width) for k in range(max_bits + 1)))).alias("t")).select(
        "t.turned", "t.key", F.shiftrightunsigned("t.key", BITS - width).alias("top")
    )
    crowded = (
        tries.groupBy("turned", "top").count().where(F.col("count") > group)
        .select("turned", "top", F.ceil(F.col("count") / group).cast("int").alias("groups"))
    )
    own = F.pmod(F.xxhash64("key"), F.col("groups")).cast("int")
    dealt = (
        tries.join(crowded, ["turned", "top"], "left")
        .withColumn("groups", F.coalesce("groups", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        .select("turned", "top", F.least("own", "other").alias("g"), F.greatest("own", "other").alias("h"), "key")
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turned, keys, tops in _whole_nodes(batches):
            root = trie_sets(keys, tops, width, max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            for at in range(0, len(linked), FOLLOWED):
                some = linked[at : at + FOLLOWED]
                ends = [_turned_back(keys[i], turned[i]).view(np.int64) for i in (some, root[some])]
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], schema=schema)

    order = ["turned", "top", "g", "h"]
    return dealt.repartition(*order).sortWithinPartitions(*order, "key").mapInArrow(links, "a long, b long")


def _turned(left: int) -> Column:
    """The fingerprint with its first ``left`` bits moved to the end."""
    key = F.shiftleft("print", left).bitwiseOR(F.shiftrightunsigned("print", BITS - left)) if left else F.col("print")
    return F.struct(F.lit(left).alias("turned"), key.alias("key"))


def _turned_back(keys: np.ndarray, turned: np.ndarray) -> np.ndarray:
    left = turned.astype(np.uint64)
    return np.where(left == 0, keys, (keys >> left) | (keys << ((np.uint64(BITS) - left) % np.uint64(BITS))))


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(turned, keys, starts of the top nodes and end of the last), in pieces that split no node."""
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(5)]
        held.append(np.stack([c.astype(np.int64) for c in columns]))
        size += batch.num_rows
        if size >= JOINED:
            rows = np.concatenate(held, axis=1)
            starts = _starts(rows)
            if len(starts) > 1:
                yield _piece(rows[:, : starts[-1]])
                rows = rows[:, starts[-1] :]
            held, size = [rows], 0  # a node that goes on is looked at again once as much has been added
    if held:
        yield _piece(np.concatenate(held, axis=1))


def _starts(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], (rows[:4, 1:] != rows[:4, :-1]).any(axis=0)]))


def _piece(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Signed order sorts keys of one top node right: they share their first bit.
    return rows[0], rows[4].view(np.uint64), np.append(_starts(rows), rows.shape[1])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's fingerprint and the smallest doc_id that it is linked with.

    ``docs`` has doc_id and text; other columns are left out.  Returns one row
    per input row: doc_id, fingerprint (16 hexadecimal digits) and component_id.
    Null, empty and blank texts have fingerprint zero and are linked like any
    others.  A null doc_id is never a component_id, unless no row of the group
    has another.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(linked_prints(distinct, max_bits))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = saved(rooted.join(groups, "root").select("print", "component_id"))
    return prints.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of smallest doc_id.

    Rows that repeat a doc_id count as one document, of which one row stays.
    Rows without a doc_id can't be told apart and stay as they are.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole table ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
