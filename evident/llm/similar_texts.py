"""Documents linked by the share of five-word shingles that they have in common.

Sets of shingles are joined through an index that lists, for each shingle, the sets
that hold it.  Shingles are ordered from rare to frequent, and a list by how much of
a set is left behind the shingle: the search stops where too little is left for the
required overlap.  The overlaps of one set with all others are kept, and those of a
similar set follow from them by the few shingles in which the two differ.

The index is used twice.  First it holds the 64 smallest shingle hashes of every
document, which are enough to tell which documents can be linked.  Only those meet
with their whole sets, each document once, where the exact overlaps are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from evident.llm.batches import cells, gathered, whole_groups
from evident.llm.components import component_roots
from evident.llm.marks import is_marked, marks
from evident.llm.storage import written

WORDS = 5
# Sets are linked if NEED[1] * overlap >= NEED[0] * (sum of their sizes), which is a Jaccard similarity of 0.8.
NEED = (4, 9)
# Hashes of a document that are compared first, and what half of them must have in common: sets with a similarity
# of 0.8 fall below it with a probability under 1e-8.
HEAD = 64
HEAD_NEED = (2, 9)
# A document is looked up under so many of its hashes.
KEYS = 24
# Hashes under which more documents than this are found are passed over by documents that have at most SPARED of
# them: linked documents have so many keys in common that they meet under another (probability of missing < 1e-9).
CROWDED = 1000
SPARED = 5
LEAST_SPARED = 8
# Shingles that are joined in one task; larger groups are dealt out, a task for each two parts.
JOINED = 2_000_000


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; a shorter text is one shingle, one without words has none."""
    words = text.lower().split()  # of bytes: A-Z, and ASCII white space
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < WORDS:
        return np.array([xxh64_intdigest(b" ".join(words))], np.uint64)
    found = map(b" ".join, zip(*(words[i:] for i in range(WORDS))))
    return np.unique(np.fromiter(map(xxh64_intdigest, found), np.uint64, len(words) - WORDS + 1))


class _Index:
    """Sets of one group, listed by element."""

    def __init__(self, elements: np.ndarray, owner: np.ndarray, sizes: np.ndarray, need: tuple[int, int]):
        self.sizes, self.need = sizes, need
        _, number, counts = np.unique(elements, return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        counts = np.sort(counts)
        order = np.lexsort((rank[number], owner))
        element = rank[number][order]
        ends = np.cumsum(sizes)
        place = np.arange(len(element)) - np.repeat(ends - sizes, sizes)
        # Elements of a single set are left out; they count in the places of the others.
        shared = counts[element] > 1
        self.element, self.of, place = element[shared], owner[order][shared], place[shared]
        self.start = np.searchsorted(self.of, np.arange(len(sizes) + 1))
        self.place = place
        # What a set can still have in common from here on, as the largest size of a partner it is enough for.
        share, whole = need
        reach = (whole - share) * sizes[self.of] - whole * place
        by_reach = np.lexsort((-reach, self.element))
        self.listed, self.reach = self.of[by_reach], -reach[by_reach]
        self.lists = np.searchsorted(self.element[by_reach], np.arange(len(counts) + 1))
        self.marked = np.zeros(len(counts), bool)
        self.base = -1

    def elements(self, i: int) -> np.ndarray:
        return self.element[self.start[i] : self.start[i + 1]]

    def candidates(self, i: int) -> np.ndarray:
        """Sets that may be linked with set ``i``: they share an element with enough behind it in both."""
        share, whole = self.need
        size = int(self.sizes[i])
        found = []
        for element, place in zip(self.elements(i).tolist(), self.place[self.start[i] : self.start[i + 1]].tolist()):
            if (whole - share) * size < whole * place + share:  # too little is left of this set
                break
            start, end = self.lists[element], self.lists[element + 1]
            found.append(self.listed[start : start + np.searchsorted(self.reach[start:end], -share * size, side="right")])
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def _counted(self, elements: np.ndarray) -> np.ndarray:
        lists = [self.listed[self.lists[e] : self.lists[e + 1]] for e in elements.tolist()]
        return np.bincount(np.concatenate(lists), minlength=len(self.sizes)) if lists else np.zeros(len(self.sizes), np.int64)

    def overlaps(self, i: int) -> np.ndarray:
        """Elements that set ``i`` shares with every set, worked out from those of the last set if the two are alike."""
        own = self.elements(i)
        if self.base >= 0:
            before = self.elements(self.base)
            if 4 * self.known[i] > len(own) + len(before):
                self.marked[before] = True
                more = own[~self.marked[own]]
                self.marked[own] = False
                less = before[self.marked[before]]
                self.marked[before] = False
                self.known = self.known + self._counted(more) - self._counted(less)
                self.base = i
                return self.known
        self.base, self.known = i, self._counted(own)
        return self.known


def linked_sets(elements: np.ndarray, sizes: np.ndarray, need: tuple[int, int] = NEED) -> np.ndarray:
    """For each set the first set that it is linked with, directly or through others.

    ``elements`` has the distinct elements of one set after the other, ``sizes`` their numbers.
    """
    root = np.arange(len(sizes))
    index = _Index(elements, np.repeat(root, sizes), sizes, need)
    share, whole = need
    for i in range(len(sizes)):
        near = index.candidates(i)
        if not len(near) or not (root[near] != root[i]).any():
            continue
        overlaps = index.overlaps(i)
        linked = np.flatnonzero((overlaps > 0) & (whole * overlaps >= share * (sizes + sizes[i])))
        joined = np.unique(root[np.append(linked, i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def _links(rows: DataFrame, keys: list[str], kind: type, need: tuple[int, int]) -> DataFrame:
    """Links (a, b) within each group of ``rows`` (keys, id, size, elements); groups of many elements are dealt out."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.sum("size") / JOINED).cast("int").alias("parts")).where("parts > 1")
    dealt = (
        rows.join(sizes, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*keys, F.least("own", "other").alias("g"), F.greatest("own", "other").alias("h"), "id", "elements")
    )
    order = [*keys, "g", "h"]
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, order):
            places = np.stack([table[c].to_numpy() for c in order])
            starts = np.flatnonzero(np.concatenate([[True], (places[:, 1:] != places[:, :-1]).any(axis=0)]))
            ids = table["id"].to_numpy()
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                if end - start > 1:
                    sets = [np.frombuffer(s, kind) for s in table["elements"].slice(start, end - start).to_pylist()]
                    root = linked_sets(np.concatenate(sets), np.array(list(map(len, sets))), need)
                    of = np.flatnonzero(root != np.arange(len(root)))
                    if len(of):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[start + of]), pa.array(ids[start + root[of]])], schema=schema)

    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(join, "a long, b long")


def _signatures(docs: DataFrame) -> DataFrame:
    """Size, digest, keys and first hashes of the set of each document."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("size", pa.int64()), ("digest", pa.binary()), ("keys", pa.list_(pa.int64())), ("head", pa.binary()),
    ])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, text_hash, text in cells(batches):
                found = shingles(text or b"")
                # The upper halves of the hashes are in the same order.
                head = np.unique((found[:HEAD] >> np.uint64(32)).astype(np.uint32))
                yield doc_id, text_hash, len(found), xxh3_128_digest(found.tobytes()), found[:KEYS].view(np.int64).tolist(), head.tobytes()

        yield from gathered(rows(), schema)

    columns = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return columns.mapInArrow(sign, "doc_id long, text_hash long, size long, digest binary, keys array<long>, head binary")


def _possible_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of ``sets`` (id, size, keys, head) that can be linked."""
    keys = sets.select("id", "size", F.explode("keys").alias("key"))
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = written(keys.join(counts, "key").withColumn("crowded", F.col("n") > CROWDED).drop("n"))
    spared = (
        found.where("crowded").groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size"))
        .where((F.col("n") <= SPARED) & (F.col("size") >= LEAST_SPARED)).select("id", F.lit(True).alias("crowded"))
    )
    listed = found.join(spared, ["id", "crowded"], "left_anti").select("key", "id")
    heads = sets.select("id", F.least("size", F.lit(HEAD)).alias("size"), F.col("head").alias("elements"))
    return _links(written(listed.join(heads, "id")), ["key"], np.uint32, HEAD_NEED)


def _whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(block, id, size, elements) of the documents ``wanted`` (doc_id, text_hash, block, id)."""
    bits = docs.sparkSession.sparkContext.broadcast(marks(wanted.select("text_hash")))
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("size", pa.int64()), ("elements", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            wanted = (b.filter(pa.array(is_marked(bits.value, b.column("text_hash").to_numpy().view(np.uint64)))) for b in batches)
            for doc_id, text_hash, text in cells(wanted):
                found = shingles(text or b"")
                yield doc_id, text_hash, len(found), found.tobytes()

        yield from gathered(rows(), schema)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    sets = texts.mapInArrow(cut, "doc_id long, text_hash long, size long, elements binary")
    named = wanted.withColumnsRenamed({"doc_id": "d", "text_hash": "h"})
    return sets.join(named, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))).select("block", "id", "size", "elements")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Every row's number of shingles and the smallest doc_id that it is linked with.

    ``docs`` has doc_id and text; other columns are left out.  Texts are linked if
    they have at least four fifths of their shingles in common.  Returns one row per
    input row: doc_id, n_shingles and component_id, the smallest doc_id reachable
    through links.  Null, empty and blank texts have no shingles and are linked with
    nothing, not even each other.  A null doc_id is a component_id only where no row
    of the group has another.
    """
    signed = written(_signatures(docs))
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    # Equal sets are one from here on.
    sets = written(
        signed.where("size > 0").groupBy("digest").agg(first, F.min("doc_id").alias("least_id"), F.first("size").alias("size"), F.first("keys").alias("keys"), F.first("head").alias("head"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    blocks = component_roots(_possible_links(sets))
    wanted = written(blocks.join(sets, F.col("node") == F.col("id")).select("first.*", F.col("root").alias("block"), "id"))
    roots = component_roots(_links(written(_whole_sets(docs, wanted)), ["block"], np.uint64, NEED))
    rooted = sets.join(roots, F.col("id") == F.col("node"), "left").select("digest", "least_id", F.coalesce("root", "id").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = written(rooted.join(least, "root").select("digest", "component_id"))
    linked = signed.where("size > 0").join(components, "digest").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return linked.unionByName(signed.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar texts in the whole table ``documents``."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
