"""A Merkle tree over a data set, and proofs that its documents are in it.

The leaves are digests of documents, in a tree for each language; the roots of
these trees are the leaves of the tree above them, whose root stands for the whole
data set.  Each node is the digest of the one or two nodes below it.

Proofs are made for many leaves at once.  Each partition of leaves lists the nodes
that it can't derive from its own leaves, every one once, fetches them in one join,
derives the nodes they share, and writes out the proof of every leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evident.llm.batches import gathered, whole_groups
from evident.llm.storage import written
from evident.operators.ordering import position_within_groups

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels that a task builds at once, from 2 ** LEVELS nodes; as many leaves are proved together.
LEVELS = 8
# The tree above those of the languages; their names are empty or begin with '='.
TOP_TREE = "/"

NODES = "tree string, level int, place long, digest string"
PATH = "array<struct<before string, after string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a record: each value with its length in bytes in front, '-' for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_text(path: Column) -> Column:
    """The digests of a proof, from the leaf to the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each group of rows with equal ``keys`` (tree and block)."""
    for table in whole_groups(batches, keys):
        tree, block = (table[k].combine_chunks().dictionary_encode().indices.to_numpy() for k in keys)
        starts = np.flatnonzero(np.concatenate([[True], (tree[1:] != tree[:-1]) | (block[1:] != block[:-1])]))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
            yield table.slice(start, end - start)


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes above ``leaves`` (tree, place from 0, size of the tree, digest), as tree, level, place and digest."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for group in _groups(batches, ["tree", "block"]):
                tree, block, size, level = (group[c][0].as_py() for c in ("tree", "block", "size", "level"))
                digests = group["digest"].to_pylist()
                for up in range(1, LEVELS + 1):
                    if size == 1:
                        break
                    size, digests = -(-size // 2), _parents(digests)
                    first = block << (LEVELS - up)
                    for i, digest in enumerate(digests):
                        yield tree, level + up, first + i, digest, size

        yield from gathered(rows(), schema)

    schema = pa.schema([("tree", pa.string()), ("level", pa.int32()), ("place", pa.int64()), ("digest", pa.string()), ("size", pa.int64())])
    lowest = leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "size")
    nodes, level = lowest, 0
    while not lowest.isEmpty():  # one round for each LEVELS levels
        blocks = lowest.withColumn("block", F.shiftright("place", LEVELS)).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
        built = written(blocks.mapInArrow(build, f"{NODES}, size long"))
        nodes, level = nodes.unionByName(built), level + LEVELS
        lowest = built.where((F.col("level") == level) & (F.col("size") > 1))
    return nodes


def _missing(places: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the nodes that the proofs of all ``places`` need and that don't follow from them."""
    level = 0
    while size > 1:
        beside = places ^ 1
        for place in np.setdiff1d(beside[beside < size], places).tolist():
            yield level, place
        places, size, level = np.unique(places >> 1), -(-size // 2), level + 1


def _paths(own: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> Iterator[tuple[int, list[dict]]]:
    """The proof of every leaf in ``own`` (digests by place)."""
    levels, known = [], own
    while size > 1:
        known = known | {place: digest for (level, place), digest in fetched.items() if level == len(levels)}
        levels.append(known)
        size = -(-size // 2)
        above = {place >> 1 for place in own}
        own = {p: sha256((known[2 * p] + known.get(2 * p + 1, "")).encode()).hexdigest() for p in above}
        known = own
    for place in (levels[0] if levels else own):
        path, at = [], place
        for known in levels:
            beside = known.get(at ^ 1, "")
            path.append({"before": beside if at & 1 else "", "after": "" if at & 1 else beside})
            at >>= 1
        yield place, path


def leaf_proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """(tree, place, path) for each of ``leaves`` (tree, place, size, digest), any part of those that ``nodes`` was built from."""
    own = leaves.select("tree", F.shiftright("place", LEVELS).alias("block"), F.lit(-1).alias("level"), "place", "size", "digest")
    keys = ["tree", "block"]

    def lack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for group in _groups(batches, keys):
                tree, block, size = (group[c][0].as_py() for c in ("tree", "block", "size"))
                for level, place in _missing(np.unique(group["place"].to_numpy()), size):
                    yield tree, block, level, place, size

        yield from gathered(rows(), pa.schema([("tree", pa.string()), ("block", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("size", pa.int64())]))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for group in _groups(batches, keys):
                mine, fetched = {}, {}
                for level, place, digest in zip(*(group[c].to_pylist() for c in ("level", "place", "digest"))):
                    if level < 0:
                        mine[place] = digest
                    else:
                        fetched[level, place] = digest
                tree, size = group["tree"][0].as_py(), group["size"][0].as_py()
                for place, path in _paths(mine, fetched, size):
                    if place in mine:
                        yield tree, place, path

        step = pa.struct([("before", pa.string()), ("after", pa.string())])
        yield from gathered(rows(), pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(step))]))

    lacking = own.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lack, "tree string, block long, level int, place long, size long")
    fetched = lacking.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
    together = own.unionByName(fetched).repartition(*keys).sortWithinPartitions(*keys)
    return together.mapInArrow(expand, f"tree string, place long, path {PATH}")


def _placed(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """``leaves`` with their place in their tree, from 0, and its size."""
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    placed = position_within_groups(leaves, ["tree"], order, name="place")
    return written(placed.withColumn("place", F.col("place") - 1).join(sizes, "tree"))


def with_proofs(docs: DataFrame, **carried: Column) -> DataFrame:
    """The leaf, the roots and the proof of every row of ``docs``.

    ``docs`` has doc_id, source, lang, n_chars and text; other columns are left out,
    but expressions over them can be ``carried`` along.  Returns one row per input
    row: doc_id, leaf, subroot (of the language), root, path (the nodes before and
    after it at each level up to the root) and the carried columns.  Leaves are
    ordered by doc_id, nulls first, then by digest; nulls and empty texts have
    digests of their own, and null is a language.  Repeated rows are leaves each.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id", leaf_digest(*map(F.col, FIELDS)).alias("digest"),
        F.struct(F.lit(True), *(c.alias(n) for n, c in carried.items())).alias("carried"),
    )
    placed = _placed(written(leaves), [F.col("doc_id").asc_nulls_first(), F.col("digest")])
    nodes = tree_nodes(placed)
    # A language's root is the only node of its level.
    roots = nodes.where("size = 1").select(F.lit(TOP_TREE).alias("tree"), F.col("tree").alias("of"), "digest")
    top = _placed(written(roots), [F.col("of")])
    top_nodes = tree_nodes(top)
    root = top_nodes.where("size = 1").select("digest").first()
    above = written(
        top.join(leaf_proofs(top, top_nodes).select("place", F.col("path").alias("path_above")), "place")
        .select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "path_above")
    )
    proofs = leaf_proofs(placed, nodes)
    return placed.join(proofs, ["tree", "place"]).join(above, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
        F.concat("path", "path_above").alias("path"), *(F.col(f"carried.{n}").alias(n) for n in carried),
    )
