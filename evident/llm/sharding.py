"""Assigning records to weighted shards by rendezvous hashing.

Every record draws a score for each shard from its key alone and goes to the
shard of the highest score.  A further shard takes records only into itself;
all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evident.llm.storage import saved

SHARDS = 40
# Bytes that a record takes besides its text.
OVERHEAD_BYTES = 16
# Rows of a shard that are numbered together.
BLOCK_ROWS = 50_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that a record with this key belongs to."""
    def score(shard: int, weight: float) -> Column:
        # A number between 0 and 1 from the hash's upper 53 bits; a shard of double weight wins twice as often.
        drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + 0.5) / float(1 << 53)
        return F.struct((F.log(drawn) / weight).alias("score"), F.lit(-shard).alias("shard"))

    if len(weights) == 1:
        return F.lit(0)
    return (-F.greatest(*(score(i, w) for i, w in enumerate(weights)))["shard"]).cast("int")


def with_slots(rows: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` (with shard) numbered in each shard from 0 without gaps.

    A shard is cut into blocks by the hash of its rows, as many as its size
    asks for; rows are numbered in their block, after all rows of earlier blocks.
    """
    sizes = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
    place = F.xxhash64(*rows.columns)
    blocks = (F.col("rows") / block_rows).cast("int") + 1
    cut = rows.join(sizes, "shard").withColumn("block", F.pmod(place, blocks).cast("int")).drop("rows")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(key, *(c for c in rows.columns if c != key)))
    return (
        cut.withColumn("within", within).join(starts, ["shard", "block"])
        .withColumn("slot", F.col("start") + F.col("within") - 1).drop("block", "within", "start")
    )


def sharded(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, next_weight: float = 1.0) -> DataFrame:
    """The shard and the place in it of every row of ``docs``.

    ``docs`` has doc_id and text; other columns are left out.  ``weights`` has
    the share of each shard; ``next_weight`` is that of the shard that would be
    added next.  Returns one row per input row: doc_id, size (bytes of the text
    and overhead), text_crc32, law ('key': the key and the shards decide), shard,
    slot and grown_shard (the shard once the next one exists).  A null text has
    no bytes; rows without doc_id share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), [*weights, next_weight]).alias("grown_shard"),
    )
    return with_slots(saved(rows), "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table ``documents`` in shards of equal weight."""
    return sharded(spark.read.parquet(f"{folder}/documents.parquet"))
