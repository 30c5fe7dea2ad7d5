"""The evidence records that overlap a variant or lie nearest to it.

Chromosomes are cut into bins.  Overlaps are found within the bins that both sides
cover.  For the nearest record on either side it is enough to know, for each bin, the
last end before it and the first start after it: positions are made distinct first,
so that a bin holds a bounded number of them however crowded the place is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evident.functions.labels import UNREPORTED
from evident.functions.records import chromosome_name, location
from evident.operators.verdict import verdict_sets

BIN = 1 << 17
PLACE = ["build", "chrom"]
VARIANT = ["build", "hgvs_id"]


def _bin(position: Column) -> Column:
    return F.floor(position / BIN)


def _overlapping(variants: DataFrame, records: DataFrame) -> DataFrame:
    """(build, hgvs_id, record_hgvs_id) of all overlaps, each found in the first bin that both cover."""
    def dealt(rows: DataFrame, first: str, last: str) -> DataFrame:
        return rows.withColumn("bin", F.explode(F.sequence(_bin(F.col(first)), _bin(F.col(last)))))

    both = dealt(variants, "first", "last").join(dealt(records, "start", "end"), on=[*PLACE, "bin"])
    overlap = (F.col("start") <= F.col("last")) & (F.col("end") >= F.col("first"))
    return both.where(overlap & (F.col("bin") == _bin(F.greatest("start", "first")))).select(*VARIANT, "record_hgvs_id")


def nearest_before(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``wanted`` position the greatest ``known`` one that is smaller (both: build, chrom, at), as ``found``.

    The greatest known position of all earlier bins comes from one row for each bin.
    """
    sides = wanted.distinct().withColumn("known", F.lit(False)).unionByName(known.distinct().withColumn("known", F.lit(True))).withColumn("bin", _bin(F.col("at")))
    known_at = F.when(F.col("known"), F.col("at"))
    earlier = Window.partitionBy(*PLACE).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = sides.groupBy(*PLACE, "bin").agg(F.max(known_at).alias("top")).select(*PLACE, "bin", F.max("top").over(earlier).alias("carried"))
    within = Window.partitionBy(*PLACE, "bin").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = sides.withColumn("inside", F.max(known_at).over(within)).where(~F.col("known"))
    return found.join(bins, on=[*PLACE, "bin"]).select(*PLACE, "at", F.coalesce("inside", "carried").alias("found"))


def _mirrored(rows: DataFrame) -> DataFrame:
    return rows.withColumn("at", -F.col("at"))


def nearby_evidence(lines: DataFrame, current: DataFrame, verdicts: DataFrame, keep=lambda df: df) -> DataFrame:
    """The nearest records of every variant in ``lines`` that has none of its own.

    Columns: build, hgvs_id, record_hgvs_id, distance (0: they overlap) and the
    record's verdicts.  All records at the smallest distance are listed; a variant
    without any record on its chromosome keeps one row with NULLs.  ``keep`` stores
    tables that are read several times.
    """
    spans = lines.where(F.col("hgvs_id").isNotNull()).select(
        *VARIANT, chromosome_name(F.col("chrom")).alias("chrom"), F.col("pos").alias("first"),
        (F.col("pos") + F.greatest(F.length(F.trim("ref")), F.lit(1)) - 1).alias("last"),
    )
    variants = keep(spans.join(current.select(*VARIANT), on=VARIANT, how="left_anti").distinct())
    located = current.select("build", F.col("hgvs_id").alias("record_hgvs_id"), location(F.col("payload"), F.col("build")).alias("l"))
    records = keep(located.select("build", chromosome_name(F.col("l.chrom")).alias("chrom"), "record_hgvs_id", "l.start", "l.end").where("start <= end AND chrom IS NOT NULL"))

    overlaps = keep(_overlapping(variants, records))
    apart = variants.join(overlaps.select(*VARIANT), on=VARIANT, how="left_anti")

    def points(rows: DataFrame, column: str) -> DataFrame:
        return rows.select(*PLACE, F.col(column).alias("at"))

    before = nearest_before(points(apart, "first"), points(records, "end")).withColumnsRenamed({"at": "first", "found": "end"})
    after = _mirrored(nearest_before(_mirrored(points(apart, "last")), _mirrored(points(records, "start")))).select(*PLACE, F.col("at").alias("last"), (-F.col("found")).alias("start"))
    sides = apart.join(before, on=[*PLACE, "first"]).join(after, on=[*PLACE, "last"])
    distance = F.least(F.col("first") - F.col("end"), F.col("start") - F.col("last"))
    nearest = sides.withColumn("distance", distance)
    left = nearest.where(F.col("first") - F.col("end") == F.col("distance")).select(*VARIANT, *PLACE[1:], "end", "distance").join(records.drop("start"), on=[*PLACE, "end"])
    right = nearest.where(F.col("start") - F.col("last") == F.col("distance")).select(*VARIANT, *PLACE[1:], "start", "distance").join(records.drop("end"), on=[*PLACE, "start"])
    columns = [*VARIANT, "record_hgvs_id", "distance"]
    found = overlaps.withColumn("distance", F.lit(0).cast("bigint")).unionByName(left.select(*columns)).unionByName(right.select(*columns)).distinct()
    sets = verdict_sets(verdicts, "verdicts").withColumnRenamed("hgvs_id", "record_hgvs_id")
    shown = F.when(F.col("record_hgvs_id").isNotNull(), F.coalesce("verdicts", F.array(F.lit(UNREPORTED))))
    return (
        variants.select(*VARIANT).distinct().join(found, on=VARIANT, how="left").join(sets, on=["build", "record_hgvs_id"], how="left")
        .select(*columns, shown.alias("verdicts"))
    )
