"""Distinct variants by build, study, chromosome and verdict, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evident.functions.variants import chromosome_rank

KEYS = ["build", "study_id", "chrom_rank", "clinical_significance"]


def summary_subtotals(lines: DataFrame, per_variant: DataFrame) -> DataFrame:
    """One row for every combination of values of every choice of :data:`KEYS`; NULL means all.

    A verdict belongs to a variant, so that all lines of a variant have the same
    ones.  Lines are therefore counted for each study's variants first.  These few
    rows are what the grouping sets multiply, and lines add up while variants,
    which must not, are made distinct within each set.
    """
    counted = (
        lines.where(F.col("hgvs_id").isNotNull())
        .groupBy("study_id", F.col("build").alias("of_build"), "hgvs_id", chromosome_rank(F.col("chrom")).alias("chrom_rank"))
        .agg(F.count(F.lit(1)).alias("n_lines")).withColumn("build", F.col("of_build"))
    )
    verdicts = per_variant.select(F.col("build").alias("of_build"), "hgvs_id", "clinical_significance").distinct()
    with_verdicts = counted.join(verdicts, on=["of_build", "hgvs_id"], how="left").fillna("UNREPORTED", ["clinical_significance"])

    def grouped(rows: DataFrame, always: list[str]) -> DataFrame:
        free = [k for k in KEYS[:3]]
        sets = [[F.col(c) for c in (*chosen, *always, "of_build", "hgvs_id")] for n in range(len(free) + 1) for chosen in combinations(free, n)]
        every = [F.col(c) for c in (*free, *always, "of_build", "hgvs_id")]
        variants = rows.groupingSets(sets, *every).agg(F.grouping_id().alias("choice"), F.sum("n_lines").alias("lines"))
        return variants.groupBy("choice", *free, *always).agg(F.count(F.lit(1)).alias("n_variants"), F.sum("lines").alias("n_lines"))

    without = grouped(counted, []).withColumn("clinical_significance", F.lit(None).cast("string"))
    columns = [*KEYS, "n_variants", "n_lines"]
    return without.select(*columns).unionByName(grouped(with_verdicts, ["clinical_significance"]).select(*columns))
