"""Distinct counts for sizing very large releases and cohorts.

Evidence is stored by variant, so that variants per group are made distinct where
they lie and counted exactly.  Lines are not: there, HyperLogLog++ sketches (``approx_count_distinct``) are fixed-size per group
and merge map-side, so a heavy group (a placeholder condition, a biobank
study) costs one sketch per task instead of a shuffle of all its ids.  The
relative standard deviation of 1% keeps estimates well inside 5%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RSD = 0.01
TOP_N = 25


def approx_variants_by(evidence_rows: DataFrame, group: str) -> DataFrame:
    """Distinct hgvs_id per (build, group), NULL groups dropped."""
    pairs = evidence_rows.where(F.col(group).isNotNull()).select("build", "hgvs_id", group).distinct()
    return pairs.groupBy("build", group).agg(F.count(F.lit(1)).alias("approx_variants"))


def approx_distinct_variants_per_study(lines: DataFrame) -> DataFrame:
    """Estimated distinct variant ids per study."""
    return (
        lines.where(F.col("hgvs_id").isNotNull())
        .groupBy("study_id")
        .agg(F.approx_count_distinct("hgvs_id", RSD).alias("approx_variants"))
    )


def approx_top_conditions(evidence_rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n conditions with the most (estimated) distinct variants, all builds together.

    A variant is (build, hgvs_id); ties are broken by condition name.  The
    final ``orderBy().limit()`` is a distributed top-k (each task keeps n).
    """
    variant = F.xxhash64("build", "hgvs_id")
    return (
        evidence_rows.where(F.col("condition").isNotNull())
        .groupBy("condition")
        .agg(F.approx_count_distinct(variant, RSD).alias("approx_variants"))
        .orderBy(F.col("approx_variants").desc(), F.col("condition").asc())
        .limit(n)
    )
