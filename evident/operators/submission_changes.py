"""Changes of single submissions between a variant's two latest releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evident.operators import flatten
from evident.operators.snapshot import latest_release_pairs

RELEASES = ("old_release", "new_release")


def review_status_changes(records: DataFrame) -> DataFrame:
    """Submissions that came, went, or changed review status or labels.

    Both payloads of a variant are decoded in one pass and compared in one
    aggregate per accession; submissions without an accession are left out.
    """
    sides = latest_release_pairs(records).select(
        "build", "hgvs_id",
        F.col("old.release_date").alias("old_release"), F.col("new.release_date").alias("new_release"),
        F.explode(F.array(F.struct(F.lit("old").alias("side"), "old.payload"),
                          F.struct(F.lit("new").alias("side"), "new.payload"))).alias("s"),
    ).select("build", "hgvs_id", *RELEASES, "s.side", "s.payload")
    keep = (*RELEASES, "side")
    subs = flatten.submissions(flatten.parse_payloads(sides, keep), keep).where(F.col("accession").isNotNull())

    columns = []
    for side in ("old", "new"):
        here = F.col("side") == side
        labels = F.flatten(F.collect_set(F.when(here, F.split("clinical_significance", ", "))))
        columns += [
            F.bool_or(here).alias(f"in_{side}"),
            F.array_sort(F.collect_set(F.when(here, F.col("review_status")))).alias(f"{side}_review_statuses"),
            F.array_sort(F.array_distinct(labels)).alias(f"{side}_labels"),
        ]
    compared = subs.groupBy("build", "hgvs_id", "accession", *RELEASES).agg(*columns)
    differs = (F.col("old_review_statuses") != F.col("new_review_statuses")) | (F.col("old_labels") != F.col("new_labels"))
    change = (
        F.when(~F.col("in_old"), F.lit("added")).when(~F.col("in_new"), F.lit("removed")).when(differs, F.lit("changed"))
    )
    return compared.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "build", "hgvs_id", "accession", *RELEASES, "change",
        "old_review_statuses", "new_review_statuses", "old_labels", "new_labels",
    )
