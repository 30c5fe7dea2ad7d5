"""Annotations as they were when a study was submitted.

A variant's current record changes whenever a newer one is ingested.  Each record
is therefore valid for a span of time, and a study gets the record whose span
holds the time of its submission: an equi-join on the variant with a condition on
the time, over a few spans for each variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evident.functions.labels import UNREPORTED
from evident.operators.annotate import Evidence
from evident.operators.verdict import verdict_sets

VARIANT = ["build", "hgvs_id"]


def valid_spans(records: DataFrame) -> DataFrame:
    """The records that were current at some time: build, hgvs_id, release_date, ingested_at, payload, valid_from, valid_to.

    ``valid_to`` is NULL for the one that still is.  A late record of an older
    release never becomes current once a newer one is there.
    """
    arrived = Window.partitionBy(*VARIANT).orderBy("valid_from")
    times = records.groupBy(*VARIANT, F.col("ingested_at").alias("valid_from")).agg(F.max(F.struct("release_date", "ingested_at", "payload")).alias("r"))
    best = times.withColumn("r", F.max("r").over(arrived))
    changed = best.withColumn("before", F.lag("r").over(arrived)).where(~F.col("r").eqNullSafe(F.col("before")))
    return changed.withColumn("valid_to", F.lead("valid_from").over(arrived)).select(*VARIANT, "r.*", "valid_from", "valid_to")


def evidence_as_of_submission(study_variants: DataFrame, registry: DataFrame, records: DataFrame, evidence: Evidence, keep=lambda df: df) -> DataFrame:
    """Release and verdicts of every study variant at the study's submission and now.

    ``study_variants`` has study_id, build and hgvs_id; ``evidence`` is that of all
    ``records``.  ``keep`` stores the spans, which are read twice.
    """
    unreported = F.array(F.lit(UNREPORTED))
    spans = keep(valid_spans(records))
    # A record that was replaced is classified as a variant of its own, named by the time from which it was valid.
    own_name = F.concat_ws(" ", "hgvs_id", F.unix_micros("valid_from").cast("string"))
    replaced = spans.where(F.col("valid_to").isNotNull()).withColumn("hgvs_id", own_name)
    old = verdict_sets(Evidence(replaced.select("hgvs_id", "build", "release_date", "ingested_at", "payload")).verdicts, "old_verdicts")
    now = verdict_sets(evidence.verdicts, "now_verdicts")
    known = (
        spans.withColumn("name", own_name).join(old.withColumnRenamed("hgvs_id", "name"), on=["build", "name"], how="left")
        .join(now, on=VARIANT, how="left")
        .select(*VARIANT, F.col("release_date").alias("then_release"), "valid_from", "valid_to",
                F.when(F.col("valid_to").isNull(), F.col("now_verdicts")).otherwise(F.col("old_verdicts")).alias("then_verdicts"))
    )
    latest = (
        spans.where(F.col("valid_to").isNull()).join(now, on=VARIANT, how="left")
        .select(*VARIANT, F.col("release_date").alias("now_release"), "now_verdicts")
    )
    submitted = study_variants.join(registry.select("study_id", "submitted_at"), on="study_id")
    span = known.withColumnsRenamed({"build": "b", "hgvs_id": "h"})
    held = (F.col("build") == F.col("b")) & (F.col("hgvs_id") == F.col("h")) & (F.col("submitted_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("submitted_at") < F.col("valid_to")))
    return submitted.join(span, held, "left").join(latest, on=VARIANT, how="left").select(
        "study_id", *VARIANT, "then_release", "now_release",
        F.coalesce("then_verdicts", unreported).alias("then_verdicts"), F.coalesce("now_verdicts", unreported).alias("now_verdicts"),
    )
