"""Bringing written study summaries up to date when new evidence arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evident.operators import annotate
from evident.operators.annotate import Evidence
from evident.plans.jobs import path_exists
from evident.session import materialize
from evident.sources.sinks import write_partitioned, write_table

VARIANT = ["build", "hgvs_id"]
STUDY_VARIANT = ["study_id", *VARIANT]


def refresh_study_summaries(spark: SparkSession, summary_dir: str, records: DataFrame, batch: DataFrame, run_dir: str) -> DataFrame:
    """Bring the summaries under ``summary_dir`` up to date and log the variants that changed; returns the log.

    ``summary_dir`` holds a folder for each study, ``records`` the evidence
    behind them and ``batch`` what has arrived since.  Only variants that the
    batch names are classified again, and only studies with a row that differs
    are written again, ordered by line; the files of all others stay.

    New rows and the log are complete under ``run_dir`` before a study is
    replaced.  A run that stopped is repeated with the same ``run_dir`` and ends
    with the same summaries and log; each batch needs one of its own.  A batch
    that is delivered twice changes nothing the second time.
    """
    summary = _read_studies(spark, summary_dir)
    if not path_exists(spark, f"{run_dir}/changes/_SUCCESS"):
        _prepare(summary, records, batch, run_dir)
    renewed = spark.read.schema(summary.schema).parquet(f"{run_dir}/summary").select(*summary.columns)
    write_partitioned(renewed, summary_dir, ["study_id"], within=["line_no"])
    return spark.read.parquet(f"{run_dir}/changes")


def _read_studies(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, with study ids as text whatever they look like."""
    found = spark.read.parquet(path).schema
    return spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) if f.name == "study_id" else f for f in found])).parquet(path)


def _prepare(summary: DataFrame, records: DataFrame, batch: DataFrame, run_dir: str) -> None:
    """Write the new rows of all studies that change, then the log."""
    touched = batch.select(*VARIANT).distinct()
    evidence = Evidence(records.unionByName(batch).join(touched, on=VARIANT, how="left_semi"), materialize=True)
    before = summary.join(touched, on=VARIANT, how="left_semi")
    # Pass-through columns of the lines stay as they are.
    carried = [c for c in summary.columns if c not in annotate.SUMMARY_COLUMNS]
    columns = [*annotate.SUMMARY_COLUMNS, *carried]
    lines = before.select("study_id", "line_no", *VARIANT, *carried).distinct()
    after = materialize(annotate.annotate_lines(lines, evidence.per_variant, carried).select(*columns))

    sides = before.select(*columns, F.lit(-1).alias("side")).unionByName(after.withColumn("side", F.lit(1)))
    changed = materialize(sides.groupBy(*columns).agg(F.sum("side").alias("n")).where("n <> 0").select("study_id").distinct())
    kept = summary.join(touched, on=VARIANT, how="left_anti").select(*columns)
    write_table(kept.unionByName(after).join(changed, on="study_id", how="left_semi"), f"{run_dir}/summary")
    write_table(summary_changes(before, after, lines), f"{run_dir}/changes")


def summary_changes(before: DataFrame, after: DataFrame, lines: DataFrame) -> DataFrame:
    """Study variants whose status or verdicts differ between two summaries of the same lines."""

    def findings(rows: DataFrame, side: str) -> DataFrame:
        distinct = rows.select(*STUDY_VARIANT, "status", "clinical_significance").distinct()
        return distinct.groupBy(*STUDY_VARIANT).agg(
            F.max("status").alias(f"{side}_status"),
            F.array_sort(F.collect_set("clinical_significance")).alias(f"{side}_verdicts"),
        )

    counts = lines.groupBy(*STUDY_VARIANT).agg(F.count(F.lit(1)).alias("n_lines"))
    changed = findings(before, "old").join(findings(after, "new"), on=STUDY_VARIANT).where(
        (F.col("old_status") != F.col("new_status")) | (F.col("old_verdicts") != F.col("new_verdicts"))
    )
    return changed.join(counts, on=STUDY_VARIANT).select(
        *STUDY_VARIANT, "n_lines", "old_status", "new_status", "old_verdicts", "new_verdicts"
    )
