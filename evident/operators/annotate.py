"""Annotation of input lines with per-variant evidence results.

The per-variant side (verdict, label set, status) is built from flattened
evidence keyed by (build, hgvs_id) and joined once to the lines.  Lines can
be far more numerous than variants and a few common variants are carried by
very many lines; the join is a plain equi-join so AQE can split a skewed
line partition (``spark.sql.adaptive.skewJoin.enabled``), and aggregates over
lines pre-aggregate map-side before any shuffle on a hot key.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evident.functions.labels import NOT_IN_DATABASE, REPORTED, UNREPORTED
from evident.functions.variants import chromosome_rank
from evident import session
from evident.operators import flatten, snapshot, summary, verdict

VARIANT = ["build", "hgvs_id"]
SUMMARY_COLUMNS = [
    "study_id", "line_no", "build", "hgvs_id", "status", "clinical_significance", "rule", "labels",
]


class Evidence:
    """Evidence derived from the current snapshot of ``records``, as DataFrames.

    With ``materialize`` the flattened rows, the verdicts and the per-variant
    table are written once, in buckets by variant (see
    :func:`evident.session.materialize_bucketed`), and the many outputs built on
    them plan and run from those tables.
    """

    def __init__(self, records: DataFrame, materialize: bool = False):
        self.records = records
        self._materialize = materialize

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a per-variant table in buckets by variant."""
        return session.materialize_bucketed(df, VARIANT, self.partitions) if self._materialize else df

    @cached_property
    def partitions(self) -> int:
        """Number of buckets of the variant layout, from the size of the evidence records in memory and their number."""
        by_size = session.layout_partitions(self.records, snapshot.PAYLOAD_EXPANSION)
        return max(by_size, -(-self.records.count() // snapshot.RECORDS_PER_TASK))

    @cached_property
    def _latest(self) -> DataFrame:
        """Current snapshot, hash-partitioned by (build, hgvs_id) and not stored."""
        records = self.records.repartition(self.partitions, *VARIANT) if self._materialize else self.records
        return snapshot.current_snapshot(records)

    @cached_property
    def current(self) -> DataFrame:
        """Current snapshot, hash-partitioned by (build, hgvs_id), for everything that reads payloads."""
        return self.keep(self._latest)

    @cached_property
    def condition_rows(self) -> DataFrame:
        return flatten.condition_rows(flatten.submissions(flatten.parse_payloads(self.current)))

    @cached_property
    def rows(self) -> DataFrame:
        """flatten_evidence: distinct rows, hash-partitioned by variant.

        The current snapshot is already partitioned by (build, hgvs_id); the
        decode and explodes keep that layout and the distinct runs within
        it, so the rows need no shuffle of their own.  The materialized table
        keeps the layout, so every per-variant aggregate and join built on it
        (verdicts, statistics, label sets, flags) runs without another
        shuffle.  One variant has at most a few hundred rows, so the key is
        not skewed.

        Payloads take far more room than what is decoded from them, so they are
        not stored for the rows alone.  What needs :attr:`current` too should ask
        for it first, and the rows are decoded from there.
        """
        payloads = self.current if "current" in vars(self) else self._latest
        return self.keep(flatten.flatten_evidence(payloads))

    @cached_property
    def verdicts(self) -> DataFrame:
        return self.keep(verdict.variant_verdict(self.rows))

    @cached_property
    def label_sets(self) -> DataFrame:
        return summary.label_set_per_variant(self.rows)

    @cached_property
    def stats(self) -> DataFrame:
        return self.keep(summary.variant_stats(self.rows, self.verdicts))

    @cached_property
    def per_variant(self) -> DataFrame:
        """Per variant with evidence rows: status, verdict (fan-out), rule, labels."""
        joined = self.label_sets.join(self.verdicts, on=VARIANT, how="left")
        cs = F.coalesce(F.col("clinical_significance"), F.lit(UNREPORTED))
        # Joined to the input lines, where one common variant may carry a large
        # share of all lines: materialized without buckets, so both join sides
        # are shuffle stages and AQE can split a skewed one.
        keep = session.materialize if self._materialize else (lambda df: df)
        return keep(joined.select(
            *VARIANT,
            F.lit(REPORTED).alias("status"),
            cs.alias("clinical_significance"),
            F.col("rule"),
            F.when(cs == UNREPORTED, F.array(F.lit(UNREPORTED))).otherwise(F.col("labels")).alias("labels"),
        ))


def annotated_summary(lines: DataFrame, evidence: Evidence, extra_columns=()) -> DataFrame:
    """One row per input line and verdict of its variant.

    Variants without evidence rows read status ``NOT in database``, verdict
    ``UNREPORTED`` and labels ``['UNREPORTED']``.
    """
    return annotate_lines(lines, evidence.per_variant, extra_columns)


def annotate_lines(lines: DataFrame, per_variant: DataFrame, extra_columns=()) -> DataFrame:
    """Join lines to a per-variant table (see :attr:`Evidence.per_variant`).

    ``lines`` may also be the distinct variants of each study, without line numbers.
    """
    joined = lines.join(per_variant, on=VARIANT, how="left")
    return joined.select(
        *[c for c in ("study_id", "line_no", "build", "hgvs_id") if c in lines.columns],
        F.coalesce(F.col("status"), F.lit(NOT_IN_DATABASE)).alias("status"),
        F.coalesce(F.col("clinical_significance"), F.lit(UNREPORTED)).alias("clinical_significance"),
        F.col("rule"),
        F.coalesce(F.col("labels"), F.array(F.lit(UNREPORTED))).alias("labels"),
        *extra_columns,
    )


def annotated_evidence(evidence: Evidence, found: DataFrame) -> DataFrame:
    """Evidence rows of looked-up variants with verdict, stats and flags pushed down."""
    rows = evidence.rows.join(found.select(*VARIANT), on=VARIANT, how="left_semi")
    dup = summary.flag_duplicated_condition(evidence.rows).select(*VARIANT).distinct().withColumn("d", F.lit(True))
    conf = summary.flag_conflicting_condition(evidence.rows).select(*VARIANT).distinct().withColumn("c", F.lit(True))
    stats = evidence.stats.select(*VARIANT, "patho_any", "multi_rcv")
    return (
        rows.join(evidence.verdicts, on=VARIANT, how="left")
        .join(stats, on=VARIANT, how="left")
        .join(dup, on=VARIANT, how="left")
        .join(conf, on=VARIANT, how="left")
        .select(
            *VARIANT, "accession", "condition", "label", "review_status",
            F.coalesce(F.col("clinical_significance"), F.lit(UNREPORTED)).alias("clinical_significance"),
            "rule", "patho_any", "multi_rcv",
            F.coalesce(F.col("d"), F.lit(False)).alias("dup_condition_flag"),
            F.coalesce(F.col("c"), F.lit(False)).alias("conflict_flag"),
        )
    )


def study_variants(annotated: DataFrame) -> DataFrame:
    """Distinct (study_id, build, hgvs_id) of annotated lines, id not NULL."""
    return annotated.where(F.col("hgvs_id").isNotNull()).select("study_id", *VARIANT).distinct()


def unreported_variants(annotated: DataFrame, evidence: Evidence, records: DataFrame) -> DataFrame:
    """Each study's variants without a verdict and why."""
    unrep = (
        annotated.where((F.col("clinical_significance") == UNREPORTED) & F.col("hgvs_id").isNotNull())
        .select("study_id", *VARIANT).distinct()
    )
    found = records.select(*VARIANT).distinct().withColumn("found", F.lit(True))
    has_rows = evidence.rows.select(*VARIANT).distinct().withColumn("has_rows", F.lit(True))
    return (
        unrep.join(found, on=VARIANT, how="left").join(has_rows, on=VARIANT, how="left")
        .select(
            "study_id", "hgvs_id",
            F.when(F.col("found").isNull(), F.lit("not found"))
            .when(F.col("has_rows").isNull(), F.lit("no evidence rows"))
            .otherwise(F.lit("no assertion")).alias("reason"),
        )
    )


def shared_variants_across_studies(lines: DataFrame, evidence: Evidence) -> DataFrame:
    """Variants carried by two or more studies, with their verdicts.

    Lines are first counted per (variant, study) with map-side partial
    aggregation, so a very common variant never funnels its lines into one
    task; the verdict set comes from the per-variant table.
    """
    per_study = (
        lines.where(F.col("hgvs_id").isNotNull())
        .groupBy(*VARIANT, "study_id").agg(F.count(F.lit(1)).alias("n"))
    )
    shared = (
        per_study.groupBy(*VARIANT)
        .agg(F.count(F.lit(1)).alias("n_studies"), F.sum("n").alias("n_lines"))
        .where(F.col("n_studies") >= 2)
    )
    verdicts = evidence.per_variant.groupBy(*VARIANT).agg(
        F.array_sort(F.collect_set("clinical_significance")).alias("verdicts")
    )
    return shared.join(verdicts, on=VARIANT, how="left").select(
        *VARIANT, "n_studies", "n_lines",
        F.coalesce(F.col("verdicts"), F.array(F.lit(UNREPORTED))).alias("verdicts"),
    )


def counts_by_study_label(annotated: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Distinct variants per study and published verdict, with the study share.

    ``pairs`` are the :func:`study_variants` of ``annotated``, if they are
    known.  A study has one build, so rows that differ in it are never copies.
    """
    rows = annotated.where(F.col("hgvs_id").isNotNull()).select("study_id", *VARIANT, "clinical_significance").distinct()
    per_label = rows.groupBy("study_id", "clinical_significance").agg(F.count(F.lit(1)).alias("n_variants"))
    variants = pairs if pairs is not None else study_variants(annotated)
    per_study = variants.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return per_label.join(per_study, on="study_id").select(
        "study_id", "clinical_significance", "n_variants",
        (F.col("n_variants") / F.col("n_ids")).alias("share"),
    )


def strongest_hits(annotated_lines: DataFrame, k: int = 100) -> DataFrame:
    """Each study's k lines with the smallest p-value (ties by line_no).

    ``annotated_lines`` carries the lines' p-value and odds ratio; a line with
    several verdicts has several rows of one position.  The filter on the rank
    lets Spark insert a partial per-partition group limit before the shuffle,
    so a large study sends few rows per map task instead of all its lines.
    """
    w = Window.partitionBy("study_id").orderBy(F.col("p_value").asc(), F.col("line_no").asc())
    top = (
        annotated_lines.where(F.col("p_value").isNotNull())
        .withColumn("position", F.dense_rank().over(w))
        .where(F.col("position") <= k)
    )
    return top.select(
        "study_id", "line_no", "hgvs_id", "p_value", "odds_ratio", "clinical_significance",
        F.col("position").cast("int").alias("position"),
    )


def p_value_quantiles(annotated_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p-value quartiles of input lines per verdict."""
    rows = annotated_lines.where(F.col("p_value").isNotNull())
    q = F.percentile_approx("p_value", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("clinical_significance").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q")).select(
        "clinical_significance", "n_lines",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


def genome_ordered_ids(lines: DataFrame) -> DataFrame:
    """Distinct (study_id, hgvs_id) with chromosome rank and position.

    When one id appears with different chromosome spellings the smallest
    rank wins.
    """
    return (
        lines.where(F.col("hgvs_id").isNotNull())
        .groupBy("study_id", "hgvs_id")
        .agg(F.min(chromosome_rank(F.col("chrom"))).alias("chrom_rank"), F.min("pos").alias("pos"))
    )
