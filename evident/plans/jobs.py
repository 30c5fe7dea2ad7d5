"""Whole jobs: load variant files, annotate studies, explore the annotations.

Each job writes its tables under an output folder it is given and returns
the rows it wrote.  Per-study tables are partitioned by ``study_id`` and
written with dynamic partition overwrite, and each study's manifest row is
written last: a restarted annotation run skips studies that have one and
rewrites the folders of the others, so it completes without duplicate output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evident.functions.labels import UNREPORTED
from evident.functions.variants import chromosome_rank, invalid_reason
from evident.operators import annotate, explore, inputs, snapshot
from evident.operators.annotate import Evidence
from evident.operators.verdict import verdict_sets
from evident.plans.workspace import Workspace
from evident.session import materialize
from evident.sources.sinks import genome_ordered, read_if_exists, text_columns, write_partitioned, write_table
from evident.sources.tables import InputTables

log = logging.getLogger(__name__)

VARIANT = ["build", "hgvs_id"]
SUMMARY_COLUMNS = annotate.SUMMARY_COLUMNS
PASS_THROUGH = list(inputs.PASS_THROUGH_COLUMNS.values())
MANIFEST_COLUMNS = ["study_id", "build", "n_lines", "n_invalid", "n_variants", "n_reported", "n_pathogenic_any"]

# A large annotation run finishes its studies in groups of about this many lines.
GROUP_LINES = 1_000_000_000

# Missing columns that are named in the log, the most requested first.
MOST_WARNINGS = 100

# Exploration tables written per study, in writing order.
EXPLORATION_TABLES = (
    "data_summary",
    "pathogenic_variants",
    "pathogenic_details",
    "variant_label_counts",
    "rcv_label_counts",
    "gene_counts",
    "condition_counts",
)

# Column headers of the written label-count tables, by table.
DISPLAY_HEADERS = {
    "variant_label_counts": {
        "label": "Variant clinical significance",
        "n_variants": "# of distinct Variants",
    },
    "rcv_label_counts": {
        "label": "RCV-level clinical significance",
        "n_variants": "# of Variants",
        "n_pairs": "# of distinct Variant-RCV pairs",
    },
}

SUMMARY_SCHEMA = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("build", T.StringType()),
    T.StructField("hgvs_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("clinical_significance", T.StringType()),
    T.StructField("rule", T.IntegerType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("dbsnp_id", T.StringType()),
    T.StructField("consequence", T.StringType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("odds_ratio", T.DoubleType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("build", T.StringType()),
    T.StructField("hgvs_id", T.StringType()),
    T.StructField("chrom", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("ref", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("dbsnp_id", T.StringType()),
    T.StructField("consequence", T.StringType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("odds_ratio", T.DoubleType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# -- loading ---------------------------------------------------------------------

def load_variant_calls(ws: Workspace, out_dir: str) -> DataFrame:
    """Write the clean input table and the quarantine of invalid lines beside it.

    The clean table keeps every distinct (study_id, line_no) of a registered
    study with its build and variant id (NULL when the line cannot form
    one); the quarantine lists the lines that cannot, with the reason.  Both
    are partitioned by study and fully replaced, so a re-run gives the same
    tables.  Returns the clean table as written.
    """
    lines = ws.lines
    write_partitioned(lines, f"{out_dir}/lines", ["study_id"], replace_all=True)
    write_partitioned(inputs.invalid_call_rows(lines), f"{out_dir}/quarantine", ["study_id"], replace_all=True)
    return read_clean_lines(ws.spark, f"{out_dir}/lines")


def read_clean_lines(spark: SparkSession, path: str) -> DataFrame:
    """The clean input table written by :func:`load_variant_calls`."""
    return spark.read.schema(LINE_SCHEMA).parquet(path).select(*[f.name for f in LINE_SCHEMA.fields])


# -- annotation -------------------------------------------------------------------

def run_manifest(lines: DataFrame, registry: DataFrame, evidence: Evidence) -> DataFrame:
    """One row per registered study: lines, invalid lines, variants, reported, pathogenic.

    Lines are counted in one pass; variants are made distinct per study
    (map-side) before one join to the per-variant flags, so a study holding
    a large share of the lines is counted by many tasks.
    """
    bad = invalid_reason(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).isNotNull()
    per_study_lines = lines.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(bad, True)).alias("n_invalid")
    )
    flags = evidence.stats.select(*VARIANT, F.lit(True).alias("reported"), "patho_any")
    per_study_variants = (
        lines.where(F.col("hgvs_id").isNotNull()).select("study_id", *VARIANT).distinct()
        .join(flags, on=VARIANT, how="left")
        .groupBy("study_id")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.count(F.when(F.col("reported"), True)).alias("n_reported"),
            F.count(F.when(F.col("patho_any"), True)).alias("n_pathogenic_any"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        registry.select("study_id", "build")
        .join(per_study_lines, on="study_id", how="left")
        .join(per_study_variants, on="study_id", how="left")
        .select(
            "study_id", "build",
            *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in MANIFEST_COLUMNS[2:]],
        )
    )


def annotate_studies(ws: Workspace, out_dir: str, text_copy: bool = False, group_lines: int = GROUP_LINES) -> DataFrame:
    """Annotate every registered study and write its tables under ``out_dir``.

    Writes for each study the quarantine of its invalid lines, its variant
    summary (rows in genome order: chromosome rank, position, line; with the
    pass-through columns that the study requested) and the
    evidence of its variants, then its manifest row.  Studies are finished in
    groups, and those that have a manifest row are skipped: a restart after a
    stop repeats one group at most.  Lines of unregistered studies are counted
    and reported in the log.  With ``text_copy`` the summary and evidence tables
    are also written as tab-separated files with a header.  Returns the variant
    summary of all studies as written.
    """
    spark = ws.spark
    t = ws.tables
    inputs.check_required_columns(t.variant_calls)
    warn_if_nothing_found(ws.lines, t.annotation_records)
    warn_of_missing_columns(t.study_registry)
    n_unregistered = ws.unregistered_line_count()
    if n_unregistered:
        log.warning("skipped %d lines of unregistered studies", n_unregistered)

    done = read_if_exists(spark, f"{out_dir}/manifest")
    pending = t.study_registry
    if done is not None:
        pending = materialize(pending.join(done, on="study_id", how="left_anti"))
        if pending.isEmpty():
            return read_summary(spark, f"{out_dir}/summary")
    evidence = materialize(annotate.annotated_evidence(ws.evidence, inputs.lookup_found(ws.lines, t.annotation_records)))
    groups = min(ws.lines.count() // group_lines + 1, pending.count())
    group_of = F.pmod(F.xxhash64("study_id"), F.lit(groups)).cast("int")

    def by_group(rows: DataFrame) -> DataFrame:
        # Stored by group, so that each group reads its own rows only.
        own = rows.join(pending.select("study_id"), on="study_id", how="left_semi").withColumn("group", group_of)
        return materialize(own, ("group",)) if groups > 1 else own

    tables = [by_group(rows) for rows in (ws.lines, ws.annotated_lines, ws.study_pairs)] if groups else []
    for group in range(groups):
        studies = pending.where(group_of == group)
        if not studies.isEmpty():
            _annotate_group(ws, studies, *(t.where(F.col("group") == group).drop("group") for t in tables), evidence, out_dir, text_copy)
    return read_summary(spark, f"{out_dir}/summary")


def _annotate_group(ws: Workspace, studies: DataFrame, lines: DataFrame, annotated: DataFrame, pairs: DataFrame,
                    evidence: DataFrame, out_dir: str, text_copy: bool) -> None:
    """Write the tables of some ``studies`` (registry rows) from their rows, their manifest rows last."""
    write_partitioned(inputs.invalid_call_rows(lines), f"{out_dir}/quarantine", ["study_id"], within=["line_no"])
    annotated = annotated.join(inputs.requested_columns(studies), on="study_id")
    ordered = genome_ordered(annotated.withColumns({c: F.when(F.col(f"want_{c}"), F.col(c)) for c in PASS_THROUGH}))
    write_partitioned(ordered.select(*SUMMARY_COLUMNS, *PASS_THROUGH), f"{out_dir}/summary", ["study_id"], presorted=True)
    carried = evidence.join(pairs, on=VARIANT)
    write_partitioned(carried, f"{out_dir}/evidence", ["study_id"], within=VARIANT)
    if text_copy:
        write_summary_text(ordered, f"{out_dir}/summary_text", presorted=True)
        write_partitioned(text_columns(carried, keep=["study_id"]), f"{out_dir}/evidence_text", ["study_id"],
                          fmt="csv", header=True, within=VARIANT)
    # One row per study, in one file that appears as a whole.
    run_manifest(lines, studies, ws.evidence).repartition(1).write.mode("append").parquet(f"{out_dir}/manifest")


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The variant summary table written by :func:`annotate_studies`."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*SUMMARY_COLUMNS)


def with_pass_through(annotated: DataFrame, registry: DataFrame) -> DataFrame:
    """Study summary rows with the pass-through columns each study requested.

    ``annotated`` carries the lines' pass-through values; a column its study
    did not request reads NULL, and a missing or empty request list means
    none.  The registry side is one row per study.
    """
    wanted = inputs.requested_columns(registry)
    rows = annotated.join(wanted, on="study_id", how="left")
    return rows.select(
        "study_id", "line_no", "hgvs_id", "status", "clinical_significance", "rule", "labels",
        *[F.when(F.coalesce(F.col(f"want_{c}"), F.lit(False)), F.col(c)).alias(c) for c in PASS_THROUGH],
    )


def warn_if_nothing_found(lines: DataFrame, records: DataFrame) -> bool:
    """Whether there are variants and none has an evidence record of its build, which usually means a wrong input; logged."""
    nothing = inputs.lookup_found(lines, records).isEmpty() and not inputs.lookup_keys(lines).isEmpty()
    if nothing:
        log.warning("none of the input variants has an evidence record: are their builds and columns right?")
    return nothing


def warn_of_missing_columns(registry: DataFrame) -> int:
    """Log each requested column that files lack, once, with the number of studies; returns how many there are."""
    missing = inputs.input_column_projection(registry).where(~F.col("present"))
    by_name = missing.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "column_name")
    for row in by_name.limit(MOST_WARNINGS).collect():
        log.warning("column %r is requested by %d studies but not in their files", row.column_name, row.n)
    n = by_name.count()
    if n > MOST_WARNINGS:
        log.warning("%d further requested columns are missing", n - MOST_WARNINGS)
    return n


def write_study_annotations(ws: Workspace, out_dir: str) -> DataFrame:
    """Write every study's summary, with the columns it requested, and its evidence; returns the summaries."""
    warn_of_missing_columns(ws.tables.study_registry)
    result = with_pass_through(ws.annotated_lines, ws.tables.study_registry)
    write_partitioned(result, f"{out_dir}/summary", ["study_id"], within=["line_no"])
    evidence = annotate.annotated_evidence(ws.evidence, inputs.lookup_found(ws.lines, ws.tables.annotation_records))
    write_partitioned(evidence.join(ws.study_pairs, on=VARIANT), f"{out_dir}/evidence", ["study_id"], within=VARIANT)
    return result


def annotate_study(spark: SparkSession, tables: InputTables, study_id: str, build: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Annotate one study's variant file and return its summary.

    The study's lines are read with a pushed-down filter and materialized
    once; only the evidence records of its variants are resolved, also
    once.  ``build`` overrides the study's registered genome build.
    Requested pass-through columns the file lacks are logged.  With
    ``out_dir`` the summary and evidence tables are written under that run
    folder.  An unknown study fails naming it.
    """
    reg = tables.study_registry.where(F.col("study_id") == F.lit(study_id))
    found = reg.select("build", "pass_through").collect()
    if not found:
        raise ValueError(f"unknown study_id: {study_id!r}")
    requested = found[0]["pass_through"] or []
    known = set(inputs.PASS_THROUGH_COLUMNS)
    for name in requested:
        if name not in known:
            log.warning("study %s requested column %r that its file lacks", study_id, name)
    if build is not None:
        reg = reg.withColumn("build", F.lit(build))
    lines = materialize(inputs.input_lines(tables.variant_calls.where(F.col("study_id") == F.lit(study_id)), reg))
    keys = inputs.lookup_keys(lines)
    evidence = Evidence(tables.annotation_records.join(keys, on=VARIANT, how="left_semi"), materialize=True)
    annotated = annotate.annotated_summary(lines, evidence, extra_columns=[F.col(c) for c in PASS_THROUGH])
    result = with_pass_through(annotated, reg)
    if out_dir is not None:
        write_partitioned(result, f"{out_dir}/summary", ["study_id"])
        found_keys = inputs.lookup_found(lines, tables.annotation_records)
        write_table(annotate.annotated_evidence(evidence, found_keys), f"{out_dir}/evidence/study_id={study_id}")
    return result


def summary_as_text(annotated: DataFrame) -> DataFrame:
    """The variant summary rendered as text for tab-separated files.

    Labels are joined with ', ' in stored order; NULL becomes ''; tabs and
    line breaks inside values become blanks.
    """
    cols = ["study_id", "line_no", "hgvs_id", "status", "clinical_significance", "rule", "labels"]
    return text_columns(annotated.select(*cols))


def write_summary_text(annotated: DataFrame, path: str, presorted: bool = False) -> None:
    """One tab-separated file set with a header row per study."""
    write_partitioned(text_columns(annotated.select(*SUMMARY_COLUMNS), keep=["study_id"]).drop("build"),
                      path, ["study_id"], fmt="csv", header=True, presorted=presorted)


def write_study_reports(ws: Workspace, report: DataFrame, out_dir: str) -> None:
    """Write each study's lines with the full report of their variants, in genome order.

    Lines without evidence stay, as ``UNREPORTED``.  The pass-through columns
    that the study requested follow the report's columns.
    """
    lines = ws.lines.select("study_id", "line_no", *VARIANT, chromosome_rank(F.col("chrom")).alias("chrom_rank"), "pos",
                            *PASS_THROUGH)
    unreported = F.array(F.lit(UNREPORTED))
    rows = lines.join(report, on=VARIANT, how="left").withColumns({
        "clinical_significance": F.coalesce("clinical_significance", F.lit(UNREPORTED)),
        "labels": F.coalesce("labels", unreported),
    })
    wanted = inputs.requested_columns(ws.tables.study_registry)
    rows = genome_ordered(rows.join(wanted, on="study_id", how="left")).select(
        "study_id", "line_no", *report.columns, *[F.when(F.col(f"want_{c}"), F.col(c)).alias(c) for c in PASS_THROUGH]
    )
    write_partitioned(rows, f"{out_dir}/report", ["study_id"], replace_all=True, presorted=True)


# -- exploration --------------------------------------------------------------------

def exploration_tables(ws: Workspace, all_conditions: bool = False) -> dict[str, DataFrame]:
    """The per-study exploration tables by name (lazy DataFrames).

    Of the two count matrices only the rows are listed here; the exploration
    job adds their columns.
    """
    a, ev, dim = ws.annotated_variants, ws.evidence, ws.dimension
    return {
        "data_summary": explore.dataset_summary(ws.lines, ev, ws.study_pairs),
        "pathogenic_variants": explore.pathogenic_variants(a, ev, all_conditions),
        "pathogenic_details": explore.pathogenic_details(a, ev, all_conditions, pairs=ws.study_pairs),
        "variant_label_counts": explore.counts_by_variant_label(a, ev, dim, ws.study_pairs, ws.variant_display),
        "rcv_label_counts": explore.counts_by_rcv_label(a, ev, dim, ws.study_pairs),
        "gene_counts": ws.all_gene_counts.select("study_id", "gene").distinct(),
        "condition_counts": ws.all_condition_counts.select("study_id", "condition").distinct(),
    }


def explore_annotations(ws: Workspace, out_dir: str, skip: tuple[str, ...] = (),
                        tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the exploration tables as tab-separated files per study.

    Gene and condition counts are written wide: Total, then one column per
    category in display order, rows by total descending then name; label
    counts are written in category order under display headers, and the
    data summary in its row order.  Tables
    named in ``skip`` are not written.  Empty evidence gives empty
    typed tables, never an error.  ``tables`` are the :func:`exploration_tables`,
    if they are stored already.  Returns the data summary of every study.
    """
    tables = tables or exploration_tables(ws)
    categories = explore.category_order(ws.tables.significance_categories)
    by_category = [F.col("study_id"), F.col("sort_order").asc_nulls_last(), F.col("label")]

    def per_study(df: DataFrame, *order) -> DataFrame:
        # Summary and label-count tables hold a handful of rows per study
        # (bounded by the summary lines and the label vocabulary), so one
        # task per study writes one ordered file without a sampling pass.
        return df.repartition("study_id").sortWithinPartitions(*order)

    ordered = {
        "data_summary": per_study(tables["data_summary"], "study_id", "order_index"),
        "variant_label_counts": per_study(tables["variant_label_counts"], *by_category),
        "rcv_label_counts": per_study(tables["rcv_label_counts"], *by_category),
        "gene_counts": explore.count_matrix(ws.all_gene_counts, "gene", categories),
        "condition_counts": explore.count_matrix(ws.all_condition_counts, "condition", categories),
    }
    for name in EXPLORATION_TABLES:
        if name in skip:
            continue
        table = ordered.get(name, tables[name]).withColumnsRenamed(DISPLAY_HEADERS.get(name, {}))
        write_partitioned(text_columns(table, keep=["study_id"]), f"{out_dir}/{name}", ["study_id"],
                          fmt="csv", header=True, replace_all=True, presorted=name in ordered)
    return tables["data_summary"]


def exploration_table_manifest(ws: Workspace, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows per registered study and exploration table; 0 for empty tables.

    Each table is counted per study by a partial aggregate; the listing of
    (study, table name) pairs is an explode of the table names per study,
    not a join.  ``tables`` as in :func:`explore_annotations`.
    """
    counts = None
    for name, df in (tables or exploration_tables(ws)).items():
        c = df.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    names = F.array(*[F.lit(n) for n in EXPLORATION_TABLES])
    listing = ws.tables.study_registry.select("study_id", F.explode(names).alias("table_name"))
    return listing.join(counts, on=["study_id", "table_name"], how="left").select(
        "study_id", "table_name", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


# -- evidence releases ----------------------------------------------------------------

def verdict_changes_between_releases(records: DataFrame, current: Evidence | None = None) -> DataFrame:
    """Variants whose verdict set differs between their two latest releases.

    The latest release's record of a key is its current record, so with
    ``current`` (evidence of the current snapshot, usually materialized) only
    the previous releases are flattened and classified here.  The pairs of
    releases are written once, as several steps read them, without the latest
    payloads if ``current`` has their verdicts.
    """
    releases = snapshot.latest_release_pairs(records).withColumn("new_release", F.col("new.release_date"))
    releases = materialize(releases.drop("new") if current is not None else releases)
    old_v = verdict_sets(Evidence(releases.select(*VARIANT, "old.*")).verdicts, "old_verdicts")
    new_verdicts = current.verdicts if current is not None else Evidence(releases.select(*VARIANT, "new.*")).verdicts
    new_v = verdict_sets(new_verdicts.join(releases.select(*VARIANT), on=VARIANT, how="left_semi"), "new_verdicts")
    unreported = F.array(F.lit(UNREPORTED))
    pairs = releases.select(
        *VARIANT, F.col("old.release_date").alias("old_release"), "new_release"
    )
    out = pairs.join(old_v, on=VARIANT, how="left").join(new_v, on=VARIANT, how="left").select(
        *VARIANT, "old_release", "new_release",
        F.coalesce("old_verdicts", unreported).alias("old_verdicts"),
        F.coalesce("new_verdicts", unreported).alias("new_verdicts"),
    )
    return out.where(F.col("old_verdicts") != F.col("new_verdicts"))


def studies_affected_by_release(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Studies with lines whose variant changed verdict in the latest release."""
    changed = changes.select(*VARIANT).distinct()
    return (
        lines.where(F.col("hgvs_id").isNotNull())
        .join(changed, on=VARIANT, how="left_semi")
        .groupBy("study_id", "hgvs_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("study_id")
        .agg(F.count(F.lit(1)).alias("n_changed_variants"), F.sum("n").cast("bigint").alias("n_lines"))
    )
