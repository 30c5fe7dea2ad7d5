"""Named queries over a data folder holding the four input tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame over the
whole tables.  The layers every query shares (clean lines, flattened
evidence, verdicts, annotated summary) are materialized once per session and
data folder, the way the annotation job writes them for the exploration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evident.operators import (
    alleles,
    annotate,
    approx,
    as_of,
    cohorts,
    condition_names,
    explore,
    flatten,
    inputs,
    nearby,
    ordering,
    payload_fields,
    snapshot,
    submission_changes,
    subtotals,
    summary,
    verdict,
)
from evident.functions.labels import UNREPORTED
from evident.functions.variants import chromosome_rank as chromosome_rank_of
from evident import session
from evident.plans import jobs
from evident.plans.workspace import workspace
from evident.sources.tables import read_table

VARIANT = ["build", "hgvs_id"]


# -- inputs -----------------------------------------------------------------------

def study_file_format(spark, data_dir):
    return inputs.study_file_format(workspace(spark, data_dir).tables.study_registry)


def input_column_projection(spark, data_dir):
    """Requested columns and whether the files have them; those that no file has are logged."""
    registry = workspace(spark, data_dir).tables.study_registry
    jobs.warn_of_missing_columns(registry)
    return inputs.input_column_projection(registry)


def chromosome_rank(spark, data_dir):
    return inputs.chromosome_ranks(workspace(spark, data_dir).tables.variant_calls)


def variant_id_build(spark, data_dir):
    return inputs.variant_id_build(workspace(spark, data_dir).lines)


def invalid_call_rows(spark, data_dir):
    return inputs.invalid_call_rows(workspace(spark, data_dir).lines)


def clean_input_lines(spark, data_dir):
    return workspace(spark, data_dir).lines


def load_variant_calls(spark, data_dir):
    """Clean input table written by the loading job (and read back)."""
    return jobs.load_variant_calls(workspace(spark, data_dir), session.new_run_dir(spark, "load-variant-calls"))


def lookup_found(spark, data_dir):
    ws = workspace(spark, data_dir)
    return inputs.lookup_found(ws.lines, ws.tables.annotation_records)


def lookup_not_found(spark, data_dir):
    """Ids without a record; a lookup that finds nothing at all is logged as a warning."""
    ws = workspace(spark, data_dir)
    jobs.warn_if_nothing_found(ws.lines, ws.tables.annotation_records)
    return inputs.lookup_not_found(ws.lines, ws.tables.annotation_records)


def allele_matched_lookup(spark, data_dir):
    ws = workspace(spark, data_dir)
    return alleles.allele_matched_lookup(ws.lines, ws.evidence.current, ws.evidence.verdicts)


def nearby_evidence(spark, data_dir):
    ws = workspace(spark, data_dir)
    return nearby.nearby_evidence(ws.lines, ws.evidence.current, ws.evidence.verdicts, session.materialize)


# -- snapshot ---------------------------------------------------------------------

def current_snapshot(spark, data_dir):
    return workspace(spark, data_dir).evidence.current


def verdict_changes_between_releases(spark, data_dir):
    return workspace(spark, data_dir).release_changes


def studies_affected_by_release(spark, data_dir):
    ws = workspace(spark, data_dir)
    return jobs.studies_affected_by_release(ws.lines, ws.release_changes)


def snapshot_release_stats(spark, data_dir):
    return snapshot.snapshot_release_stats(workspace(spark, data_dir).tables.annotation_records)


# -- evidence -----------------------------------------------------------------------

def flatten_evidence(spark, data_dir):
    return workspace(spark, data_dir).evidence.rows


def split_label_lists(spark, data_dir):
    return flatten.split_label_lists(workspace(spark, data_dir).evidence.current)


def condition_identifiers(spark, data_dir):
    return flatten.condition_identifiers(workspace(spark, data_dir).evidence.current)


def gene_symbol_per_variant(spark, data_dir):
    return flatten.gene_symbol_per_variant(workspace(spark, data_dir).evidence.current)


def rcv_condition_names(spark, data_dir):
    return summary.rcv_condition_names(workspace(spark, data_dir).evidence.rows)


def submitters_as_text(spark, data_dir):
    return summary.submitters_as_text(workspace(spark, data_dir).evidence.rows)


def label_set_per_variant(spark, data_dir):
    return workspace(spark, data_dir).evidence.label_sets


def variant_history(spark, data_dir):
    return summary.variant_history(workspace(spark, data_dir).evidence.rows)


def variant_collapse(spark, data_dir):
    ev = workspace(spark, data_dir).evidence
    conditions = ev.condition_rows
    return summary.variant_collapse(ev.rows, conditions)


def condition_synonyms(spark, data_dir):
    return summary.condition_synonyms(workspace(spark, data_dir).evidence.condition_rows)


def review_status_changes(spark, data_dir):
    """Submission changes over the snapshot and the release that arrived after it."""
    records = workspace(spark, data_dir).tables.annotation_records
    return submission_changes.review_status_changes(records.unionByName(read_table(spark, data_dir, "evidence_updates")))


def variant_stats(spark, data_dir):
    return workspace(spark, data_dir).evidence.stats


def flag_duplicated_condition(spark, data_dir):
    return summary.flag_duplicated_condition(workspace(spark, data_dir).evidence.rows)


def flag_conflicting_condition(spark, data_dir):
    return summary.flag_conflicting_condition(workspace(spark, data_dir).evidence.rows)


def variant_verdict(spark, data_dir):
    return workspace(spark, data_dir).evidence.verdicts


def pathogenic_family_verdict(spark, data_dir):
    return verdict.pathogenic_family_verdict(workspace(spark, data_dir).evidence.rows)


def benign_family_verdict(spark, data_dir):
    return verdict.benign_family_verdict(workspace(spark, data_dir).evidence.rows)


def verdict_by_rule(spark, data_dir):
    return verdict.verdict_by_rule(workspace(spark, data_dir).evidence.verdicts)


def conflict_split(spark, data_dir):
    ev = workspace(spark, data_dir).evidence
    return verdict.conflict_split(ev.verdicts, ev.rows)


def display_labels(spark, data_dir):
    return explore.display_labels(workspace(spark, data_dir).evidence)


def ranked_label_set(spark, data_dir):
    ws = workspace(spark, data_dir)
    return rank_labels(ws.evidence.label_sets, ws.dimension)


def rank_labels(label_sets: DataFrame, dimension: DataFrame) -> DataFrame:
    """Labels ordered by category rank (unknown labels rank 24), ties by label."""
    exploded = label_sets.select(*VARIANT, F.explode("labels").alias("label"))
    ranked = explore.lookup_category(exploded, "label", dimension)
    per_variant = ranked.groupBy(*VARIANT).agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("sort_order", F.lit(24)).alias("r"), "label",
                                             F.col("sort_order").isNotNull().alias("known")))).alias("s")
    )
    out = label_sets.select(*VARIANT).join(per_variant, on=VARIANT, how="left")
    empty = F.array().cast("array<string>")
    return out.select(
        *VARIANT,
        F.coalesce(F.transform("s", lambda e: e["label"]), empty).alias("ranked_labels"),
        F.coalesce(F.transform(F.filter("s", lambda e: e["known"]), lambda e: e["label"]), empty).alias("known_labels"),
    )


def review_status_distribution(spark, data_dir):
    rows = workspace(spark, data_dir).evidence.rows.select(*VARIANT, "accession", "review_status").distinct()
    return rows.groupBy("build", "review_status").agg(
        F.count("accession").alias("n_submissions"), F.count_distinct("hgvs_id").alias("n_variants")
    )


def condition_gene_pairs(spark, data_dir):
    rows = workspace(spark, data_dir).evidence.rows.where(
        F.col("condition").isNotNull() & F.col("gene_symbol").isNotNull()
        & ~F.col("condition").isin("not provided", "not specified")
    )
    return rows.groupBy("build", "condition", "gene_symbol").agg(
        F.count_distinct("hgvs_id").alias("n_variants"),
        F.count_distinct("accession").alias("n_accessions"),
        F.count_distinct(F.when(F.col("label") == "Pathogenic", F.col("hgvs_id"))).alias("n_pathogenic"),
    )


def conflicts_by_gene(spark, data_dir):
    ev = workspace(spark, data_dir).evidence
    genes = ev.rows.where(F.col("gene_symbol").isNotNull()).select(*VARIANT, "gene_symbol").distinct()
    conf = summary.flag_conflicting_condition(ev.rows).select(*VARIANT, "condition").withColumn("kind", F.lit("c"))
    dup = summary.flag_duplicated_condition(ev.rows).select(*VARIANT, "condition").withColumn("kind", F.lit("d"))
    flags = conf.unionByName(dup).join(genes, on=VARIANT)
    return flags.groupBy("build", "gene_symbol").agg(
        F.count_distinct(F.when(F.col("kind") == "c", F.struct("hgvs_id", "condition"))).alias("n_conflicting"),
        F.count_distinct(F.when(F.col("kind") == "d", F.struct("hgvs_id", "condition"))).alias("n_duplicated"),
        F.count_distinct("hgvs_id").alias("n_variants_flagged"),
    )


def pathogenic_share_by_gene(spark, data_dir):
    ev = workspace(spark, data_dir).evidence
    genes = ev.rows.where(F.col("gene_symbol").isNotNull()).select(*VARIANT, "gene_symbol").distinct()
    rows = genes.join(ev.stats.select(*VARIANT, "patho_any", "patho_all"), on=VARIANT)
    return rows.groupBy("build", "gene_symbol").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.count(F.when(F.col("patho_any"), True)).alias("n_patho_any"),
        F.count(F.when(F.col("patho_all"), True)).alias("n_patho_all"),
    ).withColumn("share_any", F.col("n_patho_any") / F.col("n_variants"))


def approx_variants_by_condition(spark, data_dir):
    return approx.approx_variants_by(workspace(spark, data_dir).evidence.rows, "condition")


def approx_variants_by_gene(spark, data_dir):
    return approx.approx_variants_by(workspace(spark, data_dir).evidence.rows, "gene_symbol")


def approx_top_conditions(spark, data_dir):
    return approx.approx_top_conditions(workspace(spark, data_dir).evidence.rows)


def approx_distinct_variants_per_study(spark, data_dir):
    return approx.approx_distinct_variants_per_study(workspace(spark, data_dir).lines)


def condition_entities(spark, data_dir):
    return condition_names.condition_entities(workspace(spark, data_dir).evidence.condition_rows, session.materialize)


def similar_condition_names(spark, data_dir):
    return condition_names.similar_condition_names(workspace(spark, data_dir).evidence.rows, session.materialize)


def undeclared_payload_fields(spark, data_dir):
    """Fields in the payloads of the snapshot and of the release that arrived after it."""
    records = workspace(spark, data_dir).tables.annotation_records
    return payload_fields.undeclared_payload_fields(records.unionByName(read_table(spark, data_dir, "evidence_updates")))


# -- annotation of studies ---------------------------------------------------------------

def annotated_summary(spark, data_dir):
    return workspace(spark, data_dir).annotated


def annotate_studies(spark, data_dir):
    """Variant summary of every study, as written by the annotation job."""
    return jobs.annotate_studies(workspace(spark, data_dir), session.new_run_dir(spark, "annotate-studies"))


def annotate_study(spark, data_dir):
    """Every study's summary with the pass-through columns it requested, after writing it with its evidence."""
    return jobs.write_study_annotations(workspace(spark, data_dir), session.new_run_dir(spark, "annotate-study"))


def run_manifest(spark, data_dir):
    ws = workspace(spark, data_dir)
    return jobs.run_manifest(ws.lines, ws.tables.study_registry, ws.evidence)


def annotated_evidence(spark, data_dir):
    ws = workspace(spark, data_dir)
    return annotate.annotated_evidence(ws.evidence, inputs.lookup_found(ws.lines, ws.tables.annotation_records))


def unreported_variants(spark, data_dir):
    ws = workspace(spark, data_dir)
    return annotate.unreported_variants(ws.annotated, ws.evidence, ws.tables.annotation_records)


def shared_variants_across_studies(spark, data_dir):
    ws = workspace(spark, data_dir)
    return annotate.shared_variants_across_studies(ws.lines, ws.evidence)


def counts_by_study_label(spark, data_dir):
    ws = workspace(spark, data_dir)
    return annotate.counts_by_study_label(ws.annotated_variants, ws.study_pairs)


def strongest_hits_with_verdict(spark, data_dir):
    return annotate.strongest_hits(workspace(spark, data_dir).annotated_lines)


def p_value_quantiles_by_verdict(spark, data_dir):
    return annotate.p_value_quantiles(workspace(spark, data_dir).annotated_lines)


def genome_ordered_summary(spark, data_dir):
    ws = workspace(spark, data_dir)
    ids = annotate.genome_ordered_ids(ws.lines)
    order = [F.col("chrom_rank").asc(), F.col("pos").asc(), F.col("hgvs_id").asc()]
    return ordering.position_within_groups(ids, ["study_id"], order, name="order_index").select(
        "study_id", "hgvs_id", "chrom_rank", "pos", "order_index"
    )


def verdicts_by_chromosome(spark, data_dir):
    """Distinct annotated variants per build, chromosome rank and verdict, over all studies.

    The rank comes from each line's own chromosome spelling; distinct
    (variant, rank) pairs are formed from the lines first (map-side), then
    joined once to the per-variant verdicts.
    """
    ws = workspace(spark, data_dir)
    ranks = (
        ws.lines.where(F.col("hgvs_id").isNotNull())
        .select(*VARIANT, chromosome_rank_of(F.col("chrom")).alias("chrom_rank"))
        .distinct()
    )
    verdicts = ws.evidence.per_variant.select(*VARIANT, "clinical_significance")
    rows = ranks.join(verdicts, on=VARIANT, how="left").select(
        "build", "hgvs_id", "chrom_rank",
        F.coalesce(F.col("clinical_significance"), F.lit(UNREPORTED)).alias("clinical_significance"),
    )
    return rows.groupBy("build", "chrom_rank", "clinical_significance").agg(
        F.count_distinct("hgvs_id").alias("n_variants")
    )


def evidence_as_of_submission(spark, data_dir):
    ws = workspace(spark, data_dir)
    return as_of.evidence_as_of_submission(ws.study_pairs, ws.tables.study_registry, ws.tables.annotation_records, ws.evidence, session.materialize)


def summary_subtotals(spark, data_dir):
    ws = workspace(spark, data_dir)
    return subtotals.summary_subtotals(ws.lines, ws.evidence.per_variant)


def study_intake_report(spark, data_dir):
    ws = workspace(spark, data_dir)
    return cohorts.study_intake_report(ws.tables.variant_calls, ws.lines, ws.tables.study_registry, ws.evidence.current)


def pooled_associations(spark, data_dir):
    ws = workspace(spark, data_dir)
    return cohorts.pooled_associations(ws.lines, ws.evidence.current, ws.evidence.per_variant)


def cohort_overlap_sketches(spark, data_dir):
    """Overlap of all studies, from the sketches that are stored for them."""
    return cohorts.cohort_overlap(session.materialize(cohorts.study_sketches(workspace(spark, data_dir).lines)))


# -- exploration ---------------------------------------------------------------------------

def alias_dimension(spark, data_dir):
    return workspace(spark, data_dir).dimension


def explore_annotations(spark, data_dir):
    """Data summary of every study, after the exploration job wrote its tables."""
    return jobs.explore_annotations(workspace(spark, data_dir), session.new_run_dir(spark, "explore-annotations"))


def exploration_table_manifest(spark, data_dir):
    """Rows per study of each exploration table, after the tables were written.

    Each table is made once, stored, and read for its files and its count.
    """
    ws = workspace(spark, data_dir)
    tables = {name: session.materialize(table) for name, table in jobs.exploration_tables(ws).items()}
    jobs.explore_annotations(ws, session.new_run_dir(spark, "explore-annotations"), tables=tables)
    return jobs.exploration_table_manifest(ws, tables)


def dataset_summary(spark, data_dir):
    ws = workspace(spark, data_dir)
    return explore.dataset_summary(ws.lines, ws.evidence, ws.study_pairs)


def pathogenic_variants(spark, data_dir):
    ws = workspace(spark, data_dir)
    return explore.pathogenic_variants(ws.annotated_variants, ws.evidence)


def pathogenic_details(spark, data_dir):
    ws = workspace(spark, data_dir)
    return explore.pathogenic_details(ws.annotated_variants, ws.evidence, pairs=ws.study_pairs)


def counts_by_variant_label(spark, data_dir):
    ws = workspace(spark, data_dir)
    return explore.counts_by_variant_label(ws.annotated_variants, ws.evidence, ws.dimension, ws.study_pairs, ws.variant_display)


def counts_by_rcv_label(spark, data_dir):
    ws = workspace(spark, data_dir)
    return explore.counts_by_rcv_label(ws.annotated_variants, ws.evidence, ws.dimension, ws.study_pairs)


def counts_by_gene(spark, data_dir):
    return workspace(spark, data_dir).gene_counts


def counts_by_condition(spark, data_dir):
    return workspace(spark, data_dir).condition_counts


def gene_count_matrix(spark, data_dir):
    """Study x gene matrix: one column per category in display order, then Total."""
    ws = workspace(spark, data_dir)
    return explore.count_matrix(ws.all_gene_counts, "gene", explore.category_order(ws.tables.significance_categories))


def condition_count_matrix(spark, data_dir):
    """Study x condition matrix: one column per category in display order, then Total."""
    ws = workspace(spark, data_dir)
    return explore.count_matrix(
        ws.all_condition_counts, "condition", explore.category_order(ws.tables.significance_categories)
    )


def top_genes(spark, data_dir):
    return explore.top_genes(workspace(spark, data_dir).gene_counts)


def top_conditions(spark, data_dir):
    return explore.top_conditions(workspace(spark, data_dir).condition_counts)


def study_chart_tables(spark, data_dir):
    ws = workspace(spark, data_dir)
    return explore.study_chart_tables(ws.gene_counts, ws.condition_counts, ws.dimension)


def gene_condition_verdicts(spark, data_dir):
    ws = workspace(spark, data_dir)
    return explore.gene_condition_verdicts(explore.display_labels(ws.evidence), inputs.lookup_keys(ws.lines), ws.dimension)


def top_gene_categories(spark, data_dir):
    ws = workspace(spark, data_dir)
    return explore.top_gene_categories(ws.gene_counts, explore.top_genes(ws.gene_counts))


def label_shares(spark, data_dir):
    ws = workspace(spark, data_dir)
    counts = explore.counts_by_variant_label(ws.annotated_variants, ws.evidence, ws.dimension, ws.study_pairs, ws.variant_display)
    return explore.label_shares(counts, ws.dimension)


def pinned_condition_order(spark, data_dir):
    return explore.pinned_condition_order(workspace(spark, data_dir).condition_counts)

