"""Exploration of annotated studies: display labels, count tables, chart tables.

Counts are distinct variants.  Each is computed as a distinct projection of
(study, group, display value, variant) followed by ``count(*)`` per group,
so both stages aggregate map-side and a placeholder condition or a large
study never lands whole in one task.  The category dimension (18 rows, a
fixed list) is looked up by join; Spark broadcasts it from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evident.functions.labels import (
    PLACEHOLDER_CONDITIONS,
    UNREPORTED,
    conflict_split,
    display_rewrite,
    display_text,
)
from evident.operators import ordering
from evident.operators.annotate import Evidence, study_variants
from evident.operators.verdict import any_pathogenic_label

VARIANT = ["build", "hgvs_id"]
TOP_N = 25


# -- category dimension -------------------------------------------------------

def alias_dimension(categories: DataFrame) -> DataFrame:
    """Lookup of display categories by label, lower-case label and aliases.

    Alias text is split on ',', parts trimmed, empty parts dropped.  When two
    categories give the same key the one later in sort_order wins.
    """
    base = categories.select(
        F.trim("label").alias("label"),
        F.trim("sort_order").cast("int").alias("sort_order"),
        "color_rgb",
        F.filter(
            F.transform(F.coalesce(F.split("alias", ","), F.array().cast("array<string>")), lambda x: F.trim(x)),
            lambda x: x != F.lit(""),
        ).alias("aliases"),
    )
    keys = F.array_union(
        F.array(F.col("label"), F.lower("label")),
        F.flatten(F.transform("aliases", lambda a: F.array(a, F.lower(a)))),
    )
    return (
        base.select("label", "sort_order", "color_rgb", F.explode(keys).alias("lookup_key"))
        .groupBy("lookup_key")
        .agg(F.max(F.struct("sort_order", "label", "color_rgb")).alias("c"))
        .select("lookup_key", "c.label", "c.sort_order", "c.color_rgb")
    )


def lookup_category(df: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """Add category, sort_order and color_rgb for ``key``: exact key, then lower-case."""
    exact = dimension.select(F.col("lookup_key").alias("_k1"), F.struct("label", "sort_order", "color_rgb").alias("_c1"))
    lower = dimension.select(F.col("lookup_key").alias("_k2"), F.struct("label", "sort_order", "color_rgb").alias("_c2"))
    joined = (
        df.join(exact, F.col(key) == F.col("_k1"), "left")
        .join(lower, F.lower(F.col(key)) == F.col("_k2"), "left")
    )
    c = F.coalesce(F.col("_c1"), F.col("_c2"))
    return joined.select(
        *[F.col(x) for x in df.columns],
        c["label"].alias("category"), c["sort_order"].alias("sort_order"), c["color_rgb"].alias("color_rgb"),
    )


def category_colors(dimension: DataFrame) -> DataFrame:
    """Colour of each category of the dimension."""
    return dimension.groupBy(F.col("label").alias("category")).agg(F.max("color_rgb").alias("color_rgb"))


# -- display labels -----------------------------------------------------------

def verdict_display(verdict_col, any_patho_col) -> F.Column:
    """Rewritten verdict with the conflict split (NULL verdict reads UNREPORTED)."""
    return conflict_split(display_rewrite(F.coalesce(verdict_col, F.lit(UNREPORTED))), any_patho_col)


def display_labels(evidence: Evidence) -> DataFrame:
    """Evidence rows with display verdict and label, and the submission key."""
    anyp = any_pathogenic_label(evidence.rows)
    return (
        evidence.rows.join(evidence.verdicts, on=VARIANT, how="left")
        .join(anyp, on=VARIANT, how="left")
        .select(
            *VARIANT, "accession", "condition", "gene_symbol",
            display_rewrite(F.col("label")).alias("label_display"),
            verdict_display(F.col("clinical_significance"), F.col("any_pathogenic_label")).alias("verdict_display"),
            F.concat(F.col("hgvs_id"), F.lit("_"), F.col("accession")).alias("id_accession"),
        )
    )


def variant_display(evidence: Evidence) -> DataFrame:
    """Per variant with evidence: distinct display verdicts and their texts (fan-out kept).

    Everything read here has the layout of the evidence rows, and the result
    keeps it, so it joins other per-variant tables without a shuffle.
    """
    return (
        any_pathogenic_label(evidence.rows)
        .join(evidence.verdicts, on=VARIANT, how="left")
        .select(*VARIANT, verdict_display(F.col("clinical_significance"), F.col("any_pathogenic_label")).alias("verdict_display"))
        .withColumn("vdisp", display_text(F.col("verdict_display")))
        .distinct()
    )


# -- per-study counts ---------------------------------------------------------

def counts_by_variant_label(annotated: DataFrame, evidence: Evidence, dimension: DataFrame,
                            pairs: DataFrame | None = None, display: DataFrame | None = None) -> DataFrame:
    """Distinct variants per study and display verdict, with category order.

    A study's variants without evidence rows read the display text of
    ``UNREPORTED``.
    """
    shown_verdicts = display if display is not None else variant_display(evidence)
    unreported = display_text(verdict_display(F.lit(None).cast("string"), F.lit(False)))
    # A study has one build, so distinct (study, build, variant, label) rows
    # count distinct variants; keeping the build lets the distinct run inside
    # the variant layout of the pairs without a shuffle.
    shown = (
        _pairs(annotated, pairs).join(shown_verdicts, on=VARIANT, how="left")
        .select("study_id", *VARIANT, F.coalesce(F.col("vdisp"), unreported).alias("label"))
        .distinct()
    )
    counts = shown.groupBy("study_id", "label").agg(F.count(F.lit(1)).alias("n_variants"))
    return lookup_category(counts, "label", dimension).select("study_id", "label", "n_variants", "sort_order")


def counts_by_rcv_label(annotated: DataFrame, evidence: Evidence, dimension: DataFrame,
                        pairs: DataFrame | None = None) -> DataFrame:
    """Distinct variants and submissions per study and display submission label."""
    labels = (
        evidence.rows.where(F.col("label").isNotNull())
        .select(*VARIANT, "accession", display_text(display_rewrite(F.col("label"))).alias("label"))
        .groupBy(*VARIANT, "label")
        .agg(F.size(F.collect_set("accession")).alias("n_acc"))
    )
    # Accessions are counted once per variant and label inside the variant
    # layout, not again for each study that carries the variant; a study has one
    # build, so one row per variant there counts distinct variants per study.
    per_variant = _pairs(annotated, pairs).join(labels, on=VARIANT)
    counts = per_variant.groupBy("study_id", "label").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("n_acc").cast("bigint").alias("n_pairs")
    )
    return lookup_category(counts, "label", dimension).select("study_id", "label", "n_variants", "n_pairs", "sort_order")


def _pairs(annotated: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Distinct (study_id, build, hgvs_id): the given table or computed from ``annotated``."""
    return pairs if pairs is not None else study_variants(annotated)


def group_counts(annotated: DataFrame, evidence: Evidence, dimension: DataFrame, group: str, out: str,
                 pairs: DataFrame | None = None, display: DataFrame | None = None) -> DataFrame:
    """Distinct variants per study, group and category, with the group's total.

    Verdicts without a category are counted in a row of category NULL, so a
    group that has no other verdict still has its total.  All three sides of the
    join are distinct, so each joined row is one variant of the group.  All
    categories of a group (a fixed, short list) are counted side by side in one
    row, so its counts and its total come from one shuffle.
    """
    shown = lookup_category(display if display is not None else variant_display(evidence), "verdict_display", dimension)
    per_variant_group = evidence.rows.where(F.col(group).isNotNull()).select(*VARIANT, F.col(group).alias(out)).distinct()
    d = (
        _pairs(annotated, pairs)
        .join(per_variant_group, on=VARIANT)
        .join(shown.select(*VARIANT, "category", "sort_order"), on=VARIANT)
    )
    categories = [(None, None), *dimension.select("label", "sort_order").distinct().collect()]

    def is_category(label, order):
        return F.col("category").eqNullSafe(F.lit(label)) & F.col("sort_order").eqNullSafe(F.lit(order))

    n = d.groupBy("study_id", out).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(is_category(*c), True)).alias(f"n{i}") for i, c in enumerate(categories)],
    )
    counts = F.array(*[
        F.struct(F.lit(label).cast("string").alias("category"), F.lit(order).cast("int").alias("sort_order"),
                 F.col(f"n{i}").alias("n_variants"))
        for i, (label, order) in enumerate(categories)
    ])
    return (
        n.select("study_id", out, "total", F.inline(counts)).where(F.col("n_variants") > 0)
        .select("study_id", out, "category", "sort_order", "n_variants", "total")
    )


def with_category(counts: DataFrame) -> DataFrame:
    """Count rows whose verdict belongs to a display category."""
    return counts.where(F.col("category").isNotNull())


def counts_by_gene(annotated: DataFrame, evidence: Evidence, dimension: DataFrame,
                   pairs: DataFrame | None = None, display: DataFrame | None = None) -> DataFrame:
    """Distinct variants per study, gene and category, with the gene total."""
    return with_category(group_counts(annotated, evidence, dimension, "gene_symbol", "gene", pairs, display))


def counts_by_condition(annotated: DataFrame, evidence: Evidence, dimension: DataFrame,
                        pairs: DataFrame | None = None, display: DataFrame | None = None) -> DataFrame:
    """Distinct variants per study, condition and category, with the condition total."""
    return with_category(group_counts(annotated, evidence, dimension, "condition", "condition", pairs, display))


def wide_counts(counts: DataFrame, group: str, categories: list[str]) -> DataFrame:
    """Group x category matrix: Total, then one column per category in the given order.

    ``categories`` are the dimension labels in sort order; passing them to
    ``pivot`` skips the value-discovery job.
    """
    return (
        counts.groupBy("study_id", group, "total")
        .pivot("category", categories)
        .agg(F.first("n_variants"))
        .na.fill(0, subset=categories)
        .withColumnRenamed("total", "Total")
        .select("study_id", group, "Total", *categories)
    )


def category_order(categories: DataFrame) -> list[str]:
    """Category labels in display order (the dimension is a fixed, small list)."""
    rows = (
        categories.select(F.trim("label").alias("label"), F.trim("sort_order").cast("int").alias("o"))
        .distinct().orderBy("o", "label").collect()
    )
    return [r["label"] for r in rows]


def count_matrix(counts: DataFrame, group: str, categories: list[str]) -> DataFrame:
    """Wide count table ordered by study, total descending, then group name."""
    return wide_counts(counts, group, categories).orderBy(
        F.col("study_id").asc(), F.col("Total").desc(), F.col(group).asc()
    )


# -- chart tables ---------------------------------------------------------------

def _leading(counts: DataFrame, group: str, exclude=()) -> DataFrame:
    """Count rows of each study's 25 groups with the highest total (ties by name), with their ``position``.

    The rows of a group share its total and name, and so its dense rank.  Each
    task sends only its leading groups of a study to be ranked.
    """
    w = Window.partitionBy("study_id").orderBy(F.col("total").desc(), F.col(group).asc())
    kept = counts.where(~F.col(group).isin(*exclude)) if exclude else counts
    return kept.withColumn("position", F.dense_rank().over(w)).where(F.col("position") <= TOP_N)


def _top(counts: DataFrame, group: str, exclude=()) -> DataFrame:
    return _leading(counts, group, exclude).select("study_id", group, "total", "position").distinct()


def top_genes(gene_counts: DataFrame) -> DataFrame:
    """Each study's 25 genes with the highest total (ties by name)."""
    return _top(gene_counts, "gene")


def top_conditions(condition_counts: DataFrame) -> DataFrame:
    """Each study's 25 named conditions with the highest total, placeholders excluded."""
    return _top(condition_counts, "condition", PLACEHOLDER_CONDITIONS)


def study_chart_tables(gene_counts: DataFrame, condition_counts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Stacked-bar tables of each study: its top genes and its top conditions.

    Every bar has a row for every category that occurs in its chart, 0 where
    the bar has none.  A chart has at most 25 bars and one category per
    display category, so a study's charts fit in one task.
    """
    charts = _chart("gene", _leading(gene_counts, "gene")).unionByName(
        _chart("condition", _leading(condition_counts, "condition", PLACEHOLDER_CONDITIONS))
    )
    return charts.join(category_colors(dimension), on="category", how="left").select(
        "study_id", "chart", "name", "position", "total", "category", "sort_order", "color_rgb", "n_variants"
    )


def _chart(group: str, counts: DataFrame) -> DataFrame:
    """Rows of the chart whose bars are the groups of ``counts``."""
    category = F.struct("category", "sort_order")
    in_chart = F.collect_set(F.when(F.col("n_variants") > 0, category)).over(Window.partitionBy("study_id"))
    bars = counts.withColumn("in_chart", in_chart).groupBy("study_id", group, "position", "total").agg(
        F.first("in_chart").alias("in_chart"),
        F.map_from_entries(F.collect_list(F.struct(category, "n_variants"))).alias("n"),
    )
    return bars.withColumn("c", F.explode("in_chart")).select(
        "study_id", F.lit(group).alias("chart"), F.col(group).alias("name"), "position", "total",
        "c.category", "c.sort_order", F.coalesce(F.col("n")[F.col("c")], F.lit(0).cast("bigint")).alias("n_variants"),
    )


def gene_condition_verdicts(displayed: DataFrame, found: DataFrame, dimension: DataFrame) -> DataFrame:
    """Distinct variants per gene, condition and verdict category, over all studies.

    ``displayed`` are display rows of the evidence, ``found`` the keys of the
    variants that studies carry.  The categories of one variant are listed
    first, with an entry without category for the total, so that one count
    gives both and a frequent condition is counted by many tasks.
    """
    group = ["build", "gene", "condition"]
    rows = (
        displayed.where(F.col("gene_symbol").isNotNull() & F.col("condition").isNotNull())
        .join(found.select(*VARIANT), on=VARIANT, how="left_semi")
        .select(*VARIANT, F.col("gene_symbol").alias("gene"), "condition", "verdict_display").distinct()
    )
    category = F.when(F.col("category").isNotNull(), F.struct("category", "sort_order"))
    per_variant = lookup_category(rows, "verdict_display", dimension).groupBy(*VARIANT, "gene", "condition").agg(
        F.collect_set(category).alias("categories")
    )
    nothing = F.array(F.lit(None).cast("struct<category:string,sort_order:int>"))
    counts = (
        per_variant.select(*group, F.explode(F.concat(F.col("categories"), nothing)).alias("c"))
        .groupBy(*group, "c.category", "c.sort_order").agg(F.count(F.lit(1)).alias("n_variants"))
    )
    total = F.max(F.when(F.col("category").isNull(), F.col("n_variants"))).over(Window.partitionBy(*group))
    return counts.withColumn("total", total).where(F.col("category").isNotNull()).select(
        *group, "category", "sort_order", "n_variants", "total"
    )


def top_gene_categories(gene_counts: DataFrame, top: DataFrame) -> DataFrame:
    """Categories with a non-zero count among each study's kept genes."""
    kept = gene_counts.join(top.select("study_id", "gene"), on=["study_id", "gene"], how="left_semi")
    return (
        kept.groupBy("study_id", "category", "sort_order")
        .agg(F.sum("n_variants").alias("n_variants"))
        .where(F.col("n_variants") > 0)
    )


def label_shares(variant_label_counts: DataFrame, dimension: DataFrame, include_unreported: bool = False) -> DataFrame:
    """Share table per study: label, count, 'label (n)', grand total and colour."""
    rows = variant_label_counts.select("study_id", "label", "n_variants")
    if not include_unreported:
        rows = rows.where(~F.lower(F.col("label")).eqNullSafe(F.lit("unreported")))
    rows = rows.withColumn("grand_total", F.sum("n_variants").over(Window.partitionBy("study_id")))
    return lookup_category(rows, "label", dimension).select(
        "study_id", "label", "n_variants",
        F.concat(F.col("label"), F.lit(" ("), F.col("n_variants").cast("string"), F.lit(")")).alias("label_text"),
        "grand_total", "color_rgb",
    )


def pinned_condition_order(condition_counts: DataFrame) -> DataFrame:
    """Condition order per study with 'not provided', 'not specified' pinned first.

    With a placeholder present the other conditions follow in descending
    code-point order; without one all are ascending.  Positions come from
    :func:`ordering.position_within_groups`, not a per-study window.
    """
    groups = condition_counts.select("study_id", "condition").distinct()
    pinned = groups.groupBy("study_id").agg(
        F.bool_or(F.col("condition").isin(*PLACEHOLDER_CONDITIONS)).alias("pinned")
    )
    c = F.col("condition")
    pin_rank = F.when(c == PLACEHOLDER_CONDITIONS[0], 0).when(c == PLACEHOLDER_CONDITIONS[1], 1).otherwise(2)
    keyed = groups.join(pinned, on="study_id").select(
        "study_id", "condition",
        F.when(F.col("pinned"), pin_rank).otherwise(F.lit(0)).alias("_k1"),
        F.when(F.col("pinned"), c).alias("_k2"),
        F.when(~F.col("pinned"), c).alias("_k3"),
    )
    order = [F.col("_k1").asc(), F.col("_k2").desc_nulls_last(), F.col("_k3").asc_nulls_last()]
    return ordering.position_within_groups(keyed, ["study_id"], order).select("study_id", "condition", "position")


# -- study summaries --------------------------------------------------------------

def dataset_summary(lines: DataFrame, evidence: Evidence, pairs: DataFrame | None = None) -> DataFrame:
    """Per study: input variants, found / not found, distinct conditions and genes.

    ``lines`` name every study, annotated or not.  A study none of whose lines has an id has 0 variants.

    A variant is found when it has evidence rows (one row in the per-variant
    statistics).  Conditions and genes are counted in one pass: each
    variant's distinct (kind, value) facets are joined to the study's
    variants, made distinct per study and counted per kind.
    """
    sv = _pairs(lines, pairs)
    found = evidence.stats.select(*VARIANT, F.lit(True).alias("rep"))
    ids = sv.join(found, on=VARIANT, how="left").groupBy("study_id").agg(
        F.count(F.lit(1)).alias("total"), F.count("rep").alias("n_rep")
    )
    facet = F.explode(F.array(
        F.struct(F.lit("condition").alias("kind"), F.col("condition").alias("value")),
        F.struct(F.lit("gene").alias("kind"), F.col("gene_symbol").alias("value")),
    ))
    facets = (
        evidence.rows.select(*VARIANT, facet.alias("f"))
        .select(*VARIANT, "f.kind", "f.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    per_study = (
        sv.join(facets, on=VARIANT).select("study_id", "kind", "value").distinct()
        .groupBy("study_id").agg(
            F.count(F.when(F.col("kind") == "condition", True)).alias("n_cond"),
            F.count(F.when(F.col("kind") == "gene", True)).alias("n_gene"),
        )
    )
    studies = lines.select("study_id").distinct()
    wide = studies.join(ids, on="study_id", how="left").fillna(0, ["total", "n_rep"]).join(per_study, on="study_id", how="left")

    def entry(category, label, n, order_index):
        return F.struct(
            F.lit(category).alias("category"), F.lit(label).alias("label"),
            n.cast("bigint").alias("n"), F.lit(order_index).alias("order_index"),
        )

    entries = F.array(
        entry("Input variants", "Total #", F.col("total"), 1),
        entry("Input variants", "# in database", F.col("n_rep"), 2),
        entry("Input variants", "# NOT currently in database", F.col("total") - F.col("n_rep"), 3),
        entry("Conditions", "# of distinct conditions", F.coalesce(F.col("n_cond"), F.lit(0)), 4),
        entry("Genes", "# of distinct symbols", F.coalesce(F.col("n_gene"), F.lit(0)), 5),
    )
    return (
        wide.select("study_id", F.inline(entries))
        .where(~(F.col("order_index").isin(2, 3) & (F.col("n") == 0)))
        .select("study_id", "category", "label", F.col("n").cast("bigint").alias("n"), F.col("order_index").cast("int"))
    )


def _flagged_pairs(annotated: DataFrame, evidence: Evidence, all_conditions: bool,
                   pairs: DataFrame | None = None) -> DataFrame:
    flag = "patho_all" if all_conditions else "patho_any"
    return _pairs(annotated, pairs).join(
        evidence.stats.where(F.col(flag)).select(*VARIANT), on=VARIANT, how="left_semi"
    )


def pathogenic_variants(annotated: DataFrame, evidence: Evidence, all_conditions: bool = False) -> DataFrame:
    """Each study's variants with a condition reported exactly Pathogenic."""
    flag = "patho_all" if all_conditions else "patho_any"
    stats = evidence.stats.where(F.col(flag)).select(
        *VARIANT, "patho_conditions", "n_patho_conditions", "patho_cond_ratio", "patho_all"
    )
    rows = annotated.where(F.col("hgvs_id").isNotNull()).select("study_id", *VARIANT, "clinical_significance", "labels")
    # A study has one build; with it in the key, copies are found where the join left them.
    return rows.join(stats, on=VARIANT).dropDuplicates(["study_id", *VARIANT, "clinical_significance"]).select(
        "study_id", "hgvs_id", "clinical_significance", "labels", "patho_conditions",
        "n_patho_conditions", "patho_cond_ratio", "patho_all",
    )


def pathogenic_details(annotated: DataFrame, evidence: Evidence, all_conditions: bool = False,
                       pairs: DataFrame | None = None) -> DataFrame:
    """Evidence rows of each study's pathogenic-flagged variants."""
    pairs = _flagged_pairs(annotated, evidence, all_conditions, pairs)
    rows = evidence.rows.select(*VARIANT, "accession", "condition", "label", "review_status", "last_evaluated")
    return pairs.join(rows, on=VARIANT).distinct().select(
        "study_id", "hgvs_id", "accession", "condition", "label", "review_status", "last_evaluated"
    )

