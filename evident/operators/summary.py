"""Per-variant summaries of flattened evidence: sets, history, stats and flags.

Every aggregate here is keyed by the variant (build, hgvs_id), or by a key
that starts with it, so on evidence already hash-partitioned by the variant
no further shuffle is needed.  Collections are per variant (tens of
submissions), never per gene or condition, so ``collect_set`` stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evident.functions.labels import PATHOGENIC

VARIANT = ["build", "hgvs_id"]


def _sorted_set(c) -> F.Column:
    return F.array_sort(F.collect_set(c))


def number_as_text(c) -> F.Column:
    """Integer text without decimals, ``''`` for NULL."""
    return F.coalesce(c.cast("bigint").cast("string"), F.lit(""))


def label_set_per_variant(evidence: DataFrame) -> DataFrame:
    """Sorted distinct non-null labels of every submission of a variant."""
    return evidence.groupBy(*VARIANT).agg(_sorted_set("label").alias("labels")).withColumn(
        "n_labels", F.size("labels")
    )


def rcv_condition_names(evidence: DataFrame) -> DataFrame:
    """Per submission: its distinct condition names sorted and joined with '; '."""
    return (
        evidence.where(F.col("condition").isNotNull())
        .groupBy(*VARIANT, "accession")
        .agg(F.array_join(_sorted_set("condition"), "; ").alias("condition_names"))
    )


def submitters_as_text(evidence: DataFrame) -> DataFrame:
    """Per submission: number of submitters as integer text, '' when NULL."""
    return (
        evidence.select(*VARIANT, "accession", "number_submitters")
        .distinct()
        .select(*VARIANT, "accession", number_as_text(F.col("number_submitters")).alias("submitters_text"))
    )


def variant_history(evidence: DataFrame) -> DataFrame:
    """Submission history newest first as four aligned lists.

    Distinct (date, accession, review status, submitters) tuples are sorted
    descending as structs, so ties fall back field by field and NULL sorts
    lowest.  NULL dates read ``''``.
    """
    entry = F.struct(
        F.coalesce(F.col("last_evaluated"), F.lit("")).alias("d"),
        F.col("accession").alias("a"),
        F.col("review_status").alias("r"),
        F.col("number_submitters").alias("n"),
    )
    hist = evidence.groupBy(*VARIANT).agg(F.sort_array(F.collect_set(entry), asc=False).alias("h"))
    return hist.select(
        *VARIANT,
        F.transform("h", lambda e: e["d"]).alias("dates"),
        F.transform("h", lambda e: e["a"]).alias("accessions"),
        F.transform("h", lambda e: e["r"]).alias("review_statuses"),
        F.transform("h", lambda e: number_as_text(e["n"])).alias("submitters"),
    )


def variant_collapse(evidence: DataFrame, condition_rows: DataFrame) -> DataFrame:
    """Descriptive fields collapsed to sorted distinct lists, one row per variant.

    ``condition_rows`` carries the synonyms of each condition of the current
    payload; they are joined into one ', '-separated text (NULL when none).
    """
    base = evidence.groupBy(*VARIANT).agg(
        _sorted_set("gene_symbol").alias("gene_symbols"),
        _sorted_set("rsid").alias("rsids"),
        _sorted_set("condition").alias("conditions"),
        F.count_distinct("accession").alias("n_accessions"),
    )
    synonyms = (
        condition_rows.select(*VARIANT, F.explode("synonyms").alias("synonym"))
        .groupBy(*VARIANT)
        .agg(_sorted_set("synonym").alias("syn"))
        .select(*VARIANT, F.when(F.size("syn") > 0, F.array_join("syn", ", ")).alias("condition_synonyms"))
    )
    return base.join(synonyms, on=VARIANT, how="left").select(
        *VARIANT, "gene_symbols", "rsids", "conditions", "condition_synonyms", "n_accessions"
    )


def condition_synonyms(condition_rows: DataFrame) -> DataFrame:
    """Per variant and condition: its other names as one ', '-separated text.

    Names compare exactly; a condition without synonyms reads NULL.
    """
    none = F.array(F.lit(None).cast("string"))
    rows = condition_rows.where(F.col("condition").isNotNull()).select(
        *VARIANT, "condition",
        F.explode(F.when(F.size("synonyms") > 0, F.col("synonyms")).otherwise(none)).alias("synonym"),
    )
    return rows.groupBy(*VARIANT, "condition").agg(_sorted_set("synonym").alias("s")).select(
        *VARIANT, "condition", F.when(F.size("s") > 0, F.array_join("s", ", ")).alias("synonyms")
    )


def variant_stats(evidence: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Counts, pathogenic-condition share and indicator flags per variant.

    Distinct counts are ``size(collect_set)`` of per-variant sets: several
    ``count(DISTINCT)`` in one aggregate would expand the rows once per
    column.  ``patho_all`` also holds when a verdict of the variant is
    pathogenic (any case, trimmed).
    """
    is_patho = F.col("label") == F.lit(PATHOGENIC)
    stats = evidence.groupBy(*VARIANT).agg(
        F.size(F.collect_set("condition")).cast("bigint").alias("n_conditions"),
        F.size(F.collect_set("accession")).cast("bigint").alias("n_accessions"),
        F.size(F.collect_set("label")).cast("bigint").alias("n_labels"),
        _sorted_set(F.when(is_patho, F.col("condition"))).alias("patho_conditions"),
    )
    patho_verdict = verdicts.groupBy(*VARIANT).agg(
        F.bool_or(F.lower(F.trim("clinical_significance")) == "pathogenic").alias("verdict_pathogenic")
    )
    n_patho = F.size("patho_conditions").cast("bigint")
    return stats.join(patho_verdict, on=VARIANT, how="left").select(
        *VARIANT,
        "n_conditions",
        "n_accessions",
        "n_labels",
        n_patho.alias("n_patho_conditions"),
        F.try_divide(n_patho.cast("double"), F.col("n_conditions").cast("double")).alias("patho_cond_ratio"),
        "patho_conditions",
        (F.col("n_accessions") > 1).alias("multi_rcv"),
        (F.col("n_conditions") > 1).alias("multi_cond"),
        (F.col("n_labels") > 1).alias("multi_clinsig"),
        (n_patho > 0).alias("patho_any"),
        ((n_patho == F.col("n_conditions")) | F.coalesce(F.col("verdict_pathogenic"), F.lit(False))).alias("patho_all"),
    )


def flag_duplicated_condition(evidence: DataFrame) -> DataFrame:
    """Conditions of a variant covered by two or more submissions.

    entries: accession -> that submission's joined condition names.  Names
    are a function of (variant, accession), so map keys are unique.
    """
    per_submission = (
        evidence.where(F.col("accession").isNotNull() & F.col("condition").isNotNull())
        .groupBy(*VARIANT, "accession")
        .agg(_sorted_set("condition").alias("conditions"))
    )
    rows = per_submission.select(
        *VARIANT, "accession", F.explode("conditions").alias("condition"),
        F.array_join("conditions", "; ").alias("condition_names"),
    )
    return (
        rows.groupBy(*VARIANT, "condition")
        .agg(F.array_sort(F.collect_set(F.struct("accession", "condition_names"))).alias("e"))
        .where(F.size("e") >= 2)
        .select(*VARIANT, "condition", F.map_from_entries("e").alias("entries"))
    )


def flag_conflicting_condition(evidence: DataFrame) -> DataFrame:
    """Conditions of a variant that received two or more distinct labels.

    entries: label -> its distinct accessions for that condition, sorted and
    joined with ', '.
    """
    per_label = (
        evidence.where(F.col("condition").isNotNull() & F.col("label").isNotNull())
        .groupBy(*VARIANT, "condition", "label")
        .agg(F.array_join(_sorted_set("accession"), ", ").alias("accessions"))
    )
    return (
        per_label.groupBy(*VARIANT, "condition")
        .agg(F.array_sort(F.collect_list(F.struct("label", "accessions"))).alias("e"))
        .where(F.size("e") >= 2)
        .select(*VARIANT, "condition", F.map_from_entries("e").alias("entries"))
    )
