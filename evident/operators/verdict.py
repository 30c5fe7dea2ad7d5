"""Rule-based overall verdict per variant, decided in one aggregate pass.

The rules run in order and the first that holds decides:

1. exactly one distinct accession -> each of its labels (several rows), or
   one NULL-label row when it has none;
2. exactly one distinct label -> it;
3. exactly one distinct label other than ``not provided`` -> it;
4. an expert-panel review -> the single label of those rows, else conflict;
5. a pathogenic-family label -> :func:`pathogenic_family` decision;
6. a benign-family label -> :func:`benign_family` decision;
7. otherwise conflict.

Rows reviewed ``no assertion provided`` are left out first; NULL labels never
count as a distinct label.  Instead of running seven filter passes that each
remove decided variants, every rule's test is a conditional aggregate of one
``groupBy`` per variant (preceded by a per-(variant, label) pre-aggregate for
the rule-6 edge test), combined in a ``CASE WHEN`` in rule order.  Both
aggregates are keyed by the variant, so they share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evident.functions.labels import (
    BENIGN_FAMILY,
    CONFLICT,
    EXPERT_PANEL,
    NO_ASSERTION_PREFIX,
    NO_ASSERTION_PROVIDED,
    NOT_PROVIDED,
    PATHOGENIC_FAMILY,
    RULE5_LIKELY_PAIR,
    RULE5_MIXED_ALLOWED,
    RULE5_PATHOGENIC_COMPANIONS,
    contains_pathogenic,
    lit_array,
)

VARIANT = ["build", "hgvs_id"]
VERDICT_COLUMNS = ["build", "hgvs_id", "clinical_significance", "rule"]


def asserted_rows(evidence: DataFrame) -> DataFrame:
    """Evidence rows that take part in the verdict (NULL review status kept)."""
    return evidence.where(~F.col("review_status").eqNullSafe(F.lit(NO_ASSERTION_PROVIDED)))


def verdict_features(evidence: DataFrame) -> DataFrame:
    """Per-variant aggregates every rule reads.

    ``evidence`` is flatten_evidence (distinct rows).  Output one row per
    variant that has asserted rows.
    """
    rows = asserted_rows(evidence)
    label = F.col("label")
    rs = F.col("review_status")
    confident = rs.isNull() | ~rs.startswith(NO_ASSERTION_PREFIX)
    per_label = rows.groupBy(*VARIANT, "label").agg(
        F.collect_set("accession").alias("accs"),
        F.bool_or(F.col("condition").eqNullSafe(F.lit(NOT_PROVIDED))).alias("has_np_condition"),
        F.bool_or(rs.eqNullSafe(F.lit(EXPERT_PANEL))).alias("expert"),
        F.bool_or(confident).alias("confident"),
    )
    in_q = ~label.eqNullSafe(F.lit(NOT_PROVIDED))
    norm = F.lower(F.trim(label))
    return per_label.groupBy(*VARIANT).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("accs")))).alias("n_accessions"),
        F.array_sort(F.collect_set(label)).alias("labels"),
        F.bool_or(label.isNull()).alias("has_null_label"),
        F.array_sort(F.collect_set(F.when(F.col("expert"), label))).alias("expert_labels"),
        F.bool_or(F.col("expert")).alias("has_expert"),
        F.bool_or(label.isin(*PATHOGENIC_FAMILY)).alias("has_pathogenic_family"),
        F.bool_or(label.isin(*BENIGN_FAMILY)).alias("has_benign_family"),
        F.collect_set(F.when(in_q & F.col("confident"), norm)).alias("s1"),
        F.bool_or(label.isNull() & F.col("confident")).alias("s1_null"),
        F.collect_set(F.when(in_q, norm)).alias("s2"),
        F.array_sort(F.collect_set(F.when(in_q, label))).alias("q_labels"),
        F.bool_or(
            label.isNotNull() & F.col("has_np_condition") & (F.size("accs") == 1)
        ).alias("edge"),
    )


def _within(s: Column, allowed) -> Column:
    return F.size(F.array_except(s, lit_array(allowed))) == 0


def _set_equals(s: Column, values) -> Column:
    return F.array_sort(s) == F.array_sort(lit_array(values))


def pathogenic_family() -> tuple[Column, Column]:
    """(verdict, step) of the pathogenic-family rule over feature columns.

    S1 is the lower-cased label set over rows whose review does not start
    with ``no assertion``; S2 the same over all rows.  A NULL label among a
    set's rows fails every test on that set.
    """
    s1, s2 = F.col("s1"), F.col("s2")
    s1_ok, s2_ok = ~F.col("s1_null"), ~F.col("has_null_label")
    step_a = (
        F.when(s1_ok & _set_equals(s1, ["likely pathogenic"]), F.lit("Likely pathogenic"))
        .when(s1_ok & F.array_contains(s1, "pathogenic") & _within(s1, RULE5_PATHOGENIC_COMPANIONS),
              F.lit("Pathogenic"))
    )
    step_b = (
        F.when(s2_ok & _set_equals(s2, RULE5_LIKELY_PAIR), F.lit("Likely pathogenic"))
        .when(s2_ok & (F.size(s2) > 0) & _within(s2, RULE5_MIXED_ALLOWED),
              F.lit("Pathogenic/Likely pathogenic"))
        .otherwise(F.lit(CONFLICT))
    )
    verdict = F.coalesce(step_a, step_b)
    step = F.when(step_a.isNotNull(), F.lit("5a")).otherwise(F.lit("5b"))
    return verdict, step


def benign_family() -> tuple[Column, Column]:
    """(verdict, candidate) of the benign-family rule over feature columns.

    Candidate: no NULL label and every label other than ``not provided`` in
    the benign family.  The edge case (a label whose rows name the condition
    ``not provided`` and come from exactly one accession) turns a candidate
    into a conflict.
    """
    candidate = ~F.col("has_null_label") & _within(F.col("q_labels"), BENIGN_FAMILY)
    verdict = F.when(candidate & ~F.col("edge"), F.lit("Benign/Likely benign")).otherwise(F.lit(CONFLICT))
    return verdict, candidate


def decide(features: DataFrame) -> DataFrame:
    """Apply the rules to :func:`verdict_features`; one row per verdict."""
    labels = F.col("labels")
    not_np = F.filter(labels, lambda x: x != F.lit(NOT_PROVIDED))
    p_verdict, _ = pathogenic_family()
    b_verdict, _ = benign_family()
    expert_single = F.when(F.size("expert_labels") == 1, F.col("expert_labels")[0]).otherwise(F.lit(CONFLICT))
    rule = (
        F.when(F.col("n_accessions") == 1, F.lit(1))
        .when(F.size(labels) == 1, F.lit(2))
        .when(F.size(not_np) == 1, F.lit(3))
        .when(F.col("has_expert"), F.lit(4))
        .when(F.col("has_pathogenic_family"), F.lit(5))
        .when(F.col("has_benign_family"), F.lit(6))
        .otherwise(F.lit(7))
    )
    verdicts = (
        F.when(F.col("rule") == 1,
               F.when(F.size(labels) == 0, F.array(F.lit(None).cast("string"))).otherwise(labels))
        .when(F.col("rule") == 2, F.array(labels[0]))
        .when(F.col("rule") == 3, F.array(not_np[0]))
        .when(F.col("rule") == 4, F.array(expert_single))
        .when(F.col("rule") == 5, F.array(p_verdict))
        .when(F.col("rule") == 6, F.array(b_verdict))
        .otherwise(F.array(F.lit(CONFLICT)))
    )
    return (
        features.withColumn("rule", rule.cast("int"))
        .select(*VARIANT, F.explode(verdicts).alias("clinical_significance"), "rule")
    )


def variant_verdict(evidence: DataFrame) -> DataFrame:
    """build, hgvs_id, clinical_significance, rule; only rule 1 fans out."""
    return decide(verdict_features(evidence))


def pathogenic_family_verdict(evidence: DataFrame) -> DataFrame:
    """Rule-5 decision for every variant carrying a pathogenic-family label."""
    verdict, step = pathogenic_family()
    return (
        verdict_features(evidence)
        .where(F.col("has_pathogenic_family"))
        .select(*VARIANT, verdict.alias("verdict"), step.alias("step"))
    )


def benign_family_verdict(evidence: DataFrame) -> DataFrame:
    """Rule-6 decision for every variant carrying a benign-family label."""
    verdict, _ = benign_family()
    return (
        verdict_features(evidence)
        .where(F.col("has_benign_family"))
        .select(*VARIANT, verdict.alias("verdict"), F.col("edge"))
    )


def verdict_by_rule(verdicts: DataFrame) -> DataFrame:
    """Variants per (rule, verdict); a NULL verdict is its own group."""
    return verdicts.groupBy("rule", "clinical_significance").agg(
        F.count_distinct("build", "hgvs_id").alias("n_variants")
    )


def verdict_sets(verdicts: DataFrame, name: str) -> DataFrame:
    """Sorted distinct non-null verdicts per variant; none reads NULL."""
    s = F.array_sort(F.collect_set("clinical_significance"))
    return verdicts.groupBy(*VARIANT).agg(s.alias("_s")).select(
        *VARIANT, F.when(F.size("_s") > 0, F.col("_s")).alias(name)
    )


def any_pathogenic_label(evidence: DataFrame) -> DataFrame:
    """Per variant: does any label contain ``Pathogenic`` (case-sensitive)."""
    return evidence.groupBy(*VARIANT).agg(
        F.bool_or(contains_pathogenic(F.col("label"))).alias("any_pathogenic_label")
    )


def conflict_split(verdicts: DataFrame, evidence: DataFrame) -> DataFrame:
    """Conflict verdicts split into 'some pathogenic' and 'none pathogenic'."""
    conflicts = verdicts.where(F.col("clinical_significance") == CONFLICT).select(*VARIANT).distinct()
    return conflicts.join(any_pathogenic_label(evidence), on=VARIANT, how="left").select(
        *VARIANT,
        F.when(F.coalesce(F.col("any_pathogenic_label"), F.lit(False)), F.lit("Conflicting - some pathogenic"))
        .otherwise(F.lit("Conflicting - none pathogenic")).alias("display_verdict"),
    )
