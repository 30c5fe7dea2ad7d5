"""Clinical-significance label constants and display rewrites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verdict given when submissions disagree.
CONFLICT = "Conflicting interpretations of pathogenicity"
# Verdict text for variants that end without a verdict.
UNREPORTED = "UNREPORTED"
# Status text of variants that have no evidence rows.
NOT_IN_DATABASE = "NOT in database"
REPORTED = "reported"

# Placeholder label and review statuses the verdict rules treat specially.
NOT_PROVIDED = "not provided"
NO_ASSERTION_PROVIDED = "no assertion provided"
NO_ASSERTION_PREFIX = "no assertion"
EXPERT_PANEL = "reviewed by expert panel"

# Placeholder condition names.
PLACEHOLDER_CONDITIONS = ("not provided", "not specified")

# Exact labels that send a variant to the pathogenic-family rule (rule 5).
PATHOGENIC_FAMILY = ("Pathogenic", "Likely pathogenic", "Pathogenic/Likely pathogenic")
# Exact labels that send a variant to the benign-family rule (rule 6).
BENIGN_FAMILY = ("Benign", "Likely benign", "Benign/Likely benign")

# Lower-case label sets used by rule 5 (first over confident reviews, then
# over all reviews).
RULE5_PATHOGENIC_COMPANIONS = (
    "pathogenic", "drug response", "risk factor", "affects", "association", "other",
)
RULE5_LIKELY_PAIR = ("likely pathogenic", "pathogenic")
RULE5_MIXED_ALLOWED = (
    "pathogenic", "likely pathogenic", "pathogenic/likely pathogenic", "drug response",
)

# Label a submission must carry for its condition to count as pathogenic.
PATHOGENIC = "Pathogenic"

# Substring rewrites applied to verdicts and labels for display, in order.
DISPLAY_REWRITES = (
    ("Conflicting interpretations of pathogenicity", "Conflicting"),
    ("Benign/Likely benign", "Benign / Likely benign"),
    ("Pathogenic/Likely pathogenic", "Pathogenic / Likely pathogenic"),
)
CONFLICT_DISPLAY = "Conflicting"
CONFLICT_SOME_PATHOGENIC = "Conflicting - some pathogenic"
CONFLICT_NONE_PATHOGENIC = "Conflicting - none pathogenic"


def lit_array(values) -> Column:
    """Literal ``array<string>`` of the given values."""
    return F.array(*[F.lit(v) for v in values])


def display_rewrite(c: Column) -> Column:
    """Trim, then apply the display substring rewrites (NULL stays NULL)."""
    out = F.trim(c)
    for old, new in DISPLAY_REWRITES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def conflict_split(display_verdict: Column, any_pathogenic_label: Column) -> Column:
    """Split the rewritten conflict verdict by whether a label says Pathogenic."""
    return F.when(
        display_verdict == F.lit(CONFLICT_DISPLAY),
        F.when(F.coalesce(any_pathogenic_label, F.lit(False)), F.lit(CONFLICT_SOME_PATHOGENIC))
        .otherwise(F.lit(CONFLICT_NONE_PATHOGENIC)),
    ).otherwise(display_verdict)


def display_text(c: Column) -> Column:
    """Sentence-cased display text of a label.

    First character upper-case, the rest lower-case, then ``/ likely`` is
    restored to ``/ Likely``.  ``initcap`` would upper-case every word.
    """
    first = F.upper(F.substring(c, 1, 1))
    rest = F.lower(F.substring(c, 2, 1 << 30))
    return F.replace(F.concat(first, rest), F.lit("/ likely"), F.lit("/ Likely"))


def contains_pathogenic(label: Column) -> Column:
    """Case-sensitive test for ``Pathogenic`` in a label; NULL counts as false."""
    return F.coalesce(label.contains(PATHOGENIC), F.lit(False))
