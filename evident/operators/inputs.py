"""Input variant lines: clean table, variant ids, invalid lines, lookups.

``input_lines`` is the one place where re-delivered rows (exact copies with
the same (study_id, line_no)) are dropped and lines are joined to their
study's genome build.  The registry grows with the data, so it is joined
normally; AQE turns the join into a broadcast at run time when the measured
registry side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evident.functions.variants import chromosome_rank, hgvs_id, invalid_reason

REQUIRED_COLUMNS = ("chrom", "pos", "ref", "alt")
# File column names of the optional pass-through fields, and their table names.
PASS_THROUGH_COLUMNS = {
    "dbSNP ID": "dbsnp_id",
    "Consequence": "consequence",
    "P-value": "p_value",
    "Odds ratio": "odds_ratio",
}
LINE_COLUMNS = [
    "study_id", "line_no", "build", "hgvs_id", "chrom", "pos", "ref", "alt",
    "dbsnp_id", "consequence", "p_value", "odds_ratio",
]


def check_required_columns(calls: DataFrame) -> None:
    """Fail, naming them, when required variant columns are missing."""
    missing = [c for c in REQUIRED_COLUMNS if c not in calls.columns]
    if missing:
        raise ValueError(f"variant input lacks required column(s): {', '.join(missing)}")


def distinct_lines(calls: DataFrame) -> DataFrame:
    """One row per (study_id, line_no).

    Rows sharing (study_id, line_no) are exact copies, so a whole-row
    ``distinct`` (hash aggregate, deduplicated map-side) is the same as
    keeping one per key.
    """
    return calls.distinct()


def input_lines(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean input lines with build and variant id (unregistered studies dropped)."""
    check_required_columns(calls)
    return with_build_and_id(distinct_lines(calls), registry)


def lines_with_registration(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct lines of all studies with build, variant id and ``registered``.

    One pass over the calls serves both the clean lines (registered ones)
    and the count of skipped lines of unregistered studies.  A registered
    study always has a build, so a NULL build marks an unregistered one.
    """
    check_required_columns(calls)
    joined = distinct_lines(calls).join(registry.select("study_id", "build"), on="study_id", how="left")
    return joined.select(
        *[c for c in LINE_COLUMNS if c != "hgvs_id"],
        hgvs_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("hgvs_id"),
        F.col("build").isNotNull().alias("registered"),
    ).select(*LINE_COLUMNS, "registered")


def with_build_and_id(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines of registered studies with their study's build and the variant id."""
    joined = lines.join(registry.select("study_id", "build"), on="study_id", how="inner")
    return joined.withColumn(
        "hgvs_id", hgvs_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt"))
    ).select(*LINE_COLUMNS)


def called_variants(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct (study_id, build, hgvs_id) of the lines of registered studies, id not NULL.

    Read from the calls as they were delivered: copies of lines have the same
    variant, so the much wider lines need not be made distinct first.
    """
    check_required_columns(calls)
    lines = with_build_and_id(calls, registry.where(F.col("build").isNotNull()))
    return lines.where(F.col("hgvs_id").isNotNull()).select("study_id", "build", "hgvs_id").distinct()


def variant_id_build(lines: DataFrame) -> DataFrame:
    """Distinct (build, hgvs_id) with its position and number of lines."""
    return (
        lines.where(F.col("hgvs_id").isNotNull())
        .groupBy("build", "hgvs_id")
        .agg(F.min("pos").alias("pos"), F.count(F.lit(1)).alias("n_lines"))
    )


def invalid_call_rows(lines: DataFrame) -> DataFrame:
    """Lines that cannot form a variant id, with the first failing column."""
    reason = invalid_reason(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt"))
    return lines.select("study_id", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def chromosome_ranks(calls: DataFrame) -> DataFrame:
    """Rank of every distinct chromosome spelling (NULL excluded)."""
    return (
        calls.select("chrom").where(F.col("chrom").isNotNull()).distinct()
        .select("chrom", chromosome_rank(F.col("chrom")).alias("rank"))
    )


def study_file_format(registry: DataFrame) -> DataFrame:
    """Delimiter of each study file: ',' for a '.csv' name, else a tab."""
    return registry.select(
        "study_id",
        F.when(F.col("file_name").endswith(".csv"), F.lit(",")).otherwise(F.lit("\t")).alias("delimiter"),
    )


def input_column_projection(registry: DataFrame) -> DataFrame:
    """Per study and requested pass-through name: whether the file has it."""
    known = list(PASS_THROUGH_COLUMNS)
    rows = registry.select("study_id", F.explode(F.array_distinct("pass_through")).alias("column_name"))
    return rows.where(F.col("column_name").isNotNull()).select(
        "study_id", "column_name", F.col("column_name").isin(*known).alias("present")
    )


def requested_columns(registry: DataFrame) -> DataFrame:
    """Per study, which of the pass-through table columns were requested."""
    req = F.coalesce(F.col("pass_through"), F.array().cast("array<string>"))
    return registry.select(
        "study_id",
        *[F.array_contains(req, F.lit(name)).alias(f"want_{col}") for name, col in PASS_THROUGH_COLUMNS.items()],
    )


def lookup_keys(lines: DataFrame) -> DataFrame:
    """Distinct non-null (build, hgvs_id) of the input lines."""
    return lines.where(F.col("hgvs_id").isNotNull()).select("build", "hgvs_id").distinct()


def lookup_found(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Input ids with an evidence record of the same build (exact match)."""
    return lookup_keys(lines).join(records.select("build", "hgvs_id"), on=["build", "hgvs_id"], how="left_semi")


def lookup_not_found(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Input ids with no evidence record of their build."""
    return lookup_keys(lines).join(records.select("build", "hgvs_id"), on=["build", "hgvs_id"], how="left_anti")
