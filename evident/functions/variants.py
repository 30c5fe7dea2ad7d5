"""Expressions over variant coordinates: identifier, validity and genome rank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chromosome names that rank after the autosomes, and the rank of anything
# that is neither an autosome number nor one of these.
SEX_AND_MITO_RANKS = {"x": 24, "y": 25, "mt": 26}
OTHER_CONTIG_RANK = 30


def hgvs_id(chrom: Column, pos: Column, ref: Column, alt: Column) -> Column:
    """Genomic HGVS-style id ``chr{C}:g.{pos}{ref}>{alt}``.

    Parts are trimmed; a chromosome already carrying ``chr`` (any case) is kept
    as written, otherwise ``chr`` is prefixed to its upper-case form.  Allele
    case is kept and indels are written the same way.  NULL when any part is
    NULL (``concat`` propagates NULL).
    """
    c = F.trim(chrom)
    prefixed = F.when(F.lower(c).contains("chr"), c).otherwise(F.concat(F.lit("chr"), F.upper(c)))
    return F.concat(
        prefixed,
        F.lit(":g."),
        F.trim(pos.cast("string")),
        F.trim(ref),
        F.lit(">"),
        F.trim(alt),
    )


def chromosome_rank(chrom: Column) -> Column:
    """Genome-order rank of a chromosome name.

    Trimmed and lower-cased, one leading ``chr`` stripped; digits give their
    number, x / y / mt give 24 / 25 / 26, anything else (numbers too long for
    an integer, too) 30.
    """
    c = F.regexp_replace(F.lower(F.trim(chrom)), r"^chr", "")
    rank = F.when(c.rlike(r"^[0-9]+$"), F.coalesce(c.try_cast("int"), F.lit(OTHER_CONTIG_RANK)))
    for name, value in SEX_AND_MITO_RANKS.items():
        rank = rank.when(c == F.lit(name), F.lit(value))
    return rank.otherwise(F.lit(OTHER_CONTIG_RANK)).cast("int")


def invalid_reason(chrom: Column, pos: Column, ref: Column, alt: Column) -> Column:
    """Name of the first coordinate column that cannot form an id, else NULL.

    A column fails when it is NULL or, for the text columns, empty after
    trimming.  Checked in the order chrom, pos, ref, alt.
    """

    def bad_text(c: Column) -> Column:
        return c.isNull() | (F.trim(c) == F.lit(""))

    return (
        F.when(bad_text(chrom), F.lit("chrom"))
        .when(pos.isNull(), F.lit("pos"))
        .when(bad_text(ref), F.lit("ref"))
        .when(bad_text(alt), F.lit("alt"))
    )
