"""Finding the evidence of a variant however its alleles are written.

The same deletion can be written with one or with ten unchanged letters around it.
Both spellings become equal once the letters that the two alleles share at their
ends are cut off, so that a plain join finds the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evident.functions.labels import UNREPORTED
from evident.functions.records import chromosome_name, location
from evident.operators.verdict import verdict_sets

VARIANT = ["build", "hgvs_id"]
CHANGE = ["build", "name", "at", "from", "to"]


def _shared_start(a: Column, b: Column) -> Column:
    """Number of letters that both texts begin with; the texts must differ."""
    differs = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: ~x.eqNullSafe(y))
    return (F.array_position(differs, True) - 1).cast("int")


def with_change(rows: DataFrame) -> DataFrame:
    """``rows`` (chrom, pos, ref, alt, ...) with the change they describe: name, at, from and to.

    Letters that both alleles end with are cut first, then those that both begin
    with.  Rows that lack a part or whose alleles are equal are left out.
    """
    upper = rows.withColumns({"name": chromosome_name(F.col("chrom")), "from": F.upper(F.trim("ref")), "to": F.upper(F.trim("alt"))})
    usable = upper.where((F.col("from") != "") & (F.col("to") != "") & (F.col("from") != F.col("to")) & F.col("name").isNotNull() & F.col("pos").isNotNull())
    behind = _shared_start(F.reverse("from"), F.reverse("to"))
    cut = usable.withColumn("n", F.least(behind, F.length("from"), F.length("to"))).withColumns(
        {c: F.substring(F.col(c), F.lit(1), F.length(c) - F.col("n")) for c in ("from", "to")}
    )
    cut = cut.withColumn("n", F.least(_shared_start(F.col("from"), F.col("to")), F.length("from"), F.length("to")))
    return cut.withColumns({
        "at": F.col("pos") + F.col("n"),
        **{c: F.substring(F.col(c), F.col("n") + 1, F.length(c)) for c in ("from", "to")},
    }).drop("n")


def allele_matched_lookup(lines: DataFrame, current: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The records of every distinct variant in ``lines``, found by id or else by the change they describe.

    Columns: build, hgvs_id, record_hgvs_id, match ('id', 'allele' or NULL) and the
    record's verdicts.  Variants without a record keep one row.
    """
    variants = lines.where(F.col("hgvs_id").isNotNull())
    records = current.select("build", F.col("hgvs_id").alias("record_hgvs_id"), location(F.col("payload"), F.col("build")).alias("l"))
    ids = variants.select(*VARIANT).distinct()
    by_id = ids.join(current.select(*VARIANT), on=VARIANT, how="left_semi").select(*VARIANT, F.col("hgvs_id").alias("record_hgvs_id"), F.lit("id").alias("match"))
    others = variants.select(*VARIANT, "chrom", "pos", "ref", "alt").join(current.select(*VARIANT), on=VARIANT, how="left_anti").distinct()
    changes = with_change(records.select("build", "record_hgvs_id", "l.chrom", F.col("l.start").alias("pos"), "l.ref", "l.alt"))
    by_allele = with_change(others).join(changes.select(*CHANGE, "record_hgvs_id"), on=CHANGE).select(*VARIANT, "record_hgvs_id", F.lit("allele").alias("match"))
    found = by_id.unionByName(by_allele.distinct())
    sets = verdict_sets(verdicts, "verdicts").withColumnRenamed("hgvs_id", "record_hgvs_id")
    return (
        ids.join(found, on=VARIANT, how="left").join(sets, on=["build", "record_hgvs_id"], how="left")
        .select(*VARIANT, "record_hgvs_id", "match", F.coalesce("verdicts", F.array(F.lit(UNREPORTED))).alias("verdicts"))
    )
