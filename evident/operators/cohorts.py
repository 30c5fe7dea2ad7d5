"""Comparing studies with each other: checks of their files, pooled results, common variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evident.functions.labels import UNREPORTED
from evident.functions.records import whole_number
from evident.functions.variants import invalid_reason

VARIANT = ["build", "hgvs_id"]
# A sketch keeps at most 2 ** SKETCH_SIZE hashes: exact up to there, then within about 1 % of the union.
SKETCH_SIZE = 14
# Studies are compared in groups of about this size, each two groups by themselves.
STUDY_GROUP = 32


def study_intake_report(calls: DataFrame, lines: DataFrame, registry: DataFrame, current: DataFrame) -> DataFrame:
    """What is wrong with each study's file: unusable and repeated lines, other rsids, another genome build.

    ``calls`` has all delivered rows, ``lines`` the distinct ones with build and id.
    A study whose variants are known in another build more often than in its own was
    probably registered with the wrong one.
    """
    delivered = calls.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_rows"))
    bad = invalid_reason(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).isNotNull()
    usable = lines.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_lines"), F.count(F.when(bad, True)).alias("n_invalid"))
    rsid = F.lower(F.trim("dbsnp_id"))
    rsid = F.when(rsid.startswith("rs"), rsid)
    variants = lines.where(F.col("hgvs_id").isNotNull()).groupBy("study_id", *VARIANT).agg(
        F.count(F.lit(1)).alias("n"), F.min(rsid).alias("least"), F.max(rsid).alias("most")
    )
    known = current.select(
        F.col("build").alias("known_build"), "hgvs_id", F.lower(F.trim(F.from_json("payload", "rsid string")["rsid"])).alias("rsid")
    )
    builds = known.groupBy("hgvs_id").agg(F.map_from_entries(F.collect_list(F.struct("known_build", F.struct("rsid")))).alias("known"))
    found = variants.join(builds, on="hgvs_id", how="left").withColumn("own", F.try_element_at("known", F.col("build")))
    in_build = F.col("own").isNotNull()
    conflict = (F.col("least") != F.col("own.rsid")) | (F.col("most") != F.col("own.rsid"))
    counts = found.groupBy("study_id").agg(
        F.sum("n").alias("n_with_id"), F.count(F.lit(1)).alias("n_variants"), F.count(F.when(in_build, True)).alias("n_found"),
        F.count(F.when(F.size("known") > F.when(in_build, 1).otherwise(0), True)).alias("n_found_other"),
        F.count(F.when(in_build & conflict, True)).alias("n_rsid_conflicts"),
    )
    rows = registry.select("study_id", "build")
    for part in (delivered, usable, counts):
        rows = rows.join(part, on="study_id", how="left")
    return rows.fillna(0).select(
        "study_id", "build", "n_rows", "n_lines", "n_invalid", (F.col("n_with_id") - F.col("n_variants")).alias("n_repeated"), "n_variants",
        "n_found", "n_found_other", (F.col("n_found_other") > F.col("n_found")).alias("wrong_build"), "n_rsid_conflicts",
    )


def pooled_associations(lines: DataFrame, current: DataFrame, per_variant: DataFrame) -> DataFrame:
    """Association results of each variant over all studies, whatever their genome build.

    Positions in two builds are one variant if their records have the same variant_id.
    Lines are first summed up for each study's variants, so that a variant that very
    many lines hold costs no more than its studies.
    """
    def number(name: str):
        return F.when(~F.isnan(name), F.col(name))

    ratio = number("odds_ratio")
    studies = lines.where(F.col("hgvs_id").isNotNull()).groupBy(*VARIANT, "study_id").agg(
        F.min(number("p_value")).alias("p"), F.bool_or(ratio > 1).alias("risk"), F.bool_or(ratio < 1).alias("protective")
    )
    ids = current.select(*VARIANT, whole_number(F.from_json("payload", "variant_id string")["variant_id"]).cast("string").alias("variant_id"))
    verdicts = per_variant.groupBy(*VARIANT).agg(F.collect_set("clinical_significance").alias("v"))
    places = studies.select(*VARIANT).distinct().join(ids, on=VARIANT, how="left").join(verdicts, on=VARIANT, how="left").select(
        *VARIANT, F.coalesce("variant_id", F.concat_ws(" ", *VARIANT)).alias("variant"), F.coalesce("v", F.array(F.lit(UNREPORTED))).alias("v")
    )
    pooled = studies.join(places.drop("v"), on=VARIANT).groupBy("variant", "study_id").agg(
        F.min("p").alias("p"), F.bool_or("risk").alias("risk"), F.bool_or("protective").alias("protective")
    ).groupBy("variant").agg(
        F.count(F.lit(1)).alias("n_studies"), F.min(F.when(F.col("p").isNotNull(), F.struct("p", "study_id"))).alias("best"),
        F.count(F.when(F.col("risk"), True)).alias("n_risk"), F.count(F.when(F.col("protective"), True)).alias("n_protective"),
    )
    found = places.select("variant", "build", F.explode("v").alias("v")).groupBy("variant").agg(
        F.count_distinct("build").alias("n_builds"), F.array_sort(F.collect_set("v")).alias("verdicts")
    )
    return pooled.join(found, on="variant").select(
        "variant", "n_studies", "n_builds", F.col("best.p").alias("best_p_value"), F.col("best.study_id").alias("best_study"), "n_risk", "n_protective", "verdicts"
    )


def study_sketches(lines: DataFrame) -> DataFrame:
    """One theta sketch of bounded size for the variants of each study."""
    return lines.where(F.col("hgvs_id").isNotNull()).groupBy("study_id", "build").agg(F.theta_sketch_agg("hgvs_id", SKETCH_SIZE).alias("sketch"))


def cohort_overlap(sketches: DataFrame) -> DataFrame:
    """Estimated common and joint variants of every two studies of one build, from :func:`study_sketches` alone.

    ``sketches`` should be stored, as it is read twice.  Each two groups of studies meet
    under a key of their own, so that the pairs are spread over many tasks
    and a sketch is sent once for each group, not for each study.
    """
    groups = sketches.count() // STUDY_GROUP + 1
    own = F.pmod(F.xxhash64("study_id"), F.lit(groups)).cast("int").alias("own")
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other")
    cell = [F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")]
    placed = sketches.select("*", own).select("*", every).select("build", *cell, "own", "study_id", "sketch")
    a, b = (
        placed.select("build", "first", "second", *[F.col(c).alias(f"{name}_{side}") for c, name in (("own", "own"), ("study_id", "study"), ("sketch", "sketch"))])
        for side in "ab"
    )

    def estimate(sketch):
        return F.theta_sketch_estimate(sketch).cast("bigint")

    pairs = a.join(b, on=["build", "first", "second"]).where(
        "study_a < study_b and least(own_a, own_b) = first and greatest(own_a, own_b) = second"
    )
    return pairs.select(
        "study_a", "study_b", "build", estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("approx_shared"),
        estimate(F.theta_union("sketch_a", "sketch_b", SKETCH_SIZE)).alias("approx_either"),
    )
