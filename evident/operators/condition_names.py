"""Names of the same condition: linked by synonyms and identifiers, or spelled alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evident.functions.labels import PLACEHOLDER_CONDITIONS
from evident.operators.components import connected

VARIANT = ["build", "hgvs_id"]
# Names are similar if LEAST_SIMILAR percent of their parts are in both.
LEAST_SIMILAR = 80
PART = 3


def _plain(name: Column) -> Column:
    return F.lower(F.trim(name))


def condition_entities(condition_rows: DataFrame, keep=lambda df: df) -> DataFrame:
    """Every condition name with the first name of its entity, and the entity's names and variants.

    Names belong together if a chain of common spellings, synonyms or identifiers
    connects them.  Placeholders such as 'not provided' connect nothing.  ``keep``
    stores tables that are read several times.
    """
    rows = keep(condition_rows.where(F.col("condition").isNotNull()).select(*VARIANT, "condition", "synonyms", F.map_entries("identifiers").alias("identifiers")).distinct())
    names = rows.where(~_plain(F.col("condition")).isin(*PLACEHOLDER_CONDITIONS))
    texts = names.select("condition", F.explode(F.concat(F.array("condition"), F.coalesce("synonyms", F.array().cast("array<string>")))).alias("text"))
    texts = texts.select("condition", F.lit("").alias("system"), _plain(F.col("text")).alias("key")).where(~F.col("key").isin("", *PLACEHOLDER_CONDITIONS))
    identifiers = names.select("condition", F.inline("identifiers").alias("system", "key")).where(F.col("key") != "")
    keys = keep(texts.unionByName(identifiers.select("condition", F.concat(F.lit("id "), "system").alias("system"), "key")).distinct())
    # All names of a key are linked with its first name: as many links as names, not as pairs.
    first = keys.groupBy("system", "key").agg(F.min("condition").alias("b"))
    entities = connected(keys.join(first, on=["system", "key"]).select(F.col("condition").alias("a"), "b"))
    named = keep(
        rows.select("condition").distinct().join(entities.withColumnRenamed("node", "condition"), on="condition", how="left")
        .select("condition", F.coalesce("first", "condition").alias("entity"))
    )
    variants = rows.select("condition", *VARIANT).distinct().join(named, on="condition").select("entity", *VARIANT).distinct()
    sizes = named.groupBy("entity").agg(F.count(F.lit(1)).alias("n_names"))
    counts = variants.groupBy("entity").agg(F.count(F.lit(1)).alias("n_variants"))
    return named.join(sizes, on="entity").join(counts, on="entity").select("condition", "entity", "n_names", "n_variants")


def similar_condition_names(evidence_rows: DataFrame, keep=lambda df: df) -> DataFrame:
    """Pairs of different condition names that share most of their three-letter parts.

    The parts of a name are ordered from rare to frequent.  Similar names have one of
    their first parts in common, so that only names that share a rare part are
    compared, and none is missed.
    """
    name = F.trim(F.regexp_replace(F.lower("condition"), r"\s+", " "))
    counts = keep(
        evidence_rows.where(F.col("condition").isNotNull()).select(name.alias("name"), *VARIANT).where("name <> ''").distinct()
        .groupBy("name").agg(F.count(F.lit(1)).alias("n_variants"))
    )
    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.length("name") - (PART - 1), F.lit(1))), lambda i: F.substring(F.col("name"), i, F.lit(PART)))
    named = keep(counts.withColumn("parts", F.array_distinct(parts)))
    exploded = named.select("name", F.explode("parts").alias("part"))
    frequency = exploded.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    ordered = exploded.join(frequency, on="part").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("n", "part"))).alias("p"))
    size = F.size("p")
    needed = F.ceil(size * LEAST_SIMILAR / 100)
    listed = keep(ordered.select("name", size.alias("size"), F.posexplode(F.slice("p", F.lit(1), (size - needed + 1).cast("int"))).alias("place", "p")).select("name", "size", "place", "p.part"))
    a, b = (listed.select("part", *(F.col(c).alias(f"{c}_{side}") for c in ("name", "size", "place"))) for side in "ab")
    # Behind the first common part enough must be left in both names.
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    candidates = a.join(b, on="part").where(
        (F.col("name_a") < F.col("name_b")) & (left * (100 + LEAST_SIMILAR) >= (F.col("size_a") + F.col("size_b")) * LEAST_SIMILAR)
    ).select("name_a", "name_b").distinct()
    for side in "ab":
        candidates = candidates.join(named.select(*(F.col(c).alias(f"{c}_{side}") for c in ("name", "n_variants", "parts"))), on=f"name_{side}")
    common = F.size(F.array_intersect("parts_a", "parts_b"))
    either = F.size("parts_a") + F.size("parts_b") - common
    return candidates.where(common * 100 >= either * LEAST_SIMILAR).select("name_a", "name_b", (common / either).alias("similarity"), "n_variants_a", "n_variants_b")
