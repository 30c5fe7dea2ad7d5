"""Flatten nested evidence payloads to one row per submission, condition and label.

A payload holds its submissions in one of three shapes: ``rcv`` as an array
of objects, ``rcv`` as one object, or flattened top-level ``rcv.*`` keys
(one submission with at most one condition).  Conditions inside a nested
submission are again an object or an array.

Spark decodes a root JSON object against an ``array<struct>`` schema as a
one-element array, but a *nested* object where the schema says array turns
into NULL.  So the decode is staged: the payload is parsed with ``rcv`` and
``conditions`` kept as raw JSON text, and each of those is parsed on its own
as an array, which accepts both shapes.  No Python runs per row; the explodes
keep the (hgvs_id, build) partitioning of the current snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Top-level payload fields read by the flatten; nested values arrive as text.
PAYLOAD_SCHEMA = (
    "_id string, variant_id string, rsid string, gene string, rcv string, "
    "`rcv.accession` string, `rcv.clinical_significance` string, "
    "`rcv.review_status` string, `rcv.last_evaluated` string, "
    "`rcv.number_submitters` string, `rcv.preferred_name` string, "
    "`rcv.conditions.name` string, `rcv.conditions.synonyms` string"
)
SUBMISSION_SCHEMA = (
    "array<struct<accession string, clinical_significance string, review_status string, "
    "last_evaluated string, number_submitters string, preferred_name string, conditions string>>"
)
CONDITION_SCHEMA = "array<struct<name string, synonyms string, identifiers map<string,string>>>"
FLAT_IDENTIFIER_PREFIX = "rcv.conditions.identifiers."

FLAT_FIELDS = (
    "accession", "clinical_significance", "review_status", "last_evaluated",
    "number_submitters", "preferred_name",
)

EVIDENCE_COLUMNS = [
    "build", "hgvs_id", "accession", "condition", "label", "review_status",
    "last_evaluated", "number_submitters", "gene_symbol", "rsid", "variant_id",
]


def _json_shape(text: Column) -> Column:
    t = F.ltrim(text)
    return F.when(t.startswith("["), F.lit("list")).when(t.startswith("{"), F.lit("object"))


def text_list(raw: Column) -> Column:
    """A JSON list of strings as an array, a scalar as a one-element array.

    Text that only looks like a list (``[Foo] syndrome``) is a scalar.
    """
    return F.when(
        _json_shape(raw) == "list", F.coalesce(F.from_json(raw, "array<string>"), F.array(raw))
    ).when(raw.isNotNull(), F.array(raw))


def parse_payloads(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode the top level of each payload; columns named in ``keep`` stay beside it.

    Output: build, hgvs_id, variant_id, rsid, gene_symbol, gene_shape and
    ``subs``: the submissions as one array, whatever their shape.
    """
    p = F.from_json("payload", PAYLOAD_SCHEMA)
    base = current.select("build", "hgvs_id", *keep, "payload", p.alias("p"))
    rcv = F.col("p.rcv")
    nested = F.from_json(rcv, SUBMISSION_SCHEMA)
    flat_present = F.lit(False)
    for f in FLAT_FIELDS + ("conditions.name",):
        flat_present = flat_present | F.col(f"p.`rcv.{f}`").isNotNull()
    flat_sub = F.array(
        F.struct(*[F.col(f"p.`rcv.{f}`").alias(f) for f in FLAT_FIELDS], F.lit(None).cast("string").alias("conditions"))
    )
    subs = F.when(_json_shape(rcv).isNotNull(), nested).when(rcv.isNull() & flat_present, flat_sub)
    flat_ids = F.transform_keys(
        F.map_filter(F.from_json("payload", "map<string,string>"),
                     lambda k, v: k.startswith(FLAT_IDENTIFIER_PREFIX) & v.isNotNull()),
        lambda k, v: F.substring(k, F.lit(len(FLAT_IDENTIFIER_PREFIX) + 1), F.length(k)),
    )
    is_flat = rcv.isNull() & flat_present
    gene = F.col("p.gene")
    return base.select(
        "build",
        "hgvs_id",
        *keep,
        F.col("p.variant_id").try_cast("double").try_cast("bigint").alias("variant_id"),
        F.col("p.rsid").alias("rsid"),
        F.when(_json_shape(gene) == "object", F.from_json(gene, "struct<symbol string>").getField("symbol")).alias("gene_symbol"),
        F.when(_json_shape(gene) == "object", F.lit("object"))
        .when(_json_shape(gene) == "list", F.lit("list"))
        .otherwise(F.lit("absent")).alias("gene_shape"),
        is_flat.alias("is_flat"),
        subs.alias("subs"),
        F.when(is_flat, F.col("p.`rcv.conditions.name`")).alias("flat_condition"),
        F.when(is_flat, F.col("p.`rcv.conditions.synonyms`")).alias("flat_synonyms"),
        F.when(is_flat, flat_ids).alias("flat_identifiers"),
    )


def explode_decoded(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with a row for each element of the decoded array ``column``, as ``name``.

    Spark puts a filter on the array's size before a plain ``explode``, which
    repeats the JSON decoding behind the array for every place that uses it.  An
    outer explode has no such filter; its rows for empty arrays are dropped here.
    """
    kept = [c for c in rows.columns if c != column]
    return rows.select(*kept, F.posexplode_outer(column).alias("_place", name)).where(F.col("_place").isNotNull()).drop("_place")


def submissions(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per submission with its conditions decoded to an array.

    Nested submissions without conditions get an empty array (they yield no
    condition row later); the flat submission gets exactly one condition,
    whose name is NULL when the payload has none.
    """
    s = explode_decoded(parsed.drop("gene_shape"), "subs", "s")
    flat_conditions = F.array(F.struct(
        F.col("flat_condition").alias("name"),
        F.col("flat_synonyms").alias("synonyms"),
        F.col("flat_identifiers").alias("identifiers"),
    ))
    conditions = F.when(F.col("is_flat"), flat_conditions).otherwise(
        F.coalesce(F.from_json(F.col("s.conditions"), CONDITION_SCHEMA),
                   F.array().cast(CONDITION_SCHEMA))
    )
    return s.select(
        "build", "hgvs_id", *keep, "variant_id", "rsid", "gene_symbol",
        F.col("s.accession").alias("accession"),
        F.col("s.clinical_significance").alias("clinical_significance"),
        F.lower(F.trim(F.col("s.review_status"))).alias("review_status"),
        F.col("s.last_evaluated").alias("last_evaluated"),
        F.col("s.number_submitters").try_cast("double").try_cast("bigint").alias("number_submitters"),
        F.col("s.preferred_name").alias("preferred_name"),
        conditions.alias("conditions"),
    )


def split_labels(c: Column) -> Column:
    """Split a multi-label text on ``', '``; NULL gives one NULL label."""
    return F.coalesce(F.split(c, ", "), F.array(F.lit(None).cast("string")))


def condition_rows(subs: DataFrame) -> DataFrame:
    """One row per submission x condition x label, with synonyms and identifiers."""
    rows = explode_decoded(subs, "conditions", "c")
    return rows.select(
        "build", "hgvs_id", "accession",
        F.col("c.name").alias("condition"),
        F.explode(split_labels(F.col("clinical_significance"))).alias("label"),
        "review_status", "last_evaluated", "number_submitters", "gene_symbol", "rsid", "variant_id",
        text_list(F.col("c.synonyms")).alias("synonyms"),
        F.col("c.identifiers").alias("identifiers"),
    )


def flatten_evidence(current: DataFrame) -> DataFrame:
    """Distinct evidence rows: build, hgvs_id, accession, condition, label, ...

    One row per variant, submission, condition and single label.  Condition
    names are kept exactly as given; review_status is trimmed and lower-cased.
    """
    return condition_rows(submissions(parse_payloads(current))).select(*EVIDENCE_COLUMNS).distinct()


def split_label_lists(current: DataFrame) -> DataFrame:
    """One row per submission and distinct label part, regardless of conditions."""
    subs = submissions(parse_payloads(current))
    return subs.select(
        "build", "hgvs_id", "accession",
        F.explode(split_labels(F.col("clinical_significance"))).alias("label"),
    ).distinct()


def condition_identifiers(current: DataFrame) -> DataFrame:
    """One row per condition and identifier system with a non-null identifier."""
    rows = condition_rows(submissions(parse_payloads(current)))
    return rows.select(
        "build", "hgvs_id", "accession", "condition",
        F.explode("identifiers").alias("system", "identifier"),
    ).where(F.col("identifier").isNotNull()).distinct()


def gene_symbol_per_variant(current: DataFrame) -> DataFrame:
    """Gene symbol of each current record; NULL when ``gene`` is a list or absent."""
    return parse_payloads(current).select("build", "hgvs_id", "gene_symbol", "gene_shape")
