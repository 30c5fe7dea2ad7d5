"""Which fields evidence payloads hold, found without a list of expected ones.

Payloads are read as variants and opened level by level: each round lists the values
inside the objects and arrays of the last one, until none holds another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evident.session import materialize

KEY = ["release_date", "build", "hgvs_id"]


def _json_type(kind: Column) -> Column:
    """JSON type of a variant value, from its schema text."""
    return (
        F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number")
    )


def undeclared_payload_fields(records: DataFrame) -> DataFrame:
    """Every path and type in the payloads of each release, with its number of records and the path's first release.

    Steps of a path are joined with '/', and '[]' stands for any element of an array.
    Payloads that are no JSON object are left out.
    """
    payload = F.try_parse_json("payload")
    level = records.select(*KEY, payload.alias("value")).where(F.schema_of_variant("value").startswith("OBJECT")).withColumn("path", F.lit(None).cast("string"))
    found = None
    while not level.isEmpty():  # one round for each level of nesting
        inner = level.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("value").outer()).toDF("pos", "step", "inner"))
        step = F.coalesce("step", F.lit("[]"))
        # The schema text is a column of its own, so that it is made once for each value.
        inner = inner.select(*KEY, F.concat_ws("/", "path", step).alias("path"), F.schema_of_variant("inner").alias("kind"), "inner")
        kind = F.col("kind")
        opened = F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.col("inner"))
        values = materialize(inner.select(*KEY, "path", _json_type(kind).alias("type"), opened.alias("value")))
        fields = values.select(*KEY, "path", "type")
        found = fields if found is None else found.unionByName(fields)
        level = values.where(F.col("type").isin("object", "array")).select(*KEY, "value", "path")
    if found is None:
        found = level.select(*KEY, "path", F.lit("").alias("type"))
    # A key that holds a '/' can have the path of a deeper value.
    counts = found.distinct().groupBy("release_date", "path", "type").agg(F.count(F.lit(1)).alias("n_records"))
    first = counts.groupBy("path").agg(F.min("release_date").alias("first_release"))
    return counts.join(first, on="path").select("release_date", "path", "type", "n_records", "first_release")
