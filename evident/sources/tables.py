"""Declared schemas and readers of the input tables.

``variant_calls``           one row per data line of a submitted variant file
``study_registry``          one row per study file (build, file name, requests)
``annotation_records``      evidence snapshot, one row per (id, build, release)
``significance_categories`` display categories of significance labels
``evidence_updates``        one later release of evidence, delivered apart

Tables are read from Parquet with their declared schema, so a missing
column fails at analysis time and no inference pass runs.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VARIANT_CALLS_SCHEMA = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("chrom", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("ref", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("dbsnp_id", T.StringType()),
    T.StructField("consequence", T.StringType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("odds_ratio", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

STUDY_REGISTRY_SCHEMA = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("build", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("pass_through", T.ArrayType(T.StringType())),
    T.StructField("submitted_at", T.TimestampType()),
])

ANNOTATION_RECORDS_SCHEMA = T.StructType([
    T.StructField("hgvs_id", T.StringType()),
    T.StructField("build", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SIGNIFICANCE_CATEGORIES_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("sort_order", T.StringType()),
    T.StructField("color_rgb", T.StringType()),
    T.StructField("alias", T.StringType()),
])

SCHEMAS = {
    "variant_calls": VARIANT_CALLS_SCHEMA,
    "study_registry": STUDY_REGISTRY_SCHEMA,
    "annotation_records": ANNOTATION_RECORDS_SCHEMA,
    "significance_categories": SIGNIFICANCE_CATEGORIES_SCHEMA,
    "evidence_updates": ANNOTATION_RECORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table under a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Columns that a table's file must have itself; others are read as NULL where a file lacks them.
OWN_COLUMNS = {"variant_calls": ("chrom", "pos", "ref", "alt")}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Required columns that the file lacks stay missing, so that the check of
    the input can name them.
    """
    path = table_path(data_dir, name)
    required = OWN_COLUMNS.get(name, ())
    present = spark.read.parquet(path).columns if required else ()
    columns = [f for f in SCHEMAS[name] if f.name not in required or f.name in present]
    return spark.read.schema(T.StructType(columns)).parquet(path)


@dataclass(frozen=True)
class InputTables:
    """The four input tables of one data folder, as lazy DataFrames."""

    variant_calls: DataFrame
    study_registry: DataFrame
    annotation_records: DataFrame
    significance_categories: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "InputTables":
        return cls(*(read_table(spark, data_dir, f.name) for f in fields(cls)))


def read_categories_file(spark: SparkSession, path: str) -> DataFrame:
    """Category settings from a tab-separated file with a header row.

    Columns are taken by position (label, sort order, colour, aliases) and
    read as text, like the ``significance_categories`` table; trimming and
    the integer reading of the sort order happen in the dimension builder.
    """
    return (
        spark.read.option("header", True).option("sep", "\t").option("enforceSchema", True)
        .schema(SIGNIFICANCE_CATEGORIES_SCHEMA).csv(path)
    )
