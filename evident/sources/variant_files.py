"""Reading submitted variant files (delimited text) into the variant_calls layout.

A study file has a header row; its delimiter follows from the file name
(``.csv`` is comma-separated, anything else tab-separated).  Four columns
name the variant (chromosome, position, reference and alternate allele; the
names are chosen by the submitter, the order is fixed) and a study may ask
for optional pass-through columns by their header names.  Every column is
read as text first, so a chromosome column holding ``1`` .. ``22`` and ``X``
keeps its spelling; the position is read as a whole number (NULL when the
text is not one, so the line is quarantined later, not the file rejected).

Line numbers (header = line 1) follow the order of lines in each file.
Spark reads a file in byte-ordered splits, so a per-partition running id
ordered within the file gives that order; consecutive numbers come from
:func:`evident.operators.ordering.position_within_groups` (partition counts
and offsets, no single-task window over a whole file).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evident.operators.inputs import PASS_THROUGH_COLUMNS
from evident.operators.ordering import position_within_groups
from evident.sources.tables import VARIANT_CALLS_SCHEMA

log = logging.getLogger(__name__)

DEFAULT_VARIANT_COLUMNS = ("CHROM", "POS", "REF", "ALT")
# Table type of each pass-through column.
PASS_THROUGH_TYPES = {"dbsnp_id": "string", "consequence": "string", "p_value": "double", "odds_ratio": "double"}


def file_delimiter(file_name: str) -> str:
    """',' for a ``.csv`` file name, otherwise a tab."""
    return "," if file_name.endswith(".csv") else "\t"


@dataclass(frozen=True)
class VariantFile:
    """One submitted file: its study, location and requested pass-through columns."""

    study_id: str
    path: str
    pass_through: tuple[str, ...] = ()
    variant_columns: tuple[str, str, str, str] = DEFAULT_VARIANT_COLUMNS
    file_name: str = field(default="")

    @property
    def delimiter(self) -> str:
        return file_delimiter(self.file_name or self.path)


def _read_one(spark: SparkSession, f: VariantFile) -> DataFrame:
    raw = (
        spark.read.option("header", True).option("sep", f.delimiter)
        .option("inferSchema", False).option("mode", "PERMISSIVE")
        .csv(f.path)
    )
    missing = [c for c in f.variant_columns if c not in raw.columns]
    if missing:
        raise ValueError(f"variant file {f.path} lacks required column(s): {', '.join(missing)}")
    for name in f.pass_through:
        if name not in raw.columns or name not in PASS_THROUGH_COLUMNS:
            log.warning("study %s requested column %r that its file lacks", f.study_id, name)
    chrom, pos, ref, alt = (F.col(f"`{c}`") for c in f.variant_columns)
    extra = []
    for header, column in PASS_THROUGH_COLUMNS.items():
        value = F.col(f"`{header}`") if header in raw.columns and header in f.pass_through else F.lit(None)
        extra.append(value.try_cast(PASS_THROUGH_TYPES[column]).alias(column))
    return raw.select(
        F.lit(f.study_id).alias("study_id"),
        F.monotonically_increasing_id().alias("_order"),
        chrom.alias("chrom"),
        F.trim(pos).try_cast("bigint").alias("pos"),
        ref.alias("ref"),
        alt.alias("alt"),
        *extra,
    )


def read_variant_files(spark: SparkSession, files: list[VariantFile]) -> DataFrame:
    """Lines of the given files in the variant_calls layout, numbered per file.

    Fails naming the file and the missing columns when a file lacks one of
    its four variant columns; requested pass-through columns a file lacks
    are logged and read as NULL.  ``loaded_at`` is the time of reading.
    """
    if not files:
        return spark.createDataFrame([], VARIANT_CALLS_SCHEMA)
    lines = None
    for f in files:
        one = _read_one(spark, f)
        lines = one if lines is None else lines.unionByName(one)
    numbered = position_within_groups(lines, ["study_id"], [F.col("_order").asc()], name="_position")
    return numbered.select(
        "study_id",
        (F.col("_position") + 1).alias("line_no"),
        "chrom", "pos", "ref", "alt", *PASS_THROUGH_TYPES,
        F.current_timestamp().alias("loaded_at"),
    ).select(*[F.col(c.name).cast(c.dataType) for c in VARIANT_CALLS_SCHEMA.fields])


def files_of_registry(registry: DataFrame, folder: str) -> list[VariantFile]:
    """The registered studies' files under ``folder`` (one small row per study)."""
    rows = registry.select("study_id", "file_name", "pass_through").collect()
    return [
        VariantFile(r["study_id"], f"{folder.rstrip('/')}/{r['file_name']}", tuple(r["pass_through"] or ()),
                    file_name=r["file_name"])
        for r in rows
    ]
