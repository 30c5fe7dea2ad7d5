"""Reading the delimited variant files of all registered studies together.

The files lie in one folder per study, ``study_id=<id>/<file name>``, each with
its own header.  A name that ends in ``.csv`` means comma-separated, any other
tab-separated; ``.gz`` files are decompressed.  There is one read for each of
the two formats however many files there are, and columns are found by name in
each file's own header, so their order may differ from file to file.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evident.functions.variants import hgvs_id

log = logging.getLogger(__name__)

LINE_COLUMN = "LINE"
VARIANT_COLUMNS = ("CHR", "POS", "REF", "ALT")
NUMBER_COLUMNS = {"P-value": "p_value", "Odds ratio": "odds_ratio"}
# File names of each format by separator; the second pattern holds every name that does not end in .csv.
FORMATS = {",": "*.csv", "\t": "{*[^v],*[^s]v,*[^c]sv,*[^.]csv}"}
# Files listed in the message about missing columns.
NAMED_IN_ERROR = 20


def _headers(spark: SparkSession, folder: str, sep: str) -> tuple[DataFrame, T.StructType]:
    """``names`` of the columns of each study's file, and a schema as wide as the widest file."""
    text = spark.read.schema("value string, study_id string").option("pathGlobFilter", FORMATS[sep]).text(folder)
    first = (
        text.select("study_id", "value", F.monotonically_increasing_id().alias("at"), "_metadata.file_block_start")
        .where(F.col("file_block_start") == 0)
        .groupBy("study_id").agg(F.min_by("value", "at").alias("header"))
    )
    width = first.agg(F.max(F.size(F.split("header", sep)))).head()[0] or 1
    cells = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(width)])
    parsed = F.from_csv("header", cells.simpleString()[len("struct<"):-1].replace(":", " "), {"sep": sep, "escape": '"'})
    return first.select("study_id", parsed.alias("h")).select("study_id", _texts("h.", cells).alias("names")), cells


def _texts(prefix: str, cells: T.StructType) -> Column:
    return F.array(*[F.nullif(F.col(f"{prefix}{c.name}"), F.lit("")) for c in cells])


def _value(name: Column) -> Column:
    """The line's text in the column called ``name``; NULL where the file lacks it."""
    return F.get("texts", (F.array_position("names", name) - 1).cast("int"))


def _check_headers(headers: DataFrame, registry: DataFrame) -> None:
    """Fail naming missing variant columns; warn about requested columns that files lack."""
    required = F.array(*[F.lit(c) for c in VARIANT_COLUMNS])
    lacking = headers.select("study_id", F.array_except(required, "names").alias("missing")).where(F.size("missing") > 0)
    bad = lacking.orderBy("study_id").head(NAMED_IN_ERROR)
    if bad:
        raise ValueError("variant files lack required columns: "
                         + "; ".join(f"{r.study_id}: {', '.join(r.missing)}" for r in bad))
    absent = (
        registry.join(headers, on="study_id")
        .select("study_id", F.explode(F.array_except("pass_through", "names")).alias("name"))
        .groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("study_id").alias("study_id"))
    )
    for row in absent.toLocalIterator():
        log.warning("requested column %r is missing in the files of %d studies, first %s", row.name, row.n, row.study_id)


def read_study_files(spark: SparkSession, folder: str, registry: DataFrame) -> DataFrame:
    """One row per file line: number, build, variant id and the columns its study requested.

    ``p_value`` and ``odds_ratio`` are numbers where requested; every other
    requested column that the file has is in the map ``extra``, as text and
    unchanged.  Empty text reads NULL.  Quoted values may hold separators and
    line breaks, so a file is read by one task; header names may not hold line
    breaks.
    """
    parts = [_read_format(spark, folder, registry, sep) for sep in FORMATS]
    return parts[0].unionByName(parts[1])


def _read_format(spark: SparkSession, folder: str, registry: DataFrame, sep: str) -> DataFrame:
    requests = registry.select("study_id", "build", "pass_through")
    headers, cells = _headers(spark, folder, sep)
    _check_headers(headers, requests)
    lines = (
        spark.read.schema(T.StructType([*cells, T.StructField("study_id", T.StringType())]))
        .option("pathGlobFilter", FORMATS[sep]).option("sep", sep).option("escape", '"').option("multiLine", True).option("header", True)
        .csv(folder).select("study_id", _texts("", cells).alias("texts"))
    )
    named = lines.join(headers, on="study_id")
    chrom, pos, ref, alt = (_value(F.lit(c)) for c in VARIANT_COLUMNS)
    asked = F.array_distinct(F.coalesce("pass_through", F.array().cast("array<string>")))
    numbers = F.array(*[F.lit(c) for c in NUMBER_COLUMNS])
    extra = F.filter(F.array_intersect(asked, "names"), lambda n: n.isNotNull() & ~F.array_contains(numbers, n))
    return named.join(requests, on="study_id").select(
        "study_id", _value(F.lit(LINE_COLUMN)).try_cast("bigint").alias("line_no"), "build",
        hgvs_id(chrom, F.trim(pos).try_cast("bigint"), ref, alt).alias("hgvs_id"),
        *[F.when(F.array_contains(asked, F.lit(header)), _value(F.lit(header)).try_cast("double")).alias(column)
          for header, column in NUMBER_COLUMNS.items()],
        F.map_from_entries(F.transform(extra, lambda n: F.struct(n, _value(n)))).alias("extra"),
    )
