"""Input tables of one data folder and the derived layers every job shares.

The clean input lines, the evidence layers (current snapshot, flattened
rows, verdicts, statistics) and the annotated summary are built once per
session and data folder and reused by every query and job, the way the
annotation job hands its tables to the exploration.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evident import session
from evident.functions.variants import chromosome_rank
from evident.operators import annotate, explore, inputs
from evident.operators.annotate import Evidence
from evident.sources.tables import InputTables

class Workspace:
    """Input tables of one data folder and the shared derived DataFrames.

    With ``materialize`` the clean lines, the evidence layers and the
    annotated summary are computed once and reused by every query.
    """

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = False):
        self.spark = spark
        self.tables = InputTables.load(spark, data_dir)
        self._materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        return session.materialize(df) if self._materialize else df

    @cached_property
    def all_lines(self) -> DataFrame:
        """Distinct lines of every study, flagged ``registered``."""
        return self._keep(inputs.lines_with_registration(self.tables.variant_calls, self.tables.study_registry))

    @cached_property
    def lines(self) -> DataFrame:
        """Clean input lines of registered studies."""
        return self.all_lines.where(F.col("registered")).drop("registered")

    def unregistered_line_count(self) -> int:
        """Number of distinct lines whose study is not registered."""
        return self.all_lines.where(~F.col("registered")).count()

    @cached_property
    def evidence(self) -> Evidence:
        """Evidence of the whole current snapshot."""
        return Evidence(self.tables.annotation_records, materialize=self._materialize)

    @cached_property
    def annotated_lines(self) -> DataFrame:
        """Annotated summary rows plus each line's chromosome rank, position and pass-through values."""
        carried = [chromosome_rank(F.col("chrom")).alias("chrom_rank"), F.col("pos"),
                   *[F.col(c) for c in inputs.PASS_THROUGH_COLUMNS.values()]]
        return self._keep(annotate.annotated_summary(self.lines, self.evidence, extra_columns=carried))

    @cached_property
    def annotated(self) -> DataFrame:
        return self.annotated_lines.select(*annotate.SUMMARY_COLUMNS)

    @cached_property
    def release_changes(self) -> DataFrame:
        """Variants whose verdict changed between their two latest releases."""
        from evident.plans.jobs import verdict_changes_between_releases

        return self._keep(verdict_changes_between_releases(self.tables.annotation_records, self.evidence))

    @cached_property
    def dimension(self) -> DataFrame:
        return explore.alias_dimension(self.tables.significance_categories)

    @cached_property
    def study_pairs(self) -> DataFrame:
        """Distinct (study_id, build, hgvs_id) of the lines.

        Kept without a layout by variant: a variant that most studies carry
        has a row for each of them, and joins to its conditions and labels can
        only be split where they shuffle.
        """
        return self._keep(inputs.called_variants(self.tables.variant_calls, self.tables.study_registry))

    @cached_property
    def annotated_variants(self) -> DataFrame:
        """Annotated summary of each study's distinct variants, without line numbers.

        For everything that lists or counts variants: the lines themselves need
        not be shuffled and written again with their annotation.
        """
        return annotate.annotated_summary(self.study_pairs, self.evidence)

    @cached_property
    def variant_display(self) -> DataFrame:
        """Display verdict texts per variant, partitioned by variant."""
        return self.evidence.keep(explore.variant_display(self.evidence))

    def _group_counts(self, group: str, name: str) -> DataFrame:
        return self._keep(explore.group_counts(self.study_pairs, self.evidence, self.dimension, group, name,
                                               self.study_pairs, self.variant_display))

    @cached_property
    def all_gene_counts(self) -> DataFrame:
        """Per study, gene and category counts, verdicts without a category included; read by the matrix."""
        return self._group_counts("gene_symbol", "gene")

    @cached_property
    def all_condition_counts(self) -> DataFrame:
        """Per study, condition and category counts, verdicts without a category included; read by the matrix."""
        return self._group_counts("condition", "condition")

    @cached_property
    def gene_counts(self) -> DataFrame:
        """Per study, gene and category counts; read by the count, top-25 and chart tables."""
        return explore.with_category(self.all_gene_counts)

    @cached_property
    def condition_counts(self) -> DataFrame:
        """Per study, condition and category counts; read by the count, top-25, order and chart tables."""
        return explore.with_category(self.all_condition_counts)


_WORKSPACES: dict[tuple[str, str], tuple[tuple, Workspace]] = {}


def _contents(spark: SparkSession, folder: str) -> tuple:
    """Bytes and files under ``folder`` and the times its tables were written, which change when they do."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = system.getContentSummary(path)
    times = sorted((table.getPath().getName(), table.getModificationTime()) for table in system.listStatus(path))
    return found.getLength(), found.getFileCount(), *times


def workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """The session's materialized workspace for ``data_dir``, built on first use and when the folder has changed."""
    key = (spark.sparkContext.applicationId, data_dir)
    contents = _contents(spark, data_dir)
    if key not in _WORKSPACES or _WORKSPACES[key][0] != contents:
        _WORKSPACES[key] = contents, Workspace(spark, data_dir, materialize=True)
    return _WORKSPACES[key][1]
