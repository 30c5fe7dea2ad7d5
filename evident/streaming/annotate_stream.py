"""Continuous annotation of variant lines as study files arrive.

New files in a source folder are read as a stream.  Re-delivered lines
(same study_id and line_no) are dropped by a keyed deduplication whose state
lives in the checkpointed state store, so any arrival order and any restart
give each line once.  Each micro-batch is annotated against the per-variant
evidence table, which may be replaced while the stream runs: the batch's distinct
variant keys are semi-joined to that table first, so a small batch filters
it (AQE broadcasts the measured key set) instead of shuffling all of it, and
the lines then join the few matching rows.  Every micro-batch is written to
its own folder named by batch id with overwrite: a batch that is re-run
after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evident.operators import annotate, inputs
from evident.operators.annotate import Evidence
from evident.session import use_disk_backed_state
from evident.sources.tables import VARIANT_CALLS_SCHEMA

LINE_KEY = ["study_id", "line_no"]
VARIANT = ["build", "hgvs_id"]


def deduplicated_line_stream(spark: SparkSession, source_path: str, registry: DataFrame,
                             max_files_per_trigger: int | None = None,
                             max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of newly arrived lines, each (study_id, line_no) once.

    Every key seen stays in the state store, which is exact for any arrival
    order.  Lines of unknown studies are left out before that, so they come
    through when their file is delivered again after the study's registration.
    """
    reader = spark.readStream.schema(VARIANT_CALLS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    calls = reader.parquet(source_path)
    inputs.check_required_columns(calls)
    return inputs.with_build_and_id(calls, registry).dropDuplicates(LINE_KEY)


def annotate_batch(lines: DataFrame, per_variant: DataFrame) -> DataFrame:
    """Annotated summary rows of one batch of lines."""
    keys = lines.where(F.col("hgvs_id").isNotNull()).select(*VARIANT).distinct()
    matching = per_variant.join(keys, on=VARIANT, how="left_semi")
    return annotate.annotate_lines(lines, matching)


def start_annotation_stream(spark: SparkSession, source_path: str, registry: DataFrame,
                            evidence: Evidence | Callable[[], Evidence],
                            output_path: str, checkpoint_path: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None,
                            processing_time: str = "1 minute",
                            max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start annotating files arriving under ``source_path`` into ``output_path``.

    ``evidence`` should be materialized (its per-variant table is read by
    every micro-batch).  If it is a function, each micro-batch asks it for the
    evidence to use, so that new releases reach a running stream.  With
    ``available_now`` the query processes what has arrived and stops; otherwise
    it runs every ``processing_time``.

    A micro-batch takes at most ``max_files_per_trigger`` files or about
    ``max_bytes_per_trigger`` bytes of them, not both.  Each has a fixed cost for
    the state of all lines seen, so where many small files arrive, limit the bytes.
    """
    use_disk_backed_state(spark)
    lines = deduplicated_line_stream(spark, source_path, registry, max_files_per_trigger, max_bytes_per_trigger)
    latest = evidence if callable(evidence) else lambda: evidence

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            annotate_batch(batch, latest().per_variant).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_output(spark: SparkSession, output_path: str) -> DataFrame:
    """All rows written by the annotation stream so far."""
    return spark.read.parquet(output_path).select(*annotate.SUMMARY_COLUMNS)
