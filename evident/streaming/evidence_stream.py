"""Reporting changed verdicts while new evidence arrives.

New records are read as a stream.  The state store keeps the newest record of every
variant that was updated, whatever the order of arrival.  Each micro-batch classifies
the variants it touched again and writes their verdicts before and after to a folder
of its own, which a repeated batch replaces.  What holds in the end is the last row
of each variant, so that a change that was taken back is no longer reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from evident.functions.labels import UNREPORTED
from evident.operators import snapshot
from evident.operators.annotate import Evidence
from evident.operators.verdict import verdict_sets
from evident.session import use_disk_backed_state
from evident.sources.tables import ANNOTATION_RECORDS_SCHEMA

VARIANT = ["build", "hgvs_id"]
CHANGE_COLUMNS = [*VARIANT, "release_date", "old_verdicts", "new_verdicts"]
CHANGE_SCHEMA = T.StructType([
    T.StructField("build", T.StringType()),
    T.StructField("hgvs_id", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("old_verdicts", T.ArrayType(T.StringType())),
    T.StructField("new_verdicts", T.ArrayType(T.StringType())),
    T.StructField("batch_id", T.LongType()),
])


def reclassified(updates: DataFrame, evidence: Evidence) -> DataFrame:
    """Verdicts of the variants in ``updates`` by ``evidence`` alone and together with the updates."""
    keys = updates.select(*VARIANT).distinct()
    before = evidence.current.join(keys, on=VARIANT, how="left_semi")
    after = Evidence(snapshot.merge_snapshot(before, updates), materialize=True)
    merged = after.current.select(*VARIANT, "release_date")
    old = verdict_sets(evidence.verdicts.join(keys, on=VARIANT, how="left_semi"), "old_verdicts")
    new = verdict_sets(after.verdicts, "new_verdicts")
    unreported = F.array(F.lit(UNREPORTED))
    return merged.join(old, on=VARIANT, how="left").join(new, on=VARIANT, how="left").select(
        *VARIANT, "release_date", F.coalesce("old_verdicts", unreported).alias("old_verdicts"), F.coalesce("new_verdicts", unreported).alias("new_verdicts")
    )


def start_evidence_stream(spark: SparkSession, source_path: str, evidence: Evidence, output_path: str, checkpoint_path: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          processing_time: str = "1 minute") -> StreamingQuery:
    """Start comparing evidence that arrives under ``source_path`` with ``evidence``, which should be materialized.

    With ``available_now`` the query processes what has arrived and stops; otherwise
    it runs every ``processing_time``.
    """
    use_disk_backed_state(spark)
    reader = spark.readStream.schema(ANNOTATION_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    newest = snapshot.current_snapshot(reader.parquet(source_path))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reclassified(batch, evidence).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = newest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_verdict_changes(spark: SparkSession, output_path: str) -> DataFrame:
    """Variants whose verdicts differ from before by all evidence that has arrived so far."""
    written = spark.read.schema(CHANGE_SCHEMA).parquet(output_path)
    last = written.groupBy(*VARIANT).agg(F.max_by(F.struct("release_date", "old_verdicts", "new_verdicts"), "batch_id").alias("last"))
    return last.select(*VARIANT, "last.*").where(F.col("old_verdicts") != F.col("new_verdicts"))
