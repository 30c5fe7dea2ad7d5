"""Evidence snapshot maintenance: current record, validation, release stats, merge.

The snapshot holds one row per (hgvs_id, build, release).  The *current*
record of a key is the one with the greatest release_date, then ingested_at,
then payload text, so a late-ingested row of an older release never beats a
newer release and exact duplicates collapse.  All of it is one keyed
aggregate: a ``max`` over a struct compares field by field, partial
aggregation runs map-side, and the output stays hash-partitioned by
(build, hgvs_id) for the per-variant work that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evident.session import layout_partitions, require_checkpoint_dir
from evident.sources.sinks import read_if_exists, write_partitioned

KEY = ["hgvs_id", "build"]
# Evidence payloads are JSON text, about 12 times larger in memory than in Parquet files.  A task
# that sorts or joins what it decodes from them holds it twice.
PAYLOAD_EXPANSION = 24
# Files that compress well say little about their payloads, so a task gets no more records than this either.
RECORDS_PER_TASK = 20_000
SNAPSHOT_COLUMNS = ["hgvs_id", "build", "release_date", "ingested_at", "payload"]

# Storage buckets of the snapshot table per build; a merge rewrites only the
# buckets its batch touches.
SNAPSHOT_BUCKETS = 64
SNAPSHOT_TABLE_SCHEMA = T.StructType([
    T.StructField("hgvs_id", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("build", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])

# A record ingested more than this many days after its release is late.
LATE_INGEST_DAYS = 30


def current_snapshot(records: DataFrame) -> DataFrame:
    """Latest version of every evidence record per (hgvs_id, build)."""
    latest = F.max(F.struct("release_date", "ingested_at", "payload")).alias("r")
    return (
        records.groupBy("build", "hgvs_id")
        .agg(latest)
        .select("hgvs_id", "build", "r.release_date", "r.ingested_at", "r.payload")
    )


def latest_release_pairs(records: DataFrame) -> DataFrame:
    """``old`` and ``new`` record of every key with two or more releases.

    Within a release the record is chosen as in :func:`current_snapshot`.
    Releases are ranked per key and only two are kept, so a key's history is
    never gathered, however long it is.  The records are shuffled once, by key.
    """
    records = records.repartition(layout_partitions(records, PAYLOAD_EXPANSION), *KEY)
    per_release = records.groupBy(*KEY, "release_date").agg(
        F.max(F.struct("ingested_at", "payload")).alias("r")
    )
    record = F.struct("release_date", "r.ingested_at", "r.payload")
    newest_first = Window.partitionBy(*KEY).orderBy(F.col("release_date").desc())
    ranked = per_release.select(*KEY, record.alias("record"), F.row_number().over(newest_first).alias("n"))
    return (
        ranked.where(F.col("n") <= 2)
        .groupBy(*KEY)
        .agg(F.max(F.when(F.col("n") == 2, F.col("record"))).alias("old"),
             F.max(F.when(F.col("n") == 1, F.col("record"))).alias("new"))
        .where(F.col("old").isNotNull())
    )


def rcv_shape(payload_map) -> F.Column:
    """Submission shape of a payload parsed as ``map<string,string>``."""
    rcv = payload_map.getItem("rcv")
    trimmed = F.ltrim(rcv)
    return (
        F.when(trimmed.startswith("["), F.lit("array"))
        .when(trimmed.startswith("{"), F.lit("object"))
        .when(rcv.isNull() & F.array_contains(F.map_keys(payload_map), F.lit("rcv.accession")), F.lit("flat"))
        .otherwise(F.lit("none"))
    )


def snapshot_validation(current: DataFrame) -> DataFrame:
    """Check each current payload: a JSON object whose ``_id`` is the row's id.

    Columns: hgvs_id, build, valid, rcv_shape, n_submissions.  A payload that
    is not a JSON object parses to NULL and is invalid with shape ``none``.
    """
    m = F.from_json("payload", "map<string,string>")
    parsed = current.select("hgvs_id", "build", m.alias("m"))
    n_array = F.json_array_length(F.col("m").getItem("rcv"))
    checked = parsed.select(
        "hgvs_id",
        "build",
        F.coalesce(F.col("m").getItem("_id") == F.col("hgvs_id"), F.lit(False)).alias("valid"),
        F.coalesce(rcv_shape(F.col("m")), F.lit("none")).alias("rcv_shape"),
        n_array.alias("n_array"),
    )
    return checked.select(
        "hgvs_id", "build", "valid", "rcv_shape",
        F.when(F.col("rcv_shape") == "array", F.coalesce(F.col("n_array"), F.lit(0)))
        .when(F.col("rcv_shape").isin("object", "flat"), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("n_submissions"),
    )


def split_valid(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid current records, quarantined ones with their check columns)."""
    checked = current.join(snapshot_validation(current), on=KEY, how="inner")
    return (
        checked.where(F.col("valid")).select(*SNAPSHOT_COLUMNS),
        checked.where(~F.col("valid")),
    )


def snapshot_release_stats(records: DataFrame) -> DataFrame:
    """Per (build, release_date): records, new ids, updated ids and late ingestion.

    Exact duplicates count once.  ``n_new`` counts ids with no earlier release
    of the same build; ``n_late`` ids whose row arrived more than 30 days after
    midnight UTC of the release date.
    """
    per_key_release = (
        records.groupBy("build", "hgvs_id", "release_date")
        .agg(F.max("ingested_at").alias("last_ingest"), F.min("ingested_at").alias("first_ingest"))
    )
    first_release = (
        per_key_release.groupBy("build", "hgvs_id").agg(F.min("release_date").alias("first_release"))
    )
    # Counted in whole UTC days, whatever time zone the session has.
    late_cutoff = F.timestamp_seconds((F.unix_date("release_date") + LATE_INGEST_DAYS) * F.lit(86400).cast("bigint"))
    joined = per_key_release.join(first_release, on=["build", "hgvs_id"])
    return (
        joined.groupBy("build", "release_date")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(F.col("release_date") == F.col("first_release"), True)).alias("n_new"),
            F.count(F.when(F.col("release_date") > F.col("first_release"), True)).alias("n_updates"),
            F.count(F.when(F.col("last_ingest") > late_cutoff, True)).alias("n_late"),
        )
    )


def bucket_of(hgvs_id: F.Column, buckets: int) -> F.Column:
    """Storage bucket of a variant id in the snapshot table."""
    return F.pmod(F.xxhash64(hgvs_id), F.lit(buckets)).cast("int")


def merge_into_snapshot_table(spark, batch: DataFrame, path: str, buckets: int = SNAPSHOT_BUCKETS) -> None:
    """Merge a batch of evidence rows into the current-snapshot table at ``path``.

    The table is partitioned by (build, bucket of hgvs_id).  Only the
    partitions the batch touches are read, merged with
    :func:`merge_snapshot` and replaced (dynamic partition overwrite); the
    rest of the table is not rewritten.  The merged rows are checkpointed to
    the shared checkpoint folder before the overwrite, so the write never
    reads the files it replaces.  Merging the same batch again, or re-running
    a merge that stopped half way, gives the same table.
    """
    require_checkpoint_dir(spark)
    batch = batch.select(*SNAPSHOT_COLUMNS).withColumn("bucket", bucket_of(F.col("hgvs_id"), buckets))
    existing = read_if_exists(spark, path, SNAPSHOT_TABLE_SCHEMA)
    if existing is None:
        merged = current_snapshot(batch)
    else:
        # One row per (build, bucket): bounded by builds x buckets.
        touched: dict[str, list[int]] = {}
        for r in batch.select("build", "bucket").distinct().collect():
            touched.setdefault(r["build"], []).append(r["bucket"])
        cond = F.lit(False)
        for build, bucket_ids in touched.items():
            cond = cond | ((F.col("build") == F.lit(build)) & F.col("bucket").isin(*bucket_ids))
        merged = merge_snapshot(existing.where(cond), batch)
    merged = merged.withColumn("bucket", bucket_of(F.col("hgvs_id"), buckets)).checkpoint(eager=True)
    write_partitioned(merged, path, ["build", "bucket"])


def read_snapshot_table(spark, path: str) -> DataFrame:
    """The current-snapshot table written by :func:`merge_into_snapshot_table`."""
    return spark.read.schema(SNAPSHOT_TABLE_SCHEMA).parquet(path).select(*SNAPSHOT_COLUMNS)


def merge_snapshot(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Current snapshot of ``existing`` plus a new ``batch`` of records.

    Both inputs have the snapshot columns; the result equals
    :func:`current_snapshot` over their union, so merging the same batch
    twice changes nothing and an older-release batch row never replaces a
    newer row.
    """
    return current_snapshot(existing.select(*SNAPSHOT_COLUMNS).unionByName(batch.select(*SNAPSHOT_COLUMNS)))
