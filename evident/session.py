"""Session settings the jobs rely on, and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep the plans whole-stage-coded and adaptive: AQE re-plans
# joins from runtime sizes (broadcasting only sides measured below the
# threshold), splits skewed join partitions and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a provider was chosen already.

    The default provider holds all state in executor memory; deduplication
    state grows with the number of distinct keys, so it belongs on disk.
    """
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, RECOMMENDED_CONF[STATE_STORE_PROVIDER_KEY])


# Session key naming the shared folder under which jobs write their runs.
OUTPUT_ROOT_KEY = "evident.output.root"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder serves as the checkpoint folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="evident-checkpoints-"))
        return sc.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder, failing clearly when the cluster names none."""
    path = checkpoint_dir(spark)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return path


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``evident.output.root`` or under the checkpoint dir."""
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    return require_checkpoint_dir(spark).rstrip("/") + "/evident-output"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job under :func:`output_root`."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Size that Spark reports for inputs it has no size of.
UNKNOWN_SIZE = (1 << 63) - 1


def layout_partitions(df, expansion: int = 1) -> int:
    """Partition count for a keyed layout of ``df``, from the size of its inputs.

    The size of everything the plan reads (file sizes for a scan), times
    ``expansion`` for rows that are larger in memory than in their files, is cut
    into pieces of ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, but
    never fewer than the cluster's default parallelism (the decode of
    compressed JSON is CPU-bound, so every core gets a share).  The count has
    no upper limit: tasks stay the same size however large the input is.  It
    is fixed up front so that every table laid out by the same key gets the
    same count.  Where Spark does not know the size of an input (checkpointed
    or local rows), ``spark.sql.shuffle.partitions`` holds.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    if any(size >= UNKNOWN_SIZE for size in sizes):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    advisory = jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB")
    )
    by_size = -(-sum(sizes) * expansion // max(1, advisory))
    return max(1, spark.sparkContext.defaultParallelism, by_size)


# Codec of stored tables: payloads, names and labels repeat a lot and take half the room of the default codec.
CODEC = "zstd"


def materialize(df, partition_by: tuple[str, ...] = ()):
    """``df`` computed once, as a Parquet table in the shared checkpoint folder.

    Plans that reuse it start there, also after executors are lost.  They read
    only the columns and row groups they need, and know the table's size.  Plans
    that want some values of the columns ``partition_by`` read only their files.
    """
    spark = df.sparkSession
    path = _new_table_path(spark)
    df.write.partitionBy(*partition_by).option("compression", CODEC).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df, keys: list[str], buckets: int):
    """:func:`materialize` with the rows in ``buckets`` buckets by ``keys``.

    Aggregates and joins on ``keys`` between tables of equally many buckets need
    no shuffle.  Each task writes a file for every bucket it has rows of, so
    ``df`` should be hash-partitioned by ``keys`` into as many partitions.
    """
    spark = df.sparkSession
    name = f"evident_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, *keys).option("compression", CODEC).option("path", _new_table_path(spark)).saveAsTable(name)
    return spark.table(name)


def _new_table_path(spark: SparkSession) -> str:
    return f"{require_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
