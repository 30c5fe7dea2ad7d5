"""Dense 1-based positions within groups without a one-task-per-group window.

``row_number()`` over ``partitionBy(group)`` sorts every row of a group in a
single task, which does not hold when one study carries a third of all rows.
Instead the rows are range-partitioned and sorted globally, tagged with
their partition and a per-partition running id, and materialized (a reliable
checkpoint when the cluster names a checkpoint folder, so the ids stay fixed
if an executor is lost and a stage re-runs).  A small table of
(group, partition) row counts, at most one row per partition boundary and
group, gives each partition's offset within its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evident.session import materialize


def position_within_groups(df: DataFrame, groups: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1-based rank of each row within its group by ``order``.

    ``order`` must make rows unique within a group, so positions are dense
    and deterministic.
    """
    sort_keys = [F.col(g).asc() for g in groups] + list(order)
    tagged = materialize(
        df.orderBy(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(*groups, "_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    return (
        tagged.join(offsets, on=[*groups, "_part"], how="inner")
        .withColumn(name, (F.col("_rid") - F.col("_first") + F.col("_before") + 1).cast("bigint"))
        .drop("_part", "_rid", "_first", "_before")
    )
