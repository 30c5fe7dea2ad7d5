"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from evident.session import require_checkpoint_dir

# Tables written so far by the step that runs now.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Plans that read it start there: nothing before it is computed again, not
    even after executors are lost.  Spark removes the files with the DataFrame
    where ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared checkpoint folder.

    Unlike :func:`saved` its size is known to the planner, which broadcasts the
    table in a join if it is below ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles both sides if not.
    """
    return _write(df)[0]


@contextmanager
def interim(df: DataFrame) -> Iterator[DataFrame]:
    """:func:`written`, but the table goes at the end of the ``with`` block.

    For large tables that are no longer read once the next one is written.
    """
    table, path = _write(df)
    try:
        yield table
    finally:
        _remove(df.sparkSession, path)


def in_succession(df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """``df`` after all ``steps``; each one's result is written before the next reads it.

    Once a result is written, the tables that only it was made from go: the
    result before it and those that its step kept on the way.
    """
    last: list[str] = []
    for step in steps:
        made: list[str] = []
        around = _made.set(made)
        try:
            df, _ = _write(step(df))
        finally:
            _made.reset(around)
        for path in last + made[:-1]:
            _remove(df.sparkSession, path)
        last = made[-1:]
    return df


def _remove(spark: SparkSession, path: str) -> None:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def _write(df: DataFrame) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{require_checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (made := _made.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path), path
