"""Helpers for reusing intermediate results that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgertide.session import is_local

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgertide-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path for this application under the session's `spark.checkpoint.dir`."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{app_id}/{purpose}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    This truncates the lineage like a checkpoint, but also gives the optimizer accurate size
    statistics and allows column pruning downstream.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "stage")
    rows.write.parquet(path)
    staged = spark.read.schema(rows.schema).parquet(path)
    _staged_folders[staged] = path
    return staged


def release(*tables: DataFrame) -> None:
    """Delete the staging directories of these DataFrames, which must not be read afterwards.

    DataFrames that were not returned by `stage` are ignored.
    """
    for table in tables:
        if path := _staged_folders.pop(table, None):
            spark = table.sparkSession
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def stage_with_metric(
    rows: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Stage a DataFrame and compute an aggregate (by default the row count) in the same pass."""
    observation = Observation()
    metric = F.count("*") if metric is None else metric
    staged = stage(rows.observe(observation, metric.alias("measure")))
    return staged, observation.get["measure"]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup, so each action's shuffle files are deleted when it ends."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for short-term reuse, such as across the writes of one micro-batch.

    The lineage is preserved, so partitions lost with an executor are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def shared(rows: DataFrame) -> DataFrame:
    """Add an optimization barrier so that branches reading this DataFrame reuse its shuffles.

    Spark reuses an exchange only if the subplans are identical, but per-branch predicate pushdown
    and column pruning make them differ. The `inline` generator blocks both.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))
