"""Helpers for keeping intermediate results in the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skytally.session import overridden


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint a DataFrame and compute an aggregate over it in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized, observation.get["value"]


def materialize_and_sum(
    rows: DataFrame, column: Column
) -> tuple[DataFrame, int | float]:
    materialized, total = materialize_and_aggregate(rows, F.sum(column))
    return materialized, total or 0


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    return materialize_and_sum(rows, F.lit(1))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For file sources, this uses the listing and does not open any files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context for reuse across several writes. Lost blocks are recomputed."""
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
