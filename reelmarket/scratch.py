"""Checkpoint and materialize intermediate results in a directory shared by all executors."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelmarket.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmarket-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique shared directory that exists until the application exits."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/reelmarket-{purpose}-{uuid.uuid4().hex}"
    return filesystem.make_temporary_folder(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in a shared scratch directory and read it back.

    Like a checkpoint, the result survives executor loss and truncates the lineage. Unlike a
    checkpoint, it has size statistics and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and evaluate the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]
