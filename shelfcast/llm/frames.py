"""Lineage cuts and stored stages, in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the folder that ``spark.checkpoint.dir`` names.

    All executors share that folder, so the frame outlives a lost executor. Only a local session
    without the setting gets a temporary folder of its own.
    """
    _checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the checkpoint folder, for tables that one run writes."""
    return f"{_checkpoint_dir(spark)}/tables-{uuid.uuid4()}"


def stored(df: DataFrame) -> DataFrame:
    """Compute a frame once and read it back from a table, of which later steps read single columns."""
    folder = shared_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
