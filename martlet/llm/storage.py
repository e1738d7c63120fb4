"""Folders for intermediate and result files of one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martlet.session import Scratch, checkpoint_dir

__all__ = ["Scratch", "fresh_folder", "stored", "table"]


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new folder name on the storage that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
