"""Reading the stored portal tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``: a Parquet file or folder."""
    file_path = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(file_path):
        return file_path
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table; columns the job does not use are pruned at the scan."""
    return spark.read.parquet(table_path(data_dir, name))
