"""Readers for the parquet tables the jobs consume."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All parts that a job has written under ``path`` so far (empty before the first)."""
    cols = [c.split()[0] for c in schema.split(",")]
    try:
        return spark.read.parquet(path).select(*cols)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise
