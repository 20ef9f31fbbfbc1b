"""Readers of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table (``documents``, ``benchmark``, ``labels``) from a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
