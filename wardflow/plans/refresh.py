"""Refresh a stored per-stay vital feature table with newly loaded readings.

Only the cohort stays that the new readings touch are recomputed (from all readings); the stored
table is then merged by ``stay_id``: untouched stays are kept as stored, touched stays replaced.
Each refresh writes a new version folder, so a rerun after a stop rebuilds the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans.features import vital_features
from wardflow.session import new_output_path
from wardflow.sources.tables import write_parquet


def upsert_by_key(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``stored`` whose key is not in ``updates``, plus every row of ``updates``."""
    kept = stored.join(updates.select(key).distinct(), key, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def build_vital_table(spark: SparkSession, cohort: DataFrame, readings: DataFrame, out_dir: str | None = None) -> str:
    """Compute and store the vital feature table from ``readings``; returns the stored path."""
    return write_parquet(vital_features(cohort, readings), new_output_path(spark, "vital_features", out_dir))


def refresh_vital_table(
    spark: SparkSession,
    stored_path: str,
    cohort: DataFrame,
    new_readings: DataFrame,
    all_readings: DataFrame,
    out_dir: str | None = None,
) -> str:
    """Recompute the stays touched by ``new_readings`` from ``all_readings`` and merge by stay."""
    stored = spark.read.parquet(stored_path)
    touched = cohort.join(new_readings.select("stay_id").distinct(), "stay_id", "left_semi")
    recomputed = vital_features(touched, all_readings)
    merged = upsert_by_key(stored, recomputed, "stay_id")
    return write_parquet(merged, new_output_path(spark, "vital_features", out_dir))
