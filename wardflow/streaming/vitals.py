"""First-six-hour vital summaries kept current while chart readings arrive as a stream.

The stream is joined to the static cohort anchors and aggregated per (stay, measure) with the
same aggregate functions as the batch job; Spark's state store holds the running aggregates and
no watermark is set, so late readings are never dropped. Each micro-batch upserts the changed
(stay, measure) rows into an epoch log; the current wide table is read from it by pivoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators.summaries import measure_stats, pivot_measures
from wardflow.plans.cohort import cohort_stays, select_cohort
from wardflow.plans.features import KEYS, vital_readings
from wardflow.session import ensure_checkpoint_dir
from wardflow.sources.tables import schema_of
from wardflow.streaming.epochs import EpochLog

STATS_SCHEMA = "stay_id bigint, name string, mean double, min double, max double, std double, count bigint"


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint folder of a named stream inside the shared checkpoint folder."""
    return ensure_checkpoint_dir(spark).rstrip("/") + f"/streams/{name}"


def run_vital_stream(
    spark: SparkSession,
    landing_dir: str,
    icustays: DataFrame,
    label_death: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> str:
    """Consume every chart-reading file available in ``landing_dir`` and upsert the summaries.

    Restarting with the same ``checkpoint`` and ``out_dir`` continues where the last run stopped.
    """
    stays = cohort_stays(select_cohort(icustays, label_death))
    events = spark.readStream.schema(schema_of("chartevents")).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    stats = measure_stats(vital_readings(events, stays), ["stay_id"])
    log = EpochLog(spark, out_dir + "/changes", STATS_SCHEMA)

    def upsert(batch: DataFrame, epoch: int) -> None:
        log.write(batch, epoch)

    query = (
        stats.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out_dir


def current_vitals(spark: SparkSession, out_dir: str, icustays: DataFrame, label_death: DataFrame) -> DataFrame:
    """The stored summaries as one wide row per cohort stay (the batch job's columns)."""
    stays = cohort_stays(select_cohort(icustays, label_death)).select(*KEYS)
    latest = EpochLog(spark, out_dir + "/changes", STATS_SCHEMA).latest(["stay_id", "name"])
    wide = pivot_measures(latest, "stay_id", presets.VITAL_NAMES, presets.VITAL_STATS)
    return stays.join(wide, "stay_id", "left").select(*KEYS, *presets.vital_columns())
