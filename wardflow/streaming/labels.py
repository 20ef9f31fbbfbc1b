"""Keep the stored study cohort's death labels current as label rows arrive as a stream.

First stays of at least six hours come from the static stay table and are stored once without a
label. Each micro-batch appends the arriving label rows of cohort stays to a label log, then
rewrites the rows of just the stays it touched (one row per label row so far, repeats included)
into the cohort log, keyed by stay. Reading the latest rows per stay gives the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans.cohort import COHORT_COLUMNS, LABEL_KEYS, STAY_COLUMNS, first_stays, typed_stays
from wardflow.sources.tables import SCHEMAS
from wardflow.streaming.epochs import EpochLog

LABEL_SCHEMA = SCHEMAS["label_death"]
COHORT_SCHEMA = (
    "subject_id bigint, hadm_id bigint, stay_id bigint, first_careunit string, last_careunit string, intime string, "
    "outtime string, los double, los_hours double, deathtime timestamp_ntz, mortality int"
)


def eligible_stays(icustays: DataFrame, min_hours: float = 6.0) -> DataFrame:
    """First stays of at least ``min_hours``, before any label is attached."""
    first = first_stays(typed_stays(icustays.select(*STAY_COLUMNS)))
    return first.filter(F.col("los_hours") >= F.lit(float(min_hours))).select(*STAY_COLUMNS, "los_hours")


def _rows_for(stays: DataFrame, labels: DataFrame) -> DataFrame:
    joined = stays.join(labels.select(*LABEL_KEYS, "deathtime"), LABEL_KEYS, "left")
    return joined.withColumn("mortality", F.col("deathtime").isNotNull().cast("int")).select(*COHORT_COLUMNS)


def run_label_stream(
    spark: SparkSession, landing_dir: str, icustays: DataFrame, out_dir: str, checkpoint: str, files_per_batch: int = 1
) -> str:
    """Consume the label files available in ``landing_dir`` and merge them into the stored cohort."""
    stays = eligible_stays(icustays)
    labels_log = EpochLog(spark, out_dir + "/labels", LABEL_SCHEMA)
    cohort_log = EpochLog(spark, out_dir + "/cohort", COHORT_SCHEMA)
    if not cohort_log.read().limit(1).collect():
        cohort_log.write(_rows_for(stays, labels_log.read().limit(0)), -1)
    arriving = spark.readStream.schema(LABEL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def merge(batch: DataFrame, epoch: int) -> None:
        matching = batch.join(stays.select(*LABEL_KEYS), LABEL_KEYS, "left_semi")
        labels_log.write(matching, epoch)
        touched = stays.join(matching.select("stay_id").distinct(), "stay_id", "left_semi")
        all_labels = labels_log.read().drop("epoch")
        cohort_log.write(_rows_for(touched, all_labels), epoch)

    query = (
        arriving.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out_dir


def current_cohort(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored cohort: each stay's rows from the latest batch that touched it."""
    return EpochLog(spark, out_dir + "/cohort", COHORT_SCHEMA).latest(["stay_id"]).select(*COHORT_COLUMNS)
