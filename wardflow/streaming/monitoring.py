"""Daily monitoring of deployed risk models while scores arrive as a stream.

Exact repeated score rows are dropped with streaming de-duplication; each row gets its stay's
static death label; a streaming aggregate keeps counts per (model, day, score, label), so the
state is bounded by the distinct scores of a day rather than by rows. Each micro-batch upserts
the changed counts; the daily report (volume, mean score, positives, ROC AUC with ties counting
half) is computed from the stored counts with the distributed curve operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import metrics as M
from wardflow.plans.scores import stay_labels
from wardflow.sources.tables import schema_of
from wardflow.streaming.epochs import EpochLog

COUNTS_SCHEMA = "model string, day date, score double, label int, n bigint"


def run_score_monitor(
    spark: SparkSession, landing_dir: str, label_death: DataFrame, out_dir: str, checkpoint: str, files_per_batch: int = 1
) -> str:
    """Consume the score files available in ``landing_dir`` and upsert the per-day counts."""
    scores = spark.readStream.schema(schema_of("risk_scores")).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    rows = scores.filter(F.col("score").isNotNull()).dropDuplicates(["stay_id", "model", "scored_at", "score"])
    labelled = rows.join(stay_labels(label_death), "stay_id", "left").withColumn("label", F.coalesce("label", F.lit(0)))
    counts = labelled.groupBy("model", F.to_date("scored_at").alias("day"), "score", "label").agg(F.count(F.lit(1)).alias("n"))
    log = EpochLog(spark, out_dir + "/counts", COUNTS_SCHEMA)

    def upsert(batch: DataFrame, epoch: int) -> None:
        log.write(batch, epoch)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out_dir


def daily_report(counts: DataFrame) -> DataFrame:
    """Per model and day: rows, mean score, positives and ROC AUC from ``(model, day, score, label, n)``."""
    by = ["model", "day"]
    basic = counts.groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("mean_score"),
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("positives"),
    )
    per_score = counts.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("neg"),
    )
    auc = M.roc_auc(M.steps_from_counts(per_score, by), by)
    return basic.join(auc, by, "left").select("model", "day", "rows", "mean_score", "positives", "auc_roc")


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily report over the stored counts."""
    return daily_report(EpochLog(spark, out_dir + "/counts", COUNTS_SCHEMA).latest(["model", "day", "score", "label"]))


# Daily report over the whole score table: distinct non-null rows, static labels, AUC with ties half.
DAILY_SCORE_MONITORING_SQL = """
WITH l AS (SELECT stay_id, max(CAST(deathtime IS NOT NULL AS INTEGER)) AS label FROM label_death GROUP BY stay_id),
r AS (SELECT DISTINCT stay_id, model, scored_at, score FROM risk_scores WHERE score IS NOT NULL),
s AS (SELECT r.model, CAST(r.scored_at AS DATE) AS day, r.score, coalesce(l.label, 0) AS label
      FROM r LEFT JOIN l ON r.stay_id = l.stay_id),
g AS (SELECT model, day, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY model, day, score),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(pos) OVER (PARTITION BY model, day) AS P, sum(neg) OVER (PARTITION BY model, day) AS N
      FROM g WINDOW w AS (PARTITION BY model, day ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT model, day, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg / N::DOUBLE * (2.0 * tp - pos) / (2.0 * P)) END AS auc_roc
      FROM c GROUP BY model, day)
SELECT s.model, s.day, count(*) AS rows, avg(s.score) AS mean_score, count(*) FILTER (WHERE s.label = 1) AS positives, a.auc_roc
FROM s JOIN a ON s.model = a.model AND s.day = a.day GROUP BY s.model, s.day, a.auc_roc
"""
