"""Deployed risk scores: settle each stay's current score per model and evaluate the models.

``risk_scores`` holds re-scores and exact repeats; the current score is the latest ``scored_at``
per (stay, model), ties to the larger score, taken with one ``max`` over a struct (no window).
The label is whether any death-label row of the stay has a death time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import age_at
from wardflow.operators import metrics as M
from wardflow.session import new_output_path
from wardflow.sources.tables import read_csv, read_table, write_csv

BY = ["model"]
REPORT_SCHEMA = "model STRING, rows BIGINT, auc_roc DOUBLE, auc_pr DOUBLE, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE"


def stay_labels(label_death: DataFrame) -> DataFrame:
    """``(stay_id, label)``: 1 if any label row of the stay has a death time."""
    return label_death.groupBy("stay_id").agg(F.max(F.col("deathtime").isNotNull().cast("int")).alias("label"))


def latest_scores(risk_scores: DataFrame) -> DataFrame:
    """Current score per (stay, model): latest ``scored_at``, ties to the larger score; null scores dropped."""
    best = risk_scores.groupBy("stay_id", "model").agg(F.max(F.struct("scored_at", "score")).alias("r"))
    return best.select("stay_id", "model", F.col("r.score").alias("score")).filter(F.col("score").isNotNull())


def scored_rows(risk_scores: DataFrame, label_death: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Current scores with label and predicted class (logistic needs ``score > threshold``)."""
    cur = latest_scores(risk_scores).join(stay_labels(label_death), "stay_id", "left")
    return cur.select(
        "stay_id",
        "model",
        "score",
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"),
        M.predicted_class(F.col("score"), F.col("model"), threshold).alias("predicted"),
    )


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(read_table(spark, data_dir, "risk_scores"), read_table(spark, data_dir, "label_death"))


# ----------------------------------------------------------------------------------- jobs


def latest_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's current score per model with its death label and predicted class."""
    return load_scored(spark, data_dir)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per model at the 0.5 threshold."""
    return M.confusion(load_scored(spark, data_dir), BY)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and death-class precision, recall and F1 per model."""
    return M.threshold_table(M.confusion(load_scored(spark, data_dir), BY), BY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with the averages, per model."""
    return M.classification_report(load_scored(spark, data_dir), BY)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed mortality per model in ten equal score bands, empty bands included.

    NaN scores and scores outside 0 to 1 are left out. A score on a bound belongs to the band above it.
    """
    scored = load_scored(spark, data_dir).filter(~F.isnan("score") & F.col("score").between(0, 1))
    band = sum((F.col("score") >= F.lit(k / 10)).cast("int") for k in range(1, 10))
    sums = scored.groupBy("model", band.alias("band")).agg(
        F.count("*").alias("rows"), F.sum("label").alias("deaths"), F.avg("score").alias("mean_score")
    )
    bands = sums.select("model").distinct().select("model", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("band"))
    return bands.join(sums, ["model", "band"], "left").select(
        "model", "band", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("deaths", F.lit(0)).alias("deaths"),
        "mean_score", (F.col("deaths") / F.col("rows")).alias("death_rate"),
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points per model at every distinct score."""
    return M.roc_points(M.score_steps(load_scored(spark, data_dir), BY), BY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model."""
    return M.roc_auc(M.score_steps(load_scored(spark, data_dir), BY), BY)


def auc_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether two models' ROC AUC on the stays that both scored differs by more than chance."""
    return M.paired_auc_differences(load_scored(spark, data_dir), "stay_id")


def subgroups(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Every ICU stay's gender, ten-year band of age and first care unit; ``unknown`` where one can't be told."""
    stays = icustays.select("stay_id", "subject_id", "hadm_id", "first_careunit").dropDuplicates(["stay_id"])
    visits = admissions.select("subject_id", "hadm_id", "admittime").dropDuplicates(["subject_id", "hadm_id"])
    people = patients.select("subject_id", "gender", "anchor_age", "anchor_year").dropDuplicates(["subject_id"])
    age = age_at(F.col("anchor_age"), F.col("anchor_year"), F.col("admittime"))
    known = {
        "gender": F.when(F.col("gender").isin("M", "F"), F.col("gender")),
        "age_band": (F.floor(age / 10) * 10).cast("string"),
        "first_careunit": F.col("first_careunit"),
    }
    joined = stays.join(visits, ["subject_id", "hadm_id"], "left").join(people, "subject_id", "left")
    return joined.select("stay_id", *(F.coalesce(c, F.lit("unknown")).alias(name) for name, c in known.items()))


def subgroup_errors(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """Errors of each model in every subgroup. Each scored row counts once in each dimension, in one pass over the rows."""
    dimensions = [c for c in groups.columns if c != "stay_id"]
    each = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.coalesce(d, F.lit("unknown")).alias("subgroup")) for d in dimensions)))
    rows = scored.join(groups, "stay_id", "left").select("model", "label", "score", "predicted", each.alias("g")).select("*", "g.*")
    by = ["model", "dimension", "subgroup"]
    counts = M.confusion(rows, by)
    table = counts.join(M.threshold_table(counts, by), by).join(M.roc_auc(M.score_steps(rows, by), by), by)
    return table.select(
        *by, (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("rows"), (F.col("tp") + F.col("fn")).alias("deaths"),
        F.col("fn").alias("false_negatives"), F.col("fp").alias("false_positives"), "precision", "recall", "auc_roc",
    )


def subgroup_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the risk models by gender, age and first care unit."""
    groups = subgroups(*(read_table(spark, data_dir, t) for t in ("icustays", "admissions", "patients")))
    return subgroup_errors(load_scored(spark, data_dir), groups)


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve points per model."""
    return M.pr_points(M.score_steps(load_scored(spark, data_dir), BY), BY)


def pr_auc_trapezoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported AUC-PR per model: trapezoid area under the precision-recall curve."""
    return M.pr_auc_trapezoid(M.score_steps(load_scored(spark, data_dir), BY), BY)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision per model (step sum of recall gain times precision)."""
    return M.average_precision(M.score_steps(load_scored(spark, data_dir), BY), BY)


def model_evaluation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One comparison row per model, written as a header CSV metrics table; returns the stored table."""
    report = M.evaluation_report(load_scored(spark, data_dir), BY)
    path = write_csv(report.coalesce(1), new_output_path(spark, "model_evaluation_report", out_dir))
    return read_csv(spark, path, REPORT_SCHEMA)


# --------------------------------------------------------------------------- reference SQL

SCORED_SQL = """
WITH l AS (SELECT stay_id, max(CAST(deathtime IS NOT NULL AS INTEGER)) AS label FROM label_death GROUP BY stay_id),
r AS (SELECT stay_id, model, score FROM risk_scores
      QUALIFY row_number() OVER (PARTITION BY stay_id, model ORDER BY scored_at DESC, score DESC NULLS LAST) = 1)
SELECT r.stay_id, r.model, r.score, CAST(coalesce(l.label, 0) AS INTEGER) AS label,
       CAST(CASE WHEN r.model = 'logistic' THEN r.score > 0.5 ELSE r.score >= 0.5 END AS INTEGER) AS predicted
FROM r LEFT JOIN l ON r.stay_id = l.stay_id WHERE r.score IS NOT NULL
"""

LATEST_RISK_SCORES_SQL = SCORED_SQL

CONFUSION_COUNTS_SQL = f"""
SELECT model, count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp
FROM ({SCORED_SQL}) GROUP BY model
"""

SCORE_CALIBRATION_SQL = f"""
WITH s AS (SELECT *, (SELECT count(*) FROM range(1, 10) t(k) WHERE k / 10.0::DOUBLE <= score) AS band
  FROM ({SCORED_SQL}) WHERE NOT isnan(score) AND score BETWEEN 0 AND 1),
b AS (SELECT DISTINCT model, k AS band FROM s, range(10) t(k))
SELECT b.model, CAST(b.band AS INTEGER) AS band, count(s.score) AS rows, coalesce(sum(s.label), 0) AS deaths,
       avg(s.score) AS mean_score, sum(s.label) / nullif(count(s.score), 0)::DOUBLE AS death_rate
FROM b LEFT JOIN s ON b.model = s.model AND b.band = s.band GROUP BY b.model, b.band
"""

THRESHOLD_METRICS_SQL = f"""
SELECT model, coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0)::DOUBLE, 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision, coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0)::DOUBLE, 0) AS f1
FROM ({CONFUSION_COUNTS_SQL})
"""

SUBGROUP_ERROR_ANALYSIS_SQL = f"""
WITH k AS (SELECT DISTINCT i.stay_id, p.gender, i.first_careunit,
                  p.anchor_age + year(a.admittime) - p.anchor_year AS age
           FROM icustays i LEFT JOIN admissions a ON a.hadm_id = i.hadm_id AND a.subject_id = i.subject_id
           LEFT JOIN patients p ON p.subject_id = i.subject_id),
s AS (SELECT r.*, k.* EXCLUDE (stay_id) FROM ({SCORED_SQL}) r LEFT JOIN k ON k.stay_id = r.stay_id),
d AS (SELECT *, 'gender' AS dimension, CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'unknown' END AS subgroup FROM s
      UNION ALL SELECT *, 'age_band', coalesce(CAST(CASE WHEN age > 89 THEN 90 ELSE age // 10 * 10 END AS VARCHAR), 'unknown') FROM s
      UNION ALL SELECT *, 'first_careunit', coalesce(first_careunit, 'unknown') FROM s),
u AS (SELECT model, dimension, subgroup, label,
             rank() OVER g + (count(*) OVER (PARTITION BY model, dimension, subgroup, score) - 1) / 2 AS place
      FROM d WINDOW g AS (PARTITION BY model, dimension, subgroup ORDER BY score)),
a AS (SELECT model, dimension, subgroup, sum(label) AS m, count(*) - sum(label) AS n, sum(place) FILTER (WHERE label = 1) AS places
      FROM u GROUP BY ALL),
c AS (SELECT model, dimension, subgroup, count(*) AS rows, sum(label) AS deaths,
             count(*) FILTER (WHERE label = 1 AND predicted = 0) AS false_negatives,
             count(*) FILTER (WHERE label = 0 AND predicted = 1) AS false_positives, sum(label * predicted) AS tp, sum(predicted) AS said
      FROM d GROUP BY ALL)
SELECT model, dimension, subgroup, rows, deaths, false_negatives, false_positives,
       coalesce(tp / nullif(said, 0), 0) AS precision, coalesce(tp / nullif(deaths, 0), 0) AS recall,
       (places - m * (m + 1) / 2) / nullif(m * n, 0) AS auc_roc
FROM c JOIN a USING (model, dimension, subgroup)
"""

_STEPS_SQL = f"""
WITH s AS ({SCORED_SQL}),
t AS (SELECT model, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s GROUP BY model),
g AS (SELECT model, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY model, score),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS point FROM g
      WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT c.*, t.P, t.N FROM c JOIN t USING (model)
"""

ROC_CURVE_POINTS_SQL = f"""
WITH st AS ({_STEPS_SQL})
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, CASE WHEN P > 0 AND N > 0 THEN 0.0 END AS fpr,
       CASE WHEN P > 0 AND N > 0 THEN 0.0 END AS tpr FROM (SELECT DISTINCT model, P, N FROM st)
UNION ALL
SELECT model, point, threshold, CASE WHEN P > 0 AND N > 0 THEN fp / N::DOUBLE END, CASE WHEN P > 0 AND N > 0 THEN tp / P::DOUBLE END FROM st
"""

ROC_AUC_SQL = f"""
SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg / N::DOUBLE * (2.0 * tp - pos) / (2.0 * P)) END AS auc_roc
FROM ({_STEPS_SQL}) GROUP BY model
"""

PR_CURVE_POINTS_SQL = f"""
WITH st AS ({_STEPS_SQL})
SELECT DISTINCT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS recall, 1.0 AS precision FROM st
UNION ALL
SELECT model, point, threshold, CASE WHEN P = 0 THEN 1.0 ELSE tp / P::DOUBLE END, tp / (tp + fp)::DOUBLE FROM st
"""

_PREC_SQL = """tp / (tp + fp)::DOUBLE AS prec,
  CASE WHEN tp + fp - pos - neg = 0 THEN 1.0 ELSE (tp - pos) / (tp + fp - pos - neg)::DOUBLE END AS prev_prec"""

PR_AUC_TRAPEZOID_SQL = f"""
SELECT model, CASE WHEN max(P) > 0 THEN sum(pos / P::DOUBLE * (prec + prev_prec) / 2.0) END AS auc_pr
FROM (SELECT *, {_PREC_SQL} FROM ({_STEPS_SQL})) GROUP BY model
"""

AVERAGE_PRECISION_SQL = f"""
SELECT model, CASE WHEN max(P) > 0 THEN sum(pos / P::DOUBLE * prec) END AS average_precision
FROM (SELECT *, {_PREC_SQL} FROM ({_STEPS_SQL})) GROUP BY model
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
k AS (SELECT model, tn + fp + fn + tp AS total, tn + fp AS s0, tp + fn AS s1,
        coalesce(tn / nullif(tn + fn, 0)::DOUBLE, 0) AS p0, coalesce(tn / nullif(tn + fp, 0)::DOUBLE, 0) AS r0,
        coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS p1, coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS r1,
        (tp + tn) AS hits FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
        coalesce(s0 / nullif(total, 0)::DOUBLE, 0) AS w0, coalesce(s1 / nullif(total, 0)::DOUBLE, 0) AS w1 FROM k)
SELECT model, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, coalesce(hits / nullif(total, 0)::DOUBLE, 0), total FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT model, 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total FROM f
"""

MODEL_EVALUATION_REPORT_SQL = f"""
SELECT c.model, c.tn + c.fp + c.fn + c.tp AS rows, a.auc_roc, p.auc_pr, t.accuracy, t.precision, t.recall, t.f1
FROM ({CONFUSION_COUNTS_SQL}) c JOIN ({ROC_AUC_SQL}) a USING (model) JOIN ({PR_AUC_TRAPEZOID_SQL}) p USING (model)
JOIN ({THRESHOLD_METRICS_SQL}) t USING (model)
"""
