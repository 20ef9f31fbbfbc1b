"""Study cohort: each patient's first ICU stay of at least six hours, with its death label.

The cohort is the spine every later job joins to. Selection is two aggregates and a join: the
first stay per patient is a ``min`` over an ordering struct (no window, so a patient with many
stays never lands in one sorted partition), then the duration filter, then a left join to the
label rows. Label repeats fan out on purpose: one cohort row per label row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.times import hours_between, parse_stay_time
from wardflow.operators.ranking import first_per_key
from wardflow.session import new_output_path
from wardflow.sources.tables import read_table, write_parquet

log = logging.getLogger(__name__)

STAY_COLUMNS = ["subject_id", "hadm_id", "stay_id", "first_careunit", "last_careunit", "intime", "outtime", "los"]
COHORT_COLUMNS = STAY_COLUMNS + ["los_hours", "deathtime", "mortality"]
LABEL_KEYS = ["subject_id", "hadm_id", "stay_id"]


def typed_stays(icustays: DataFrame) -> DataFrame:
    """ICU stays with parsed ``intime_ts`` / ``outtime_ts`` and fractional ``los_hours``."""
    return (
        icustays.withColumn("intime_ts", parse_stay_time("intime"))
        .withColumn("outtime_ts", parse_stay_time("outtime"))
        .withColumn("los_hours", hours_between(F.col("intime_ts"), F.col("outtime_ts")))
    )


def first_stays(stays: DataFrame, coalesce_nulls: bool = False) -> DataFrame:
    """Each patient's first stay: smallest valid ``intime``, undated stays last, ties by ``stay_id``."""
    order = [F.col("intime_ts").isNull(), F.col("intime_ts"), F.col("stay_id")]
    return first_per_key(stays, "subject_id", order, coalesce_nulls=coalesce_nulls)


def label_column(columns: list[str]) -> str:
    """The column that says whether a patient died, from the names of a table's columns."""
    for name in ("in_hospital_mortality", "mortality"):
        if name in columns:
            return name
    raise ValueError("no outcome column (in_hospital_mortality or mortality)")


def select_cohort(
    icustays: DataFrame,
    label_death: DataFrame,
    min_hours: float = 6.0,
    coalesce_nulls: bool = False,
) -> DataFrame:
    """First stay per patient, then the duration filter, then the label (keeps ``intime_ts``).

    A patient whose first stay is short or undated has no row: later stays are not considered.
    """
    first = first_stays(typed_stays(icustays.select(*STAY_COLUMNS)), coalesce_nulls=coalesce_nulls)
    kept = first.filter(F.col("los_hours") >= F.lit(float(min_hours)))
    labels = label_death.select(*LABEL_KEYS, "deathtime")
    joined = kept.join(labels, LABEL_KEYS, "left")
    return joined.withColumn("mortality", F.col("deathtime").isNotNull().cast("int"))


def load_cohort(spark: SparkSession, data_dir: str, min_hours: float = 6.0) -> DataFrame:
    """The study cohort as a lazy plan over the raw tables (with the parsed ``intime_ts``)."""
    return select_cohort(read_table(spark, data_dir, "icustays"), read_table(spark, data_dir, "label_death"), min_hours)


def cohort_stays(cohort: DataFrame) -> DataFrame:
    """One row per distinct cohort stay: the keys and the parsed ICU admission time."""
    return cohort.select("subject_id", "hadm_id", "stay_id", "intime_ts").distinct()


def class_balance(df: DataFrame, label: str = "mortality") -> DataFrame:
    """Rows and share per class, always both classes 0 and 1 (share null when there are no rows)."""
    counts = df.groupBy(F.col(label).cast("int").alias(label)).agg(F.count(F.lit(1)).alias("count"))
    classes = df.sparkSession.createDataFrame([(0,), (1,)], f"{label} int")
    filled = classes.join(counts, label, "left").select(label, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return filled.select(label, "count", F.try_divide(F.col("count").cast("double"), total).alias("share"))


def attrition_funnel(patients: DataFrame, icustays: DataFrame, label_death: DataFrame, min_hours: float = 6.0) -> DataFrame:
    """Patients and stays left after each of the five selection stages, with the number excluded."""
    stays = typed_stays(icustays.select(*STAY_COLUMNS))
    first = first_stays(stays)
    cohort = select_cohort(icustays, label_death, min_hours)
    stage = [
        (1, "Initial patients", patients.agg(F.count(F.lit(1)).alias("count"))),
        (2, "Patients with ICU stay", patients.join(icustays.select("subject_id"), "subject_id", "left_semi").agg(F.count(F.lit(1)).alias("count"))),
        (3, "First ICU stay only", icustays.agg(F.count_distinct("subject_id").alias("count"))),
        (4, "ICU stay ≥ 6 hours", first.filter(F.col("los_hours") >= F.lit(float(min_hours))).agg(F.count(F.lit(1)).alias("count"))),
        (5, "Final cohort", cohort.agg(F.count(F.lit(1)).alias("count"))),
    ]
    parts = [df.select(F.lit(i).alias("stage_order"), F.lit(name).alias("stage"), F.col("count").cast("bigint")) for i, name, df in stage]
    funnel = parts[0]
    for p in parts[1:]:
        funnel = funnel.unionByName(p)
    nxt = F.lead("count").over(Window.partitionBy().orderBy("stage_order"))
    return funnel.select("stage_order", "stage", "count", F.coalesce(F.col("count") - nxt, F.lit(0)).cast("bigint").alias("excluded"))


def stay_issues(icustays: DataFrame) -> DataFrame:
    """Per raw stay row: parsed times, duration and the first problem found (null when clean)."""
    stays = typed_stays(icustays)
    issue = (
        F.when(F.col("intime_ts").isNull(), F.lit("intime_invalid"))
        .when(F.col("outtime").isNull(), F.lit("outtime_missing"))
        .when(F.col("outtime_ts").isNull(), F.lit("outtime_invalid"))
        .when(F.col("los_hours") < 0, F.lit("outtime_before_intime"))
    )
    return stays.withColumn("issue", issue)


# ----------------------------------------------------------------------------------- jobs


def study_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Select the cohort, write it, log its size and mortality rate, and return the stored table."""
    cohort = load_cohort(spark, data_dir).select(*COHORT_COLUMNS)
    path = write_parquet(cohort, new_output_path(spark, "study_cohort", out_dir))
    stored = spark.read.parquet(path)
    size, deaths = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("mortality"), F.lit(0))).first()
    log.info("study cohort: %d rows, mortality rate %s", size, (deaths / size) if size else None)
    return stored


def cohort_attrition(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five-stage selection funnel, written as a table for the flow chart."""
    funnel = attrition_funnel(
        read_table(spark, data_dir, "patients"),
        read_table(spark, data_dir, "icustays"),
        read_table(spark, data_dir, "label_death"),
    )
    path = write_parquet(funnel, new_output_path(spark, "cohort_attrition", out_dir))
    return spark.read.parquet(path)


def cohort_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors and non-survivors in the cohort, with their shares."""
    return class_balance(load_cohort(spark, data_dir))


def validate_icu_stays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type and check raw stays; write clean stays and quarantined ones (with their issue)."""
    checked = stay_issues(read_table(spark, data_dir, "icustays"))
    root = new_output_path(spark, "validated_icu_stays", out_dir)
    checked_path = write_parquet(checked, root + "/checked")
    stored = spark.read.parquet(checked_path)
    write_parquet(stored.filter(F.col("issue").isNull()).drop("issue"), root + "/valid")
    write_parquet(stored.filter(F.col("issue").isNotNull()), root + "/quarantine")
    return stored.select("stay_id", "intime_ts", "outtime_ts", "los_hours", "issue")


# --------------------------------------------------------------------------- reference SQL

_STAY_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

TYPED_STAYS_SQL = f"""
SELECT *, date_diff('second', intime_ts, outtime_ts) / 3600.0 AS los_hours
FROM (SELECT subject_id, hadm_id, stay_id, first_careunit, last_careunit, intime, outtime, los,
             {_STAY_TIME_SQL.format(c='intime')} AS intime_ts, {_STAY_TIME_SQL.format(c='outtime')} AS outtime_ts
      FROM icustays)
"""

FIRST_STAYS_SQL = f"""
SELECT * FROM ({TYPED_STAYS_SQL}) t
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY intime_ts IS NULL, intime_ts, stay_id) = 1
"""

COHORT_SQL = f"""
SELECT f.subject_id, f.hadm_id, f.stay_id, f.first_careunit, f.last_careunit, f.intime, f.outtime, f.los,
       f.los_hours, l.deathtime, CAST(l.deathtime IS NOT NULL AS INTEGER) AS mortality, f.intime_ts
FROM ({FIRST_STAYS_SQL}) f
LEFT JOIN label_death l ON f.subject_id = l.subject_id AND f.hadm_id = l.hadm_id AND f.stay_id = l.stay_id
WHERE f.los_hours >= 6
"""

# Cohort rows, as the cohort job returns them.
STUDY_COHORT_SQL = f"""
SELECT subject_id, hadm_id, stay_id, first_careunit, last_careunit, intime, outtime, los, los_hours, deathtime, mortality
FROM ({COHORT_SQL})
"""

COHORT_ATTRITION_SQL = f"""
WITH c AS (
  SELECT 1 AS stage_order, 'Initial patients' AS stage, (SELECT count(*) FROM patients) AS count
  UNION ALL SELECT 2, 'Patients with ICU stay', (SELECT count(*) FROM patients WHERE subject_id IN (SELECT subject_id FROM icustays))
  UNION ALL SELECT 3, 'First ICU stay only', (SELECT count(DISTINCT subject_id) FROM icustays)
  UNION ALL SELECT 4, 'ICU stay ≥ 6 hours', (SELECT count(*) FROM ({FIRST_STAYS_SQL}) WHERE los_hours >= 6)
  UNION ALL SELECT 5, 'Final cohort', (SELECT count(*) FROM ({COHORT_SQL}))
)
SELECT stage_order, stage, count, coalesce(count - lead(count) OVER (ORDER BY stage_order), 0) AS excluded FROM c
"""

COHORT_CLASS_BALANCE_SQL = f"""
WITH c AS ({COHORT_SQL}), k AS (SELECT 0 AS mortality UNION ALL SELECT 1)
SELECT k.mortality, count(c.mortality) AS count,
       count(c.mortality) / nullif((SELECT count(*) FROM c), 0)::DOUBLE AS share
FROM k LEFT JOIN c ON c.mortality = k.mortality GROUP BY k.mortality
"""

VALIDATE_ICU_STAYS_SQL = f"""
SELECT stay_id, intime_ts, outtime_ts, los_hours,
  CASE WHEN intime_ts IS NULL THEN 'intime_invalid' WHEN outtime IS NULL THEN 'outtime_missing'
       WHEN outtime_ts IS NULL THEN 'outtime_invalid' WHEN los_hours < 0 THEN 'outtime_before_intime' END AS issue
FROM ({TYPED_STAYS_SQL})
"""
