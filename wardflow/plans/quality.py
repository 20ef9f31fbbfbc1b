"""Data-quality jobs over the raw clinical tables: key coverage, reading quality, late arrivals,
repeated rows, conflicting death labels and diagnosis codes that need attention.

All of them are single aggregates (or a dedup and an aggregate) over full tables, so they scale
with partial aggregation; nothing is sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions.times import plus_hours
from wardflow.operators.windows import window_join
from wardflow.plans.cohort import cohort_stays, load_cohort
from wardflow.session import new_output_path
from wardflow.sources.tables import read_table, write_parquet

COVERAGE_TABLES = ["admissions", "icustays", "label_death", "chartevents", "labevents", "diagnoses_icd"]


def key_coverage(df: DataFrame, table_name: str, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows and distinct non-null subjects, admissions and stays of one table (null if no column).

    ``approximate`` uses HyperLogLog++ sketches (relative standard deviation ``rsd``): one pass with
    a few kilobytes of state per task instead of a shuffle of every distinct key.
    """

    def distinct(col: str) -> F.Column:
        if col not in df.columns:
            return F.lit(None).cast("bigint")
        if approximate:
            return F.approx_count_distinct(col, rsd).cast("bigint")
        return F.count_distinct(col).cast("bigint")

    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        distinct("subject_id").alias("subjects"),
        distinct("hadm_id").alias("admissions"),
        distinct("stay_id").alias("stays"),
    )


def coverage_report(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """One coverage row per raw clinical table."""
    parts = [key_coverage(read_table(spark, data_dir, t), t, approximate) for t in COVERAGE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reading_quality(chartevents: DataFrame, icustays: DataFrame, d_items: DataFrame) -> DataFrame:
    """Per item: rows, repeated rows, null / NaN values, missing store times, unknown stays, known item.

    Rows are first grouped on all columns (nulls equal, NaN equal), so repeats are counted with one
    shuffle; the per-item totals are then a small second aggregate.
    """
    cols = chartevents.columns
    known_stays = icustays.select("stay_id").distinct().withColumn("_known_stay", F.lit(True))
    flagged = chartevents.join(known_stays, "stay_id", "left")
    groups = flagged.groupBy(*cols, "_known_stay").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    per_item = groups.groupBy("itemid").agg(
        F.sum(n).alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("valuenum").isNull(), n).otherwise(0)).alias("null_value"),
        F.sum(F.when(F.isnan("valuenum"), n).otherwise(0)).alias("nan_value"),
        F.sum(F.when(F.col("storetime").isNull(), n).otherwise(0)).alias("null_storetime"),
        F.sum(F.when(F.col("_known_stay").isNull(), n).otherwise(0)).alias("unknown_stay"),
    )
    items = d_items.select("itemid").distinct().withColumn("known_item", F.lit(True))
    out = per_item.join(items, "itemid", "left")
    return out.select(
        "itemid",
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
        F.col("null_value").cast("bigint"),
        F.col("nan_value").cast("bigint"),
        F.col("null_storetime").cast("bigint"),
        F.col("unknown_stay").cast("bigint"),
        F.coalesce("known_item", F.lit(False)).alias("known_item"),
    )


def late_arrivals(cohort: DataFrame, chartevents: DataFrame, hours: float = 6.0) -> DataFrame:
    """Per vital item: first-window readings, those stored after the window closed, unknown arrival."""
    items = sorted(presets.VITAL_ITEMS)
    stays = cohort_stays(cohort).select("stay_id", "intime_ts")
    ev = chartevents.filter(F.col("itemid").isin(*items)).select("stay_id", "charttime", "storetime", "itemid")
    win = window_join(ev, stays, "stay_id", "charttime", "intime_ts", hours)
    closes = plus_hours(F.col("intime_ts"), hours)
    delay = F.floor(F.timestamp_diff("SECOND", F.col("charttime"), F.col("storetime")) / F.lit(60.0))
    agg = win.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.count_if(F.col("storetime") > closes).alias("late_rows"),
        F.count_if(F.col("storetime").isNull()).alias("unknown_arrival"),
        F.max(delay).cast("bigint").alias("max_delay_minutes"),
    )
    spark = cohort.sparkSession
    all_items = spark.createDataFrame([(i,) for i in items], "itemid int")
    out = all_items.join(agg, "itemid", "left")
    return out.select(
        "itemid",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("window_rows", "late_rows", "unknown_arrival")],
        "max_delay_minutes",
    )


def label_problems(label_death: DataFrame, icustays: DataFrame) -> DataFrame:
    """Death-label stays that are repeated, disagree with themselves, or belong to no known stay."""
    rows = label_death.groupBy(*label_death.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_stay = rows.groupBy("stay_id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        (F.count_distinct("deathtime") + F.max(F.col("deathtime").isNull().cast("int"))).alias("_values"),
    )
    known = icustays.select("stay_id").distinct().withColumn("_known", F.lit(True))
    out = per_stay.join(known, "stay_id", "left").select(
        "stay_id",
        "rows",
        "distinct_rows",
        (F.col("_values") > 1).alias("conflicting"),
        F.col("_known").isNull().alias("unknown_stay"),
    )
    return out.filter((F.col("rows") > 1) | F.col("unknown_stay"))


CODE_ISSUES = ["null_code", "lower_case", "surrounding_space", "dotted", "unknown_version"]


def code_issues(diagnoses: DataFrame) -> DataFrame:
    """Five rows: diagnosis rows per code issue (a row may count under several)."""
    code, version = F.col("icd_code"), F.col("icd_version")
    counts = diagnoses.agg(
        F.count_if(code.isNull()).alias("null_code"),
        F.count_if(code != F.upper(code)).alias("lower_case"),
        F.count_if(code != F.trim(code)).alias("surrounding_space"),
        F.count_if(code.contains(".")).alias("dotted"),
        F.count_if(version.isNull() | ~version.isin(9, 10)).alias("unknown_version"),
    )
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("o"), F.lit(n).alias("issue"), F.col(n).cast("bigint").alias("rows")) for i, n in enumerate(CODE_ISSUES)])).alias("r")
    )
    return stacked.select("r.issue", "r.rows")


# ----------------------------------------------------------------------------------- jobs


def event_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and distinct patients, admissions and stays per raw clinical table."""
    return coverage_report(spark, data_dir, approximate=False)


def approx_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct patients, admissions and stays per raw table (exact row counts)."""
    return coverage_report(spark, data_dir, approximate=True)


def chart_event_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart item: repeated, non-numeric, NaN, unrecorded and orphaned readings."""
    return reading_quality(
        read_table(spark, data_dir, "chartevents"), read_table(spark, data_dir, "icustays"), read_table(spark, data_dir, "d_items")
    )


def chart_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vital item: first-six-hour readings that were recorded only after the window closed."""
    return late_arrivals(load_cohort(spark, data_dir), read_table(spark, data_dir, "chartevents"))


def distinct_chart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart readings with exact repeated rows removed (nulls equal, NaN equal, text exact)."""
    return read_table(spark, data_dir, "chartevents").distinct()


def validate_death_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag problem label stays and write their label rows to a quarantine table."""
    labels = read_table(spark, data_dir, "label_death")
    flagged = label_problems(labels, read_table(spark, data_dir, "icustays"))
    root = new_output_path(spark, "death_label_checks", out_dir)
    stored = spark.read.parquet(write_parquet(flagged, root + "/flagged"))
    write_parquet(labels.join(stored.select("stay_id"), "stay_id", "left_semi"), root + "/quarantine")
    return stored


def diagnosis_code_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis rows whose code text or version needs attention, per issue."""
    return code_issues(read_table(spark, data_dir, "diagnoses_icd"))


# --------------------------------------------------------------------------- reference SQL


def _coverage_sql(approximate: bool) -> str:
    cols = {
        "admissions": ("subject_id", "hadm_id", None),
        "icustays": ("subject_id", "hadm_id", "stay_id"),
        "label_death": ("subject_id", "hadm_id", "stay_id"),
        "chartevents": ("subject_id", "hadm_id", "stay_id"),
        "labevents": ("subject_id", "hadm_id", None),
        "diagnoses_icd": ("subject_id", "hadm_id", None),
    }
    parts = []
    for t, cs in cols.items():
        exprs = [f"count(DISTINCT {c})" if c else "CAST(NULL AS BIGINT)" for c in cs]
        parts.append(f"SELECT '{t}' AS table_name, count(*) AS rows, {exprs[0]} AS subjects, {exprs[1]} AS admissions, {exprs[2]} AS stays FROM {t}")
    return "\nUNION ALL ".join(parts)


EVENT_KEY_COVERAGE_SQL = _coverage_sql(False)

CHART_EVENT_QUALITY_SQL = """
WITH g AS (
  SELECT subject_id, hadm_id, stay_id, charttime, storetime, itemid, value, valuenum, valueuom, warning, count(*) AS n
  FROM chartevents GROUP BY ALL
), k AS (SELECT DISTINCT stay_id FROM icustays)
SELECT g.itemid, sum(n) AS rows, sum(n) - count(*) AS repeated_rows,
  sum(CASE WHEN valuenum IS NULL THEN n ELSE 0 END) AS null_value,
  sum(CASE WHEN isnan(valuenum) THEN n ELSE 0 END) AS nan_value,
  sum(CASE WHEN storetime IS NULL THEN n ELSE 0 END) AS null_storetime,
  sum(CASE WHEN k.stay_id IS NULL THEN n ELSE 0 END) AS unknown_stay,
  g.itemid IN (SELECT itemid FROM d_items) AS known_item
FROM g LEFT JOIN k ON g.stay_id = k.stay_id GROUP BY g.itemid
"""


def _late_sql() -> str:
    from wardflow.plans.cohort import COHORT_SQL

    items = sorted(presets.VITAL_ITEMS)
    values = ", ".join(f"({i})" for i in items)
    return f"""
WITH s AS (SELECT DISTINCT stay_id, intime_ts FROM ({COHORT_SQL})),
w AS (SELECT c.itemid, c.charttime, c.storetime, s.intime_ts FROM chartevents c JOIN s ON c.stay_id = s.stay_id
      WHERE c.itemid IN ({', '.join(map(str, items))}) AND c.charttime >= s.intime_ts AND c.charttime <= s.intime_ts + INTERVAL 6 HOUR),
a AS (SELECT itemid, count(*) AS window_rows, count(*) FILTER (WHERE storetime > intime_ts + INTERVAL 6 HOUR) AS late_rows,
      count(*) FILTER (WHERE storetime IS NULL) AS unknown_arrival,
      CAST(max(floor(date_diff('second', charttime, storetime) / 60.0)) AS BIGINT) AS max_delay_minutes FROM w GROUP BY itemid),
i AS (SELECT * FROM (VALUES {values}) t(itemid))
SELECT i.itemid, coalesce(window_rows, 0) AS window_rows, coalesce(late_rows, 0) AS late_rows,
       coalesce(unknown_arrival, 0) AS unknown_arrival, max_delay_minutes
FROM i LEFT JOIN a ON i.itemid = a.itemid
"""


CHART_LATE_ARRIVALS_SQL = _late_sql()

DISTINCT_CHART_EVENTS_SQL = "SELECT DISTINCT * FROM chartevents"

VALIDATE_DEATH_LABELS_SQL = """
WITH g AS (SELECT subject_id, hadm_id, stay_id, deathtime, count(*) AS n FROM label_death GROUP BY ALL),
p AS (SELECT stay_id, sum(n) AS rows, count(*) AS distinct_rows,
      count(DISTINCT deathtime) + max(CAST(deathtime IS NULL AS INTEGER)) > 1 AS conflicting FROM g GROUP BY stay_id)
SELECT stay_id, rows, distinct_rows, conflicting, stay_id NOT IN (SELECT stay_id FROM icustays) AS unknown_stay
FROM p WHERE rows > 1 OR stay_id NOT IN (SELECT stay_id FROM icustays)
"""

DIAGNOSIS_CODE_QUALITY_SQL = """
SELECT 'null_code' AS issue, count(*) FILTER (WHERE icd_code IS NULL) AS rows FROM diagnoses_icd
UNION ALL SELECT 'lower_case', count(*) FILTER (WHERE icd_code <> upper(icd_code)) FROM diagnoses_icd
UNION ALL SELECT 'surrounding_space', count(*) FILTER (WHERE icd_code <> trim(icd_code)) FROM diagnoses_icd
UNION ALL SELECT 'dotted', count(*) FILTER (WHERE icd_code LIKE '%.%') FROM diagnoses_icd
UNION ALL SELECT 'unknown_version', count(*) FILTER (WHERE icd_version IS NULL OR icd_version NOT IN (9, 10)) FROM diagnoses_icd
"""
