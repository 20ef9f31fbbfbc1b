"""Per-stay feature blocks and the stay feature matrix.

Every block is a scan with a literal item filter (pushed into the parquet reader), an equi-join to
the cohort's anchors with a range condition, and one aggregate with map-side combining; wide
columns are produced last by a pivot over declared names. Blocks are keyed by ``stay_id`` only,
so their joins onto the cohort line up on one partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions.codes import gender_numeric, icd_chapter
from wardflow.functions.measures import (
    body_mass_index,
    convert_selected,
    fahrenheit_to_celsius,
    item_priority,
    lookup,
    scale_by_item,
)
from wardflow.functions.times import age_at
from wardflow.operators.summaries import measure_stats, pivot_measures
from wardflow.operators.windows import window_join
from wardflow.plans.cohort import COHORT_COLUMNS, cohort_stays, load_cohort
from wardflow.session import new_output_path
from wardflow.sources.tables import nan_to_null, read_readings, read_table, write_parquet

KEYS = ["subject_id", "hadm_id", "stay_id"]


# ------------------------------------------------------------------------------- vitals


def vital_readings(chartevents: DataFrame, stays: DataFrame, preset=presets.PUBLISHED, hours: float = 6.0) -> DataFrame:
    """Vital readings of each stay within ``[intime, intime + hours]``: ``stay_id, name, value, hour``.

    ``hour`` counts whole hours since ICU admission; a reading at the very end of the window belongs to its last hour.
    """
    items = sorted(preset.items)
    ev = chartevents.filter(F.col("itemid").isin(*items)).select(
        "stay_id", "charttime", "itemid", nan_to_null("valuenum").alias("valuenum")
    )
    win = window_join(ev, stays.select("stay_id", "intime_ts"), "stay_id", "charttime", "intime_ts", hours)
    value = convert_selected(F.col("itemid"), F.col("valuenum"), preset.fahrenheit_items, fahrenheit_to_celsius)
    hour = F.least(F.timestamp_diff("HOUR", F.col("intime_ts"), F.col("charttime")), F.lit(math.ceil(hours) - 1)).cast("int")
    return win.select("stay_id", lookup(F.col("itemid"), preset.items).alias("name"), value.alias("value"), hour.alias("hour"))


def vital_sequences(cohort: DataFrame, chartevents: DataFrame, preset=presets.PUBLISHED, hours: int = 6) -> DataFrame:
    """A row for each distinct cohort stay, vital and hour of the window, with the hour's readings and their mean.

    ``filled_mean`` carries the latest mean forward over hours without readings. It is null until the first reading.
    """
    stays = cohort_stays(cohort)
    cell = F.concat_ws("_", "name", "hour")
    stats = vital_readings(chartevents, stays, preset, hours).groupBy("stay_id", cell.alias("name")).agg(
        F.avg("value").alias("mean"), F.count("value").alias("count")
    )
    wide = pivot_measures(stats, "stay_id", [f"{n}_{h}" for n in preset.names for h in range(hours)], ["mean", "count"])
    grid = [
        F.struct(
            F.lit(n).alias("vital"),
            F.lit(h).alias("hour"),
            F.coalesce(f"{n}_{h}_count", F.lit(0)).cast("bigint").alias("readings"),
            F.col(f"{n}_{h}_mean").alias("hour_mean"),
            F.coalesce(*(f"{n}_{k}_mean" for k in range(h, -1, -1)), F.lit(None).cast("double")).alias("filled_mean"),
        )
        for n in preset.names
        for h in range(hours)
    ]
    return stays.select(*KEYS).join(wide, "stay_id", "left").select(*KEYS, F.explode(F.array(*grid)).alias("g")).select(*KEYS, "g.*")


def vital_block(chartevents: DataFrame, stays: DataFrame, preset=presets.PUBLISHED, hours: float = 6.0) -> DataFrame:
    """``stay_id`` plus the 35 ``{vital}_{stat}`` columns, for stays with any vital reading."""
    stats = measure_stats(vital_readings(chartevents, stays, preset, hours), ["stay_id"])
    return pivot_measures(stats, "stay_id", list(preset.names), presets.VITAL_STATS)


def vital_features(cohort: DataFrame, chartevents: DataFrame, preset=presets.PUBLISHED, hours: float = 6.0) -> DataFrame:
    """One row per distinct cohort stay with its 35 vital summary columns (nulls when absent)."""
    stays = cohort_stays(cohort)
    block = vital_block(chartevents, stays, preset, hours)
    cols = presets.vital_columns(preset.names)
    return stays.select(*KEYS).join(block, "stay_id", "left").select(*KEYS, *cols)


# ------------------------------------------------------------------------------- labs


def lab_readings(labevents: DataFrame, stays: DataFrame, hours: float = 6.0) -> DataFrame:
    """Lab results of each stay's admission within ``[intime, intime + hours]``."""
    items = sorted(presets.LAB_ITEMS)
    ev = labevents.filter(F.col("itemid").isin(*items)).select(
        "hadm_id", "charttime", "itemid", nan_to_null("valuenum").alias("valuenum")
    )
    win = window_join(ev, stays.select("hadm_id", "stay_id", "intime_ts"), "hadm_id", "charttime", "intime_ts", hours)
    return win.select("stay_id", "charttime", lookup(F.col("itemid"), presets.LAB_ITEMS).alias("name"), F.col("valuenum").alias("value"))


def lab_block(labevents: DataFrame, stays: DataFrame, hours: float = 6.0) -> DataFrame:
    """``stay_id`` plus the 128 ``{lab}_{stat}`` columns; first and last follow chart time."""
    stats = measure_stats(lab_readings(labevents, stays, hours), ["stay_id"], order=F.col("charttime"))
    return pivot_measures(stats, "stay_id", list(presets.LAB_ITEMS.values()), presets.LAB_STATS)


def lab_features(cohort: DataFrame, labevents: DataFrame, hours: float = 6.0) -> DataFrame:
    """One row per distinct cohort stay with its 128 lab summary columns."""
    stays = cohort_stays(cohort)
    block = lab_block(labevents, stays, hours)
    return stays.select(*KEYS).join(block, "stay_id", "left").select(*KEYS, *presets.lab_columns())


# ------------------------------------------------------------------------ body measures


def body_measures(chartevents: DataFrame, stays: DataFrame, hours: float = 24.0) -> DataFrame:
    """Earliest plausible height (cm) and weight (kg) per stay within ``hours`` of ICU admission.

    Ties at one chart time go to the item listed first in the dictionary, then the smaller value.
    """
    h_items = [i for i, _ in presets.HEIGHT_ITEMS]
    w_items = [i for i, _ in presets.WEIGHT_ITEMS]
    ev = chartevents.filter(F.col("itemid").isin(*(h_items + w_items))).select(
        "stay_id", "charttime", "itemid", nan_to_null("valuenum").alias("valuenum")
    )
    ev = ev.filter(F.col("valuenum").isNotNull())
    win = window_join(ev, stays.select("stay_id", "intime_ts"), "stay_id", "charttime", "intime_ts", hours)
    v = scale_by_item(F.col("itemid"), F.col("valuenum"), presets.HEIGHT_ITEMS + presets.WEIGHT_ITEMS)
    is_h = F.col("itemid").isin(*h_items)
    (hlo, hhi), (wlo, whi) = presets.HEIGHT_RANGE, presets.WEIGHT_RANGE
    plausible = F.when(is_h, (v > hlo) & (v < hhi)).otherwise((v > wlo) & (v < whi))
    rows = win.select(
        "stay_id", "charttime", is_h.alias("is_h"), item_priority(F.col("itemid"), h_items + w_items).alias("prio"), v.alias("v")
    ).filter(plausible)
    pick = F.struct("charttime", "prio", "v")
    agg = rows.groupBy("stay_id").agg(
        F.min(F.when(F.col("is_h"), pick)).alias("h"), F.min(F.when(~F.col("is_h"), pick)).alias("w")
    )
    return agg.select(
        "stay_id",
        F.col("h.v").alias("height_cm"),
        F.col("h.charttime").alias("height_at"),
        F.col("w.v").alias("weight_kg"),
        F.col("w.charttime").alias("weight_at"),
    )


def earliest_body_measure_table(cohort: DataFrame, chartevents: DataFrame, hours: float = 24.0) -> DataFrame:
    """Per cohort stay with at least one plausible measure: height and weight with their times."""
    stays = cohort_stays(cohort)
    m = body_measures(chartevents, stays, hours)
    return stays.select(*KEYS).join(m, "stay_id", "inner").select(*KEYS, "height_cm", "height_at", "weight_kg", "weight_at")


def bmi_table(cohort: DataFrame, chartevents: DataFrame, hours: float = 24.0) -> DataFrame:
    """Body-mass index per cohort stay that has both measures and a plausible index (closed range)."""
    m = earliest_body_measure_table(cohort, chartevents, hours)
    lo, hi = presets.BMI_RANGE
    bmi = body_mass_index(F.col("height_cm"), F.col("weight_kg"))
    return m.select(*KEYS, bmi.alias("bmi")).filter(F.col("bmi").between(lo, hi))


# -------------------------------------------------------------------------- demographics


def demographic_table(cohort: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Numeric gender and age at admission for every admission of the cohort."""
    adm = admissions.select("subject_id", "hadm_id", "admittime").join(
        cohort.select("hadm_id").distinct(), "hadm_id", "left_semi"
    )
    joined = adm.join(patients.select("subject_id", "gender", "anchor_age", "anchor_year"), "subject_id", "inner")
    return joined.select(
        "subject_id",
        "hadm_id",
        gender_numeric(F.col("gender")).alias("gender_numeric"),
        age_at(F.col("anchor_age"), F.col("anchor_year"), F.col("admittime")).cast("int").alias("age"),
    ).distinct()


# ----------------------------------------------------------------------------- diagnoses


def with_chapter(diagnoses: DataFrame, digits: int | None = None, all_c_neoplasms: bool = False) -> DataFrame:
    """Diagnosis rows with their simplified chapter."""
    return diagnoses.withColumn(
        "chapter", icd_chapter(F.col("icd_code"), F.col("icd_version"), digits=digits, all_c_neoplasms=all_c_neoplasms)
    )


def prior_admissions(stays: DataFrame, admissions: DataFrame, include_current: bool = True) -> DataFrame:
    """``(stay_id, prior_hadm_id)``: admissions of the patient that began before the ICU stay.

    An equi-join on ``subject_id`` with a ``<`` condition, each admission once. With
    ``include_current=False`` the stay's own admission is never counted (the leak-free setting).
    """
    adm = admissions.select("subject_id", F.col("hadm_id").alias("prior_hadm_id"), "admittime").distinct()
    joined = stays.select("subject_id", "hadm_id", "stay_id", "intime_ts").join(adm, "subject_id", "inner")
    cond = F.col("admittime") < F.col("intime_ts")
    if not include_current:
        cond = cond & (F.col("prior_hadm_id") != F.col("hadm_id"))
    return joined.filter(cond).select("stay_id", "prior_hadm_id").distinct()


def prior_diagnosis_table(
    cohort: DataFrame, admissions: DataFrame, diagnoses: DataFrame, include_current: bool = True
) -> DataFrame:
    """Diagnosis counts from each cohort stay's earlier admissions: total, per chapter, has-any flag."""
    stays = cohort_stays(cohort)
    prior = prior_admissions(stays, admissions, include_current)
    dx = with_chapter(diagnoses).select(F.col("hadm_id").alias("prior_hadm_id"), "chapter")
    rows = prior.join(dx, "prior_hadm_id", "inner")
    counts = rows.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("prev_dx_count_total"),
        *[F.count_if(F.col("chapter") == c).alias(f"prev_dx_{c}_count") for c in presets.CHAPTERS],
    )
    count_cols = ["prev_dx_count_total"] + [f"prev_dx_{c}_count" for c in presets.CHAPTERS]
    out = stays.select(*KEYS).join(counts, "stay_id", "left")
    return out.select(
        *KEYS,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols],
        (F.coalesce(F.col("prev_dx_count_total"), F.lit(0)) > 0).cast("int").alias("has_previous_admission_with_dx"),
    )


# ------------------------------------------------------------------------ feature matrix


def feature_matrix(
    cohort: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
    chartevents: DataFrame,
    labevents: DataFrame,
    diagnoses: DataFrame,
    include_current: bool = True,
) -> DataFrame:
    """The cohort with demographic, BMI, vital, lab and diagnosis-history columns, one row per cohort row."""
    demo = demographic_table(cohort, patients, admissions)
    stays = cohort_stays(cohort)
    bmi = bmi_table(cohort, chartevents).select("stay_id", "bmi")
    vit = vital_block(chartevents, stays)
    lab = lab_block(labevents, stays)
    dx = prior_diagnosis_table(cohort, admissions, diagnoses, include_current).drop("subject_id", "hadm_id")
    out = (
        cohort.select(*COHORT_COLUMNS)
        .join(demo, ["subject_id", "hadm_id"], "left")
        .join(bmi, "stay_id", "left")
        .join(vit, "stay_id", "left")
        .join(lab, "stay_id", "left")
        .join(dx, "stay_id", "left")
    )
    return out.select(*COHORT_COLUMNS, *presets.design_features())


def load_feature_matrix(spark: SparkSession, data_dir: str, include_current: bool = True) -> DataFrame:
    """The stay feature matrix as a lazy plan over the raw tables."""
    return feature_matrix(
        load_cohort(spark, data_dir),
        read_table(spark, data_dir, "patients"),
        read_table(spark, data_dir, "admissions"),
        read_table(spark, data_dir, "chartevents"),
        read_table(spark, data_dir, "labevents"),
        read_table(spark, data_dir, "diagnoses_icd"),
        include_current,
    )


# ----------------------------------------------------------------------------------- jobs


def vital_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-six-hour vital summaries per cohort stay (temperature items as in the published definitions)."""
    return vital_features(load_cohort(spark, data_dir), read_table(spark, data_dir, "chartevents"))


def hourly_vital_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort stay's first six ICU hours as gap-filled hourly vital signs."""
    return vital_sequences(load_cohort(spark, data_dir), read_table(spark, data_dir, "chartevents"))


def vital_window_features_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-six-hour vital summaries with temperature items read by their documented units."""
    return vital_features(load_cohort(spark, data_dir), read_table(spark, data_dir, "chartevents"), presets.CORRECTED)


def lab_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-six-hour lab summaries per cohort stay (16 labs x 8 statistics)."""
    return lab_features(load_cohort(spark, data_dir), read_readings(spark, data_dir, "labevents"))


def bmi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body-mass index per cohort stay from the earliest plausible height and weight in 24 hours."""
    return bmi_table(load_cohort(spark, data_dir), read_table(spark, data_dir, "chartevents"))


def earliest_body_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest plausible height and weight per cohort stay within 24 hours, in cm and kg."""
    return earliest_body_measure_table(load_cohort(spark, data_dir), read_table(spark, data_dir, "chartevents"))


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gender and age for every admission of the cohort."""
    return demographic_table(
        load_cohort(spark, data_dir), read_table(spark, data_dir, "patients"), read_table(spark, data_dir, "admissions")
    )


def diagnosis_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every billed diagnosis row with its simplified chapter."""
    return with_chapter(read_table(spark, data_dir, "diagnoses_icd"))


def diagnosis_chapters_three_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every billed diagnosis row with its chapter, reading undotted ICD-9 codes by their first three digits."""
    return with_chapter(read_table(spark, data_dir, "diagnoses_icd"), digits=3)


def prior_diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis-history counts per cohort stay, counting the stay's own admission."""
    return prior_diagnosis_table(
        load_cohort(spark, data_dir), read_table(spark, data_dir, "admissions"), read_table(spark, data_dir, "diagnoses_icd"), True
    )


def prior_diagnosis_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis-history counts per cohort stay from strictly earlier admissions only."""
    return prior_diagnosis_table(
        load_cohort(spark, data_dir), read_table(spark, data_dir, "admissions"), read_table(spark, data_dir, "diagnoses_icd"), False
    )


def stay_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assemble and write the stay feature matrix; returns the stored table."""
    path = write_parquet(load_feature_matrix(spark, data_dir), new_output_path(spark, "stay_feature_matrix", out_dir))
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- reference SQL


def _case_sql(col: str, mapping: dict, default: str = "NULL") -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {whens} ELSE {default} END"


def _cohort_stays_sql() -> str:
    from wardflow.plans.cohort import COHORT_SQL

    return f"SELECT DISTINCT subject_id, hadm_id, stay_id, intime_ts FROM ({COHORT_SQL})"


def _vital_readings_sql(fahrenheit_items: tuple[int, ...]) -> str:
    items = ", ".join(str(i) for i in sorted(presets.VITAL_ITEMS))
    f_items = ", ".join(str(i) for i in fahrenheit_items)
    return f"""
WITH s AS ({_cohort_stays_sql()}),
c AS (SELECT stay_id, charttime, itemid, CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS v
      FROM chartevents WHERE itemid IN ({items})),
r AS (SELECT c.stay_id, {_case_sql('c.itemid', presets.VITAL_ITEMS)} AS name,
             least(5, floor(epoch(c.charttime - s.intime_ts) / 3600)) AS hour,
             CASE WHEN c.itemid IN ({f_items}) THEN (c.v - 32) * 5 / 9 ELSE c.v END AS value
      FROM c JOIN s ON c.stay_id = s.stay_id
      WHERE c.charttime >= s.intime_ts AND c.charttime <= s.intime_ts + INTERVAL 6 HOUR)"""


def _vital_sql(fahrenheit_items: tuple[int, ...]) -> str:
    cols = []
    for n in presets.VITAL_NAMES:
        for s in presets.VITAL_STATS:
            cols.append(f"max(CASE WHEN g.name = '{n}' THEN g.{s} END) AS {n}_{s}")
    return f"""{_vital_readings_sql(fahrenheit_items)},
g AS (SELECT stay_id, name, avg(value) AS mean, min(value) AS min, max(value) AS max,
             stddev_samp(value) AS std, count(value) AS count FROM r GROUP BY stay_id, name)
SELECT s.subject_id, s.hadm_id, s.stay_id, {', '.join(cols)}
FROM s LEFT JOIN g ON s.stay_id = g.stay_id GROUP BY s.subject_id, s.hadm_id, s.stay_id
"""


HOURLY_VITAL_SEQUENCES_SQL = f"""{_vital_readings_sql(presets.PUBLISHED.fahrenheit_items)},
g AS (SELECT stay_id, name, hour, count(value) AS readings, avg(value) AS hour_mean FROM r GROUP BY stay_id, name, hour),
f AS (SELECT s.*, v.vital, h.hour, coalesce(g.readings, 0) AS readings, g.hour_mean
      FROM s CROSS JOIN unnest({presets.VITAL_NAMES}) v(vital) CROSS JOIN range(6) h(hour)
      LEFT JOIN g ON g.stay_id = s.stay_id AND g.name = v.vital AND g.hour = h.hour)
SELECT subject_id, hadm_id, stay_id, vital, CAST(hour AS INTEGER) AS hour, readings, hour_mean,
       last_value(hour_mean IGNORE NULLS) OVER (PARTITION BY stay_id, vital ORDER BY hour) AS filled_mean
FROM f
"""
VITAL_WINDOW_FEATURES_SQL = _vital_sql(presets.PUBLISHED.fahrenheit_items)
VITAL_WINDOW_FEATURES_CORRECTED_SQL = _vital_sql(presets.CORRECTED.fahrenheit_items)


def _lab_sql() -> str:
    items = ", ".join(str(i) for i in presets.LAB_ITEMS)
    cols = []
    for n in presets.LAB_ITEMS.values():
        for s in presets.LAB_STATS:
            cols.append(f"max(CASE WHEN g.name = '{n}' THEN g.{s} END) AS {n}_{s}")
    return f"""
WITH s AS ({_cohort_stays_sql()}),
c AS (SELECT hadm_id, charttime, itemid, CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS v
      FROM labevents WHERE itemid IN ({items})),
r AS (SELECT s.stay_id, c.charttime, {_case_sql('c.itemid', presets.LAB_ITEMS)} AS name, c.v AS value
      FROM c JOIN s ON c.hadm_id = s.hadm_id
      WHERE c.charttime >= s.intime_ts AND c.charttime <= s.intime_ts + INTERVAL 6 HOUR),
g AS (SELECT stay_id, name, avg(value) AS mean, min(value) AS min, max(value) AS max,
             stddev_samp(value) AS std, count(value) AS count,
             first(value ORDER BY charttime, value) FILTER (WHERE value IS NOT NULL) AS first,
             last(value ORDER BY charttime, value) FILTER (WHERE value IS NOT NULL) AS last
      FROM r GROUP BY stay_id, name),
g2 AS (SELECT *, last - first AS delta FROM g)
SELECT s.subject_id, s.hadm_id, s.stay_id, {', '.join(cols).replace('g.', 'g2.')}
FROM s LEFT JOIN g2 ON s.stay_id = g2.stay_id GROUP BY s.subject_id, s.hadm_id, s.stay_id
"""


LAB_WINDOW_FEATURES_SQL = _lab_sql()


def _body_sql() -> str:
    h_items = [i for i, _ in presets.HEIGHT_ITEMS]
    w_items = [i for i, _ in presets.WEIGHT_ITEMS]
    all_items = h_items + w_items
    prio = " ".join(f"WHEN {i} THEN {p}" for p, i in enumerate(all_items))
    scale = " ".join(f"WHEN {i} THEN c.v * {f}" for i, f in presets.HEIGHT_ITEMS + presets.WEIGHT_ITEMS)
    (hlo, hhi), (wlo, whi) = presets.HEIGHT_RANGE, presets.WEIGHT_RANGE
    return f"""
WITH s AS ({_cohort_stays_sql()}),
c AS (SELECT stay_id, charttime, itemid, CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS v
      FROM chartevents WHERE itemid IN ({', '.join(map(str, all_items))})),
r AS (SELECT c.stay_id, c.charttime, c.itemid IN ({', '.join(map(str, h_items))}) AS is_h,
             CASE c.itemid {prio} END AS prio, CAST(CASE c.itemid {scale} END AS DOUBLE) AS val
      FROM c JOIN s ON c.stay_id = s.stay_id
      WHERE c.v IS NOT NULL AND c.charttime >= s.intime_ts AND c.charttime <= s.intime_ts + INTERVAL 24 HOUR),
k AS (SELECT * FROM r WHERE (is_h AND val > {hlo} AND val < {hhi}) OR (NOT is_h AND val > {wlo} AND val < {whi})),
m AS (SELECT stay_id,
        first(val ORDER BY charttime, prio, val) FILTER (WHERE is_h) AS height_cm,
        first(charttime ORDER BY charttime, prio, val) FILTER (WHERE is_h) AS height_at,
        first(val ORDER BY charttime, prio, val) FILTER (WHERE NOT is_h) AS weight_kg,
        first(charttime ORDER BY charttime, prio, val) FILTER (WHERE NOT is_h) AS weight_at
      FROM k GROUP BY stay_id)
SELECT s.subject_id, s.hadm_id, s.stay_id, m.height_cm, m.height_at, m.weight_kg, m.weight_at
FROM s JOIN m ON s.stay_id = m.stay_id
"""


EARLIEST_BODY_MEASURES_SQL = _body_sql()

BMI_FEATURES_SQL = f"""
SELECT subject_id, hadm_id, stay_id, bmi FROM (
  SELECT subject_id, hadm_id, stay_id,
         CASE WHEN height_cm > 0 AND weight_kg > 0 THEN weight_kg / ((height_cm / 100.0) * (height_cm / 100.0)) END AS bmi
  FROM ({EARLIEST_BODY_MEASURES_SQL}))
WHERE bmi BETWEEN {presets.BMI_RANGE[0]} AND {presets.BMI_RANGE[1]}
"""


def _demographic_sql() -> str:
    from wardflow.plans.cohort import COHORT_SQL

    return f"""
SELECT DISTINCT a.subject_id, a.hadm_id,
  CASE WHEN p.gender = 'M' THEN 1 WHEN p.gender = 'F' THEN 0 END AS gender_numeric,
  CAST(CASE WHEN p.anchor_age + year(a.admittime) - p.anchor_year > 89 THEN 90
       ELSE p.anchor_age + year(a.admittime) - p.anchor_year END AS INTEGER) AS age
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
WHERE a.hadm_id IN (SELECT hadm_id FROM ({COHORT_SQL}))
"""


DEMOGRAPHIC_FEATURES_SQL = _demographic_sql()


def chapter_sql(code: str = "icd_code", version: str = "icd_version") -> str:
    """SQL CASE expression for the simplified chapter (same rules as ``icd_chapter``)."""
    up = f"upper({code})"
    n = f"TRY_CAST(NULLIF(regexp_extract({up}, '^(\\d+)', 1), '') AS DECIMAL(38,0))"
    icd9 = " ".join(f"WHEN {n} BETWEEN {lo} AND {hi} THEN '{name}'" for lo, hi, name in presets.ICD9_RANGES)
    icd10 = " ".join(f"WHEN substr({up}, 1, 1) = '{l}' THEN '{name}'" for l, name in presets.ICD10_LETTERS)
    return f"""CASE WHEN {version} IS NULL OR {version} NOT IN (9, 10) THEN 'unknown_version'
  WHEN {code} IS NULL THEN 'unknown'
  WHEN {version} = 9 THEN (CASE WHEN regexp_matches({up}, '[VE]') THEN 'other_icd9' WHEN {n} IS NULL THEN 'other_icd9'
       {icd9} ELSE 'other_icd9' END)
  ELSE (CASE WHEN substr({up}, 1, 1) IN ('C', 'D') AND substr({up}, 2, 1) IN ('0', '1', '2', '3', '4') THEN 'neoplasms'
       {icd10} ELSE 'other_icd10' END) END"""


DIAGNOSIS_CHAPTERS_SQL = f"SELECT subject_id, hadm_id, seq_num, icd_code, icd_version, {chapter_sql()} AS chapter FROM diagnoses_icd"


def _prior_sql(include_current: bool) -> str:
    own = "" if include_current else " AND a.hadm_id <> s.hadm_id"
    counts = ", ".join(f"count(*) FILTER (WHERE d.chapter = '{c}') AS prev_dx_{c}_count" for c in presets.CHAPTERS)
    outs = ", ".join(f"coalesce(k.prev_dx_{c}_count, 0) AS prev_dx_{c}_count" for c in presets.CHAPTERS)
    return f"""
WITH s AS ({_cohort_stays_sql()}),
a AS (SELECT DISTINCT subject_id, hadm_id, admittime FROM admissions),
p AS (SELECT DISTINCT s.stay_id, a.hadm_id AS prior_hadm_id FROM s JOIN a ON s.subject_id = a.subject_id
      WHERE a.admittime < s.intime_ts{own}),
d AS (SELECT hadm_id, {chapter_sql()} AS chapter FROM diagnoses_icd),
k AS (SELECT p.stay_id, count(*) AS prev_dx_count_total, {counts}
      FROM p JOIN d ON d.hadm_id = p.prior_hadm_id GROUP BY p.stay_id)
SELECT s.subject_id, s.hadm_id, s.stay_id, coalesce(k.prev_dx_count_total, 0) AS prev_dx_count_total, {outs},
       CAST(coalesce(k.prev_dx_count_total, 0) > 0 AS INTEGER) AS has_previous_admission_with_dx
FROM s LEFT JOIN k ON s.stay_id = k.stay_id
"""


PRIOR_DIAGNOSIS_FEATURES_SQL = _prior_sql(True)
PRIOR_DIAGNOSIS_FEATURES_LEAK_FREE_SQL = _prior_sql(False)
