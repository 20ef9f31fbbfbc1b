"""Hand-written boundary rows for the column functions, joins and per-stay summaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.functions.codes import gender_numeric, icd9_chapter, icd10_chapter, icd_chapter
from wardflow.functions.times import age_at, parse_stay_time
from wardflow.operators.ranking import first_per_key
from wardflow.operators.summaries import measure_stats, pivot_measures
from wardflow.operators.windows import window_join
from wardflow.plans.cohort import select_cohort
from wardflow.plans.features import body_measures, vital_readings


def test_stay_time_parsing(spark):
    rows = [("2150-01-02 03:04:05",), ("2150-1-2 3:4:5",), (" 2150-01-02 03:04:05",), ("2150-01-02",), ("N/A",), ("2150-02-30 00:00:00",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_stay_time(F.col("s"))).collect()]
    assert got[0] == dt.datetime(2150, 1, 2, 3, 4, 5) and got[1] == got[0]
    assert got[2:] == [None] * 5


def test_six_hour_boundary_and_first_stay(spark):
    stays = spark.createDataFrame(
        [
            (1, 10, 100, "a", "a", "2150-01-01 00:00:00", "2150-01-01 06:00:00", 0.25),
            (2, 20, 200, "a", "a", "2150-01-01 00:00:00", "2150-01-01 05:59:59", 0.2),
            (3, 30, 300, "a", "a", "2150-01-01 00:00:00", None, None),
            (4, 40, 400, "a", "a", "2150-01-01 00:00:00", "2150-01-02", 1.0),
            # patient 5: a short first stay removes the patient even though the second is long
            (5, 50, 500, "a", "a", "2150-01-01 00:00:00", "2150-01-01 02:00:00", 0.1),
            (5, 51, 501, "a", "a", "2150-02-01 00:00:00", "2150-02-03 00:00:00", 2.0),
        ],
        "subject_id bigint, hadm_id bigint, stay_id bigint, first_careunit string, last_careunit string, intime string, outtime string, los double",
    )
    labels = spark.createDataFrame([], "subject_id bigint, hadm_id bigint, stay_id bigint, deathtime timestamp_ntz")
    out = select_cohort(stays, labels).collect()
    assert [(r.stay_id, r.los_hours, r.mortality) for r in out] == [(100, 6.0, 0)]


def test_first_per_key_whole_row_or_per_column(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, 48.0)], "k int, o int, v double")
    whole = first_per_key(df, "k", [F.col("o")]).collect()[0]
    per_col = first_per_key(df, "k", [F.col("o")], coalesce_nulls=True).collect()[0]
    assert whole.v is None and per_col.v == 48.0 and per_col.o == 1


@pytest.mark.parametrize(
    "code,expected",
    [("401", "circulatory"), ("401.9", "circulatory"), ("4019", "other_icd9"), ("0389", "nervous_sensory"), ("v30", "other_icd9"), ("285", "other_icd9")],
)
def test_icd9(spark, code, expected):
    assert spark.range(1).select(icd9_chapter(F.lit(code))).first()[0] == expected


@pytest.mark.parametrize(
    "code,expected",
    [("C34", "neoplasms"), ("C50", "other_icd10"), ("D49", "neoplasms"), ("D50", "other_icd10"), ("C", "other_icd10"), ("t81", "injury_poisoning"), ("Z99", "other_icd10")],
)
def test_icd10(spark, code, expected):
    assert spark.range(1).select(icd10_chapter(F.lit(code))).first()[0] == expected


def test_chapter_versions_and_gender_and_age(spark):
    df = spark.createDataFrame([(None, 9), ("I10", 11), ("I10", None), ("I10", 10)], "c string, v int")
    assert [r[0] for r in df.select(icd_chapter(F.col("c"), F.col("v"))).collect()] == ["unknown", "unknown_version", "unknown_version", "circulatory"]
    g = spark.createDataFrame([("M",), ("F",), ("U",), ("m",), (" F",), (None,)], "g string")
    assert [r[0] for r in g.select(gender_numeric(F.col("g"))).collect()] == [1, 0, None, None, None, None]
    a = spark.createDataFrame([(89,), (90,), (97,)], "a int").select(
        age_at(F.col("a"), F.lit(2150), F.lit(dt.datetime(2150, 5, 1)).cast("timestamp_ntz"))
    )
    assert [r[0] for r in a.collect()] == [89, 90, 90]


def test_window_join_is_inclusive(spark):
    anchors = spark.createDataFrame([(1, dt.datetime(2150, 1, 1))], "stay_id bigint, intime_ts timestamp_ntz")
    t0 = dt.datetime(2150, 1, 1)
    times = [t0 - dt.timedelta(seconds=1), t0, t0 + dt.timedelta(hours=6), t0 + dt.timedelta(hours=6, seconds=1)]
    ev = spark.createDataFrame([(1, t) for t in times], "stay_id bigint, charttime timestamp_ntz")
    got = sorted(r.charttime for r in window_join(ev, anchors, "stay_id", "charttime", "intime_ts", 6).collect())
    assert got == times[1:3]


def test_units_and_temperature_presets(spark):
    from wardflow import presets

    t0 = dt.datetime(2150, 1, 1)
    stays = spark.createDataFrame([(1, t0)], "stay_id bigint, intime_ts timestamp_ntz")
    ev = spark.createDataFrame(
        [(1, t0, 223762, 98.6), (1, t0, 223761, 98.6)],
        "stay_id bigint, charttime timestamp_ntz, itemid int, valuenum double",
    )
    published = sorted(r.value for r in vital_readings(ev, stays).collect())
    corrected = sorted(r.value for r in vital_readings(ev, stays, presets.CORRECTED).collect())
    assert published[0] == pytest.approx(37.0) and published[1] == 98.6
    assert corrected == published
    body = spark.createDataFrame(
        [(1, t0, 226707, 70.0), (1, t0, 226531, 100.0)], "stay_id bigint, charttime timestamp_ntz, itemid int, valuenum double"
    )
    r = body_measures(body, stays).first()
    assert r.height_cm == pytest.approx(177.8) and r.weight_kg == pytest.approx(45.3592)


def test_plausibility_bounds_and_retry_on_implausible_height(spark):
    t0 = dt.datetime(2150, 1, 1)
    stays = spark.createDataFrame([(1, t0)], "stay_id bigint, intime_ts timestamp_ntz")
    body = spark.createDataFrame(
        [
            (1, t0, 226730, 50.0), (1, t0, 226730, 30.0), (1, t0 + dt.timedelta(hours=1), 226730, 180.0),
            (1, t0, 226512, 20.0), (1, t0, 226512, 300.0), (1, t0 + dt.timedelta(hours=2), 226512, 81.0),
        ],
        "stay_id bigint, charttime timestamp_ntz, itemid int, valuenum double",
    )
    r = body_measures(body, stays).first()
    assert (r.height_cm, r.weight_kg) == (180.0, 81.0)
    assert 81.0 / 1.8**2 == pytest.approx(25.0)


def test_summary_null_semantics_and_first_last(spark):
    t0 = dt.datetime(2150, 1, 1)
    rows = [(1, "a", t0, 5.0), (2, "a", t0, None)]
    rows += [(3, "a", t0 + dt.timedelta(minutes=i), v) for i, v in enumerate([None, 5.0, 7.0, None])]
    df = spark.createDataFrame(rows, "stay_id bigint, name string, charttime timestamp_ntz, value double")
    stats = measure_stats(df, ["stay_id"], order=F.col("charttime"))
    wide = {r.stay_id: r for r in pivot_measures(stats, "stay_id", ["a", "b"], ["mean", "std", "count", "first", "last", "delta"]).collect()}
    assert wide[1].a_std is None and wide[1].a_count == 1 and wide[1].a_delta == 0
    assert wide[2].a_count == 0 and wide[2].a_mean is None
    assert wide[1].b_count is None
    assert (wide[3].a_first, wide[3].a_last, wide[3].a_delta) == (5.0, 7.0, 2.0)


def test_stay_time_rejects_a_line_break_at_the_end(spark):
    from wardflow.functions.times import parse_stay_time

    df = spark.createDataFrame([("2150-01-02 03:04:05",), ("2150-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_stay_time("t")).collect()] == [False, True]


def test_three_digit_chapters(spark):
    from wardflow.plans.features import with_chapter

    codes = ["4019", "401.9", "0389", "99591", "25000", "630", " 4019", "V4581", None]
    df = spark.createDataFrame([(c, 9) for c in codes], "icd_code string, icd_version int")
    expected = ["circulatory", "circulatory", "infectious_parasitic", "injury_poisoning", "endocrine_metabolic", "other_icd9", "other_icd9", "other_icd9", "unknown"]
    assert [r.chapter for r in with_chapter(df, digits=3).collect()] == expected


def test_only_a_missing_epoch_log_is_empty(spark, tmp_path):
    from wardflow.streaming.epochs import EpochLog

    assert EpochLog(spark, str(tmp_path / "none"), "a int").read().count() == 0
    EpochLog(spark, str(tmp_path / "log"), "a int").write(spark.range(1).withColumnRenamed("id", "a"), 0)
    (tmp_path / "log" / "commits" / "part-0.parquet").write_bytes(b"not a table")  # deliberately corrupt
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        EpochLog(spark, str(tmp_path / "log"), "a int").read().count()
