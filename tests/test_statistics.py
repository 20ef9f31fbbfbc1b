"""Descriptive statistics, prepared tables and explanations against numpy and pandas on small made-up rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardflow.operators import prep, stats
from wardflow.operators.sampling import class_weights
from wardflow.plans import design, features
from wardflow.sources.tables import write_parquet

FEATURES = ["size", "flag", "kind", "flat", "none"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(12)
    n = 150
    t = pd.DataFrame({"stay_id": np.arange(n), "mortality": (rng.random(n) < 0.3).astype(int)})
    t["size"] = (rng.normal(size=n) + t.mortality).round(2)
    t["flag"] = (rng.random(n) < 0.4 + 0.3 * t.mortality).astype(float)
    t["kind"] = rng.integers(1, 4, n).astype(float)
    t["flat"], t["none"] = 7.0, np.nan
    t.loc[:8, "size"], t.loc[5:20, "flag"] = np.nan, np.nan
    return t


@pytest.fixture(scope="module")
def wide(spark, table):
    rows = [[None if isinstance(v, float) and math.isnan(v) else v for v in r] for r in table.astype(object).values.tolist()]
    return spark.createDataFrame(rows, "stay_id long, mortality int, " + ", ".join(f"`{f}` double" for f in FEATURES)).cache()


@pytest.fixture(scope="module")
def long(wide):
    return stats.to_long(wide, FEATURES, "mortality").cache()


def by_feature(frame):
    return {r.feature: r for r in frame.collect()}


def test_welch_statistic(long, table):
    r = by_feature(stats.welch_from_moments(stats.group_moments(long)))
    a, b = (table.loc[table.mortality == g, "size"].dropna() for g in (0, 1))
    u, v = a.var() / len(a), b.var() / len(b)
    expected = [(a.mean() - b.mean()) / math.sqrt(u + v), (u + v) ** 2 / (u**2 / (len(a) - 1) + v**2 / (len(b) - 1))]
    np.testing.assert_allclose([r["size"].t_statistic, r["size"].df], expected)
    assert r["flat"].t_statistic is None and r["none"].p_value is None


def test_chi_square_statistic(long, table):
    r = by_feature(stats.chi_square(long))
    seen = pd.crosstab(table.flag.fillna(-1), table.mortality).to_numpy()
    wanted = seen.sum(axis=1, keepdims=True) * seen.sum(axis=0) / seen.sum()
    assert r["flag"].dof == 2 and r["flag"].statistic == pytest.approx(((seen - wanted) ** 2 / wanted).sum())
    assert set(r) == {"flag", "flat"} and r["flat"].statistic is None


def test_histogram(long, table):
    x = table["size"].dropna()
    kept = x[x.between(*np.percentile(x, [1, 99]))]
    edges = np.histogram_bin_edges(kept, "auto")
    rows = [r for r in stats.histogram(long).collect() if r.feature == "size"]
    for g in (0, 1):
        own = sorted((r for r in rows if r.mortality == g), key=lambda r: r.bin)
        assert [r["count"] for r in own] == np.histogram(kept[table.mortality == g], edges)[0].tolist()
        np.testing.assert_allclose([r.bin_lo for r in own] + [own[-1].bin_hi], edges)


def test_density(long, table):
    x = table["size"].dropna()
    kept = x[x.between(*np.percentile(x, [1, 99]))]
    grid = np.linspace(kept.min(), kept.max(), 50)
    own = kept[table.mortality == 1]
    h = own.std() * len(own) ** -0.2
    expected = np.exp(-(((grid[:, None] - own.to_numpy()) / h) ** 2) / 2).sum(axis=1) / (len(own) * h * math.sqrt(2 * math.pi))
    rows = stats.density_curves(long, points=50).filter("feature = 'size' and mortality = 1").orderBy("point").collect()
    np.testing.assert_allclose([r.density for r in rows], expected, rtol=1e-9)


def test_box(long, table):
    r = next(r for r in stats.box_stats(long).collect() if r.feature == "size" and r.mortality == 0)
    x = table.loc[table.mortality == 0, "size"].dropna()
    q1, median, q3 = np.percentile(x, [25, 50, 75])
    inside = x[x.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    np.testing.assert_allclose([r.n, r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi], [len(x), q1, median, q3, inside.min(), inside.max()])


def test_missing_and_empty_features(long, table):
    rows = prep.missingness(long, 3).orderBy("rank").collect()
    gone = table[FEATURES].isna().sum()
    assert [(r.feature, r.nulls, r.total_nulls) for r in rows] == [(f, gone[f], gone.sum()) for f in ("none", "flag", "size")]
    assert rows[1].share == pytest.approx(16 / 150)
    assert [r.feature for r in prep.empty_features(long).collect()] == ["none"]


def test_class_weights(wide, table):
    n = table.mortality.value_counts()
    assert {r.mortality: r.weight for r in class_weights(wide, "mortality").collect()} == pytest.approx({c: 150 / (2 * n[c]) for c in (0, 1)})


def test_standardised_features(wide, long, table, monkeypatch):
    monkeypatch.setattr(design.presets, "design_features", lambda: FEATURES)
    scaler = design.Standardiser.fit(long)
    assert scaler.features == FEATURES[:-1]
    got = scaler.transform(wide, ["stay_id"]).toPandas().sort_values("stay_id")
    for f in ("size", "kind"):
        x = table[f].clip(*np.nanpercentile(table[f], [1, 99]))
        x = x.fillna(x.median())
        np.testing.assert_allclose(got[f], (x - x.mean()) / x.std(ddof=0), atol=1e-9)
    assert (got["flat"] == 0).all()


def test_splits_are_read_back_by_name(spark, wide, tmp_path):
    parts = wide.withColumn("split", F.when(F.col("stay_id") < 100, "train").otherwise("test"))
    path = write_parquet(parts, str(tmp_path / "splits"), partition_by=["split"])
    assert [design.load_split(spark, path, s).count() for s in ("train", "test", "validation")] == [100, 50, 0]


def test_feature_matrix_has_every_block(spark, small_dir):
    """Each block's own query gives the same values as the matrix; stays without a row in a block have nulls there."""
    matrix = features.load_feature_matrix(spark, small_dir).toPandas().set_index("stay_id")
    for job, columns in (
        (features.bmi_features, ["bmi"]),
        (features.vital_window_features, ["heart_rate_mean", "spo2_count"]),
        (features.prior_diagnosis_features, ["prev_dx_count_total"]),
    ):
        block = job(spark, small_dir).toPandas().set_index("stay_id")[columns].astype(float)
        pd.testing.assert_frame_equal(matrix[columns].astype(float), block.reindex(matrix.index), check_names=False)
