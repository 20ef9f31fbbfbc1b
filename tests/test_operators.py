"""Distributed operators against brute-force versions on small hand-built rows, odd rows included."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardflow.operators.neighbours import nearest_neighbours
from wardflow.operators.prep import fit_statistics
from wardflow.operators.quantiles import exact_quantiles
from wardflow.operators.ranking import running_totals
from wardflow.operators.sampling import smote, split_quotas, stratified_folds, stratified_split
from wardflow.operators.stats import chi_square_upper, student_t_two_sided

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.fixture(scope="module")
def grouped(spark):
    rng = np.random.default_rng(11)
    rows = [("wide", float(v)) for v in rng.normal(size=500)]
    rows += [("ties", float(v)) for v in rng.integers(0, 4, size=200)]
    rows += [("one", 7.5), ("nulls", None), ("nulls", None), ("mixed", None), ("mixed", 2.0), ("mixed", -1.0)]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("buckets", [64, 8])
def test_exact_quantiles_match_numpy(grouped, buckets):
    got = exact_quantiles(grouped, ["g"], "v", PROBS, buckets).toPandas()
    data = grouped.toPandas()
    assert len(got) == data["g"].nunique() * len(PROBS)
    for (g, p), value in got.set_index(["g", "p"])["value"].items():
        vals = data.loc[data["g"] == g, "v"].dropna().to_numpy()
        if len(vals) == 0:
            assert value is None or math.isnan(value)
        else:
            assert value == pytest.approx(float(np.percentile(vals, p * 100)), abs=1e-12)


def test_quantiles_of_a_group_without_a_key(spark):
    rows = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", 5.0)], "g string, v double")
    got = exact_quantiles(rows, ["g"], "v", [0.5]).collect()
    assert {(r.g, r.p, r.value) for r in got} == {(None, 0.5, 1.5), ("a", 0.5, 5.0)}


def test_fitted_statistics_match_numpy(spark):
    rng = np.random.default_rng(4)
    columns = {"normal": rng.normal(size=301), "two": np.array([3.0, 8.0]), "constant": np.full(9, 2.5), "rare": np.repeat([0.0, 1.0], [999, 1])}
    rows = [(f, float(v)) for f, values in columns.items() for v in values]
    rows += [(f, None) for f in [*columns, "empty"] for _ in range(5)]
    got = {r.feature: r for r in fit_statistics(spark.createDataFrame(rows, "feature string, value double")).collect()}
    assert got.keys() == columns.keys()
    for f, values in columns.items():
        low, high = np.percentile(values, [1, 99])
        clipped = np.clip(values, low, high) if low < high else values
        filled = np.concatenate([clipped, np.full(5, np.median(clipped))])
        want = (len(values), low, high, low < high, np.median(clipped), filled.mean(), filled.std())
        assert tuple(got[f])[1:] == pytest.approx(want, abs=1e-12)


@pytest.mark.parametrize("block", [1024, 8])
def test_nearest_neighbours_match_brute_force(spark, block):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(120, 3))
    pts[10] = pts[11]  # a repeated point: distance 0 counts as a neighbour
    pts[20:24] = pts[20]  # several points at the same place, so ties are broken by id
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "id long, x array<double>")
    got = nearest_neighbours(df, "id", "x", k=5, seed=1, max_pivots=7, block=block).toPandas()
    for i in range(len(pts)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(len(pts)) if j != i)[:5]
        mine = got[got["id"] == i].sort_values("rank")
        assert list(mine["neighbour_id"]) == [j for _, j in order]
        np.testing.assert_allclose(mine["distance"], [x for x, _ in order], atol=1e-9)


def test_stratified_split_sizes_and_repeatability(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id long, y int")
    a = stratified_split(df, "id", "y", seed=42).toPandas()
    b = stratified_split(df, "id", "y", seed=42).toPandas()
    assert a.sort_values("id").equals(b.sort_values("id"))
    assert len(a) == 1000 and a["id"].is_unique
    quotas = split_quotas({0: int((a["y"] == 0).sum()), 1: int((a["y"] == 1).sum())})
    for c, (test, val, train) in quotas.items():
        sizes = a[a["y"] == c]["split"].value_counts()
        assert (sizes.get("test", 0), sizes.get("validation", 0), sizes.get("train", 0)) == (test, val, train)
    other = stratified_split(df, "id", "y", seed=7).toPandas()
    assert not other.sort_values("id")["split"].equals(a.sort_values("id")["split"])


def test_stratified_folds_are_balanced(spark):
    df = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(203)], "id long, y int")
    got = stratified_folds(df, "id", "y", 5, 42).toPandas()
    for _, part in got.groupby("y"):
        sizes = part["fold"].value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


def test_smote_rows_lie_between_a_point_and_one_of_its_neighbours(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(40, 2))
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "id long, x array<double>")
    got = smote(df, "id", "x", "y", deficit=97, minority=1, k=5, seed=42).toPandas()
    knn = nearest_neighbours(df, "id", "x", k=5, seed=42).toPandas()
    assert len(got) == 97 and sorted(got["sample_id"]) == list(range(-97, 0))
    for r in got.itertuples():
        assert r.neighbour_id in set(knn[knn["id"] == r.base_id]["neighbour_id"])
        x, y, s = pts[r.base_id], pts[r.neighbour_id], np.array(r.x)
        u = (s - x) @ (y - x) / ((y - x) @ (y - x))
        assert 0 <= u < 1
        np.testing.assert_allclose(s, x + u * (y - x), atol=1e-9)


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 400), "o": rng.permutation(400), "v": rng.integers(-5, 6, 400)})
    df = spark.createDataFrame(pdf)
    got = running_totals(df, ["g"], [F.col("o")], {"run": F.col("v")}, (F.col("o") / 37).cast("int")).toPandas()
    want = pdf.sort_values("o").assign(run=lambda d: d.groupby("g")["v"].cumsum())
    merged = got.merge(want, on=["g", "o", "v"], suffixes=("", "_want"))
    assert len(merged) == 400 and (merged["run"] == merged["run_want"]).all()


def _t_two_sided(t, dof, steps=200_000):
    """Brute-force two-sided tail of Student's t by the midpoint rule on the density."""
    c = math.gamma((dof + 1) / 2) / (math.sqrt(dof * math.pi) * math.gamma(dof / 2))
    xs = np.linspace(0, abs(t), steps + 1)
    mid = (xs[:-1] + xs[1:]) / 2
    inner = (c * (1 + mid**2 / dof) ** (-(dof + 1) / 2)).sum() * (abs(t) / steps)
    return 1 - 2 * inner


def test_p_values_match_integrated_densities(spark):
    df = spark.createDataFrame([(2.0, 10.0, 3.84, 1.0), (0.5, 3.5, 7.0, 3.0), (-3.1, 25.0, 0.2, 2.0)], "t double, dof double, x double, k double")
    got = df.select(student_t_two_sided(F.col("t"), F.col("dof")).alias("p"), chi_square_upper(F.col("x"), F.col("k")).alias("q")).collect()
    for (t, dof, x, k), r in zip([(2.0, 10.0, 3.84, 1.0), (0.5, 3.5, 7.0, 3.0), (-3.1, 25.0, 0.2, 2.0)], got):
        assert r["p"] == pytest.approx(_t_two_sided(t, dof), abs=1e-7)
        if k == 2.0:
            assert r["q"] == pytest.approx(math.exp(-x / 2), abs=1e-12)
        elif k == 1.0:
            assert r["q"] == pytest.approx(math.erfc(math.sqrt(x / 2)), abs=1e-12)
        else:
            # Three degrees of freedom: Q = erfc(sqrt(x/2)) + sqrt(2x/pi) exp(-x/2).
            assert r["q"] == pytest.approx(math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2), abs=1e-12)
