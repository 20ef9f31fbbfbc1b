"""Comparisons of models, column roles and oversampling inside folds against plain numpy. All rows are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.operators.metrics import paired_auc_differences
from wardflow.operators import sampling
from wardflow.operators.neighbours import nearest_neighbours
from wardflow.operators.sampling import smote_inside_folds
from wardflow.plans.design import column_roles, feature_roles


def placements(scores, labels):
    dead, alive = scores[labels == 1], scores[labels == 0]
    win = (dead[:, None] > alive).astype(float) + (dead[:, None] == alive) / 2
    return win.mean(axis=1), win.mean(axis=0)


def test_auc_differences_equal_the_sum_over_all_pairs(spark):
    rng = np.random.default_rng(4)
    y = rng.integers(0, 2, 80)
    scores = {"m": (y + rng.normal(size=80)).round(1), "n": rng.random(80).round(1), "o": y * 0.5}
    common = {"m": range(80), "n": range(10, 80), "o": range(5, 60)}
    rows = [(i, name, int(y[i]), float(scores[name][i])) for name, ids in common.items() for i in ids]
    rows += [(1000, "p", 1, 0.5), (1001, "p", 0, 0.2)]  # nothing in common with the others
    found = paired_auc_differences(spark.createDataFrame(rows, "stay_id long, model string, label int, score double"), "stay_id").collect()
    assert sorted((r.model_a, r.model_b) for r in found) == [("m", "n"), ("m", "o"), ("n", "o")]
    for r in found:
        ids = np.array(sorted(set(common[r.model_a]) & set(common[r.model_b])))
        (a1, b1), (a2, b2) = (placements(scores[m][ids], y[ids]) for m in (r.model_a, r.model_b))
        v = np.var(a1 - a2, ddof=1) / len(a1) + np.var(b1 - b2, ddof=1) / len(b1)
        z = (a1.mean() - a2.mean()) / math.sqrt(v)
        assert (r.stays, r.deaths) == (len(ids), y[ids].sum())
        np.testing.assert_allclose([r.auc_a, r.auc_b, r.difference, r.z, r.p_value], [a1.mean(), a2.mean(), a1.mean() - a2.mean(), z, math.erfc(abs(z) / 2**0.5)], rtol=1e-9)


def test_auc_differences_without_a_verdict(spark):
    """One class only, one death only, and equal models."""
    rows = [(i, m, 0, i / 10) for i in range(4) for m in "ab"] + [(i, m, int(i == 9), i / 10 * (m == "c")) for i in range(5, 10) for m in "cd"]
    rows += [(i, m, i % 2, i / 30) for i in range(20, 26) for m in "ef"]
    found = {r.model_a: r for r in paired_auc_differences(spark.createDataFrame(rows, "stay_id long, model string, label int, score double"), "stay_id").collect()}
    assert (found["a"].auc_a, found["a"].difference, found["a"].z) == (None, None, None)
    assert (found["c"].auc_a, found["c"].auc_b, found["c"].z) == (1.0, 0.5, None)
    assert (found["e"].difference, found["e"].z, found["e"].p_value) == (0.0, None, None)


def test_column_roles(spark):
    wide = spark.createDataFrame([(1, 2.0, "x", None, 1), (2, float("nan"), None, None, 0)], "stay_id long, bmi double, unit string, age int, mortality int")
    assert {tuple(r) for r in feature_roles(wide).collect()} == {
        ("stay_id", "excluded", 2), ("bmi", "feature", 1), ("unit", "not_numeric", 1), ("age", "feature", 0), ("mortality", "label", 2),
    }
    with pytest.raises(ValueError, match="no outcome column"):
        column_roles(wide.drop("mortality"))
    with pytest.raises(ValueError, match="no column can be a feature"):
        column_roles(wide.select("stay_id", "unit", "mortality"))


def test_synthetic_rows_keep_out_of_the_held_out_fold(spark):
    """The neighbours crowd in fold 0, so that leaving it out takes most of them, and the search has to reach further."""
    rng = np.random.default_rng(6)
    x = np.vstack([rng.normal(0, 0.1, (40, 3)), rng.normal(3, 1, (8, 3))])
    folds = [[0] if i < 39 else [0, 1] if i == 39 else [1 + i % 2] for i in range(48)]
    points = spark.createDataFrame([(i, [*map(float, v)], f) for i, (v, f) in enumerate(zip(x, folds))], "stay_id long, x array<double>, folds array<int>").cache()
    made = smote_inside_folds(points, "stay_id", "x", "label", {0: 60, 1: 30}, 1).collect()
    assert [sum(r.only == f for r in made) for f in (0, 1)] == [60, 30]
    for fold in (0, 1):
        free = points.filter(F.size(F.array_remove("folds", fold)) > 0)
        near = {(r.stay_id, r.neighbour_id) for r in nearest_neighbours(free.select("stay_id", "x"), "stay_id", "x", 5).collect()}
        assert {(r.base_id, r.neighbour_id) for r in made if r.only == fold} <= near


def test_one_search_serves_all_folds(spark, monkeypatch):
    """Among 1,500 points, some have eight of their twelve nearest in one fold."""
    rng, searches = np.random.default_rng(7), []
    points = spark.createDataFrame([(i, [*map(float, rng.normal(size=3))], [int(rng.integers(5))]) for i in range(1500)], "stay_id long, x array<double>, folds array<int>")
    monkeypatch.setattr(sampling, "nearest_neighbours", lambda *a, **k: searches.append(1) or nearest_neighbours(*a, **k))
    assert smote_inside_folds(points.cache(), "stay_id", "x", "label", {f: 10 for f in range(5)}, 1).count() == 50
    assert len(searches) == 1
