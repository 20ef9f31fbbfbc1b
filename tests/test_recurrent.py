"""The recurrent network against numeric derivatives and a signal that only the order of a series holds. All rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.operators import recurrent
from wardflow.operators.recurrent import RecurrentModel, fit_recurrent, series_scores
from wardflow.plans.sequences import hourly_series, hourly_table, training_statistics

SCHEMA = "stay_id long, label int, split string, x array<double>"


def rising_or_falling(rng, n):
    """Series with the same values in either order; the outcome is whether they rise."""
    for i in range(n):
        values = np.sort(rng.normal(size=6))
        label = int(i % 4 == 0)
        yield i, label, ("train", "train", "validation", "test")[i // 4 % 4], [float(v) for v in (values if label else values[::-1])]


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(list(rising_or_falling(np.random.default_rng(1), 800)), SCHEMA).cache()


def fitted(series):
    return fit_recurrent(series.filter("split <> 'test'").withColumn("held_out", F.col("split") == "validation"), "stay_id", 1)


def test_gradient():
    rng = np.random.default_rng(0)
    model = RecurrentModel.start(3, units=4)
    model.weights += rng.normal(0, 0.3, len(model.weights))
    x, y, w = rng.normal(size=(7, 5, 3)), rng.integers(0, 2, 7), rng.random(7)

    def loss(weights):
        z = RecurrentModel(3, 4, weights).log_odds(x)
        return (w * (np.logaddexp(0, z) - y * z)).sum()

    steps = 1e-5 * np.eye(len(model.weights))
    numeric = [(loss(model.weights + s) - loss(model.weights - s)) / 2e-5 for s in steps]
    np.testing.assert_allclose(model.gradient(x, y, w), numeric, atol=1e-7)


def test_order_is_learned_and_reruns_agree(spark, series, monkeypatch, tmp_path):
    monkeypatch.setattr(recurrent, "BLOCK_ROWS", 150)  # several blocks
    model = fitted(series)
    np.testing.assert_array_equal(fitted(series.repartition(7)).weights, model.weights)
    model.save(spark, f"{tmp_path}/model")
    scored = series_scores(series.filter("split = 'test'"), RecurrentModel.load(spark, f"{tmp_path}/model")).collect()
    assert np.mean([(r.score > 0.5) == r.label for r in scored]) > 0.95


def test_one_class_and_no_rows(series):
    for rows in (series.filter("label = 0"), series.limit(0)):
        scores = series_scores(series.filter("split = 'test'"), fitted(rows)).select("score").distinct().collect()
        assert all(0 < r.score < 1 for r in scores)


def test_hours_in_order_scaled_by_training_stays(spark):
    """Two vitals over two hours: the test stay's extreme values have no part in the scale, and a vital without values is zero."""
    rows = [(s, v, h, n, m) for s in (1, 2, 3) for h in (1, 0) for v, n, m in (("map", s, float(1000 * (s == 3) + s + h)), ("spo2", 0, None))]
    hourly = hourly_table(spark.createDataFrame(rows, "stay_id long, vital string, hour int, readings long, filled_mean double"), ("map", "spo2"))
    split = spark.createDataFrame([(1, "train"), (2, "train"), (3, "test")], "stay_id long, split string")
    scaler = training_statistics(hourly, split, ["map", "spo2"])
    got = {r.stay_id: r.x for r in hourly_series(hourly, scaler, ("map", "spo2")).collect()}
    low, high = np.quantile([1, 2, 2, 3], [0.01, 0.99])
    seen = np.array([low, 2, 2, high])
    np.testing.assert_allclose(got[1], [(low - seen.mean()) / seen.std(), 0, np.log(2), 0, (2 - seen.mean()) / seen.std(), 0, np.log(2), 0], atol=1e-9)
    assert got[3][0] == pytest.approx((high - seen.mean()) / seen.std())
