"""Model tuning and storage on a small table with a planted signal. All rows are made up."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wardflow.operators.sampling import stratified_folds
from wardflow.plans import models

FEATURES = ["a", "b", "noise"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] - x[:, 1] + rng.normal(size=400) > 0).astype(int)
    rows = spark.createDataFrame([(i, *map(float, r), int(t)) for i, (r, t) in enumerate(zip(x, y))], "sample_id long, a double, b double, noise double, mortality int")
    rows = rows.withColumns({"label": F.col("mortality").cast("double"), "w": F.lit(1.0)})
    train = stratified_folds(rows.filter("sample_id < 300"), "sample_id", "mortality", models.FOLDS).cache()
    return models.TrainingData("", FEATURES, train, rows.filter("sample_id >= 300"))


def test_a_setting_that_fails_does_not_spoil_the_others(data):
    seen = []

    def broken(weight):
        seen.append(weight)
        return models.logistic(1.0, "l2", weight).setWeightCol("missing")

    learners = [broken, partial(models.logistic, 1.0, "l2"), lambda _: models.forest(trees=10, max_depth=4)]
    metrics = models.cross_validate(data, learners, models.roc_auc_evaluator())
    assert metrics[0] is None and metrics[1] > 0.8 and metrics[2] > 0.7
    assert sum(seen) == pytest.approx(300 * (models.FOLDS - 1))  # each fold's own rows, not the whole table's
    best = models.refit_best(data, learners, metrics)
    assert len(best.stages[-1].coefficients) == 3 if metrics[1] >= metrics[2] else best.stages[-1].getNumTrees == 10
    assert [r[-2:] for r in models.ranked([(m,) for m in [None, 0.5, 0.7]], 0)] == [(3, False), (2, False), (1, True)]


def test_reloaded_and_refitted_models_score_alike(spark, data, tmp_path):
    def scores(model):
        return np.array([r[0] for r in models.score(model, data.test, "random_forest").orderBy("sample_id").select("probability_1").collect()])

    first, again = (models.fit_pipeline(data.train, FEATURES, models.forest(trees=8, max_depth=4)) for _ in range(2))
    loaded = PipelineModel.load(models.save_model(first, spark, "forest", str(tmp_path)))
    np.testing.assert_allclose(scores(loaded), scores(first), atol=1e-12)
    np.testing.assert_allclose(scores(again), scores(first), atol=1e-12)


def test_tree_attributions_rank_the_signal_first(data):
    model = models.fit_pipeline(data.train, FEATURES, models.boosted(rounds=5))
    top = models._top_tree_attributions(model, data).orderBy("rank").collect()
    assert {r.feature for r in top[:2]} == {"a", "b"}


def test_the_models_of_a_job_share_their_binned_rows(spark, data, tmp_path, monkeypatch):
    binned, bin_table = [], models.bin_table
    monkeypatch.setattr(models, "bin_table", lambda *given: binned.append(given) or bin_table(*given))
    saved = models.save_default_models(spark, models.TrainingData("", FEATURES, data.train, data.test), str(tmp_path))
    assert len(binned) == 1
    alone = models.fit_pipeline(data.train, FEATURES, models.boosted())
    assert np.array_equal(models.load_model(spark, saved["boosted_trees"]).nodes, alone.nodes)
