"""Logistic grids against MLlib and the conditions of an optimum. All rows are made up."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from wardflow.operators import logistic_grid
from wardflow.operators.logistic_grid import LogisticFit, LogisticModel, fit_grid, held_out_scores, in_partitions
from wardflow.plans.models import logistic

FEATURES = ["a", "b", "c", "d", "e"]


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(240, 5))
    x[:, 4] = x[:, 0] + 0.01 * rng.normal(size=240)  # two features that are nearly the same
    return x, (x[:, 0] - x[:, 1] + rng.normal(size=240) > 0.8).astype(int)


@pytest.fixture(scope="module")
def rows(spark, sample):
    x, y = sample
    table = [(i, int(t), i % 4, *map(float, r)) for i, (r, t) in enumerate(zip(x, y))]
    wide = spark.createDataFrame(table, "id long, label int, fold int, " + ", ".join(f"{f} double" for f in FEATURES))
    return wide.withColumn("x", F.array(*FEATURES)).repartition(3).cache()


@pytest.mark.parametrize("penalty", ["l1", "l2"])
@pytest.mark.parametrize("c", [0.01, 1.0, 100.0])
def test_coefficients_are_optimal(rows, sample, c, penalty):
    x, y = sample
    (b,) = fit_grid(rows, [LogisticFit(c, penalty, 1)])
    use = np.arange(len(y)) % 4 != 1
    x, y = x[use], y[use]
    w = (len(y) / (2 * np.bincount(y)))[y]
    slope = np.append(x.T @ (w * (1 / (1 + np.exp(-(x @ b[:-1] + b[-1]))) - y)), 0)[:-1]
    if penalty == "l2":
        np.testing.assert_allclose(slope + b[:-1] / c, 0, atol=1e-3)
    else:
        np.testing.assert_allclose(slope[b[:-1] != 0], -np.sign(b[:-1][b[:-1] != 0]) / c, atol=1e-3)
        assert (np.abs(slope[b[:-1] == 0]) <= 1 / c + 1e-3).all()


def test_agrees_with_mllib(rows, sample):
    y = sample[1]
    weights = len(y) / (2 * np.bincount(y))
    weighed = rows.withColumn("w", F.when(F.col("label") == 1, float(weights[1])).otherwise(float(weights[0])))
    model = logistic(1.0, "l2", float(weights[y].sum())).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(weighed))
    (b,) = fit_grid(rows, [LogisticFit(1.0, "l2")])
    np.testing.assert_allclose(b, [*model.coefficients.toArray(), model.intercept], atol=1e-3)


def test_rows_of_one_fold_only(rows):
    """Extra rows change the fits that leave out their fold and no others, and are never scored."""
    extra = rows.limit(40).withColumns({"label": 1 - F.col("label"), "fold": F.lit(-1), "only": F.lit(2)})
    both = rows.withColumn("only", F.lit(None).cast("int")).unionByName(extra)
    fits = [LogisticFit(1.0, "l2", k) for k in range(4)]
    plain, mixed = fit_grid(rows, fits), fit_grid(both, fits)
    assert [np.allclose(a, b, atol=1e-6) for a, b in zip(plain, mixed)] == [True, True, False, True]
    assert held_out_scores(both, fits, mixed).groupBy("fit").count().filter("count = 60").count() == 4


def test_a_single_class_is_not_fitted(rows):
    deaths = rows.filter("label = 1")
    fits = [LogisticFit(1.0, "l1", 0)]
    assert fit_grid(deaths, fits) == [None]
    assert held_out_scores(deaths, fits, [None]).count() == 0
    assert fit_grid(rows.limit(0), fits) == [None]


def test_a_reloaded_model_scores_alike(spark, rows, sample, tmp_path):
    model = LogisticModel.fit(rows, FEATURES, 1.0, "l1")
    model.save(spark, str(tmp_path / "model"))
    scores = [
        np.array([r[0][1] for r in m.transform(rows).orderBy("id").select("probability").collect()])
        for m in (model, LogisticModel.load(spark, str(tmp_path / "model")))
    ]
    np.testing.assert_allclose(scores[0], 1 / (1 + np.exp(-(sample[0] @ model.coefficients + model.intercept))), atol=1e-12)
    np.testing.assert_array_equal(*scores)
    with pytest.raises(Exception, match="a feature has no value"):
        model.transform(rows.withColumn("a", F.lit(None).cast("double"))).select("probability").collect()


def test_a_model_of_one_class_is_certain(rows):
    for label in (0, 1):
        own = rows.filter(F.col("label") == label)
        assert {r[0][1] for r in LogisticModel.fit(own, FEATURES, 1.0, "l2").transform(own).select("probability").collect()} == {float(label)}


def test_a_model_takes_few_passes_and_all_cores(spark, rows, monkeypatch):
    passes, one_pass = [], logistic_grid._one_pass
    monkeypatch.setattr(logistic_grid, "_one_pass", lambda *a: passes.append(a[0].rdd.getNumPartitions()) or one_pass(*a))
    monkeypatch.setattr(logistic_grid, "SMALL_PARTITION_BYTES", 64)
    LogisticModel.fit(rows, FEATURES, 1.0, "l2")
    assert len(passes) < 15 and in_partitions(rows).count() == 240
    assert min(passes) > 1 or spark.sparkContext.defaultParallelism == 1


def test_rows_of_a_known_size_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(100).select(F.array(F.col("id").cast("double")).alias("x")).mapInArrow(count, "x array<double>")
    assert in_partitions(rows, 100).count() == 100 and computed.value == 100
