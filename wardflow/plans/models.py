"""Model training, tuning and scoring.

Training rows are the stored, oversampled train split. Logistic models are fitted by ``wardflow.operators.logistic_grid``;
boosted trees and forests are ensembles of ``wardflow.operators.histogram_trees``. Both fit all settings and folds of a search
side by side. Only the default forest of a table too large for one task is MLlib's. Every reloaded model scores raw feature columns. Tuning fits every setting on stratified folds.
"""

from __future__ import annotations

import itertools
import logging
import math
import random
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from multiprocessing.pool import ThreadPool

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import metrics as M
from wardflow.operators.histogram_trees import BinnedTable, TreeModel, TreeSettings, bin_table, fit_trees, held_out_scores
from wardflow.operators.logistic_grid import LogisticFit, LogisticModel, fit_grid, in_partitions
from wardflow.operators.logistic_grid import held_out_scores as held_out_probabilities
from wardflow.operators.sampling import class_weights, stratified_folds
from wardflow.plans.design import LABEL, SEED, Prepared, load_split, prepare, stored_splits, with_vector
from wardflow.session import materialize, new_output_path, path_exists

log = logging.getLogger(__name__)

FEATURES_COL = "features"
STRICT = {"logistic": True, "random_forest": False, "boosted_trees": False}

# Search spaces of the three learners.
LOGISTIC_C = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
LOGISTIC_PENALTY = ["l1", "l2"]
FOREST_SPACE = {
    "trees": [100, 200, 300, 400],
    "max_depth": [10, 20, 30, 0],
    "min_samples_split": [2, 5, 10],
    "min_samples_leaf": [1, 2, 4],
    "max_features": ["sqrt", "log2", "all"],
    "class_weight": ["balanced", "balanced_subsample"],
}
BOOSTING_SPACE = {
    "rounds": [100, 200, 300, 400],
    "learning_rate": [0.01, 0.05, 0.1, 0.2],
    "max_depth": [3, 5, 7, 9],
    "row_subsample": [0.6, 0.7, 0.8, 0.9, 1.0],
    "column_subsample": [0.6, 0.7, 0.8, 0.9, 1.0],
    "gamma": [0.0, 0.1, 0.2, 0.3],
    "min_child_weight": [1, 3, 5],
}
SEARCH_SETTINGS = 25
FOLDS = 5
#: Feature values in a partition of the tuning table. Trees run a job for each level, so small tables get few tasks.
PARTITION_BYTES = 64 << 20

#: Makes a learner from the summed weight of the rows that it is fitted on, which sets the strength of a penalty.
Learner = Callable[[float], Estimator]
Model = PipelineModel | TreeModel | LogisticModel


# ------------------------------------------------------------------------------ data


@dataclass
class TrainingData:
    """Stored splits and what the learners need from them."""

    path: str
    features: list[str]
    train: DataFrame
    test: DataFrame

    @cached_property
    def binned(self) -> BinnedTable:
        """The training rows in bins, which all tree models of a job share."""
        return bin_table(self.train, "sample_id", "label", self.features, "fold")


def training_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> TrainingData:
    """Preprocess, store the splits, and reload train (with weights and folds) and test."""
    return stored_training_data(prepare(spark, data_dir), out_dir)


def stored_training_data(p: Prepared, out_dir: str | None = None) -> TrainingData:
    return load_training_data(p.design.sparkSession, stored_splits(p, out_dir=out_dir), p.scaler.features)


def load_training_data(spark: SparkSession, path: str, features: list[str]) -> TrainingData:
    """Read stored train and test splits; add the label, balanced weights and stratified folds."""
    train = load_split(spark, path, "train")
    test = load_split(spark, path, "test")
    weights = class_weights(train, LABEL).select(LABEL, F.col("weight").alias("w"))
    train = stratified_folds(train.join(F.broadcast(weights), LABEL, "inner"), "sample_id", LABEL, FOLDS, SEED)
    train = materialize(train.withColumn("label", F.col(LABEL).cast("double")))
    test = test.withColumn("label", F.col(LABEL).cast("double"))
    return TrainingData(path, features, train, test)


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol=FEATURES_COL, handleInvalid="error")


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


# --------------------------------------------------------------------------- learners


def logistic(c: float, penalty: str, weight_sum: float) -> LogisticRegression:
    """Class-balanced logistic regression for inverse strength ``C``: ``regParam = 1 / (C * sum w)``."""
    return LogisticRegression(
        featuresCol=FEATURES_COL, labelCol="label", weightCol="w", maxIter=2000,
        regParam=1.0 / (c * weight_sum), elasticNetParam=1.0 if penalty == "l1" else 0.0,
        standardization=False, tol=1e-6,
    )


def forest(trees=100, max_depth=0, min_samples_split=2, min_samples_leaf=1, max_features="sqrt", class_weight="balanced", seed=SEED):
    """Random forest; unlimited depth becomes Spark's limit (30), and the split minimum is folded into
    ``minInstancesPerNode``. Both class-weight modes use the balanced weight column."""
    return RandomForestClassifier(
        featuresCol=FEATURES_COL, labelCol="label", weightCol="w", numTrees=trees,
        maxDepth=30 if max_depth == 0 else max_depth,
        minInstancesPerNode=max(min_samples_leaf, min_samples_split // 2),
        featureSubsetStrategy=max_features, seed=seed,
    )


def boosted(
    rounds=100, learning_rate=0.1, max_depth=3, row_subsample=1.0, column_subsample=1.0, gamma=0.0, min_child_weight=1, seed=SEED
) -> TreeSettings:
    """Gradient-boosted trees with log loss, second-order gains and an L2 penalty of 1 on leaf weights."""
    return TreeSettings(
        trees=rounds, learning_rate=learning_rate, max_depth=max_depth, row_subsample=row_subsample, column_subsample=column_subsample,
        gamma=gamma, min_child_weight=min_child_weight, seed=seed,
    )


def searched_forest(
    features: int, trees=100, max_depth=0, min_samples_split=2, min_samples_leaf=1, max_features="sqrt", class_weight="balanced", seed=SEED
) -> TreeSettings:
    """A forest of the random search; depth 0 sets no limit. Classes are weighed over all rows or anew for each tree's draw."""
    looked_at = {"sqrt": math.isqrt(features), "log2": int(math.log2(max(features, 2))), "all": features}[max_features]
    return TreeSettings(
        boosted=False, trees=trees, max_depth=max_depth, min_samples_split=min_samples_split, min_samples_leaf=min_samples_leaf,
        node_features=max(1, looked_at), weigh_subsample=class_weight == "balanced_subsample", seed=seed,
    )


def fit_pipeline(train: DataFrame, features: list[str], learner: Estimator | TreeSettings) -> PipelineModel | TreeModel:
    if isinstance(learner, TreeSettings):
        return fit_tree_model(bin_table(train, "sample_id", "label", features), learner)
    return Pipeline(stages=[assembler(features), learner]).fit(train)


def fit_tree_model(table: BinnedTable, settings: TreeSettings) -> TreeModel:
    return TreeModel.from_trees(table, settings, fit_trees(table, settings))


def fit_default_forest(train: DataFrame, features: list[str], table: BinnedTable | None = None) -> PipelineModel | TreeModel:
    """A forest with the default settings. Where the binned rows fit in a task, the tasks share out whole trees.

    ``table`` has the same rows in bins, if they have been binned before.
    """
    table = table or bin_table(train, "sample_id", "label", features)
    return fit_tree_model(table, searched_forest(len(features))) if table.local else fit_pipeline(train, features, forest())


def score(model: Model, df: DataFrame, name: str, threshold: float = 0.5) -> DataFrame:
    """Probability of death and the predicted class (``> threshold`` for logistic, else ``>=``)."""
    out = model.transform(df).withColumn("probability_1", positive_probability(df))
    p = F.col("probability_1")
    pred = (p > threshold) if STRICT.get(name, False) else (p >= threshold)
    return out.withColumn("predicted", pred.cast("int"))


# ------------------------------------------------------------------------ evaluators


class AveragePrecisionEvaluator(Evaluator):
    """Average precision of the positive-class probability, from the distributed metric operators."""

    def _evaluate(self, dataset: DataFrame) -> float:
        scored = dataset.select(F.lit(1).alias("_g"), F.col("label").cast("int").alias("label"), positive_probability(dataset).alias("score"))
        value = M.average_precision(M.score_steps(scored, ["_g"]), ["_g"]).first()
        return float(value[1]) if value and value[1] is not None else 0.0

    def isLargerBetter(self) -> bool:
        return True


def roc_auc_evaluator() -> BinaryClassificationEvaluator:
    """Area under the ROC curve at every distinct score."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0)


def fold_metric(learner: Estimator, fit: DataFrame, held: DataFrame, evaluator: Evaluator) -> float | None:
    """Metric on the held-out rows of a learner fitted on the others; None if it can't be fitted."""
    try:
        return float(evaluator.evaluate(learner.fit(fit).transform(held)))
    except (PySparkException, Py4JJavaError) as err:
        log.warning("%s was not fitted: %s", learner, err)
        return None


def cross_validate(data: TrainingData, learners: list[Learner], evaluator: Evaluator, parallelism: int = 8) -> list[float | None]:
    """Mean fold metric of every learner; None for one that some fold can't fit."""
    spark = data.train.sparkSession
    rows = assembler(data.features).transform(data.train).select("label", "w", "fold", FEATURES_COL)
    parts = math.ceil(data.train.count() * len(data.features) * 8 / PARTITION_BYTES)
    rows = materialize(rows.repartition(max(1, parts)))
    metrics: list[list[float | None]] = [[] for _ in learners]
    with ThreadPool(parallelism) as pool:
        for fold in range(FOLDS):
            fit, held = (rows.filter(x).cache() for x in (F.col("fold") != fold, F.col("fold") == fold))
            weight = _weight_sum(fit)
            # Each fit gets local properties of its own. Fits that share them lose each other's query ids and fail.
            tasks = [inheritable_thread_target(spark)(partial(fold_metric, make(weight), fit, held, evaluator)) for make in learners]
            for own, metric in zip(metrics, pool.map(lambda task: task(), tasks, chunksize=1)):
                own.append(metric)
            fit.unpersist()
            held.unpersist()
    return [None if None in own else sum(own) / len(own) for own in metrics]


def refit_best(data: TrainingData, learners: list[Learner], metrics: list[float | None]) -> PipelineModel:
    """The learner with the largest metric, the first among equals, fitted on all training rows."""
    fitted = [i for i, m in enumerate(metrics) if m is not None]
    if not fitted:
        raise ValueError("no setting could be fitted")
    best = max(fitted, key=lambda i: (metrics[i], -i))
    return fit_pipeline(data.train, data.features, learners[best](_weight_sum(data.train)))


def search_trees(data: TrainingData, settings: list[TreeSettings]) -> tuple[list[float | None], TreeModel]:
    """Mean ROC AUC of each setting over the folds, None if a fold has one class only, and the best one fitted on all rows."""
    table = data.binned
    fits = [replace(s, held_out=fold) for s in settings for fold in range(FOLDS)]
    scores = held_out_scores(table, fits)
    found = {r["fit"]: r["auc_roc"] for r in M.roc_auc(M.score_steps(scores, ["fit"]), ["fit"]).collect()}
    metrics = []
    for i in range(len(settings)):
        own = [found.get(i * FOLDS + fold) for fold in range(FOLDS)]
        metrics.append(None if None in own else sum(own) / FOLDS)
    best = max(range(len(settings)), key=lambda i: (metrics[i] is not None, metrics[i] or 0.0, -i))
    return metrics, fit_tree_model(table, settings[best])


def sample_settings(space: dict, count: int = SEARCH_SETTINGS, seed: int = SEED) -> list[dict]:
    """``count`` distinct settings drawn uniformly from the product of the space, reproducibly."""
    keys = list(space)
    combos = list(itertools.product(*[space[k] for k in keys]))
    picked = random.Random(seed).sample(combos, min(count, len(combos)))
    return [dict(zip(keys, c)) for c in picked]


# ----------------------------------------------------------------------------- tables


def coefficient_table(model: LogisticModel, features: list[str]) -> DataFrame:
    spark = SparkSession.getActiveSession()
    rows = [(f, float(c)) for f, c in zip(features, model.coefficients)] + [("(intercept)", model.intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def importance_table(model: PipelineModel | TreeModel, features: list[str]) -> DataFrame:
    imp = model.importance() if isinstance(model, TreeModel) else model.stages[-1].featureImportances.toArray()
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")


def ranked(rows: list[tuple], metric_index: int) -> list[tuple]:
    """Append rank (by metric descending, ties by position, without a metric last) and the best flag."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][metric_index] is None, -(rows[i][metric_index] or 0.0), i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [tuple(row) + (rank[i], rank[i] == 1) for i, row in enumerate(rows)]


def save_model(model: Model, spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    path = new_output_path(spark, f"models/{name}", out_dir)
    if isinstance(model, PipelineModel):
        model.write().save(path)
    else:
        model.save(spark, path)
    return path


def load_model(spark: SparkSession, path: str) -> Model:
    """Read a model that ``save_model`` stored; only MLlib's have a folder of metadata."""
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    return (LogisticModel if "coefficient" in spark.read.parquet(path).columns else TreeModel).load(spark, path)


# ----------------------------------------------------------------------------------- jobs


def _weight_sum(train: DataFrame) -> float:
    return float(train.agg(F.sum("w")).first()[0])


def fit_logistic_model(data: TrainingData, c: float = 1.0, penalty: str = "l2") -> LogisticModel:
    """Class-balanced logistic regression on all training rows, fitted as the grid's: some passes instead of hundreds."""
    return LogisticModel.fit(with_vector(data.train, data.features).select("x", "label", "fold"), data.features, c, penalty)


def fit_logistic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class-balanced L2 logistic regression (C = 1); saves the model; returns its coefficients."""
    data = training_data(spark, data_dir, out_dir)
    model = fit_logistic_model(data)
    save_model(model, spark, "logistic", out_dir)
    return coefficient_table(model, data.features)


def fit_random_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class-weighted random forest; saves the model; returns feature importances."""
    data = training_data(spark, data_dir, out_dir)
    model = fit_default_forest(data.train, data.features, data.binned)
    save_model(model, spark, "random_forest", out_dir)
    return importance_table(model, data.features)


def fit_boosted_trees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gradient-boosted trees with log loss; saves the model; returns feature importances."""
    data = training_data(spark, data_dir, out_dir)
    model = fit_tree_model(data.binned, boosted())
    save_model(model, spark, "boosted_trees", out_dir)
    return importance_table(model, data.features)


def logistic_settings() -> list[tuple[float, str]]:
    return [(c, p) for c in LOGISTIC_C for p in LOGISTIC_PENALTY]


def fold_precisions(rows: DataFrame, values: int | None = None) -> dict[tuple[float, str, int], float]:
    """Average precision of every penalty setting on every fold that has deaths and could be left out.

    ``rows`` is as ``fit_grid`` takes it, and ``values`` as ``in_partitions`` does.
    """
    rows = in_partitions(rows, values)
    fits = [LogisticFit(c, p, fold) for c, p in logistic_settings() for fold in range(FOLDS)]
    scores = materialize(held_out_probabilities(rows, fits, fit_grid(rows, fits)))
    found = M.average_precision(M.score_steps(scores, ["fit"]), ["fit"]).filter("average_precision is not null").collect()
    return {(fits[i].c, fits[i].penalty, fits[i].held_out): value for i, value in found}


def tune_logistic(data: TrainingData):
    """Grid search over C and penalty by cross-validated average precision; returns (table rows, model)."""
    found = fold_precisions(with_vector(data.train, data.features).select("x", "label", "fold"))
    rows = []
    for c, p in logistic_settings():
        own = [found.get((c, p, fold)) for fold in range(FOLDS)]
        rows.append((c, p, None if None in own else sum(own) / FOLDS))
    if all(r[2] is None for r in rows):
        log.warning("no setting of the grid could be fitted; fitting l2 with C = 1")
        rows.sort(key=lambda r: r[:2] != (1.0, "l2"))
    rows = ranked(rows, 2)
    c, p = next(r[:2] for r in rows if r[-1])
    return rows, fit_logistic_model(data, c, p)


def grid_search_logistic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twelve penalty settings scored by five-fold average precision; the best is refitted and saved."""
    data = training_data(spark, data_dir, out_dir)
    rows, model = tune_logistic(data)
    save_model(model, spark, "logistic_tuned", out_dir)
    return spark.createDataFrame(rows, "c double, penalty string, mean_ap double, rank int, best boolean")


def tune_forest(data: TrainingData):
    """Random search over the forest's settings by cross-validated ROC AUC; returns (table rows, model)."""
    settings = sample_settings(FOREST_SPACE)
    metrics, model = search_trees(data, [searched_forest(len(data.features), **s) for s in settings])
    return ranked([(i, *s.values(), m) for i, (s, m) in enumerate(zip(settings, metrics), 1)], 7), model


def random_search_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """25 sampled forest settings scored by five-fold ROC AUC; the best is refitted and saved."""
    data = training_data(spark, data_dir, out_dir)
    rows, model = tune_forest(data)
    save_model(model, spark, "random_forest_tuned", out_dir)
    return spark.createDataFrame(
        rows,
        "setting int, trees int, max_depth int, min_samples_split int, min_samples_leaf int, max_features string, "
        "class_weight string, mean_auc double, rank int, best boolean",
    )


def tune_boosting(data: TrainingData):
    """Random search over the boosting settings by cross-validated ROC AUC; returns (table rows, model)."""
    settings = sample_settings(BOOSTING_SPACE)
    metrics, model = search_trees(data, [boosted(**s) for s in settings])
    return ranked([(i, *s.values(), m) for i, (s, m) in enumerate(zip(settings, metrics), 1)], 8), model


def random_search_boosted_trees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """25 sampled boosting settings scored by five-fold ROC AUC; the best is refitted and saved."""
    data = training_data(spark, data_dir, out_dir)
    rows, model = tune_boosting(data)
    save_model(model, spark, "boosted_trees_tuned", out_dir)
    return spark.createDataFrame(
        rows,
        "setting int, rounds int, learning_rate double, max_depth int, row_subsample double, column_subsample double, "
        "gamma double, min_child_weight int, mean_auc double, rank int, best boolean",
    )


# ------------------------------------------------------------------- scoring and jobs


def save_default_models(spark: SparkSession, data: TrainingData, out_dir: str | None = None) -> dict[str, str]:
    """Fit the three learners at their default settings; returns the path of each saved model."""
    fitted = {
        "logistic": fit_logistic_model(data),
        "random_forest": fit_default_forest(data.train, data.features, data.binned),
        "boosted_trees": fit_tree_model(data.binned, boosted()),
    }
    return {name: save_model(model, spark, name, out_dir) for name, model in fitted.items()}


def score_saved_model(
    spark: SparkSession, data_dir: str, saved: dict[str, str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Load saved models and score every design row in batch.

    ``saved`` has the path of each model that a training job stored, by its name. Without it, the three learners are
    fitted and saved first.
    """
    p = prepare(spark, data_dir)
    if not saved:
        data = load_training_data(spark, stored_splits(p, out_dir=out_dir), p.scaler.features)
        saved = save_default_models(spark, data, out_dir)
    design = p.standardized.withColumnRenamed("stay_id", "sample_id")
    parts = []
    for name, path in saved.items():
        scored = score(load_model(spark, path), design, name)
        parts.append(
            scored.select(
                F.col("sample_id").alias("stay_id"), F.lit(name).alias("model"), F.col(LABEL).cast("int").alias(LABEL),
                F.col("probability_1").alias("probability"), "predicted",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


METRICS_SCHEMA = "model string, auc_roc double, auc_pr double, accuracy double, precision double, recall double, f1 double"


def evaluate_and_store(spark: SparkSession, model: Model, data: TrainingData, name: str, attributions: DataFrame | None, out_dir: str | None = None) -> DataFrame:
    """Score the test split; write metrics, confusion counts, curve points and the top-20 attributions."""
    from wardflow.sources.tables import read_csv, write_csv, write_parquet

    scored = score(model, data.test, name).select(
        F.lit(name).alias("model"), F.col(LABEL).cast("int").alias("label"), F.col("probability_1").alias("score"), "predicted"
    )
    scored = materialize(scored)
    root = new_output_path(spark, f"evaluation/{name}", out_dir)
    report = M.evaluation_report(scored, ["model"]).select("model", "auc_roc", "auc_pr", "accuracy", "precision", "recall", "f1")
    metrics_path = write_csv(report.coalesce(1), root + "/metrics")
    write_csv(M.confusion(scored, ["model"]).coalesce(1), root + "/confusion_matrix")
    steps = M.score_steps(scored, ["model"])
    write_parquet(M.roc_points(steps, ["model"]), root + "/roc_curve")
    write_parquet(M.pr_points(steps, ["model"]), root + "/pr_curve")
    if attributions is not None:
        write_parquet(attributions, root + "/top_attributions")
    return read_csv(spark, metrics_path, METRICS_SCHEMA)


def _top_tree_attributions(model: PipelineModel, data: TrainingData, k: int = 20) -> DataFrame:
    """The features with the largest mean absolute Shapley attribution over the test rows."""
    from wardflow.operators.treeshap import tree_shap
    from wardflow.plans.explain import shap_importance

    return shap_importance(tree_shap(data.test, "sample_id", data.features, model), k)


def train_logistic_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole logistic job: stored splits, grid search, refit, test metrics, saved model and attributions."""
    from wardflow.plans.explain import linear_shap, shap_importance, test_rows_long

    data = training_data(spark, data_dir, out_dir)
    _, model = tune_logistic(data)
    save_model(model, spark, "logistic", out_dir)
    shap = linear_shap(test_rows_long(data.test, data.features), coefficient_table(model, data.features))
    return evaluate_and_store(spark, model, data, "logistic", shap_importance(shap, 20), out_dir)


def train_random_forest_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole random forest job: stored splits, random search, refit, test metrics, saved model and attributions."""
    data = training_data(spark, data_dir, out_dir)
    _, model = tune_forest(data)
    save_model(model, spark, "random_forest", out_dir)
    return evaluate_and_store(spark, model, data, "random_forest", _top_tree_attributions(model, data), out_dir)


def train_boosted_trees_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole boosted trees job: stored splits, random search, refit, test metrics, saved model and attributions."""
    data = training_data(spark, data_dir, out_dir)
    _, model = tune_boosting(data)
    save_model(model, spark, "boosted_trees", out_dir)
    return evaluate_and_store(spark, model, data, "boosted_trees", _top_tree_attributions(model, data), out_dir)
