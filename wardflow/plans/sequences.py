"""Mortality from hourly vital signs in their order, beside a model that sees their six-hour summaries only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators import metrics as M
from wardflow.operators.logistic_grid import LogisticFit, fit_grid, held_out_scores
from wardflow.operators.recurrent import RecurrentModel, fit_recurrent, series_scores
from wardflow.operators.sampling import stratified_split
from wardflow.operators.stats import to_long
from wardflow.plans.cohort import load_cohort
from wardflow.plans.design import LABEL, SEED, Standardiser
from wardflow.plans.features import vital_features, vital_sequences
from wardflow.session import materialize, new_output_path
from wardflow.sources.tables import read_csv, read_table, write_csv

COMPARISON_SCHEMA = "model string, test_rows bigint, auc_roc double, auc_pr double, accuracy double, precision double, recall double, f1 double"


def training_statistics(table: DataFrame, split: DataFrame, features: list[str]) -> Standardiser:
    """Clipping, filling and scaling of the features, fitted on the rows of training stays."""
    train = table.join(split.filter("split = 'train'").select("stay_id").distinct(), "stay_id", "left_semi")
    return Standardiser.fit(materialize(to_long(train, features)))


def scaled(scaler: Standardiser, feature: str) -> F.Column:
    """A fitted feature on its scale; zero if no training row has a value."""
    return scaler.expression(feature) if feature in scaler.stats else F.lit(0.0).alias(feature)


def hourly_table(sequences: DataFrame, vitals: tuple[str, ...] = presets.PUBLISHED.names) -> DataFrame:
    """A row for each stay and hour with the filled mean of each vital and, as ``{vital}_readings``, how often it was read."""
    own = [F.when(F.col("vital") == v, F.struct("filled_mean", "readings")) for v in vitals]
    cells = sequences.groupBy("stay_id", "hour").agg(*(F.max(c).alias(f"_{v}") for v, c in zip(vitals, own)))
    return cells.select("stay_id", "hour", *(F.col(f"_{v}.filled_mean").alias(v) for v in vitals), *(F.col(f"_{v}.readings").alias(f"{v}_readings") for v in vitals))


def hourly_series(hourly: DataFrame, scaler: Standardiser, vitals: tuple[str, ...] = presets.PUBLISHED.names) -> DataFrame:
    """``stay_id, x``: the hours of a stay in order, each with its scaled vitals and the logarithms of their readings."""
    inputs = F.array(*(scaled(scaler, v) for v in vitals), *(F.log1p(f"{v}_readings") for v in vitals))
    hours = hourly.groupBy("stay_id").agg(F.sort_array(F.collect_list(F.struct("hour", inputs.alias("x")))).alias("hours"))
    return hours.select("stay_id", F.flatten("hours.x").alias("x"))


def sequence_scores(sequences: DataFrame, split: DataFrame, path: str) -> DataFrame:
    """``label, score`` of the test rows by a recurrent network, which is saved in ``path`` and read back first."""
    spark, vitals = split.sparkSession, presets.PUBLISHED.names
    hourly = materialize(hourly_table(sequences))
    scaler = training_statistics(hourly, split, list(vitals))
    rows = materialize(split.join(hourly_series(hourly, scaler), "stay_id").select("stay_id", F.col(LABEL).alias("label"), "split", "x"))
    fitted = rows.filter("split <> 'test'").withColumn("held_out", F.col("split") == "validation")
    fit_recurrent(fitted, "stay_id", 2 * len(vitals), SEED).save(spark, path)
    return series_scores(rows.filter("split = 'test'"), RecurrentModel.load(spark, path)).select("label", "score")


def summary_scores(summaries: DataFrame, split: DataFrame) -> DataFrame:
    """``label, score`` of the test rows by a class-balanced logistic regression (l2, C = 1) on the 35 vital summaries."""
    columns = presets.vital_columns()
    summaries = materialize(summaries.select("stay_id", *columns))
    scaler = training_statistics(summaries, split, columns)
    rows = split.join(summaries, "stay_id").select(
        F.array(*(scaled(scaler, c) for c in columns)).alias("x"), F.col(LABEL).alias("label"), (F.col("split") == "train").alias("train"), "split"
    )
    rows, fits = materialize(rows), [LogisticFit(1.0, "l2")]
    fitted = fit_grid(rows.filter("train").withColumn("fold", F.lit(0)), fits)
    if fitted[0] is None:  # of one class only: even odds, as the network's
        return rows.filter("split = 'test'").select("label", F.lit(0.5).alias("score"))
    return held_out_scores(rows.filter("split = 'test'").withColumn("fold", F.lit(-1)), fits, fitted).select("label", "score")


def train_sequence_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a network on each stay's hourly vitals in order and compare it with a model of their six-hour summaries.

    Both are fitted on the training split and scored on the test split; the validation split decides when the network's
    training ends. The network and the table of metrics are written.
    """
    cohort, events = materialize(load_cohort(spark, data_dir)), read_table(spark, data_dir, "chartevents")
    split = materialize(stratified_split(cohort.select("stay_id", LABEL), "stay_id", LABEL, SEED))
    scores = {
        "sequence": sequence_scores(vital_sequences(cohort, events), split, new_output_path(spark, "models/hourly_vitals", out_dir)),
        "summary": summary_scores(vital_features(cohort, events), split),
    }
    parts = [s.select(F.lit(name).alias("model"), "label", "score", (F.col("score") > 0.5).cast("int").alias("predicted")) for name, s in scores.items()]
    report = M.evaluation_report(materialize(parts[0].unionByName(parts[1])), ["model"]).withColumnRenamed("rows", "test_rows")
    return read_csv(spark, write_csv(report.coalesce(1), new_output_path(spark, "sequence_model_metrics", out_dir)), COMPARISON_SCHEMA)
