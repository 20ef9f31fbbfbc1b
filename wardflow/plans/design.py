"""Design matrix preparation: feature statistics, standardisation, splits, folds and oversampling.

The design table is every cohort row with its feature blocks (label repeats stay as rows). It is
materialised once per job; statistics are fitted on the long form, and the model-ready wide table
is one ``select`` of column expressions built from the fitted numbers (a few per feature).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from wardflow import presets
from wardflow.operators import prep
from wardflow.operators.neighbours import nearest_neighbours
from wardflow.operators.quantiles import approx_quantiles, exact_quantiles
from wardflow.operators.sampling import arrays_to_long, class_weights, smote, stratified_folds, stratified_split
from wardflow.operators.stats import feature_profile as profile_long
from wardflow.operators.stats import to_long
from wardflow.plans.cohort import label_column
from wardflow.plans.features import load_feature_matrix
from wardflow.session import materialize, new_output_path
from wardflow.sources.tables import read_table, write_parquet

LABEL = "mortality"
ROW = ["stay_id", LABEL, "row_in_stay"]
PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]
SEED = 42
STATISTICS = "feature string, non_null bigint, p1 double, p99 double, clipped boolean, median double, mean double, std double"


def design_table(spark: SparkSession, data_dir: str, include_current: bool = True) -> DataFrame:
    """Cohort rows with every design feature; ``(stay_id, mortality, row_in_stay)`` identifies a row.

    Without ``include_current`` the diagnosis history leaves out the stay's own admission.
    """
    m = load_feature_matrix(spark, data_dir, include_current)
    w = Window.partitionBy("stay_id", LABEL).orderBy(F.col("deathtime").asc_nulls_first())
    return m.select("stay_id", LABEL, "deathtime", *presets.design_features()).withColumn(
        "row_in_stay", F.row_number().over(w)
    ).drop("deathtime").select(*ROW, *presets.design_features())


def design_long(design: DataFrame) -> DataFrame:
    """``(stay_id, mortality, row_in_stay, feature, value)`` with nulls kept."""
    return to_long(design, presets.design_features(), None, ids=ROW)


def column_roles(wide: DataFrame, excluded: Sequence[str] = tuple(presets.NOT_FEATURES)) -> dict[str, str]:
    """The part of each column in a model, from the table's schema: label, excluded, feature or not_numeric.

    Fails if there is no label or no feature.
    """
    label = label_column(wide.columns)
    roles = {}
    for field in wide.schema:
        kind = "feature" if isinstance(field.dataType, NumericType) else "not_numeric"
        roles[field.name] = "label" if field.name == label else "excluded" if field.name in excluded else kind
    if "feature" not in roles.values():
        raise ValueError("no column can be a feature: all are excluded or not numeric")
    return roles


def feature_roles(wide: DataFrame) -> DataFrame:
    """``column_name, role, non_null`` of every column; NaN counts as null."""
    roles = column_roles(wide)
    fractions = {f.name for f in wide.schema if isinstance(f.dataType, (DoubleType, FloatType))}
    counts = wide.agg(*(F.count(F.when(~F.isnan(c), 1) if c in fractions else c).alias(c) for c in roles))
    rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("role"), F.col(c).alias("non_null")) for c, r in roles.items()))
    return counts.select(F.explode(rows).alias("r")).select("r.*")


@dataclass
class Standardiser:
    """Fitted per-feature statistics and the expressions that apply them to a wide table."""

    stats: dict

    @classmethod
    def fit(cls, long: DataFrame) -> "Standardiser":
        rows = prep.fit_statistics(long).collect()
        return cls({r["feature"]: r.asDict() for r in rows})

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(list(self.stats.values()), STATISTICS).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Standardiser":
        return cls({r["feature"]: r.asDict() for r in spark.read.parquet(path).collect()})

    @property
    def features(self) -> list[str]:
        return [f for f in presets.design_features() if f in self.stats]

    def expression(self, feature: str) -> F.Column:
        s = self.stats[feature]
        x = F.col(feature).cast("double")
        if s["clipped"]:
            x = F.when(x.isNull(), x).when(x < F.lit(s["p1"]), F.lit(s["p1"])).when(x > F.lit(s["p99"]), F.lit(s["p99"])).otherwise(x)
        x = F.coalesce(x, F.lit(s["median"]))
        if s["std"] == 0:
            return F.lit(0.0).alias(feature)
        return ((x - F.lit(s["mean"])) / F.lit(s["std"])).alias(feature)

    def transform(self, wide: DataFrame, keep: list[str]) -> DataFrame:
        """One projection: clip, fill and z-score every fitted feature; unfitted ones are dropped."""
        return wide.select(*keep, *[self.expression(f) for f in self.features])


@dataclass
class Prepared:
    """Materialised stages of the preprocessing job; the split is stored on first use."""

    design: DataFrame
    long: DataFrame
    scaler: Standardiser
    standardized: DataFrame
    seed: int = SEED
    _splits: DataFrame | None = None

    @property
    def splits(self) -> DataFrame:
        """Standardised rows with their ``split`` (train / validation / test), stored once."""
        if self._splits is None:
            self._splits = materialize(stratified_split(self.standardized, "stay_id", LABEL, self.seed))
        return self._splits


def prepare(spark: SparkSession, data_dir: str, seed: int = SEED) -> Prepared:
    """Design table and fitted statistics (on all rows); the split follows on demand."""
    design = materialize(design_table(spark, data_dir))
    long = materialize(design_long(design))
    scaler = Standardiser.fit(long)
    standardized = materialize(scaler.transform(design, ROW))
    return Prepared(design, long, scaler, standardized, seed)


def prepare_without_leaks(spark: SparkSession, data_dir: str, seed: int = SEED) -> Prepared:
    """Like ``prepare``, but nothing of the current admission's diagnoses or of rows outside the training split is used."""
    design = materialize(design_table(spark, data_dir, include_current=False))
    return prepare_for(design, stratified_split(design.select(*ROW), "stay_id", LABEL, seed), seed)


def prepare_for(design: DataFrame, split: DataFrame, seed: int = SEED) -> Prepared:
    """Preprocess a design table whose rows have a ``split`` in ``split`` (by ``ROW``); rows without one are left out.

    The statistics are fitted on the training rows and applied to all. Features without a value there are dropped.
    """
    split = materialize(split.select(*ROW, "split"))
    long = materialize(design_long(design.join(split.filter("split = 'train'").select(*ROW), ROW, "left_semi")))
    scaler = Standardiser.fit(long)
    standardized = materialize(scaler.transform(design.join(split, ROW), [*ROW, "split"]))
    return Prepared(design, long, scaler, standardized.drop("split"), seed, standardized)


def with_vector(df: DataFrame, features: list[str], name: str = "x") -> DataFrame:
    """Add the features as one ``array<double>`` column."""
    return df.withColumn(name, F.array(*[F.col(f).cast("double") for f in features]))


def oversample_train(p: Prepared, seed: int = SEED, k: int = 5, features: list[str] | None = None) -> DataFrame:
    """Train rows plus synthetic minority rows: ``sample_id, synthetic, mortality, features...``.

    ``features`` names those to use, by default all. Unchanged when the classes are equal or the minority has ``k`` or fewer rows.
    """
    feats = features or p.scaler.features
    train = p.splits.filter(F.col("split") == "train")
    real = train.select(F.col("stay_id").alias("sample_id"), F.lit(False).alias("synthetic"), LABEL, *feats)
    counts = {int(r[0]): int(r[1]) for r in train.groupBy(LABEL).count().collect()}
    m0, m1 = counts.get(0, 0), counts.get(1, 0)
    minority = 1 if m1 < m0 else 0
    small, large = min(m0, m1), max(m0, m1)
    if small == large or small <= k:
        return real
    pts = with_vector(train.filter(F.col(LABEL) == minority).select("stay_id", *feats).dropDuplicates(["stay_id"]), feats)
    pts = materialize(pts.select("stay_id", "x"))
    synth = smote(pts, "stay_id", "x", LABEL, large - small, minority, k=k, seed=seed)
    synth_wide = synth.select(
        "sample_id", F.lit(True).alias("synthetic"), LABEL, *[F.col("x")[i].alias(f) for i, f in enumerate(feats)]
    )
    return real.unionByName(synth_wide)


def stored_splits(p: Prepared, seed: int = SEED, out_dir: str | None = None) -> str:
    """Write train (oversampled), validation and test rows partitioned by ``split``; returns the path."""
    feats = p.scaler.features
    train = oversample_train(p, seed).withColumn("split", F.lit("train"))
    rest = p.splits.filter(F.col("split") != "train").select(
        F.col("stay_id").alias("sample_id"), F.lit(False).alias("synthetic"), LABEL, *feats, "split"
    )
    spark = p.design.sparkSession
    path = new_output_path(spark, "preprocessed_splits", out_dir)
    write_parquet(train.unionByName(rest), path, partition_by=["split"])
    return path


def load_split(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reload one stored split; the ``split`` partition filter prunes the other folders."""
    return spark.read.parquet(path).filter(F.col("split") == name)


# ----------------------------------------------------------------------------------- jobs


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(design_long(design_table(spark, data_dir)))


def feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen design features with most missing values, with the total of missing cells."""
    return prep.missingness(_long(spark, data_dir), 15)


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the stay feature matrix and the patients table may enter a model."""
    matrix = load_feature_matrix(spark, data_dir)
    patients = read_table(spark, data_dir, "patients").dropDuplicates(["subject_id"])
    return feature_roles(matrix.join(patients, "subject_id", "left"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, range and kind (binary / categorical / continuous) of every design feature."""
    return profile_long(_long(spark, data_dir))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles (linear interpolation) of every design feature."""
    return exact_quantiles(_long(spark, data_dir), ["feature"], "value", PROBS)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch percentiles of every design feature (rank error about 0.01% of the rows)."""
    return approx_quantiles(_long(spark, data_dir), ["feature"], "value", PROBS, accuracy=10000)


def preprocessing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip bounds, median, mean and population std of every design feature, fitted on all rows."""
    return prep.fit_statistics(_long(spark, data_dir))


def preprocessing_statistics_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics fitted on the training split alone, so that no validation or test row has a part in them."""
    design = materialize(design_table(spark, data_dir))
    split = stratified_split(design.select(*ROW), "stay_id", LABEL, SEED)
    train = materialize(design_long(design.join(split.filter("split = 'train'").select(*ROW), ROW, "left_semi")))
    rows = train.select(*ROW).distinct().agg(F.count("*").alias("train_rows"))
    stats = prep.fit_statistics(train)
    return stats.join(F.broadcast(rows)).select("feature", "train_rows", *stats.columns[1:])


def empty_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design features without any value (dropped before imputation)."""
    return prep.empty_features(_long(spark, data_dir))


def standardized_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready values in long form: clipped, imputed and standardised."""
    p = prepare(spark, data_dir)
    long = to_long(p.standardized, p.scaler.features, None, ids=ROW)
    return long.select("stay_id", LABEL, "feature", "value")


def stratified_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train / validation / test assignment (70 / 15 / 15 per class); each split is written with its features."""
    p = prepare(spark, data_dir)
    path = new_output_path(spark, "stratified_split", out_dir)
    write_parquet(p.splits.drop("row_in_stay"), path, partition_by=["split"])
    return spark.read.parquet(path).select("stay_id", LABEL, "split")


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced cross-validation folds over the training rows."""
    p = prepare(spark, data_dir)
    train = p.splits.filter(F.col("split") == "train").select("stay_id", LABEL, "row_in_stay")
    keyed = train.withColumn("_k", F.concat_ws(":", "stay_id", "row_in_stay"))
    return stratified_folds(keyed, "_k", LABEL, 5, SEED).select("stay_id", LABEL, "fold")


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training split."""
    p = prepare(spark, data_dir)
    return class_weights(p.splits.filter(F.col("split") == "train"), LABEL)


def minority_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-survivor stay's five nearest non-survivor stays in standardised feature space."""
    p = prepare(spark, data_dir)
    pts = with_vector(p.standardized.filter(F.col(LABEL) == 1).dropDuplicates(["stay_id"]), p.scaler.features)
    return nearest_neighbours(materialize(pts.select("stay_id", "x")), "stay_id", "x", k=5, seed=SEED)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows, in long form."""
    p = prepare(spark, data_dir)
    wide = oversample_train(p)
    feats = p.scaler.features
    return arrays_to_long(with_vector(wide, feats), ["sample_id", "synthetic", LABEL], "x", feats)


def preprocess_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole preprocessing job, store the splits, check no nulls remain, report row counts."""
    p = prepare(spark, data_dir)
    path = stored_splits(p, out_dir=out_dir)
    stored = spark.read.parquet(path)
    feats = p.scaler.features
    nulls = stored.select(sum(F.col(f).isNull().cast("int") for f in feats).alias("n")).agg(F.sum("n")).first()[0]
    if nulls:
        raise ValueError(f"{nulls} missing values left after imputation")
    return stored.groupBy("split", LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
