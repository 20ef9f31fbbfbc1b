"""Logistic regressions with many penalties and folds, fitted side by side by Newton's method.

One pass over the rows gives the loss, gradient and second derivatives of every fit at its own coefficients. These are
small, whatever the number of rows, and each fit takes its next step from them. A dozen or two passes serve a whole grid.
An absolute-value penalty turns each step into a small problem of its own.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import materialize

log = logging.getLogger(__name__)

#: Passes after which the remaining fits are reported as unfinished, and the relative gain at which a fit is done.
MOST_PASSES, LEAST_GAIN = 100, 1e-9
#: Feature values in a partition: at most, and at least where there are idle cores. Each partition sends sums for every fit.
PARTITION_BYTES, SMALL_PARTITION_BYTES = 64 << 20, 2 << 20


@dataclass(frozen=True)
class LogisticFit:
    """Inverse penalty strength, ``l1`` or ``l2``, and the fold that is left out; -1 leaves out none."""

    c: float
    penalty: str
    held_out: int = -1


@dataclass
class Progress:
    """A fit's best coefficients so far, the intercept last, the objective there, and the next coefficients to try."""

    best: np.ndarray
    objective: float
    trial: np.ndarray
    done: bool = False


def penalty(fit: LogisticFit, b: np.ndarray) -> float:
    return (np.abs(b[:-1]).sum() if fit.penalty == "l1" else (b[:-1] ** 2).sum() / 2) / fit.c


def newton_step(fit: LogisticFit, b: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """The change of ``b`` that minimises the quadratic model of the objective."""
    strength = np.append(np.full(len(b) - 1, 1 / fit.c), 0.0)
    ridge = 1e-10 * (1 + np.trace(curvature) / len(b))
    if fit.penalty == "l2":
        return np.linalg.solve(curvature + np.diag(strength + ridge), -(gradient + strength * b))
    return _sparse_step(b, gradient, curvature + ridge * np.eye(len(b)), strength)


def _sparse_step(b: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """The step under an absolute-value penalty.

    Sweeps over single coefficients find out which are zero. The others then move together to the minimum for their signs, or
    until the first of them reaches zero, so that features which are nearly the same don't hold up each other.
    """
    at, slope, scale = b.copy(), gradient.copy(), np.diag(curvature)
    for _ in range(300):
        for _ in range(3):
            for j in range(len(at)):
                aim = at[j] - slope[j] / scale[j]
                new = np.sign(aim) * max(abs(aim) - strength[j] / scale[j], 0.0)
                if new != at[j]:
                    slope += curvature[j] * (new - at[j])
                    at[j] = new
        free = np.flatnonzero((at != 0) | (strength == 0))
        move = np.linalg.solve(curvature[np.ix_(free, free)], -(slope[free] + strength[free] * np.sign(at[free])))
        crosses = (strength[free] > 0) & (np.sign(at[free] + move) != np.sign(at[free]))
        reach = np.where(crosses, -at[free] / np.where(crosses, move, 1.0), 1.0)
        part = min(1.0, reach.min(initial=1.0))
        at[free] += part * move
        at[free[crosses & (reach == part)]] = 0.0
        slope = gradient + curvature @ (at - b)
        if part == 1.0 and (np.abs(slope[at == 0]) <= strength[at == 0] + 1e-7).all():
            break
    return at - b


def advance(fit: LogisticFit, p: Progress, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> Progress:
    """Take the tried coefficients if they are better and step on from them; else try half the way."""
    objective = loss + penalty(fit, p.trial)
    gain = p.objective - objective
    if gain < 0:
        trial = (p.best + p.trial) / 2
        return Progress(p.best, p.objective, trial, bool(np.abs(trial - p.best).max() < 1e-12))
    trial = p.trial + newton_step(fit, p.trial, gradient, curvature)
    return Progress(p.trial, objective, trial, bool(gain < LEAST_GAIN * (1 + abs(objective))))


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Features with a column of ones, label, fold, and the fold whose fits alone use a row (-1: any)."""
    x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return np.column_stack([x, np.ones(len(x))]), *(batch[c].to_numpy(zero_copy_only=False) for c in ("label", "fold", "only"))


def _chosen(rows: DataFrame) -> DataFrame:
    only = F.coalesce("only", F.lit(-1)) if "only" in rows.columns else F.lit(-1)
    return rows.select("x", F.col("label").cast("int").alias("label"), F.col("fold").cast("int").alias("fold"), only.cast("int").alias("only"))


def class_counts(rows: DataFrame, folds: set[int]) -> dict[int, np.ndarray]:
    """Rows of both classes that the fits without each fold are given."""
    counts = _chosen(rows).groupBy("fold", "only", "label").count().collect()
    return {k: np.array([sum(r[3] for r in counts if r[0] != k and r[1] in (-1, k) and r[2] == c) for c in (0, 1)]) for k in folds}


def in_partitions(rows: DataFrame, values: int | None = None) -> DataFrame:
    """Store rows with ``x`` in partitions that suit ``fit_grid``.

    ``values`` is the number of feature values in all rows. Without it they are counted, which computes rows that aren't stored.
    """
    if values is None:
        first = rows.select(F.size("x")).first()
        values = rows.count() * (first[0] if first else 0)
    size = values * 8
    busy = min(math.ceil(size / SMALL_PARTITION_BYTES), rows.sparkSession.sparkContext.defaultParallelism)
    return materialize(rows.repartition(max(1, busy, math.ceil(size / PARTITION_BYTES))))


def fit_grid(rows: DataFrame, fits: list[LogisticFit]) -> list[np.ndarray | None]:
    """Coefficients of each fit, the intercept last; None where its rows are of one class.

    ``rows`` has ``x`` (features), ``label`` (0 or 1) and ``fold``. If it has ``only``, rows with a value there take part only
    in the fits that leave out that fold. Classes are weighed alike. ``rows`` is read once for each pass, so it should be
    stored, as ``in_partitions`` does.
    """
    counts = class_counts(rows, {f.held_out for f in fits})
    weights = {k: n.sum() / (2.0 * np.maximum(n, 1)) for k, n in counts.items()}
    first = rows.select(F.size("x")).first()
    size = (first[0] if first else 0) + 1
    progress = {i: Progress(np.zeros(size), np.inf, np.zeros(size)) for i, f in enumerate(fits) if counts[f.held_out].min() > 0}
    rows = _chosen(rows)
    for _ in range(MOST_PASSES):
        going = {i: p for i, p in progress.items() if not p.done}
        if not going:
            break
        progress |= _one_pass(rows, fits, going, weights)
    else:
        log.warning("%d of %d fits were not finished after %d passes", sum(not p.done for p in progress.values()), len(fits), MOST_PASSES)
    return [progress[i].best if i in progress else None for i in range(len(fits))]


def _sums(x: np.ndarray, y: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Loss, gradient and second derivatives of weighed rows at ``b``, one after the other."""
    z = x @ b
    p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
    scaled = x * np.sqrt(w * p * (1 - p))[:, None]  # a product with itself takes half the time
    return np.concatenate([[(w * (np.logaddexp(0, z) - y * z)).sum()], x.T @ (w * (p - y)), (scaled.T @ scaled).ravel()])


def _one_pass(rows: DataFrame, fits: list[LogisticFit], going: dict[int, Progress], weights: dict[int, np.ndarray]) -> dict[int, Progress]:
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            x, label, fold, only = _arrays(batch)
            for held_out in {fits[i].held_out for i in going} if len(x) else ():
                use = (fold != held_out) & ((only == -1) | (only == held_out))
                part, y = x[use], label[use]
                w = weights[held_out][y]
                found: dict[bytes, np.ndarray] = {}  # fits with the same coefficients, as at the start, share their sums
                for i in (i for i in going if fits[i].held_out == held_out):
                    if (at := going[i].trial.tobytes()) not in found:
                        found[at] = _sums(part, y, w, going[i].trial)
                    sums[i] = sums.get(i, 0) + found[at]
        for i, own in sums.items():
            yield pa.RecordBatch.from_pydict({"fit": [i], "sums": [own.tobytes()]})

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, 0
        for batch in batches:
            for i, own in zip(batch["fit"].to_pylist(), batch["sums"]):
                if at is not None and i != at:
                    yield moved(at, total)
                    total = 0
                at, total = i, total + np.frombuffer(own.as_buffer())
        if at is not None:
            yield moved(at, total)

    def moved(i: int, total: np.ndarray) -> pa.RecordBatch:
        size = len(going[i].trial)
        after = advance(fits[i], going[i], float(total[0]), total[1 : size + 1], total[size + 1 :].reshape(size, size))
        return pa.RecordBatch.from_pydict({"fit": [i], "progress": [pickle.dumps(after)]})

    sums = rows.mapInArrow(gather, "fit long, sums binary").repartition("fit").sortWithinPartitions("fit")
    return {i: pickle.loads(p) for i, p in sums.mapInArrow(step, "fit long, progress binary").collect()}


def held_out_scores(rows: DataFrame, fits: list[LogisticFit], coefficients: list[np.ndarray | None]) -> DataFrame:
    """Probabilities of the rows that each fit has not seen: ``fit, label, score``. Rows with ``only`` are never scored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, label, fold, only = _arrays(batch)
                for i, (fit, b) in enumerate(zip(fits, coefficients)):
                    own = (fold == fit.held_out) & (only == -1)
                    if b is not None and own.any():
                        p = 1 / (1 + np.exp(-np.clip(x[own] @ b, -700, 700)))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(p), i)), pa.array(label[own]), pa.array(p)], ["fit", "label", "score"])

    return _chosen(rows).mapInArrow(score, "fit long, label int, score double")


@dataclass
class LogisticModel:
    """A fitted logistic regression of named feature columns."""

    features: list[str]
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, rows: DataFrame, features: list[str], c: float, penalty: str) -> LogisticModel:
        """Fit one setting on ``x, label, fold``. Rows of a single class give that class for certain."""
        rows = in_partitions(rows)
        (found,) = fit_grid(rows, [LogisticFit(c, penalty)])
        if found is None:
            only = rows.select("label").first()
            if only is None:
                raise ValueError("there are no rows to fit a model on")
            found = np.append(np.zeros(len(features)), np.inf if only[0] else -np.inf)
        return cls(features, found[:-1], float(found[-1]))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, f, float(b), self.intercept) for i, (f, b) in enumerate(zip(self.features, self.coefficients))]
        spark.createDataFrame(rows, "place int, feature string, coefficient double, intercept double").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        rows = sorted(spark.read.parquet(path).select("place", "feature", "coefficient", "intercept").collect())
        return cls([r[1] for r in rows], np.array([r[2] for r in rows]), rows[0][3])

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``probability``, the vector of both classes' probabilities. Fails on a missing feature value."""
        terms = [F.col(f).cast("double") * float(b) for f, b in zip(self.features, self.coefficients)]
        p = 1 / (1 + F.exp(-(sum(terms[1:], terms[0]) + self.intercept)))
        p = F.when(p.isNull() | F.isnan(p), F.raise_error(F.lit("a feature has no value")).cast("double")).otherwise(p)
        scored = rows.withColumn("_p", p)
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), "_p"))).drop("_p")
