"""A recurrent network for short series with a yes-or-no outcome, trained where the rows are.

Rows are stored in blocks of some thousands. In each round, every block starts from the common weights and takes steps on its own
rows. The mean of the blocks' weights, by their rows, starts the next round. Weights are added up as whole numbers, so their
order doesn't matter and a rerun, or a task that is repeated after a loss, gives the same network.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import materialize

log = logging.getLogger(__name__)

#: Rows of a block, on average, and of a step.
BLOCK_ROWS, BATCH = 4096, 64
#: Steps that a block takes in a round at least; small blocks go over their rows several times.
LEAST_STEPS = 16
#: Most rounds, and rounds without a better loss on the held-out rows after which training ends.
MOST_ROUNDS, PATIENCE = 60, 8
RATE, DECAY = 0.01, 0.01
#: Sums over rows count in units of this size.
UNIT = 2.0**-24


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class RecurrentModel:
    """Gated recurrent units that read ``inputs`` numbers a step; the state after the last step gives the outcome's log-odds.

    All weights are in one vector: those of the inputs, of the state, the gates' constants, and those of the outcome.
    """

    inputs: int
    units: int
    weights: np.ndarray

    @classmethod
    def start(cls, inputs: int, units: int = 12, seed: int = 42) -> RecurrentModel:
        """Small random weights; the outcome begins at even odds."""
        rng = np.random.default_rng(seed)
        model = cls(inputs, units, np.zeros(3 * units * (inputs + units + 1) + units + 1))
        for part in model.parts()[:2]:
            part[:] = rng.normal(0, 1 / math.sqrt(len(part)), part.shape)
        return model

    def parts(self, vector: np.ndarray | None = None) -> list[np.ndarray]:
        """Views of the weights, or of a vector shaped like them, by their use."""
        vector, n = self.weights if vector is None else vector, self.units
        ends = np.cumsum([3 * n * self.inputs, 3 * n * n, 3 * n, n])
        a, b, c, d, e = np.split(vector, ends)
        return [a.reshape(self.inputs, 3 * n), b.reshape(n, 3 * n), c, d, e]

    def _states(self, x: np.ndarray) -> tuple[list[np.ndarray], list[tuple]]:
        """States before and after each step, and each step's keep gate, reset gate, candidate and the candidate's share of the state."""
        by_input, by_state, constant, *_ = self.parts()
        states, gates, n = [np.zeros((len(x), self.units))], [], self.units
        for t in range(x.shape[1]):
            a, u = x[:, t] @ by_input + constant, states[-1] @ by_state
            keep, reset = sigmoid(a[:, :n] + u[:, :n]), sigmoid(a[:, n : 2 * n] + u[:, n : 2 * n])
            new = np.tanh(a[:, 2 * n :] + reset * u[:, 2 * n :])
            gates.append((keep, reset, new, u[:, 2 * n :]))
            states.append(keep * states[-1] + (1 - keep) * new)
        return states, gates

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the outcome for series of shape (rows, steps, inputs)."""
        *_, out, constant = self.parts()
        return self._states(x)[0][-1] @ out + constant[0]

    def gradient(self, x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Derivative of the weighted log loss by every weight."""
        states, gates = self._states(x)
        _, by_state, _, out, constant = self.parts()
        result = np.zeros_like(self.weights)
        d_input, d_state, d_constant, d_out, d_end = self.parts(result)
        off = weight * (sigmoid(states[-1] @ out + constant[0]) - label)
        d_out += off @ states[-1]
        d_end += off.sum()
        back = off[:, None] * out
        for t in range(x.shape[1] - 1, -1, -1):
            (keep, reset, new, share), before = gates[t], states[t]
            to_new = back * (1 - keep) * (1 - new**2)
            to_keep = back * (before - new) * keep * (1 - keep)
            to_reset = to_new * share * reset * (1 - reset)
            d_input += x[:, t].T @ np.hstack([to_keep, to_reset, to_new])
            d_constant += np.hstack([to_keep, to_reset, to_new]).sum(axis=0)
            through = np.hstack([to_keep, to_reset, to_new * reset])
            d_state += before.T @ through
            back = back * keep + through @ by_state.T
        return result

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.inputs, self.units, self.weights.tolist())
        spark.createDataFrame([row], "inputs int, units int, weights array<double>").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RecurrentModel:
        row = spark.read.parquet(path).first()
        return cls(row["inputs"], row["units"], np.array(row["weights"]))


def improved(model: RecurrentModel, x: np.ndarray, label: np.ndarray, weight: np.ndarray, rate: float, seed: int) -> np.ndarray:
    """Weights after some steps on these rows, each scaled by the usual size of its gradient (Adam)."""
    own = RecurrentModel(model.inputs, model.units, model.weights.copy())
    rng = np.random.default_rng(seed)
    batches = max(1, len(x) // BATCH)
    mean, square, step = np.zeros_like(own.weights), np.zeros_like(own.weights), 0
    for _ in range(math.ceil(LEAST_STEPS / batches)):
        for at in np.array_split(rng.permutation(len(x)), batches):
            step += 1
            slope = own.gradient(x[at], label[at], weight[at]) / len(at) + DECAY * own.weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            own.weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return own.weights


def packed_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Store ``x`` (a series as one array), ``label`` and ``held_out`` in blocks: one row each, ordered by key."""
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))

    def pack(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["key", "label"], kind="stable")
        arrays = np.stack(own["x"]).astype(np.float32), own["label"].to_numpy(np.int8), own["held_out"].to_numpy(np.int8)
        return pd.DataFrame([(own["block"].iloc[0], *(a.tobytes() for a in arrays))], columns=["block", "x", "label", "held_out"])

    block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block")
    chosen = rows.select(block, F.col(key).alias("key"), "x", F.col("label").cast("int").alias("label"), F.col("held_out").cast("int").alias("held_out"))
    return materialize(chosen.groupBy("block").applyInPandas(pack, "block int, x binary, label binary, held_out binary"))


def fit_recurrent(rows: DataFrame, key: str, inputs: int, seed: int = 42) -> RecurrentModel:
    """Fit on ``key, x, label, held_out``; ``x`` is a series as one array, with ``inputs`` numbers a step.

    Both classes weigh alike. Held-out rows are never fitted on; they choose the round whose weights are kept, and without any
    the last round's are. If the rows to fit on are of one class, the network stays as it began.
    """
    model = RecurrentModel.start(inputs, seed=seed)
    counts = {(int(r[0]), int(r[1])): r[2] for r in rows.groupBy(F.col("held_out").cast("int"), "label").count().collect()}
    fitted = np.array([counts.get((0, c), 0) for c in (0, 1)])
    if not fitted.all():
        log.warning("a network needs rows of both classes to be fitted")
        return model
    balance = fitted.sum() / (2.0 * fitted)
    blocks, total = packed_blocks(rows, key), int(fitted.sum())
    judged = any(held for held, _ in counts)
    best, least, since = model.weights, math.inf, 0
    for number in range(MOST_ROUNDS + 1):
        loss, weights = _round(blocks, model, balance, seed + number, RATE / (1 + number / 10))
        if judged and loss < least:
            best, least, since = model.weights, loss, 0
        elif judged and (since := since + 1) >= PATIENCE:
            break
        if number < MOST_ROUNDS:
            model = RecurrentModel(inputs, model.units, weights / total)
    return RecurrentModel(inputs, model.units, best if judged else model.weights)


def _round(blocks: DataFrame, model: RecurrentModel, balance: np.ndarray, seed: int, rate: float) -> tuple[float, np.ndarray]:
    """Loss of the given weights on the held-out rows, and the sum over the other rows of their blocks' new weights."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(model.weights) + 1, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                label, held = (np.frombuffer(row[c], np.int8) for c in ("label", "held_out"))
                x = np.frombuffer(row["x"], np.float32).astype(float).reshape(len(label), -1, model.inputs)
                weight, own = balance[label], held == 0
                z = model.log_odds(x[~own])
                loss = (weight[~own] * (np.logaddexp(0, z) - label[~own] * z)).sum()
                sums[0] += round(loss / UNIT)
                if own.any():
                    new = improved(model, x[own], label[own], weight[own], rate, seed + row["block"])
                    sums[1:] += np.rint(new / UNIT).astype(np.int64) * int(own.sum())
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(sums)], pa.array(sums))], ["sums"])

    parts = blocks.mapInArrow(train, "sums array<long>").select(F.posexplode("sums").alias("at", "part"))
    total = parts.groupBy("at").agg(F.sum("part").alias("total")).collect()  # one number for each weight
    sums = np.array([r["total"] for r in sorted(total)]) * UNIT
    return float(sums[0]), sums[1:]


def series_scores(rows: DataFrame, model: RecurrentModel) -> DataFrame:
    """Add ``score``, the outcome's probability, to rows with a series in ``x``."""

    @F.pandas_udf("double")
    def probability(x: pd.Series) -> pd.Series:
        return pd.Series(sigmoid(model.log_odds(np.stack(x).reshape(len(x), -1, model.inputs))) if len(x) else [], dtype=float)

    return rows.withColumn("score", probability("x"))
