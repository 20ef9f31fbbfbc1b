"""Boosted trees and random forests grown on binned features, many fits at a time.

Every feature is cut into at most 64 bins once. A tree grows level by level: the rows' gradients are summed for each node,
feature and bin, and the cumulative sums give every possible split and its second-order gain. All settings and folds share
the binned table, and a pass over it serves the next level of every tree that is being grown.

A table within ``LOCAL_BYTES`` goes to every task, which then needs no further exchange, and each task grows whole models.
A larger one stays in blocks on the executors; then every pass is one Spark job, and only the chosen splits come back.
Gradients are rounded to a fixed step, so that their sums don't depend on the order of the rows and both ways give the same
trees.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import discard, materialize

BINS = 64
#: Largest binned table that is sent to every task, and rows of a block of a larger one.
LOCAL_BYTES, BLOCK_ROWS = 64 << 20, 16_384
#: Most nodes whose sums are gathered in one pass, and finished trees of a fit that wait to be added to the stored margins.
PASS_NODES, WAITING_TREES = 1024, 16
#: Rows whose bins are looked up at once, and sums that are searched at once, on one block; both stay in a processor's cache.
PIECE_ROWS, GROUP_CELLS = 256, 1 << 16
#: Features whose quantiles are found by one aggregate.
FEATURES_AT_ONCE = 12
#: Most tasks that share the trees of one forest.
FOREST_TASKS = 64
#: Gradients are multiples of this; sums over 500 million rows stay exact.
STEP = 2.0**-24
LEAST_GAIN = 1e-6


@dataclass(frozen=True)
class TreeSettings:
    """What one model is grown with. ``held_out`` names the fold that is left out; -1 leaves out none.

    A boosted tree's splits need a gain of ``gamma`` and a sum of second derivatives of ``min_child_weight`` on both sides. A
    forest's trees see each row as often as a Poisson draw says, weigh the classes alike, and look at ``node_features``
    random features for each split. ``max_depth`` 0 sets no limit.
    """

    boosted: bool = True
    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    row_subsample: float = 1.0
    column_subsample: float = 1.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    node_features: int = 0
    weigh_subsample: bool = False
    held_out: int = -1
    seed: int = 42

    @property
    def penalty(self) -> float:
        return 1.0 if self.boosted else 0.0


@dataclass
class Level:
    """The nodes of one depth. Children of the k-th split node are the nodes 2k and 2k + 1 of the next level."""

    feature: np.ndarray  # -1 for a leaf
    cut: np.ndarray  # last bin that goes left
    value: np.ndarray  # a leaf's output
    cover: np.ndarray  # summed weight
    gain: np.ndarray


@dataclass
class Splits:
    """The best split of each node, with the sums of the node and of its left side."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    total: np.ndarray  # (nodes, channels): gradient, weight and, for a forest, rows
    left: np.ndarray


@dataclass
class Block:
    """Binned rows."""

    bins: np.ndarray
    label: np.ndarray
    key: np.ndarray
    fold: np.ndarray

    def joined(self, other: Block) -> Block:
        return Block(*(np.concatenate([a, b]) for a, b in zip(vars(self).values(), vars(other).values())))


Tree = list[Level]
Growth = Generator[tuple[Tree, np.ndarray, np.ndarray | None], Splits, Tree]


def uniform(key: np.ndarray, *numbers: int) -> np.ndarray:
    """A number in [0, 1) for each key, decided by the key and the other numbers."""
    h = key.astype(np.uint64)
    for n in numbers:
        h = (h + np.uint64((n * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(29)
        h *= np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(32)
    return (h >> np.uint64(11)).astype(np.float64) * 2.0**-53


def gradients(s: TreeSettings, block: Block, tree: int, margin: np.ndarray, class_rows: np.ndarray) -> np.ndarray:
    """Gradient and weight of each row for one tree, and for a forest its count; the rows without a part in it are zero.

    ``class_rows`` counts the rows of each class outside the held-out fold.
    """
    u = uniform(block.key, s.seed, tree)
    if s.boosted:
        p = 1.0 / (1.0 + np.exp(-margin))
        drawn, slope, weight = (u < s.row_subsample).astype(float), p - block.label, np.maximum(p * (1.0 - p), STEP)
    else:
        drawn = np.searchsorted(np.cumsum([0.36787944, 0.36787944, 0.18393972, 0.06131324, 0.01532831, 0.00306566, 0.00051094]), u, "right")
        if s.weigh_subsample:  # a draw of class sizes; the sums of a large sample hardly differ from the whole's
            class_rows = np.maximum(1, np.random.default_rng([s.seed, tree]).poisson(class_rows))
        weight = drawn * (class_rows.sum() / (2.0 * np.maximum(class_rows, 1)))[block.label.astype(int)]
        slope = weight * block.label
    channels = [np.round(x / STEP) * STEP for x in (slope, weight)] + ([] if s.boosted else [np.ones(len(u))])
    return np.stack(channels, axis=1) * ((drawn > 0) & (block.fold != s.held_out))[:, None]


def node_sums(bins: np.ndarray, rows: np.ndarray, node: np.ndarray, looked_at: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Sums of ``g`` over ``rows`` for each node, feature that it looks at, and bin: ``(channels, nodes, features, BINS)``."""
    nodes, k = looked_at.shape
    at = bins[rows[:, None], looked_at[node]] + (node[:, None] * k + np.arange(k)) * BINS
    flat = at.ravel()
    sums = [np.bincount(flat, np.repeat(channel[rows], k), nodes * k * BINS) for channel in g.T]
    return np.stack(sums).reshape(-1, nodes, k, BINS)


def least_side(s: TreeSettings) -> float:
    """What the last channel must add up to on both sides of a split: a boosted tree's weight, or a forest's rows."""
    return max(s.min_child_weight if s.boosted else s.min_samples_leaf, STEP)


def best_splits(s: TreeSettings, sums: np.ndarray, looked_at: np.ndarray) -> Splits:
    """The split with the largest gain of each node; of equal ones, the first feature and smallest cut."""
    left = np.cumsum(sums, axis=3)
    total = left[:, :, :1, -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = sum(sign * x[0] ** 2 / (x[1] + s.penalty) for sign, x in ((1, left), (1, right), (-1, total)))
    gain = np.where(np.minimum(left[-1], right[-1]) >= least_side(s), gain, -np.inf).reshape(len(looked_at), -1)
    best = gain.argmax(axis=1)
    each = np.arange(len(best))
    k, cut = best // BINS, best % BINS
    return Splits(looked_at[each, k], cut, gain[each, best], total[:, :, 0, 0].T, left[:, each, k, cut].T)


def grow(s: TreeSettings, tree: int, features: int) -> Growth:
    """Grow one tree. Yields the levels so far, the features that each new node looks at and the nodes' sums (None for the
    root), and is sent their splits."""
    rng = np.random.default_rng([s.seed, tree])
    usable = np.arange(features)
    if s.boosted and s.column_subsample < 1:
        usable = np.sort(rng.choice(features, max(1, round(features * s.column_subsample)), replace=False))
    levels: Tree = []
    nodes, below = 1, None
    while True:
        looked_at = np.broadcast_to(usable, (nodes, len(usable)))
        if 0 < s.node_features < features:
            looked_at = np.sort(np.argpartition(rng.random((nodes, features)), s.node_features, axis=1)[:, : s.node_features], axis=1)
        found = yield levels, looked_at, below
        split = found.gain > max(s.gamma, LEAST_GAIN) if s.boosted else (found.gain > LEAST_GAIN) & (found.total[:, 2] >= s.min_samples_split)
        levels.append(_level(s, found.total, np.where(split, found.feature, -1), found.cut, found.gain))
        if not split.any():
            return levels
        left = found.left[split]
        below = np.stack([left, found.total[split] - left], axis=1).reshape(-1, left.shape[1])
        if len(levels) == s.max_depth:
            none = np.full(len(below), -1)
            levels.append(_level(s, below, none, none, np.zeros(len(below))))
            return levels
        nodes = len(below)


def _level(s: TreeSettings, total: np.ndarray, feature: np.ndarray, cut: np.ndarray, gain: np.ndarray) -> Level:
    ratio = total[:, 0] / np.maximum(total[:, 1] + s.penalty, STEP)
    return Level(feature, cut, -s.learning_rate * ratio if s.boosted else ratio, total[:, 1], np.where(feature < 0, 0.0, gain))


def descend(level: Level, bins: np.ndarray, rows: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows go on below a level, the rows and their nodes there."""
    inner = level.feature[node] >= 0
    rows, node = rows[inner], node[inner]
    first = 2 * (np.cumsum(level.feature >= 0) - 1)
    return inner, rows, first[node] + (bins[rows, level.feature[node]] > level.cut[node])


def outputs(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row ends in."""
    out, rows, node = np.zeros(len(bins)), np.arange(len(bins)), np.zeros(len(bins), np.int64)
    for level in tree:
        inner, below, place = descend(level, bins, rows, node)
        out[rows[~inner]] = level.value[node[~inner]]
        rows, node = below, place
    return out


def class_rows(block: Block, held_out: int) -> np.ndarray:
    return np.bincount(block.label[block.fold != held_out].astype(int), minlength=2)


def can_split(s: TreeSettings, total: np.ndarray) -> np.ndarray:
    """Which nodes may have a split at all: those with enough rows and, in a forest, with both classes."""
    if s.boosted:
        return total[:, 1] >= 2 * s.min_child_weight
    return (total[:, 2] >= max(s.min_samples_split, 2 * s.min_samples_leaf)) & (total[:, 0] > 0) & (total[:, 0] < total[:, 1])


class Columns:
    """The features that every node of a tree looks at, with the used bins of all of them side by side as cells."""

    def __init__(self, bins: np.ndarray, usable: np.ndarray):
        self.bins = bins if len(usable) == bins.shape[1] else bins[:, usable]
        sizes = self.bins.max(axis=0).astype(np.int64) + 1
        self.start = np.cumsum(sizes) - sizes
        self.place = np.repeat(np.arange(len(sizes)), sizes)
        self.feature, self.cut = usable[self.place], np.arange(len(self.place)) - self.start[self.place]

    def sums(self, rows: np.ndarray, node: np.ndarray, nodes: int, g: np.ndarray) -> np.ndarray:
        """Sums of ``g`` over ``rows`` for each node and cell: ``(channels, nodes, cells)``."""
        k, cells = self.bins.shape[1], len(self.place)
        out = np.zeros((g.shape[1], nodes * cells))
        flat, weight = np.empty((PIECE_ROWS, k), np.int64), np.empty((PIECE_ROWS, k))  # every piece uses this memory again
        for at in range(0, len(rows), PIECE_ROWS):
            piece = rows[at : at + PIECE_ROWS]
            n, first = len(piece), node[at]  # rows come in the order of their nodes
            np.add(self.bins[piece], self.start, out=flat[:n])
            if node[at + n - 1] > first:
                flat[:n] += ((node[at : at + n] - first) * cells)[:, None]
            for own, channel in zip(out, g[piece].T):
                weight[:n] = channel[:, None]
                found = np.bincount(flat[:n].ravel(), weight[:n].ravel())
                own[first * cells : first * cells + len(found)] += found
        return out.reshape(-1, nodes, cells)

    def best(self, s: TreeSettings, sums: np.ndarray) -> Splits:
        """As ``best_splits``, of sums by cell."""
        left = np.cumsum(sums, axis=2)
        total = left[:, :, self.start[1] - 1 if len(self.start) > 1 else -1, None].copy()
        left -= total * self.place  # each earlier feature has added the node's total
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[0] ** 2 / (left[1] + s.penalty)
            gain += right[0] ** 2 / (right[1] + s.penalty)
            gain -= total[0] ** 2 / (total[1] + s.penalty)
        gain[np.minimum(left[-1], right[-1]) < least_side(s)] = -np.inf
        cell, each = gain.argmax(axis=1), np.arange(len(gain))
        return Splits(self.feature[cell], self.cut[cell], gain[each, cell], total[:, :, 0].T, left[:, each, cell].T)


class LevelSearch:
    """Finds the splits of one tree's levels on one block, a few nodes at a time.

    Where all nodes look at the same features, the sums of a large node's larger child are the node's less those of the other
    child. This is exact, because gradients are multiples of ``STEP``.
    """

    def __init__(self, s: TreeSettings, block: Block, g: np.ndarray):
        self.s, self.bins, self.g = s, block.bins, g
        self.rows = np.flatnonzero(g[:, 1])
        self.node = np.zeros(len(self.rows), np.int64)
        self.kept: dict[int, np.ndarray] = {}  # sums of large nodes
        self.large = max(64, len(self.rows) // 256)
        self.columns: Columns | None = None

    def splits(self, looked_at: np.ndarray, total: np.ndarray | None) -> Splits:
        """The best split of each node; those that can't have one get a gain of minus infinity."""
        nodes = len(looked_at)
        if total is None:
            total = self.g[self.rows].sum(axis=0)[None]
        found = Splits(np.zeros(nodes, np.int64), np.zeros(nodes, np.int64), np.full(nodes, -np.inf), total, np.zeros_like(total))
        ends = np.cumsum(np.bincount(self.node, minlength=nodes))
        starts = np.concatenate([[0], ends[:-1]])
        alike = not 0 < self.s.node_features < self.bins.shape[1]
        if alike and not self.columns:
            self.columns = Columns(self.bins, looked_at[0])
        kept: dict[int, np.ndarray] = {}
        wanted = np.flatnonzero(can_split(self.s, total))
        size = max(2, GROUP_CELLS // (len(self.columns.place) if alike else looked_at.shape[1] * BINS)) // 2 * 2
        for pair in np.split(wanted, np.flatnonzero(np.diff(wanted // size)) + 1):  # both children of a node are in one group
            if len(pair):
                own = self._alike(pair, starts, ends, kept) if alike else self._apart(pair, starts, ends, looked_at)
                for whole, part in zip((found.feature, found.cut, found.gain, found.left), (own.feature, own.cut, own.gain, own.left)):
                    whole[pair] = part
        self.kept = kept
        return found

    def _rows_of(self, nodes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of some nodes, in the nodes' order, and each row's place in ``nodes``."""
        sizes = (ends - starts)[nodes]
        place = np.repeat(np.arange(len(nodes)), sizes)
        return self.rows[np.arange(len(place)) + (starts[nodes] - np.cumsum(sizes) + sizes)[place]], place

    def _apart(self, nodes: np.ndarray, starts: np.ndarray, ends: np.ndarray, looked_at: np.ndarray) -> Splits:
        rows, place = self._rows_of(nodes, starts, ends)
        sums = 0
        for at in range(0, max(1, len(rows)), 64 * PIECE_ROWS):
            sums = sums + node_sums(self.bins, rows[at : at + 64 * PIECE_ROWS], place[at : at + 64 * PIECE_ROWS], looked_at[nodes], self.g)
        return best_splits(self.s, sums, looked_at[nodes])

    def _alike(self, nodes: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: dict[int, np.ndarray]) -> Splits:
        sizes = ends - starts
        # A node whose parent's sums are kept is read only if it is the smaller child; its sibling is then the difference.
        derived = np.array([n // 2 in self.kept and (sizes[n], n) > (sizes[n ^ 1], n ^ 1) for n in nodes.tolist()])
        read = np.union1d(nodes[~derived], nodes[derived] ^ 1)
        sums = self.columns.sums(*self._rows_of(read, starts, ends), len(read), self.g)
        own = np.empty((sums.shape[0], len(nodes), sums.shape[2]))
        own[:, ~derived] = sums[:, np.searchsorted(read, nodes[~derived])]
        for i in np.flatnonzero(derived):
            np.subtract(self.kept[nodes[i] // 2], sums[:, np.searchsorted(read, nodes[i] ^ 1)], out=own[:, i])
        for i in np.flatnonzero(sizes[nodes] >= self.large):
            kept[int(nodes[i])] = own[:, i].copy()
        return self.columns.best(self.s, own)

    def descend(self, level: Level) -> None:
        """Go on to the children of a level's nodes."""
        _, rows, node = descend(level, self.bins, self.rows, self.node)
        order = np.argsort(node, kind="stable")
        self.rows, self.node = rows[order], node[order]
        below = np.cumsum(level.feature >= 0) - 1  # a split node's children are 2k and 2k + 1
        self.kept = {int(below[n]): sums for n, sums in self.kept.items() if level.feature[n] >= 0}


def fit_block(s: TreeSettings, block: Block, numbers: Iterable[int] | None = None) -> tuple[list[Tree], np.ndarray]:
    """Grow a whole model, or some trees of a forest, on one block; returns the trees and every row's margin or mean output."""
    margin, trees, sizes = np.zeros(len(block.key)), [], class_rows(block, s.held_out)
    for t in range(s.trees) if numbers is None else numbers:
        search = LevelSearch(s, block, gradients(s, block, t, margin, sizes))
        growth = grow(s, t, block.bins.shape[1])
        levels, looked_at, total = next(growth)
        try:
            while True:
                levels, looked_at, total = growth.send(search.splits(looked_at, total))
                search.descend(levels[-1])
        except StopIteration as done:
            trees.append(done.value)
        margin += outputs(trees[-1], block.bins) / (1 if s.boosted else s.trees)
    return trees, margin


# ------------------------------------------------------------------------------- tables


@dataclass
class BinnedTable:
    """Training rows in blocks, with the cuts between each feature's bins."""

    features: list[str]
    cuts: list[np.ndarray]
    blocks: DataFrame
    rows: int
    class_rows: dict[int, np.ndarray]  # by held-out fold

    @property
    def local(self) -> bool:
        return self.rows * (len(self.features) + 24) <= LOCAL_BYTES


BLOCK = "block long, bins binary, label binary, key binary, fold binary"


def find_cuts(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Upper bounds of each feature's bins but the last: its quantiles, or all values if these are few.

    The features are shared out among aggregates that run side by side, since each one ends in a single task.
    """
    shares = F.lit([i / BINS for i in range(1, BINS)])  # made once: each literal is a call to the JVM
    parts = []
    for at in range(0, len(features), FEATURES_AT_ONCE):
        values = [(i, F.col(f).cast("double")) for i, f in enumerate(features[at : at + FEATURES_AT_ONCE], at)]
        found = [F.struct(F.lit(i).alias("i"), F.percentile_approx(v, shares, 10_000).alias("q"), F.max(v).alias("top")) for i, v in values]
        parts.append(rows.agg(F.array(*found).alias("found")))
    found = {i: (q, top) for row in reduce(DataFrame.union, parts).collect() for i, q, top in row["found"]}
    return [np.unique([v for v in (q or []) if v < top]) for q, top in (found[i] for i in range(len(features)))]


def bin_table(rows: DataFrame, key: str, label: str, features: list[str], fold: str | None = None) -> BinnedTable:
    """Bin training rows. ``label`` is 0 or 1; ``key`` decides random draws; without ``fold``, no row can be held out."""
    cuts = find_cuts(rows, features)
    held = F.col(fold).cast("int") if fold else F.lit(-2)
    chosen = rows.select(F.col(key).cast("long").alias("_key"), F.col(label).cast("double").alias("_label"), held.alias("_fold"), *features)

    def to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at : at + BLOCK_ROWS]
                bins = np.stack([np.searchsorted(c, part[f].to_numpy(float)) for f, c in zip(features, cuts)], axis=1).astype(np.uint8)
                columns = (bins, part["_label"].to_numpy(float), part["_key"].to_numpy(np.int64), part["_fold"].to_numpy(np.int32))
                yield pd.DataFrame([[int(columns[2].min()), *(c.tobytes() for c in columns)]], columns=["block", "bins", "label", "key", "fold"])

    blocks = materialize(chosen.mapInPandas(to_blocks, BLOCK).withColumn("block", F.monotonically_increasing_id()))
    counts = chosen.groupBy("_fold", "_label").count().collect()
    sizes = {}
    for held_out in {-1} | {int(r[0]) for r in counts}:
        sizes[held_out] = np.array([sum(r[2] for r in counts if r[0] != held_out and r[1] == c) for c in (0, 1)])
    return BinnedTable(features, cuts, blocks, sum(r[2] for r in counts), sizes)


def read_block(row: dict) -> Block:
    label = np.frombuffer(row["label"], float)
    return Block(
        np.frombuffer(row["bins"], np.uint8).reshape(len(label), -1), label, np.frombuffer(row["key"], np.int64), np.frombuffer(row["fold"], np.int32)
    )


def _whole(table: BinnedTable) -> Block:
    """A small table as one block, its rows in order of their keys."""
    parts = [read_block(r.asDict()) for r in table.blocks.collect()]
    block = parts[0]
    for part in parts[1:]:
        block = block.joined(part)
    order = np.lexsort((block.label, block.key))
    return Block(*(x[order] for x in vars(block).values()))


def held_out_scores(table: BinnedTable, settings: list[TreeSettings]) -> DataFrame:
    """Fit every setting and score the rows it has not seen: ``fit, label, score``; a boosted score is in log-odds."""
    spark = table.blocks.sparkSession
    schema = "fit int, label int, score double"
    if not table.local:
        _, blocks = fit_in_passes(table, settings)

        def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    block = read_block(row)
                    for fit, margin in enumerate(np.frombuffer(row["margins"]).reshape(len(settings), -1)):
                        yield _scores(fit, settings[fit], block, margin)

        return blocks.mapInArrow(unseen, schema)
    shared = spark.sparkContext.broadcast(_whole(table))
    # The longest fits begin first, so that none is left running alone at the end.
    features = len(table.features)
    order = sorted(range(len(settings)), key=lambda i: -settings[i].trees * (settings[i].node_features or features) * (settings[i].max_depth or 30))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in (order[n] for n in batch["id"].to_pylist()):
                yield _scores(i, settings[i], shared.value, fit_block(settings[i], shared.value)[1])

    return materialize(spark.range(0, len(settings), 1, len(settings)).mapInArrow(fit, schema))


def _scores(fit: int, s: TreeSettings, block: Block, margin: np.ndarray) -> pa.RecordBatch:
    held = block.fold == s.held_out
    columns = [np.full(held.sum(), fit, np.int32), block.label[held].astype(np.int32), margin[held]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["fit", "label", "score"])


def fit_trees(table: BinnedTable, settings: TreeSettings) -> list[Tree]:
    """Fit one model on all rows. On a small table, the trees of a forest are shared out among the tasks."""
    if not table.local:
        return fit_in_passes(table, [settings])[0][0]
    spark = table.blocks.sparkSession
    shared = spark.sparkContext.broadcast(_whole(table))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch["id"].to_pylist():
                numbers = None if settings.boosted else [first]
                yield pa.RecordBatch.from_pydict({"first": [first], "trees": [pickle.dumps(fit_block(settings, shared.value, numbers)[0])]})

    starts = 1 if settings.boosted else settings.trees
    parts = spark.range(0, starts, 1, min(starts, FOREST_TASKS)).mapInArrow(fit, "first long, trees binary").collect()
    return [tree for _, own in sorted(parts) for tree in pickle.loads(own)]


# ---------------------------------------------------------------- tables of any size


@dataclass
class Request:
    """The next level of a tree that is being grown."""

    fit: int
    tree: int
    growth: Growth
    levels: Tree
    looked_at: np.ndarray
    total: np.ndarray | None


def fit_in_passes(table: BinnedTable, settings: list[TreeSettings]) -> tuple[list[list[Tree]], DataFrame]:
    """Grow all models side by side; returns the trees of each and the blocks with their rows' ``margins``.

    Each pass sums the gradients for the next level of many trees. Boosted trees of a model follow each other; the trees of a
    forest are grown at the same time.
    """
    features = len(table.features)
    trees: list[dict[int, Tree]] = [{} for _ in settings]
    waiting: dict[int, list[Tree]] = defaultdict(list)
    blocks = _add_margins(table.blocks.withColumn("margins", F.lit(None).cast("binary")), settings, waiting)

    def start(fit: int, tree: int) -> Request:
        growth = grow(settings[fit], tree, features)
        return Request(fit, tree, growth, *next(growth))

    open_trees = [start(i, t) for i, s in enumerate(settings) for t in range(1 if s.boosted else s.trees)]
    while open_trees:
        size, asked = 0, []
        while open_trees and (not asked or size + len(open_trees[0].looked_at) <= PASS_NODES):
            asked.append(open_trees.pop(0))
            size += len(asked[-1].looked_at)
        for request, splits in zip(asked, _one_pass(table, settings, blocks, waiting, asked)):
            try:
                request.levels, request.looked_at, request.total = request.growth.send(splits)
                open_trees.append(request)
            except StopIteration as done:
                fit = request.fit
                trees[fit][request.tree] = done.value
                waiting[fit].append(done.value)
                if settings[fit].boosted and request.tree + 1 < settings[fit].trees:
                    open_trees.append(start(fit, request.tree + 1))
        if max(map(len, waiting.values()), default=0) >= WAITING_TREES:
            blocks = _add_margins(blocks, settings, waiting)
    return [[own[t] for t in sorted(own)] for own in trees], _add_margins(blocks, settings, waiting)


def _add_margins(blocks: DataFrame, settings: list[TreeSettings], waiting: dict[int, list[Tree]]) -> DataFrame:
    """Add the outputs of finished trees to the margins that are stored with the blocks, and forget these trees."""
    added = {fit: list(own) for fit, own in waiting.items()}
    waiting.clear()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = read_block(row)
                out = np.frombuffer(row["margins"]).reshape(len(settings), -1).copy() if row["margins"] else np.zeros((len(settings), len(block.key)))
                for fit, own in added.items():
                    out[fit] = _with_trees(settings[fit], block, out[fit], own)
                yield pa.RecordBatch.from_pydict({c: [v] for c, v in (row | {"margins": out.tobytes()}).items()})

    new = materialize(blocks.mapInArrow(add, BLOCK + ", margins binary"))
    discard(blocks)
    return new


def _with_trees(s: TreeSettings, block: Block, margin: np.ndarray, trees: list[Tree]) -> np.ndarray:
    for tree in trees:
        margin = margin + outputs(tree, block.bins) / (1 if s.boosted else s.trees)
    return margin


def _one_pass(table: BinnedTable, settings: list[TreeSettings], blocks: DataFrame, waiting: dict[int, list[Tree]], asked: list[Request]) -> list[Splits]:
    """The best splits of the nodes that each request asks for."""
    work = [(r.fit, r.tree, list(r.levels), r.looked_at) for r in asked]
    pending = dict(waiting)
    sizes = table.class_rows

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                block = read_block(row)
                stored = np.frombuffer(row["margins"]).reshape(len(settings), -1)
                for i, (fit, tree, levels, looked_at) in enumerate(work):
                    s = settings[fit]
                    margin = _with_trees(s, block, stored[fit], pending.get(fit, ())) if s.boosted else stored[fit]
                    g = gradients(s, block, tree, margin, sizes[s.held_out])
                    rows = np.flatnonzero(g[:, 1])
                    node = np.zeros(len(rows), np.int64)
                    for level in levels:
                        _, rows, node = descend(level, block.bins, rows, node)
                    sums[i] = sums.get(i, 0) + node_sums(block.bins, rows, node, looked_at, g)
        for i, own in sums.items():
            parts = own.transpose(1, 2, 0, 3)  # a row for each node and feature
            nodes, k = parts.shape[:2]
            columns = {"request": np.full(nodes * k, i), "node": np.repeat(np.arange(nodes), k), "place": np.tile(np.arange(k), nodes)}
            yield pa.RecordBatch.from_pydict({**columns, "sums": [p.tobytes() for p in parts.reshape(nodes * k, -1)]})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own = None, None
        for batch in batches:
            for i, node, place, sums in zip(*(batch[c].to_pylist() for c in ("request", "node", "place", "sums"))):
                if (i, node) != at:
                    if at:
                        yield best(*at, own)
                    at, own = (i, node), np.zeros((work[i][3].shape[1], 2 if settings[work[i][0]].boosted else 3, BINS))
                own[place] += np.frombuffer(sums).reshape(own.shape[1:])
        if at:
            yield best(*at, own)

    def best(i: int, node: int, own: np.ndarray) -> pa.RecordBatch:
        found = best_splits(settings[work[i][0]], own.transpose(1, 0, 2)[:, None], work[i][3][node : node + 1])
        return pa.RecordBatch.from_pydict({"request": [i], "node": [node], "splits": [pickle.dumps(found)]})

    found = (
        blocks.mapInArrow(gather, "request long, node long, place long, sums binary")
        .repartition("request", "node")
        .sortWithinPartitions("request", "node")
        .mapInArrow(choose, "request long, node long, splits binary")
    )
    by_request: dict[int, dict[int, Splits]] = defaultdict(dict)
    for i, node, splits in found.collect():  # one row for each node of the pass
        by_request[i][node] = pickle.loads(splits)
    return [
        Splits(*(np.concatenate(parts) for parts in zip(*(vars(by_request[i][n]).values() for n in range(len(r.looked_at))))))
        for i, r in enumerate(asked)
    ]


# ------------------------------------------------------------------------------- models


NODES = "tree int, node int, feature int, threshold double, left int, right int, value double, cover double, gain double"


@dataclass
class TreeModel:
    """A fitted ensemble as a table of nodes. Rows whose feature is at most the threshold go left."""

    features: list[str]
    boosted: bool
    nodes: pd.DataFrame

    @classmethod
    def from_trees(cls, table: BinnedTable, s: TreeSettings, trees: list[Tree]) -> TreeModel:
        parts = []
        for t, levels in enumerate(trees):
            first = np.cumsum([0] + [len(level.feature) for level in levels])
            for depth, level in enumerate(levels):
                inner = level.feature >= 0
                left = np.where(inner, first[depth + 1] + 2 * (np.cumsum(inner) - 1), -1)
                cut = [float(table.cuts[f][c]) if f >= 0 else 0.0 for f, c in zip(level.feature, level.cut)]
                value = level.value / (1 if s.boosted else len(trees))
                parts.append(
                    pd.DataFrame({
                        "tree": t, "node": first[depth] + np.arange(len(inner)), "feature": level.feature, "threshold": cut, "left": left,
                        "right": np.where(inner, left + 1, -1), "value": value, "cover": level.cover, "gain": level.gain,
                    })
                )
        return cls(table.features, s.boosted, pd.concat(parts, ignore_index=True))

    def save(self, spark: SparkSession, path: str) -> None:
        kind = F.lit("boosted" if self.boosted else "forest").alias("kind")
        nodes = spark.createDataFrame(self.nodes, NODES)
        nodes.select("*", kind, F.array(*map(F.lit, self.features)).alias("features")).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        stored = spark.read.parquet(path)
        about = stored.select("kind", "features").first()
        nodes = stored.drop("kind", "features").toPandas().sort_values(["tree", "node"], ignore_index=True)
        return cls(list(about["features"]), about["kind"] == "boosted", nodes)

    def importance(self) -> np.ndarray:
        """Each feature's share of the gain of all splits."""
        inner = self.nodes[self.nodes.feature >= 0]
        gain = np.bincount(inner.feature, inner.gain, len(self.features))
        return gain / gain.sum() if gain.sum() else np.full(len(gain), 1 / len(gain))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``probability``, the vector of both classes' probabilities, to rows with the model's features."""
        features, boosted = self.features, self.boosted
        shared = rows.sparkSession.sparkContext.broadcast(
            [{c: own[c].to_numpy() for c in ("feature", "threshold", "left", "value")} for _, own in self.nodes.groupby("tree")]
        )

        @F.pandas_udf("double")
        def output(columns: pd.DataFrame) -> pd.Series:
            x = columns.to_numpy(float)
            total = np.zeros(len(x))
            each = np.arange(len(x))
            for tree in shared.value:
                node = np.zeros(len(x), np.int64)
                while (inner := tree["feature"][node] >= 0).any():
                    right = x[each, tree["feature"][node]] > tree["threshold"][node]
                    node = np.where(inner, tree["left"][node] + right, node)
                total += tree["value"][node]
            return pd.Series(1 / (1 + np.exp(-total)) if boosted else total)

        p = output(F.struct(*(F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features))))
        scored = rows.withColumn("_p", p)
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), "_p"))).drop("_p")
