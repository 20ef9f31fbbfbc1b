"""Histogram trees against a search over every split, and large tables against small ones. All rows are made up."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.operators import histogram_trees as trees
from wardflow.operators.histogram_trees import TreeSettings
from wardflow.plans import models

FEATURES = ["a", "b", "c", "flat"]


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 9, 90), rng.integers(0, 30, 90), rng.normal(size=90).round(1), np.ones(90)]).astype(float)
    return x, (x[:, 0] + x[:, 1] / 5 + rng.normal(size=90) > 7).astype(float)


@pytest.fixture(scope="module")
def rows(spark, sample):
    x, y = sample
    table = [(i - 3, int(t), i % 3, *map(float, r)) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(table, "id long, y int, fold int, " + ", ".join(f"{f} double" for f in FEATURES)).repartition(4).cache()


def grow_by_search(x, y, margin, rows, depth, s):
    """The output of every row after one tree, found by trying each feature and value in turn."""
    p = 1 / (1 + np.exp(-margin))
    g, h = p - y, p * (1 - p)

    def term(part):
        return g[part].sum() ** 2 / (h[part].sum() + 1)

    best = (max(s.gamma, trees.LEAST_GAIN), None)
    for f in range(x.shape[1]) if depth else ():
        for v in np.unique(x[rows, f])[:-1]:
            left, right = rows[x[rows, f] <= v], rows[x[rows, f] > v]
            if min(h[left].sum(), h[right].sum()) >= s.min_child_weight:
                gain = term(left) + term(right) - term(rows)
                if gain > best[0] + 1e-9:
                    best = (gain, (left, right))
    if not best[1]:
        return {int(i): -s.learning_rate * g[rows].sum() / (h[rows].sum() + 1) for i in rows}
    return grow_by_search(x, y, margin, best[1][0], depth - 1, s) | grow_by_search(x, y, margin, best[1][1], depth - 1, s)


@pytest.mark.parametrize("gamma,least", [(0.0, 1.0), (1.5, 1.0), (0.0, 4.0)])
def test_boosting_takes_the_best_splits(spark, rows, sample, gamma, least):
    x, y = sample
    s = TreeSettings(trees=3, max_depth=3, learning_rate=0.3, gamma=gamma, min_child_weight=least)
    margin = np.zeros(len(y))
    for _ in range(s.trees):
        out = grow_by_search(x, y, margin, np.arange(len(y)), s.max_depth, s)
        margin = margin + np.array([out[i] for i in range(len(y))])
    table = trees.bin_table(rows, "id", "y", FEATURES)
    model = trees.TreeModel.from_trees(table, s, trees.fit_trees(table, s))
    scored = models.score(model, rows, "boosted_trees").orderBy("id").select("probability_1").collect()
    np.testing.assert_allclose([r[0] for r in scored], 1 / (1 + np.exp(-margin)), atol=1e-5)


def test_large_tables_give_the_same_trees(spark, rows, monkeypatch):
    settings = [
        TreeSettings(trees=3, max_depth=3, row_subsample=0.8, column_subsample=0.7, held_out=0),
        TreeSettings(boosted=False, trees=4, max_depth=0, node_features=2, min_samples_leaf=2, held_out=1),
        TreeSettings(boosted=False, trees=2, max_depth=4, weigh_subsample=True, held_out=2),
    ]

    def scores():
        table = trees.bin_table(rows, "id", "y", FEATURES, "fold")
        return table, sorted(map(tuple, trees.held_out_scores(table, settings).collect()))

    small, expected = scores()
    assert small.local and [sum(r[0] == i for r in expected) for i in range(3)] == [30, 30, 30]
    monkeypatch.setattr(trees, "LOCAL_BYTES", 0)
    monkeypatch.setattr(trees, "BLOCK_ROWS", 13)
    monkeypatch.setattr(trees, "WAITING_TREES", 2)
    monkeypatch.setattr(trees, "PASS_NODES", 6)
    large, found = scores()
    assert not large.local and found == expected


def test_a_fold_without_deaths_has_no_score(spark, rows):
    data = models.TrainingData("", FEATURES, rows.withColumnsRenamed({"id": "sample_id"}).withColumns({"label": F.lit(1), "fold": F.col("fold")}), rows)
    metrics, model = models.search_trees(data, [models.boosted(rounds=2)])
    assert metrics == [None] and len(model.nodes) == 2  # no split helps when all labels are equal


def crowded_block(rows, features):
    """Rows whose labels hardly depend on their features, so that unlimited trees get many nodes."""
    rng = np.random.default_rng(3)
    bins = rng.integers(0, rng.integers(2, trees.BINS + 1, features), (rows, features)).astype(np.uint8)
    label = (bins[:, 0] + rng.normal(0, 60, rows) > 30).astype(float)
    return trees.Block(bins, label, np.arange(rows), np.arange(rows, dtype=np.int32) % 5)


@pytest.mark.parametrize("s", [
    TreeSettings(trees=2, max_depth=7, row_subsample=0.8, column_subsample=0.6, held_out=1),
    TreeSettings(boosted=False, trees=2, max_depth=0, min_samples_split=5, held_out=2),
    TreeSettings(boosted=False, trees=2, max_depth=0, node_features=3, min_samples_leaf=2),
])
def test_a_block_gives_the_trees_of_a_search_over_all_sums(s):
    block = crowded_block(1500, 12)
    found, _ = trees.fit_block(s, block)
    margin = np.zeros(len(block.key))
    for t, tree in enumerate(found):
        g = trees.gradients(s, block, t, margin, trees.class_rows(block, s.held_out))
        rows = np.flatnonzero(g[:, 1])
        node, growth = np.zeros(len(rows), np.int64), trees.grow(s, t, block.bins.shape[1])
        levels, looked_at, *_ = next(growth)
        try:
            while True:
                levels, looked_at, *_ = growth.send(trees.best_splits(s, trees.node_sums(block.bins, rows, node, looked_at, g), looked_at))
                _, rows, node = trees.descend(levels[-1], block.bins, rows, node)
        except StopIteration as done:
            expected = done.value
        assert len(tree) == len(expected) > 5
        for own, other in zip(tree, expected):
            inner = other.feature >= 0
            for name in ("feature", "value", "cover", "gain"):
                np.testing.assert_array_equal(getattr(own, name), getattr(other, name))
            np.testing.assert_array_equal(own.cut[inner], other.cut[inner])
        margin += trees.outputs(tree, block.bins)


def test_memory_does_not_grow_with_the_nodes_of_a_level():
    block = crowded_block(6000, 100)
    tracemalloc.start()
    try:
        found, _ = trees.fit_block(TreeSettings(boosted=False, trees=1, max_depth=0), block)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert max(len(level.feature) for level in found[0]) > 100
    assert peak < 60 << 20


def test_no_aggregate_holds_the_quantiles_of_all_features(spark, monkeypatch):
    names = [f"f{i}" for i in range(7)]
    rows = spark.range(0, 500, 1, 3).select(*(((F.col("id") * (i + 3)) % 211).cast("double").alias(f) for i, f in enumerate(names[:-1])), F.lit(None).alias("f6"))
    asked, agg = [], type(rows).agg
    monkeypatch.setattr(type(rows), "agg", lambda self, *columns: asked.append(str(columns).count("percentile_approx")) or agg(self, *columns))
    monkeypatch.setattr(trees, "FEATURES_AT_ONCE", 3)
    cuts = trees.find_cuts(rows, names)
    assert asked == [3, 3, 1] and len(cuts[-1]) == 0
    for i, found in enumerate(cuts[:-1]):
        values = np.sort(np.arange(500) * (i + 3) % 211)
        wanted = np.unique(values[[int(np.ceil(500 * n / trees.BINS)) - 1 for n in range(1, trees.BINS)]])
        assert np.array_equal(found, wanted[wanted < values[-1]])


def test_shared_out_trees_come_in_order(spark, rows):
    s = TreeSettings(boosted=False, trees=9, max_depth=3, node_features=2)
    table = trees.bin_table(rows, "id", "y", FEATURES)
    for own, other in zip(trees.fit_trees(table, s), trees.fit_block(s, trees._whole(table))[0], strict=True):
        assert all(np.array_equal(a.value, b.value) for a, b in zip(own, other, strict=True))


def test_default_forest_is_grown_whole_trees_at_a_time(spark, rows, monkeypatch):
    train = rows.select(F.col("id").alias("sample_id"), F.col("y").cast("double").alias("label"), F.lit(1.0).alias("w"), *FEATURES)
    model = models.fit_default_forest(train, FEATURES)
    assert isinstance(model, trees.TreeModel) and model.nodes.tree.nunique() == 100
    scored = models.score(model, train, "random_forest").select("predicted", "label").collect()
    assert np.mean([r.predicted == r.label for r in scored]) > 0.95
    monkeypatch.setattr(trees, "LOCAL_BYTES", 0)
    assert not isinstance(models.fit_default_forest(train, FEATURES), trees.TreeModel)
