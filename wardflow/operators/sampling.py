"""Reproducible stratified splits, folds, class weights and minority oversampling.

Randomness comes from hashing the seed with a row key (``xxhash64``), so every assignment depends
only on the rows and the seed, never on partitioning or row order. Exact per-class sizes come from
distributed positions (``dense_positions``) compared with quotas computed from the class counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.neighbours import nearest_neighbours
from wardflow.operators.ranking import dense_positions, hash_bucket
from wardflow.session import materialize


def largest_remainder(total: int, weights: dict, whole: int) -> dict:
    """Split ``total`` units in proportion to ``weights`` (summing to ``whole``): floors, then the
    leftover units to the largest fractional parts (ties to the smaller key)."""
    if whole == 0:
        return {k: 0 for k in weights}
    exact = {k: total * w / whole for k, w in weights.items()}
    base = {k: math.floor(v) for k, v in exact.items()}
    left = total - sum(base.values())
    order = sorted(weights, key=lambda k: (-(exact[k] - base[k]), k))
    for k in order[:left]:
        base[k] += 1
    return base


def split_quotas(class_counts: dict, held_out: float = 0.3) -> dict:
    """Per class: (test, validation, train) sizes. Held out ``ceil(held_out * n)`` split by class,
    then the test set is ``ceil(H / 2)`` split by the held-out class sizes."""
    n = sum(class_counts.values())
    H = math.ceil(held_out * n - 1e-9) if n else 0
    h = largest_remainder(H, class_counts, n)
    T = math.ceil(H / 2)
    t = largest_remainder(T, h, H)
    return {c: (t[c], h[c] - t[c], class_counts[c] - h[c]) for c in class_counts}


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def stratified_split(df: DataFrame, key: str, label: str, seed: int = 42, held_out: float = 0.3) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test') with exact per-class shares (70 / 15 / 15)."""
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}
    quotas = split_quotas(counts, held_out)
    h = seeded_hash(seed, key)
    ranked = dense_positions(df.withColumn("_h", h), [label], [F.col("_h"), F.col(key)], hash_bucket(F.col("_h")), "_pos")
    test_q = F.lit(None).cast("bigint")
    held_q = F.lit(None).cast("bigint")
    for c, (t, v, _) in quotas.items():
        test_q = F.when(F.col(label) == c, F.lit(t)).otherwise(test_q)
        held_q = F.when(F.col(label) == c, F.lit(t + v)).otherwise(held_q)
    split = F.when(F.col("_pos") <= test_q, F.lit("test")).when(F.col("_pos") <= held_q, F.lit("validation")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_pos")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` 0..k-1: within each class the fold sizes differ by at most one."""
    h = seeded_hash(seed, F.lit("fold"), key)
    ranked = dense_positions(df.withColumn("_h", h), [label], [F.col("_h"), F.col(key)], hash_bucket(F.col("_h")), "_pos")
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_h", "_pos")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weight ``n / (classes * n_c)`` per class present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("rows").cast("bigint"),
        (F.sum("rows").over(w).cast("double") / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"),
    )


def unit_interval(h: Column) -> Column:
    """A hash mapped to [0, 1) using its low 53 bits."""
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def smote(
    points: DataFrame,
    key: str,
    vec: str,
    label: str,
    deficit: int,
    minority: int,
    k: int = 5,
    seed: int = 42,
    knn: DataFrame | None = None,
) -> DataFrame:
    """``deficit`` synthetic rows of class ``minority``: ``x + u (y - x)`` for a seeded base point x,
    one of its ``k`` nearest minority neighbours y and ``u`` in [0, 1).

    ``points`` holds the minority points only; ``knn`` are their neighbours, if these are known already.
    Synthetic ids are ``-1, -2, ...`` (never a real key).
    """
    spark = points.sparkSession
    numbered = dense_positions(
        points.withColumn("_h", seeded_hash(seed, key)), [], [F.col("_h"), F.col(key)], hash_bucket(F.col("_h")), "_pos"
    ).drop("_h")
    m = points.count()
    if knn is None:
        knn = nearest_neighbours(points.select(key, vec), key, vec, k=k, seed=seed)
    fan = knn.groupBy(key).agg(F.count(F.lit(1)).alias("_nn"))
    j = spark.range(deficit).withColumnRenamed("id", "_j")
    base = F.pmod(seeded_hash(seed, F.lit("base"), "_j"), F.lit(m)) + 1
    picks = j.withColumn("_pos", base).join(numbered.select("_pos", F.col(key).alias("_x"), F.col(vec).alias("_xv")), "_pos", "inner")
    picks = picks.join(fan.withColumnRenamed(key, "_x"), "_x", "inner")
    picks = picks.withColumn("rank", (F.pmod(seeded_hash(seed, F.lit("neighbour"), "_j"), F.col("_nn")) + 1).cast("int"))
    picks = picks.join(knn.select(F.col(key).alias("_x"), "rank", "neighbour_id"), ["_x", "rank"], "inner")
    picks = picks.join(points.select(F.col(key).alias("neighbour_id"), F.col(vec).alias("_yv")), "neighbour_id", "inner")
    u = unit_interval(seeded_hash(seed, F.lit("gap"), "_j"))
    synth = F.zip_with(F.col("_xv"), F.col("_yv"), lambda a, b: a + u * (b - a))
    return picks.select(
        (-(F.col("_j") + 1)).alias("sample_id"),
        F.lit(minority).cast("int").alias(label),
        synth.alias(vec),
        F.col("_x").alias("base_id"),
        "neighbour_id",
    )


def smote_inside_folds(
    points: DataFrame, key: str, vec: str, label: str, deficits: dict[int, int], minority: int, k: int = 5, seed: int = 42
) -> DataFrame:
    """Synthetic rows for each held-out fold, made from the points outside it alone; ``only`` names that fold.

    ``points`` has one row per key with ``folds``, the folds that its rows lie in. The neighbours are searched once for all
    folds, with so many to spare that one search is nearly always enough. If the held-out fold takes too many of some point's
    neighbours, the search is repeated with twice as many.
    """
    n, reach = points.count(), 4 * k
    outside = {fold: F.size(F.array_remove("folds", fold)) > 0 for fold in deficits}
    usable = points.agg(*(F.count_if(c) for c in outside.values())).first()
    others = points.select(F.col(key).alias("neighbour_id"), F.col("folds").alias("_other"))
    while True:
        graph = materialize(nearest_neighbours(points.select(key, vec), key, vec, k=reach, seed=seed).join(points.select(key, "folds"), key).join(others, "neighbour_id"))
        free = {fold: F.size(F.array_remove("_other", fold)) > 0 for fold in deficits}
        found = points.join(graph.groupBy(key).agg(*(F.count_if(c).alias(f"_n{fold}") for fold, c in free.items())), key, "left")
        short = [outside[fold] & (F.coalesce(f"_n{fold}", F.lit(0)) < min(k, m - 1)) for fold, m in zip(deficits, usable)]
        if reach >= n - 1 or not found.filter(reduce(Column.__or__, short)).count():
            break
        reach *= 2
    parts = []
    for fold, deficit in deficits.items():
        nearest = Window.partitionBy(key).orderBy("rank")
        knn = graph.filter(outside[fold] & free[fold]).select(key, "neighbour_id", F.row_number().over(nearest).alias("rank")).filter(F.col("rank") <= k)
        made = smote(points.filter(outside[fold]).select(key, vec), key, vec, label, deficit, minority, k, seed, knn)
        parts.append(made.withColumn("only", F.lit(fold)))
    return reduce(DataFrame.unionByName, parts)


def arrays_to_long(df: DataFrame, ids: Sequence[str], vec: str, features: Sequence[str]) -> DataFrame:
    """Explode a feature array into ``(ids..., feature, value)`` using the feature name order."""
    names = F.array(*[F.lit(f) for f in features])
    z = F.transform(F.col(vec), lambda v, i: F.struct(names[i].alias("feature"), v.alias("value")))
    return df.select(*ids, F.explode(z).alias("_z")).select(*ids, F.col("_z.feature").alias("feature"), F.col("_z.value").alias("value"))
