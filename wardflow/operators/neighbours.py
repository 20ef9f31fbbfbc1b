"""Exact k nearest neighbours in Euclidean space without comparing every pair.

A bounded number of pivot points (chosen by seeded hash, at most ``max_pivots``) is broadcast.
Each point is assigned to its nearest pivot (a Voronoi cell) and gets an upper bound ``r`` on its
k-th neighbour distance: the k-th nearest pivot other than itself, since pivots are real points.
A cell can hold a point within ``r`` only if the point's distance to the cell's bisecting
hyperplane, ``(d(x, p_c)^2 - d(x, p_own)^2) / (2 d(p_c, p_own))``, is at most ``r``; only those
cells are probed.

Small cells are packed into blocks of bounded size and crowded ones are cut into several. A block and a chunk of the points that
probe it meet in one task with their whole vectors, and only the k nearest of each point in the block come back. The result is
exact: nothing that could be one of the k nearest is skipped, and no group grows with a crowded cell.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import materialize

#: Fewest points in a block of a large table, and pairs whose distance is measured at once.
LEAST_BLOCK, PIECE_PAIRS = 1024, 1 << 14


def _pivot_ids(points: DataFrame, key: str, count: int, seed: int) -> DataFrame:
    h = F.xxhash64(F.lit(seed), F.lit("pivot"), F.col(key))
    return points.orderBy(h, F.col(key)).limit(count)


def _blocks_of_cells(members: dict[int, int], order: list[int], size: int) -> list[list[int]]:
    """The blocks that hold each cell's members: neighbouring small cells share one, a crowded cell has several of its own."""
    blocks: list[list[int]] = [[] for _ in order]
    at, filled = 0, 0
    for cell in order:
        count = members.get(cell, 0)
        if filled and filled + count > size:
            at, filled = at + 1, 0
        pieces = max(1, math.ceil(count / size))
        blocks[cell] = list(range(at, at + pieces))
        at, filled = at + pieces - 1, size if pieces > 1 else filled + count
    return blocks


def nearest_neighbours(
    points: DataFrame,
    key: str,
    vec: str,
    k: int = 5,
    seed: int = 42,
    max_pivots: int = 256,
    block: int = 8192,
) -> DataFrame:
    """``(key, rank, neighbour_id, distance)``: each point's up to ``k`` nearest other points.

    Ties go to the smaller id; another point at distance 0 counts; a point never lists itself.
    ``points`` needs one row per key with a fixed-length ``array<double>`` column ``vec``.
    """
    spark = points.sparkSession
    n = points.count()
    if n <= 1:
        return spark.createDataFrame([], f"{key} bigint, rank int, neighbour_id bigint, distance double")
    m = int(min(max_pivots, max(k + 1, math.ceil(math.sqrt(n)))))
    pivots = _pivot_ids(points.select(key, vec), key, m, seed).collect()
    piv_ids = np.array([int(r[0]) for r in pivots], dtype=np.int64)
    piv = np.array([list(r[1]) for r in pivots], dtype=float)
    between = np.sqrt(np.maximum(((piv[:, None, :] - piv[None, :, :]) ** 2).sum(axis=2), 0.0))
    b_piv = spark.sparkContext.broadcast((piv_ids, piv, between))
    kk = min(k, n - 1)

    def assign(batches):
        ids_p, P, B = b_piv.value
        p_sq = (P * P).sum(axis=1)
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.vstack(pdf[vec].to_numpy()).astype(float)
            d2 = np.maximum((X * X).sum(axis=1)[:, None] + p_sq[None, :] - 2.0 * X @ P.T, 0.0)
            d = np.sqrt(d2)
            own = d.argmin(axis=1)
            me = pdf[key].to_numpy().astype(np.int64)
            others = np.where(ids_p[None, :] == me[:, None], np.inf, d)
            r = np.partition(others, kk - 1, axis=1)[:, kk - 1]
            r = r * (1.0 + 1e-9) + 1e-9
            d_own2 = d2[np.arange(len(me)), own]
            sep = B[own]
            with np.errstate(divide="ignore", invalid="ignore"):
                lb = np.where(sep > 0, (d2 - d_own2[:, None]) / (2.0 * sep), 0.0)
            lb = np.maximum(lb, 0.0)
            probe = lb <= r[:, None]
            probe[np.arange(len(me)), own] = True
            yield pd.DataFrame(
                {
                    key: me,
                    "x": [row.tobytes() for row in X],
                    "cell": own.astype(np.int32),
                    "probes": [np.nonzero(row)[0].astype(np.int32) for row in probe],
                    "r": r,
                }
            )

    placed = materialize(
        points.select(F.col(key).cast("bigint").alias(key), vec).mapInPandas(assign, f"{key} bigint, x binary, cell int, probes array<int>, r double")
    )
    size = min(block, max(LEAST_BLOCK, math.ceil(n / 8)))
    blocks = F.lit(_blocks_of_cells(dict(placed.groupBy("cell").count().collect()), between[0].argsort().tolist(), size))
    own, chunks = blocks[F.col("cell")], math.ceil(n / size)
    members = placed.select(
        F.col(key).alias("neighbour_id"), F.col("x").alias("y"), own[F.pmod(F.xxhash64(F.lit(seed), key), F.size(own)).cast("int")].alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
    )
    probed = F.array_distinct(F.flatten(F.transform("probes", lambda cell: blocks[cell])))
    probes = placed.select(key, "x", "r", F.explode(probed).alias("block"), F.pmod(F.xxhash64(F.lit(seed + 1), key), F.lit(chunks)).cast("int").alias("chunk"))

    def nearest_in_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({key: [], "neighbour_id": [], "distance": []})]
        if len(left) and len(right):
            X, Y = (np.frombuffer(b"".join(x)).reshape(len(x), -1) for x in (left["x"], right["y"]))
            ids, yid, y_sq = left[key].to_numpy(np.int64), right["neighbour_id"].to_numpy(np.int64), (Y * Y).sum(axis=1)
            for at in range(0, len(X), 256):
                x, me = X[at : at + 256], ids[at : at + 256]
                x_sq = (x * x).sum(axis=1)[:, None]
                d2 = np.where(me[:, None] == yid, np.inf, x_sq + y_sq - 2.0 * x @ Y.T)
                limit = left["r"].to_numpy()[at : at + 256, None] ** 2
                if len(yid) >= kk:
                    limit = np.minimum(limit, np.partition(d2, kk - 1, axis=1)[:, kk - 1 : kk])
                i, j = np.nonzero(d2 <= limit + 1e-9 * (1.0 + x_sq + y_sq.max()))  # products are rounded; the differences decide
                pieces = [slice(p, p + PIECE_PAIRS) for p in range(0, len(i), PIECE_PAIRS)]
                distance = np.concatenate([np.zeros(0), *(np.sqrt(((x[i[p]] - Y[j[p]]) ** 2).sum(axis=1)) for p in pieces)])
                order = np.lexsort((yid[j], np.round(distance, 10), i))
                i, j, distance = i[order], j[order], distance[order]
                first = np.arange(len(i)) - np.searchsorted(i, i) < kk
                found.append(pd.DataFrame({key: me[i[first]], "neighbour_id": yid[j[first]], "distance": distance[first]}))
        return pd.concat(found, ignore_index=True)

    group = ["block", "chunk"]
    measured = probes.groupBy(*group).cogroup(members.groupBy(*group)).applyInPandas(nearest_in_block, f"{key} bigint, neighbour_id bigint, distance double")
    # Distances equal up to rounding are ties, broken by the smaller id.
    w = Window.partitionBy(key).orderBy(F.round(F.col("distance"), 10), F.col("neighbour_id"))
    top = measured.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select(key, F.col("rank").cast("int"), "neighbour_id", "distance")
