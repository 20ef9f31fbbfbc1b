"""Windows of text that occur more than once in a corpus: what the word and the byte operators have in common.

A scan cuts each text into runs of windows that share a minimiser, the smallest hash of the short pieces in a window. Equal
windows have equal minimisers. Runs that are equal as a whole are settled by their hashes. Only where different runs share a minimiser do they
travel with their text, one for all equal ones, to the bucket of that minimiser, where windows are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.buffers import row_slices
from wardflow.session import materialize

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

RUN = "doc_id long, tag int, bucket long, packed long, start long, length long, known boolean, repeats boolean"
PIECE = "doc_id long, tag int, bucket long, start long, length long, piece binary"
SPAN = "doc_id long, tag int, start long, length long"


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, ``tag`` and ``text``; the tag keeps rows apart that have one ``doc_id`` but different texts.

    The key is never null. So inner and outer joins read the same rows of ``docs``, and Spark shuffles the texts once for both.
    """
    key = F.col("doc_id").cast("long")
    return docs.select(
        key.alias("doc_id"), F.coalesce(key, F.lit(-(1 << 63))).alias("key"), F.hash("text").alias("tag"), F.coalesce("text", F.lit("")).alias("text")
    )


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Texts that have some of ``runs``, with the list of these."""
    wanted = runs.groupBy("doc_id", "tag").agg(F.collect_set(F.struct("bucket", "start", "length")).alias("runs"))
    return docs.join(wanted.withColumnRenamed("doc_id", "key"), ["key", "tag"]).select("doc_id", "tag", "text", "runs")


def covered_windows(
    docs: DataFrame,
    scan: Batches,
    recurs: Callable[[Column, Window], Column],
    settle: Callable[[Window], tuple[Column, Column]],
    cut: Batches,
    solve: Batches,
    large: int | None = None,
    solve_large: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Runs of covered windows as ``doc_id, tag, start, length``.

    ``scan`` turns texts into runs, each with the hash ``packed`` of its text. Some are ``known`` to be covered from other texts at hand,
    and some may have ``repeats`` of their own windows. ``settle`` tells from all equal runs which are covered as a whole, and which stand
    for them in comparisons with others. Only these travel with their text, and only if ``recurs`` holds, which is told whether a
    bucket has different runs. ``cut`` adds a run's text, and ``solve`` gets whole buckets, one after another. ``solve_large`` gets the texts
    and runs of buckets from which more than ``large`` runs would travel, and returns their covered windows.
    """
    bucket, same = Window.partitionBy("bucket"), Window.partitionBy("bucket", "packed")
    covered, stands = settle(same)
    # One shuffle and one sort serve all windows.
    runs = docs.mapInArrow(scan, RUN).repartition("bucket").sortWithinPartitions("bucket", "packed")
    runs = runs.withColumn("open", recurs(F.min("packed").over(bucket) < F.max("packed").over(bucket), bucket))
    runs = runs.withColumns({"covered": F.col("known") | covered, "travels": ~F.col("known") & F.col("open") & stands})
    runs = runs.withColumn("crowd", F.sum(F.col("travels").cast("long")).over(bucket)).filter("covered or travels")
    runs = materialize(runs.select("doc_id", "tag", "bucket", "start", "length", "covered", "travels", "crowd"))
    travelling = runs.filter("travels")
    found = runs.filter("covered").select("doc_id", "tag", "start", "length")
    if solve_large:
        crowded = travelling.filter(F.col("crowd") > large)
        if not crowded.isEmpty():
            found = found.unionByName(solve_large(with_runs(docs, crowded)))
        travelling = travelling.filter(F.col("crowd") <= large)
    pieces = with_runs(docs, travelling).mapInArrow(cut, PIECE)
    return found.unionByName(pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(solve, SPAN))


def rewrite(docs: DataFrame, covered: DataFrame, write: Batches, schema: str) -> DataFrame:
    """Apply ``write`` to every text with ``spans``, the list of its runs of covered windows, null if it has none."""
    spans = covered.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return docs.join(spans.withColumnRenamed("doc_id", "key"), ["key", "tag"], "left").select("doc_id", "text", "spans").mapInArrow(write, schema)


def run_bounds(windows: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of runs of neighbouring ``windows``; ``same`` tells which belong with the one before."""
    first = np.flatnonzero(np.concatenate([[True], ~(same & (np.diff(windows) == 1))])) if len(windows) else np.zeros(0, np.int64)
    return first, np.diff(np.concatenate([first, [len(windows)]]))


def lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The joined elements of a list column and the row of each."""
    return column.flatten(), np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()) if not column.null_count else [len(x or ()) for x in column.to_pylist()])


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of bounded text, for operators that look at all texts of a batch together."""
    return row_slices(batches, "text")
