"""Removal of passages that an earlier document has: runs of thirteen words, compared through super-k-mers.

Consecutive windows of thirteen words that share a minimiser of five words form a super-k-mer. It travels as one packed
string to its minimiser's bucket, where its windows are sorted together with all others of the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.buffers import firm_hashes, groups_of, mix, sliding_min, spans_union, text_buffer, words
from wardflow.llm.shared_windows import covered_windows, keyed, lists, rewrite, run_bounds, text_slices
from wardflow.llm.tables import read_corpus_table
from wardflow.session import materialize

WINDOW, MINIMISER = 13, 5
#: The windows of a bucket with more runs than this are compared one by one, by their digests.
LARGE_BUCKET = 50_000


def _minimisers(hashes: np.ndarray) -> np.ndarray:
    """The minimiser of the window that starts at each word, also where it runs into the next text."""
    padded = np.concatenate([hashes, np.zeros(MINIMISER, np.uint64)])
    short = np.zeros(len(hashes), np.uint64)
    for k in range(MINIMISER):
        short = short * np.uint64(0x9E3779B97F4A7C15) + padded[k : k + len(hashes)]
    return sliding_min(mix(short)[: max(len(hashes) - MINIMISER + 1, 0)], WINDOW - MINIMISER + 1)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = text_buffer(batch.column("text"))
        starts, ends, first = words(data, offsets)
        hashes = firm_hashes(data, starts, ends)
        least = _minimisers(hashes)
        row = np.repeat(np.arange(batch.num_rows), np.diff(first))
        # Rows without a key can't be earlier or later than others.
        keyed_row = np.asarray(batch.column("doc_id").is_valid())
        at = np.flatnonzero((np.arange(len(least)) + WINDOW <= first[1:][row[: len(least)]]) & keyed_row[row[: len(least)]])
        begin, length = run_bounds(at, least[at[1:]] == least[at[:-1]])
        begin = at[begin]
        doc = batch.column("doc_id").fill_null(0).to_numpy()[row[begin]]
        # Of equal runs at hand, the earliest document's decides about the others at once.
        packed = firm_hashes(hashes, begin, begin + length + WINDOW - 1)
        order = np.lexsort((doc, length, packed))
        new = np.ones(len(order), bool)
        new[1:] = (packed[order][1:] != packed[order][:-1]) | (length[order][1:] != length[order][:-1])
        known = np.zeros(len(order), bool)
        known[order] = doc[order] > doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        tag = batch.column("tag").to_numpy()[row[begin]]
        bucket = least[begin].view(np.int64)
        columns = [doc, tag, bucket, packed.view(np.int64), begin - first[:-1][row[begin]], length, known, np.zeros(len(begin), bool)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "tag", "bucket", "packed", "start", "length", "known", "repeats"])


def _has_later_runs(several: Column, bucket: Window) -> Column:
    return several & (F.min("doc_id").over(bucket) < F.max("doc_id").over(bucket))


def _later_copies(same: Window) -> tuple[Column, Column]:
    """Equal runs are covered but for those of the earliest document, which stand for them."""
    later = F.col("doc_id") > F.min("doc_id").over(same)
    return later, ~later


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        runs, row = lists(batch.column("runs"))
        texts = [t.encode().split() for t in batch.column("text").to_pylist()]
        start, length = runs.field(1), runs.field(2)
        piece = [b" ".join(texts[r][s : s + n + WINDOW - 1]) for r, s, n in zip(row.tolist(), start.to_pylist(), length.to_pylist())]
        key = pa.array(row)
        columns = [batch.column("doc_id").take(key), batch.column("tag").take(key), runs.field(0), start, length, pa.array(piece, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tag", "bucket", "start", "length", "piece"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 digest of every window of the runs."""
    for batch in text_slices(batches):
        for doc, tag, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "text", "runs"))):
            own = text.encode().split()
            at = [i for run in runs for i in range(run["start"], run["start"] + run["length"])]
            digest = [sha256(b" ".join(own[i : i + WINDOW])).digest() for i in at]
            columns = [pa.array([doc] * len(at), pa.int64()), pa.array([tag] * len(at), pa.int32()), pa.array(at, pa.int64()), pa.array(digest, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tag", "start", "digest"])


def _solve_large(texts: DataFrame) -> DataFrame:
    """Covered windows of very common minimisers.

    Spark finds each window's earliest document, combining before the shuffle, and may split the join that brings it to the others.
    """
    windows = materialize(texts.mapInArrow(_digests, "doc_id long, tag int, start long, digest binary"))
    earliest = windows.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    later = windows.join(earliest, "digest").filter("doc_id > earliest")
    return later.select("doc_id", "tag", "start", F.lit(1).cast("long").alias("length"))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups_of(batches, "bucket", least_rows=20_000):
        group = group.combine_chunks()
        data, offsets = text_buffer(group["piece"].chunk(0))
        starts, ends, first = words(data, offsets)
        length, doc = group["length"].to_numpy(), group["doc_id"].to_numpy()
        row = np.repeat(np.arange(len(length)), length)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        window = first[:-1][row] + inside
        begin, end = starts[window], ends[window + WINDOW - 1]
        # Sorting by bucket, hash and length brings equal windows together, the earliest document first.
        keys = (group["bucket"].to_numpy()[row], firm_hashes(data, begin, end), end - begin)
        order = np.lexsort((doc[row], *keys))
        new = np.ones(len(order), bool)
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        owner = doc[row][order]
        covered = np.zeros(len(order), bool)
        covered[order] = owner > owner[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        at = np.flatnonzero(covered)
        run, size = run_bounds(at, row[at[1:]] == row[at[:-1]])
        run = at[run]
        columns = [doc[row[run]], group["tag"].to_numpy()[row[run]], group["start"].to_numpy()[row[run]] + inside[run], size]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "tag", "start", "length"])


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
            kept = text.encode().split()
            n = len(kept)
            if spans.is_valid:
                start, length = (spans.values.field(k).to_numpy() for k in (0, 1))
                for a, b in reversed(list(zip(*spans_union(start, start + length + WINDOW - 1)))):
                    del kept[a:b]
            out.append((n, n - len(kept), b" ".join(kept).decode()))
        n, removed, text = zip(*out)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(removed), pa.array(text, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """Remove every word in a thirteen-word window that also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id, n_words, n_removed`` and ``kept``, the other words joined by one space. Words are runs of characters other than
    ASCII white space. Windows are judged on the input, not on what is left. Null, empty and short texts lose nothing, nor do rows
    without a ``doc_id``. Rows that repeat a ``doc_id`` are no earlier than each other.
    """
    docs = keyed(docs)
    covered = covered_windows(docs, _scan, _has_later_runs, _later_copies, _cut, _solve, LARGE_BUCKET, _solve_large)
    return rewrite(docs, covered, _write, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what it keeps."""
    kept = remove_earlier_passages(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
