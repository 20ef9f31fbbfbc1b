"""Removal of long byte strings that occur more than once, found by sorting suffixes with bucket-pointer refinement.

Windows that share a minimiser travel with their text to its bucket. There, all positions start in buckets of equal first
bytes. A bucket is refined by sorting its positions on the bucket identifiers that stand further on in the text, which doubles
the length on which its members agree. The refined identifiers serve the next round, until they stand for whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.buffers import firm_hashes, groups_of, sliding_min, span_hashes, spans_union, text_buffer
from wardflow.llm.shared_windows import covered_windows, keyed, lists, rewrite, run_bounds, text_slices
from wardflow.llm.tables import read_corpus_table

WINDOW, MINIMISER = 400, 128
#: Bytes on which the first buckets agree.
FIRST = 8
#: Low bits of a minimiser that hold its position, so that the leftmost of equal ones counts.
PLACE_BITS = 22


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = text_buffer(batch.column("text"))
        short = np.arange(max(len(data) - MINIMISER + 1, 0))
        hashes = span_hashes(data, short, short + MINIMISER)
        place = np.uint64((1 << PLACE_BITS) - 1)
        least = sliding_min(hashes & ~place | short.astype(np.uint64) & place, WINDOW - MINIMISER + 1)
        del short, hashes  # each is eight times the text
        inside = np.zeros(len(least) + 1, np.int64)
        for a, b in zip(offsets[:-1], offsets[1:] - WINDOW + 1):
            if b > a:
                inside[a] += 1
                inside[b] -= 1
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        least = least[at]
        del inside
        # A text that repeats itself at short distance has equal minimisers close by; they stay in one run, which then counts as open.
        moved = least[1:] != least[:-1]
        again = moved & (least[1:] >> np.uint64(PLACE_BITS) == least[:-1] >> np.uint64(PLACE_BITS)) & ((least[1:] - least[:-1]) & place <= np.uint64(MINIMISER))
        row = np.searchsorted(offsets, at, "right") - 1
        joined = (~moved | again) & (row[1:] == row[:-1]) & (np.diff(at) == 1)
        first, length = run_bounds(at, joined)
        repeats = np.add.reduceat(np.concatenate([[0], again & joined]), first) > 0 if len(first) else np.zeros(0, bool)
        begin, row = at[first], row[first]
        bucket = (least[first] >> np.uint64(PLACE_BITS)).view(np.int64)
        del at, least, moved, again, joined
        # Runs that are equal at hand are covered; the first of them still travels, for texts elsewhere.
        packed = firm_hashes(data, begin, begin + length + WINDOW - 1)
        order = np.lexsort((length, packed))
        same = (packed[order][1:] == packed[order][:-1]) & (length[order][1:] == length[order][:-1])
        later, twice = np.zeros(len(order), bool), np.zeros(len(order), bool)
        later[order[1:]] = same
        twice[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(order) else False
        doc, tag = batch.column("doc_id").fill_null(0).to_numpy()[row], batch.column("tag").to_numpy()[row]
        start = begin - offsets[:-1][row]
        travels = np.flatnonzero(~later)
        take = np.concatenate([travels, np.flatnonzero(twice)])
        known = np.arange(len(take)) >= len(travels)
        columns = [doc[take], tag[take], np.where(known, ~take, bucket[take]), packed.view(np.int64)[take], start[take], length[take], known, (repeats & ~later)[take] & ~known]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "tag", "bucket", "packed", "start", "length", "known", "repeats"])


def _copies(same: Window) -> tuple[Column, Column]:
    """Equal runs are covered, and the first of them stands for all."""
    place = F.struct("doc_id", "tag", "start")
    return F.count("*").over(same) > 1, place == F.min(place).over(same)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        runs, row = lists(batch.column("runs"))
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        start, length = runs.field(1).to_numpy(), runs.field(2).to_numpy()
        piece = [texts[r][s : s + n + WINDOW - 1] for r, s, n in zip(row.tolist(), start.tolist(), length.tolist())]
        key = pa.array(row)
        columns = [batch.column("doc_id").take(key), batch.column("tag").take(key), runs.field(0), runs.field(1), runs.field(2), pa.array(piece, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tag", "bucket", "start", "length", "piece"])


def equal_windows(data: np.ndarray, left: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Mark each position whose next ``window`` bytes also start at another position.

    ``left`` is how many bytes of its own text a position has before it, itself included.
    """
    padded = np.concatenate([data, np.zeros(FIRST, np.uint8)])
    value = np.zeros(len(data), np.uint64)
    for k in range(FIRST):
        value = value << np.uint64(8) | padded[k : k + len(data)]
    bucket = np.zeros(len(data), np.int64)
    live = np.flatnonzero(left >= min(FIRST, window))
    if window < FIRST:
        value >>= np.uint64(8 * (FIRST - window))
    keys, agreed = (value[live],), min(FIRST, window)
    fresh = 1
    while True:
        order = np.lexsort(keys)
        new = np.ones(len(order), bool)
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0) if len(order) else new[1:]
        bucket[live[order]] = fresh + np.cumsum(new)
        fresh += len(order) + 1
        # A position alone in its bucket is settled: its identifier stays its own.
        alone = new & np.concatenate([new[1:], [True]]) if len(order) else new
        live = np.sort(live[order[~alone]])
        if agreed == window or not len(live):
            break
        step = min(agreed, window - agreed)
        live = live[left[live] >= agreed + step]
        keys = (bucket[live + step], bucket[live])
        agreed += step
    out = np.zeros(len(data), bool)
    out[live] = agreed == window
    return out


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups_of(batches, "bucket", least_rows=1_000):
        group = group.combine_chunks()
        piece = group["piece"].chunk(0)
        data, offsets = text_buffer(piece)
        length, bucket = group["length"].to_numpy(), group["bucket"].to_numpy()
        # Equal pieces are covered as they are; one of them stands for all in the sorting.
        packed = firm_hashes(data, offsets[:-1], offsets[1:])
        order = np.lexsort((packed, length, bucket))
        same = np.all([k[order][1:] == k[order][:-1] for k in (packed, length, bucket)], axis=0)
        later, twice = np.zeros(len(order), bool), np.zeros(len(order), bool)
        later[order[1:]] = same
        twice[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        row = np.flatnonzero(~later)
        sizes = np.diff(offsets)[row]
        begin = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(row)), sizes)
        inside = np.arange(len(owner)) - begin[owner]
        found = np.flatnonzero(equal_windows(data[offsets[row][owner] + inside], sizes[owner] - inside))
        first, size = run_bounds(found, owner[found[1:]] == owner[found[:-1]])
        first = found[first]
        out = np.concatenate([row[owner[first]], np.flatnonzero(twice)])
        start = np.concatenate([inside[first], np.zeros(twice.sum(), np.int64)])
        size = np.concatenate([size, length[twice]])
        columns = [group["doc_id"].to_numpy()[out], group["tag"].to_numpy()[out], group["start"].to_numpy()[out] + start, size]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "tag", "start", "length"])


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
            data, cuts = text.encode(), ()
            if spans.is_valid:
                start, length = (spans.values.field(k).to_numpy() for k in (0, 1))
                cuts = list(zip(*spans_union(start, start + length + WINDOW - 1)))
            ends = [0, *(b for _, b in cuts)]
            kept = b"".join(data[a:b] for a, b in zip(ends, [*(a for a, _ in cuts), len(data)]))
            out.append((len(data), len(data) - len(kept), len(cuts), kept))
        columns = [pa.array(c) for c in zip(*out)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte in a string of 400 bytes that also starts anywhere else, in the same text or another.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs removed) and ``kept``, the other bytes, which may cut a character. Strings lie
    within one text and are judged on the input. Null and short texts lose nothing. Repeated rows remove each other's text, as
    any copies do.
    """
    docs = keyed(docs)
    covered = covered_windows(docs, _scan, lambda several, _: several | F.col("repeats"), _copies, _cut, _solve)
    return rewrite(docs, covered, _write, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes each document shares with other places, and a digest of what is left."""
    kept = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
