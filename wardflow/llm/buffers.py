"""Texts as byte buffers: bounded slices of Arrow batches, word positions and rolling hashes.

Hashes only decide which pieces of text are brought together; operators that promise exact answers
compare the text itself afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15 | 1
PRIME, PRIME_BASE = (1 << 31) - 1, 1_220_703_125
_MASK = (1 << 64) - 1

#: Byte values of ``[\x20\x09-\x0D]``, the characters that separate words.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[32, 9, 10, 11, 12, 13]] = True


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offset of each row in them; null rows are empty."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = pc.fill_null(column.cast(pa.large_binary() if binary else pa.large_string()), b"" if binary else "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


@lru_cache(maxsize=2)
def _prime_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of PRIME_BASE and of its inverse modulo PRIME, for buffers of up to ``2**bits`` bytes."""
    out = []
    for base in (PRIME_BASE, pow(PRIME_BASE, -1, PRIME)):
        powers = np.ones(1, np.uint64)
        while len(powers) < 1 << bits:
            powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % np.uint64(PRIME)])
        out.append(powers.astype(np.uint32))
    return out[0], out[1]


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for buffers of up to ``2**bits`` bytes."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.ones(1, np.uint64)
        while len(powers) < 1 << bits:
            powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), 1 << 64))])
        out.append(powers)
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``, from one running polynomial sum."""
    powers, inverse = _powers(max(22, int(len(data) + 1).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def firm_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes that may stand for the spans themselves.

    Some regular strings have equal sums modulo a power of two, whatever the base. A second sum modulo a prime tells these apart.
    """
    prime = np.uint64(PRIME)
    powers, inverse = _prime_powers(max(22, int(len(data) + 1).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    # Worked out in place: the buffers of a slice are the largest part of a worker's memory.
    total[1:] = data
    total[1:] %= prime
    total[1:] += np.uint64(1)
    total[1:] *= powers[: len(data)]
    total[1:] %= prime
    np.cumsum(total, out=total)
    second = (total[ends] - total[starts]) % prime * inverse[starts] % prime
    del total
    return mix(span_hashes(data, starts, ends) + mix(second + np.uint64(1)))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each row's first word (one more at the end)."""
    inside = ~SEPARATORS[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]) | inside & first[:-1]) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]]) | first[1:])) + 1 if len(data) else np.zeros(0, np.int64)
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values; empty if there are fewer."""
    if len(values) < width:
        return values[:0]
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def spans_union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted, disjoint and non-touching spans that cover the same positions."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.concatenate([new[1:], [True]])]


def groups_of(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 1) -> Iterator[pa.Table]:
    """Tables that hold whole groups of equal ``key`` values, from batches in which these are adjacent.

    Groups are put together until a table has ``least_rows`` rows.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            cuts = np.concatenate([[0], cuts])
        at = 0
        for cut in cuts:
            if rows + cut - at >= least_rows:
                if cut > at:
                    held.append(batch.slice(at, cut - at))
                yield pa.Table.from_batches(held)
                held, rows, at = [], 0, int(cut)
        held.append(batch.slice(at))
        rows += batch.num_rows - at
    if held:
        yield pa.Table.from_batches(held)
