"""Find stretches of text that repeat the same words over and over.

A run has a smallest period ``q`` and spans at least three periods and 24 words. At each dyadic scale ``b`` the words are
cut into blocks of ``b``. The squared differences between a block and the text behind it, summed for every distance up to
``2 b`` at once by convolution, are zero exactly where the block occurs again. A run with a period from ``b`` to ``2 b - 1``
always holds a whole block and its copy one period later, so these distances are the seeds that grow to all runs. The
convolution works in integers modulo two primes, without rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.llm.buffers import row_slices

LEAST_PERIODS, LEAST_WORDS = 3, 24
SMALLEST_BLOCK = 8
#: Primes with roots of unity of order 2**23 and more, and a generator of both.
PRIMES, GENERATOR = (998244353, 469762049), 3
#: Numbers transformed at a time.
BATCH_NUMBERS = 1 << 20


@lru_cache(maxsize=128)
def _roots(size: int, prime: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (prime - 1) // size, prime)
    root = pow(root, -1, prime) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), prime)) % np.uint64(prime)])
    return powers


def transform(rows: np.ndarray, prime: int, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row modulo ``prime``; the row length is a power of two."""
    p, (m, size) = np.uint64(prime), rows.shape
    # Each step halves the length of the sequences and doubles their number, and leaves the result in natural order.
    out = rows.reshape(m, size, 1)
    while out.shape[1] > 1:
        half = out.shape[1] // 2
        a, b = out[:, :half], out[:, half:]
        twisted = (a + (p - b)) % p * _roots(2 * half, prime, inverse)[None, :, None] % p
        out = np.stack([(a + b) % p, twisted], axis=3).transpose(0, 1, 3, 2).reshape(m, half, -1)
    out = out.reshape(m, size)
    return out * np.uint64(pow(size, -1, prime)) % p if inverse else out


def block_matches(x: np.ndarray, starts: np.ndarray, size: int, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks occur again: pairs of a block's start and a distance from ``low`` to ``2 * size - 1``.

    ``x`` has small non-negative integers.
    """
    span = size + 2 * size - 1 - low + 1  # last distance's copy included
    width = 1 << (span - 1).bit_length()
    padded = np.concatenate([x, np.full(3 * size, x.max() + 1)]).astype(np.uint64)
    found = [np.zeros((2, 0), np.int64)]
    for part in np.array_split(starts, -(-len(starts) * width // BATCH_NUMBERS)):
        block = padded[part[:, None] + np.arange(size)]
        window = padded[part[:, None] + low + np.arange(span - 1)]
        zero = np.ones((len(part), 2 * size - low), bool)
        for prime in PRIMES:
            p = np.uint64(prime)
            rows = np.zeros((2, len(part), width), np.uint64)
            rows[0, :, :size], rows[1, :, : span - 1] = block[:, ::-1] % p, window % p
            a, b = transform(rows.reshape(-1, width), prime).reshape(rows.shape)
            products = transform(a * b % p, prime, inverse=True)[:, size - 1 : span - 1]
            squares = np.concatenate([np.zeros((len(part), 1), np.uint64), np.cumsum(window % p * (window % p) % p, axis=1)], axis=1)
            own = (block % p * (block % p) % p).sum(axis=1)[:, None]
            zero &= (own + squares[:, size:] - squares[:, :-size] + (p - products) * np.uint64(2)) % p == 0
        i, d = np.nonzero(zero)
        found.append(np.stack([part[i], d + low]))
    return tuple(np.concatenate(found, axis=1))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays are equal, looking at ever longer pieces."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        different = np.flatnonzero(a[at : min(n, at + step)] != b[at : min(n, at + step)])
        if len(different):
            return at + int(different[0])
        at, step = at + step, step * 4
    return n


def find_runs(x: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of integers, as sorted ``(start, length, period)``.

    A run's period is its smallest one. The run ends where the words no longer repeat at that distance.
    """
    n, runs = len(x), {}
    if n < LEAST_WORDS:
        return []
    order = np.argsort(x, kind="stable")
    again = np.full(n, n)
    follows = x[order[1:]] == x[order[:-1]]
    again[order[:-1][follows]] = np.diff(order)[follows]
    size = SMALLEST_BLOCK
    while size == SMALLEST_BLOCK or LEAST_PERIODS * size <= n:
        low = 1 if size == SMALLEST_BLOCK else size
        # Each word of a block with a copy occurs again within that distance.
        starts = np.flatnonzero(again[: n // size * size].reshape(-1, size).max(axis=1) < 2 * size) * size
        for start, length, period in runs.values():
            # Inside a run of shorter period, all distances at which a block occurs again belong to that run.
            if period <= size:
                starts = starts[(starts < start) | (starts + 3 * size > start + length)]
        if len(starts):
            at, distance = block_matches(x, starts, size, low)
            known: dict[int, int] = {}
            for i, d in sorted(zip(at.tolist(), distance.tolist()), key=lambda s: (s[1], s[0])):
                if i < known.get(d, 0):
                    continue
                end = i + d + _agreeing(x[i:], x[i + d :])
                start = i - _agreeing(x[:i][::-1], x[: i + d][::-1])
                known[d] = end - d
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * d):
                    runs.setdefault((start, end), (start, end - start, d))
        size *= 2
    return sorted(runs.values())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, "text"):
        counts, found, kept = [], [], []
        for text in batch["text"].cast(pa.large_binary()).to_pylist():
            words = (text or b"").split()  # splits at the six ASCII blanks
            # A word's number is the place where it first occurs.
            first: dict[bytes, int] = {}
            runs = find_runs(np.fromiter(map(first.setdefault, words, count()), np.int64, len(words)))
            stay = np.ones(len(words), bool)
            for start, length, period in runs:
                stay[start + period : start + length] = False
            counts.append(len(words))
            found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
            kept.append(b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay)]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(found, RUNS), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "kept"],
        )


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document and its words without the repetition: ``doc_id, n_words, runs, kept``.

    ``runs`` has ``start``, ``length`` and ``period`` in words, by start and period. Of each run, the first period stays
    unless another run covers it. Kept words are joined by one space. Null and blank texts have no words. Repeated rows and
    null keys stay as they are; an empty table gives an empty result; other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"
    return docs.select("doc_id", "text").mapInArrow(_collapse, schema)
