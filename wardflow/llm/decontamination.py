"""Benchmark items inside documents, found by short strings that they share.

An edit breaks only the strings of ``q`` characters around it, so a close variant of an item keeps some of them, all in
about the same place. How many it keeps at the edit limit follows from the item's length. Places in a document with that
many are compared with the item by exact edit distance. Items of a few words must be in a document word for word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.buffers import row_slices, span_hashes, text_buffer, words
from wardflow.llm.tables import read_corpus_table

#: Least share of an item's characters that a document must match.
SIMILARITY = 0.8
#: Share of the variants at the edit limit that must be found, for edits at random places.
RECALL = 0.995
#: Lengths of shared strings, and how many of them a variant must keep for a length to be used. Three characters are
#: short enough for any item: even with edits at the worst places some strings stay whole.
LENGTHS, LEAST_KEPT = (8, 7, 6, 5, 4, 3), 8
#: Items shorter than this many words are looked up word for word, as close variants of them are in many clean texts.
LEAST_WORDS = 8
#: Items that one pass over the documents takes along. More items take more passes.
ITEMS_PER_PASS = 20_000
#: Characters of text that are searched at a time. Longer texts are cut into pieces that overlap by more than an item.
PIECE = 1 << 18


def normal_text(text: str | None) -> str:
    """Lower-case words joined by one space."""
    return " ".join((text or "").lower().split())


def nearest_part(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any part of ``text``, a column of the table in one integer's bits."""
    n = len(item)
    full, top = (1 << n) - 1, 1 << (n - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, score, best = full, 0, n, n
    for c in text:
        eq = masks.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(plus & top) - bool(minus & top)
        best = min(best, score)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
    return best


def edit_limit(n: int) -> int:
    """Most edits of an item of ``n`` characters."""
    return int(n * (1 - SIMILARITY) + 1e-9)


@lru_cache(maxsize=None)
def _kept_strings(n: int) -> dict[int, int]:
    rng = np.random.default_rng(n)
    whole = np.ones((2000, n), np.int64)
    np.put_along_axis(whole, rng.random((2000, n)).argsort(axis=1)[:, : edit_limit(n)], 0, axis=1)
    upto = np.cumsum(np.pad(whole, ((0, 0), (1, 0))), axis=1)
    return {q: int(np.quantile((upto[:, q:] - upto[:, :-q] == q).sum(axis=1), 1 - RECALL, method="lower")) for q in LENGTHS if q <= n}


def string_length(n: int) -> tuple[int, int]:
    """The length of shared strings for an item of ``n`` characters, and how many a variant keeps with the wanted recall."""
    # Longer items keep more, so the count of a slightly shorter one holds too.
    kept = _kept_strings(min(n - n % max(1, n // 16), 2000))
    return next(((q, k) for q, k in kept.items() if k >= LEAST_KEPT), (LENGTHS[-1], max(1, kept.get(LENGTHS[-1], 1))))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, and the index of each text's first one (one more at the end)."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), np.cumsum([0, *map(len, texts)])


def string_hashes(characters: np.ndarray, q: int) -> np.ndarray:
    """A hash of the ``q`` characters from each place on."""
    n = max(0, len(characters) - q + 1)
    out = np.zeros(n, np.uint64)
    for k in range(q):
        out += characters[k : k + n]
        out *= np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(32))


class SharedStrings:
    """Places of all strings of ``q`` characters in some items."""

    def __init__(self, q: int, numbers: list[int], items: list[str], least: list[int]):
        self.q, self.numbers, self.least = q, np.array(numbers), np.array(least)
        characters, first = code_points(items)
        hashes = string_hashes(characters, q)
        owner = np.repeat(np.arange(len(items)), np.diff(first))[: len(hashes)]
        inside = np.arange(len(hashes)) + q <= first[owner + 1]
        order = np.flatnonzero(inside)[np.argsort(hashes[inside], kind="stable")]
        self.owner, self.offset = owner[order], order - first[owner[order]]
        self.hashes, start, size = np.unique(hashes[order], return_index=True, return_counts=True)
        self.start, self.size = start, size
        self.known = np.zeros(1 << 20, bool)
        self.known[self._slot(self.hashes)] = True
        self.width = np.array([max(1, edit_limit(len(t))) for t in items])
        self.longest = max(map(len, items))

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << 20) - 1)).view(np.int64)

    def places(self, characters: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item and range of characters in which it may begin, wherever enough of its strings are."""
        hashes = string_hashes(characters, self.q)
        at = np.flatnonzero(self.known[self._slot(hashes)])
        found = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[found] == hashes[at]
        at, found = at[same], found[same]
        size = self.size[found]
        string = np.arange(size.sum()) + np.repeat(self.start[found] - np.cumsum(size) + size, size)
        owner = self.owner[string]
        begin = np.repeat(at, size) - self.offset[string] + self.longest
        # Edits move the strings of a variant by at most the edit limit, so two neighbouring bins hold them all.
        span = len(characters) + self.longest + 2
        bins, count = np.unique(owner * span + begin // self.width[owner], return_counts=True)
        if not len(bins):
            return
        next_to = np.append(bins[1:] == bins[:-1] + 1, False)
        count = count + np.where(next_to, np.append(count[1:], 0), 0)
        bins = bins[count >= self.least[bins // span]]
        for run in np.split(bins, np.flatnonzero(np.diff(bins) > 1) + 1) if len(bins) else ():
            item, low = divmod(int(run[0]), span)
            width = int(self.width[item])
            low = low * width - self.longest
            yield int(self.numbers[item]), low, low + (len(run) + 1) * width


class ItemIndex:
    """Items by the strings in them, and short items by their words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, t) for i, text in items if (t := normal_text(text))]
        self.short: dict[int, dict[int, list[int]]] = {}
        groups: dict[int, list[tuple[int, str, int]]] = {}
        for number, (_, text) in enumerate(self.items):
            if (n := text.count(" ") + 1) < LEAST_WORDS:
                data, offsets = text_buffer(pa.array([text], pa.string()))
                self.short.setdefault(n, {}).setdefault(int(span_hashes(data, offsets[:1], offsets[1:])[0]), []).append(number)
            else:
                q, least = string_length(len(text))
                groups.setdefault(q, []).append((number, text, least))
        self.strings = [SharedStrings(q, *map(list, zip(*group))) for q, group in groups.items()]
        self.overlap = 2 * max((s.longest for s in self.strings), default=0)

    def word_for_word(self, texts: list[str]) -> Iterator[tuple[int, int]]:
        """Row and number of every short item in texts of normal form."""
        data, offsets = text_buffer(pa.array(texts, pa.string()))
        starts, ends, first = words(data, offsets)
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        for n, known in self.short.items():
            begin, end = starts[: max(0, len(starts) - n + 1)], ends[n - 1 :]
            hashes = span_hashes(data, begin, end)
            for k in np.flatnonzero(np.isin(hashes, np.array(list(known), np.uint64)) & (row[: len(begin)] == row[n - 1 :])):
                text = data[begin[k] : end[k]].tobytes().decode()
                yield from ((int(row[k]), i) for i in known[int(hashes[k])] if self.items[i][1] == text)

    def pieces(self, texts: list[str]) -> Iterator[list[tuple[int, str]]]:
        """Rows and texts, or parts of long ones, in lists of bounded size."""
        held, size = [], 0
        for r, text in enumerate(texts):
            for at in range(0, max(1, len(text)), PIECE):
                part = text[at : at + PIECE + self.overlap]
                if held and size + len(part) > PIECE:
                    yield held
                    held, size = [], 0
                held.append((r, part))
                size += len(part)
        if held:
            yield held

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Row, item and edit distance of every item in texts of normal form."""
        best = dict.fromkeys(self.word_for_word(texts), 0) if self.short else {}
        for held in self.pieces(texts) if self.strings else ():
            characters, first = code_points([t for _, t in held])
            for strings in self.strings:
                for i, low, high in strings.places(characters):
                    item = self.items[i][1]
                    allowed = edit_limit(len(item))
                    low, high = max(0, low - allowed), high + len(item) + allowed
                    for k in range(int(np.searchsorted(first, low, "right")) - 1, min(len(held), int(np.searchsorted(first, high)))):
                        r, text = held[k]
                        part = text[max(0, low - int(first[k])) : high - int(first[k])]
                        if len(part) < len(item) - allowed or best.get((r, i)) == 0:
                            continue
                        distance = nearest_part(item, part)
                        if distance <= allowed:
                            best[r, i] = min(distance, best.get((r, i), distance))
        yield from ((r, i, d) for (r, i), d in best.items())


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that contain a benchmark item or a close variant: ``doc_id, item_id, distance, similarity``.

    ``distance`` is the edit distance between the item and the nearest part of the document, both in lower case with
    single spaces; one row for each such pair. Items of fewer than eight words match only whole words without an edit.
    Null and empty texts on either side match nothing.
    Repeated rows of ``docs`` repeat their matches. Items travel to the documents in bounded blocks, so documents are never
    shuffled.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    out = None
    for k in range(passes):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        index = spark.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in block]))

        def find(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            own = index.value
            for batch in row_slices(batches, "text"):
                ids = batch.column("doc_id").to_pylist()
                got = [
                    (ids[r], own.items[i][0], d, 1 - d / len(own.items[i][1]))
                    for r, i, d in own.matches([normal_text(t) for t in batch.column("text").to_pylist()])
                ]
                yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, x)) for x in got], FOUND)

        part = docs.mapInArrow(find, "doc_id long, item_id long, distance long, similarity double")
        out = part if out is None else out.unionByName(part)
    return out


FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int64()), ("similarity", pa.float64())])


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``docs`` without any benchmark item, with all their columns; rows without a key stay."""
    return docs.join(find_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how close it is."""
    return find_items(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
