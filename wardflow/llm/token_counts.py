"""Exact token counts by byte-pair merging, without producing token ids.

A word starts as its UTF-8 bytes. The adjacent pair of lowest rank merges until none is left, so a word has as
many tokens as it had bytes, less its merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.buffers import row_slices
from wardflow.llm.tables import read_corpus_table

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Words whose counts a worker keeps. When they are full, counting starts a new set.
KEPT_WORDS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def count_merges(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> int:
    """Merges that byte-pair encoding makes in one word: lowest rank first, leftmost among equals.

    ``ranks`` has the rank of a pair of symbols under ``first << 32 | second``, ``merged`` the symbol that each rank makes.
    A linked list holds the symbols and a heap the pairs, so a word of ``n`` symbols takes ``n log n`` steps.
    """
    n, rank_of = len(symbols), ranks.get
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [rank << 32 | i for i in range(n - 1) if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
    heapify(heap)
    merges = 0
    while heap:
        lowest = heappop(heap)
        rank, i = lowest >> 32, lowest & 0xFFFFFFFF
        j = right[i]
        if j >= n or symbols[i] < 0 or rank_of(symbols[i] << 32 | symbols[j]) != rank:
            continue  # one of the two has merged since
        symbols[i], symbols[j] = merged[rank], -1
        after = right[i] = right[j]
        merges += 1
        if after < n:
            left[after] = i
            if (rank := rank_of(symbols[i] << 32 | symbols[after])) is not None:
                heappush(heap, rank << 32 | i)
        if (before := left[i]) >= 0 and (rank := rank_of(symbols[before] << 32 | symbols[i])) is not None:
            heappush(heap, rank << 32 | before)
    return merges


class WordCounts(dict):
    """Token counts of runs of text between ASCII white space, worked out when first asked for."""

    def __init__(self, model: str):
        super().__init__()
        spec = json.loads(model)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = [t["content"].encode() for t in spec["added_tokens"]]
        self.inner = [ids[c] for c in byte_symbols()]
        self.last = [ids[c + end] for c in byte_symbols()]
        self.words: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word of the vocabulary's own splitting."""
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        return len(symbols) - count_merges(symbols, self.ranks, self.merged)

    def __missing__(self, run: bytes) -> int:
        text = unicodedata.normalize("NFC", run.decode())
        text = text.lower() if text.isascii() else "".join(c.lower() for c in text)
        total = 0
        for word in self.pieces.findall(text):
            if (n := self.words.get(word)) is None:
                n = self.words[word] = self.word(word)
            total += n
        if len(self) >= KEPT_WORDS:
            self.clear()
            self.words.clear()
        self[run] = total
        return total

    def count(self, text: bytes) -> int:
        """Tokens of a whole text. A special token's string counts as one token wherever it stands."""
        parts: Iterable[bytes] = (text,)
        total = 0
        for special in self.specials:
            if special in text:
                parts = [x for part in parts for x in part.split(special)]
                total += text.count(special)
        return total + sum(sum(map(self.__getitem__, part.split())) for part in parts)


@lru_cache(maxsize=1)
def word_counts(model: str) -> WordCounts:
    """The counts of this process, which later tasks go on using."""
    return WordCounts(model)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count ``n_tokens`` and UTF-8 length ``n_bytes`` of each row's whole text, beside its ``doc_id``.

    ``vocabulary`` is the path of a byte-level BPE file with word ends, read once by the caller's session. Null and empty
    texts have no tokens. Every row gives one row.
    """
    with open(vocabulary, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file, whatever the corpus

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(model.value)
        for batch in row_slices(batches, "text"):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(map(counts.count, texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 2048."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
