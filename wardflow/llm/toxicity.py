"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, so an unseen spelling shares most of a known word's
vectors. The words of a short passage are averaged into a linear softmax, and a text scores as its most toxic
passage. Vectors and softmax weights are trained together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.buffers import row_slices
from wardflow.llm.tables import read_corpus_table

#: Most labelled documents of each class that are fitted on, and the longest text among them.
SAMPLE_PER_CLASS = 1500
SAMPLE_CHARS = 20_000
THRESHOLD = 0.3
#: Words of a passage, chosen by cross-validation within the labelled documents, and the fewest that a mean is taken over.
PASSAGE, LEAST_PASSAGE = 8, 6
#: Passages in the first round of fitting, and texts that the later rounds see in all.
FIRST_PASSAGES, LATER_TEXTS = 40_000, 40_000
BUCKETS, WIDTH = 1 << 17, 8
KEPT_WORDS = 500_000
#: A longer run of letters counts as several words, so that none needs much memory.
WORD = re.compile(r"\w{1,100}")


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams of three to five, with its ends marked."""
    marked = f"<{word}>"
    grams = {marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)} | {marked}
    return [crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams]


def passages(n_words: int) -> list[tuple[int, int]]:
    """Half-overlapping passages that together cover all words of a text."""
    return [(a, min(a + PASSAGE, n_words)) for a in range(0, max(n_words - PASSAGE // 2, 1), PASSAGE // 2)]


def without_runs(words: np.ndarray) -> np.ndarray:
    """Each word or score that differs from the one before it, so that a repeated word isn't a passage of its own."""
    return words[np.concatenate([[True], words[1:] != words[:-1]])] if len(words) else words


class PassageModel:
    """Subword vectors and a two-class softmax over the mean vector of a passage; a passage
    of fewer than six words is padded with zeros.

    With two classes the softmax is a logistic function of the difference of their weights.
    """

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
        self.weights = rng.normal(0, 0.5, WIDTH).astype(np.float32)
        self.bias = np.float32(-2)

    def fit(self, texts: list[str], toxic: list[int], batch: int = 512, rate: float = 0.05) -> PassageModel:
        """Fit on whole texts with one label each.

        The first round takes random passages with their text's label. Later rounds take each text's most toxic passage
        by the model so far, and as many random passages of clean texts.
        """
        rng = np.random.default_rng(5)
        vocabulary: dict[str, int] = {}
        docs = [without_runs(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in WORD.findall(t.lower())], np.int64)) for t in texts]
        labelled = [(d, y) for d, y in zip(docs, toxic) if len(d)]
        grams = [np.array(subwords(w)) for w in vocabulary]
        if not labelled:
            return self
        every = [(d, a, b, y) for d, y in labelled for a, b in passages(len(d))]
        flat, n_grams = np.concatenate(grams), np.array([len(g) for g in grams])
        firsts = np.cumsum(n_grams) - n_grams
        state = [np.zeros_like(self.vectors), np.zeros_like(self.weights), np.float32(0)]
        for epoch in range(1 + max(4, LATER_TEXTS // len(labelled))):
            if epoch:
                scores = np.add.reduceat((self.vectors @ self.weights)[flat], firsts) / n_grams
                chosen = []
                for d, y in labelled:
                    spans = passages(len(d))
                    sums = np.concatenate([[0], np.cumsum(scores[d])])
                    chosen.append((d, *max(spans, key=lambda s: (sums[s[1]] - sums[s[0]]) / max(s[1] - s[0], LEAST_PASSAGE)), y))
                    if not y:
                        chosen.append((d, *spans[rng.integers(len(spans))], y))
            else:
                chosen = [every[i] for i in rng.permutation(len(every))[:FIRST_PASSAGES]]
            for at in np.array_split(rng.permutation(len(chosen)), max(1, len(chosen) // batch)):
                self._step([chosen[i] for i in at], grams, state, rate)
        return self

    def _step(self, part: list[tuple], grams: list[np.ndarray], state: list, rate: float) -> None:
        """One AdaGrad step on a batch of passages."""
        words = np.concatenate([d[a:b] for d, a, b, _ in part])
        sizes = np.array([b - a for _, a, b, _ in part])
        padded = np.maximum(sizes, LEAST_PASSAGE)
        y = np.array([y for *_, y in part], np.float32)
        distinct, at = np.unique(words, return_inverse=True)
        ids = [grams[w] for w in distinct]
        n_grams = np.array([len(i) for i in ids])
        flat, firsts = np.concatenate(ids), np.cumsum(n_grams) - n_grams
        vectors = np.add.reduceat(self.vectors[flat], firsts) / n_grams[:, None]
        means = np.add.reduceat(vectors[at], np.cumsum(sizes) - sizes) / padded[:, None]
        off = (1 / (1 + np.exp(-(means @ self.weights + self.bias) * PASSAGE)) - y) * (PASSAGE / len(part))
        to_word = np.bincount(at, np.repeat(off / padded, sizes), len(distinct)) / n_grams
        to_bucket = np.bincount(flat, np.repeat(to_word, n_grams), BUCKETS)[:, None] * self.weights
        for k, (value, gradient) in enumerate(((self.vectors, to_bucket), (self.weights, off @ means), (self.bias, off.sum()))):
            state[k] = state[k] + gradient**2
            step = (rate * gradient / (np.sqrt(state[k]) + 1e-8)).astype(np.float32)
            if k == 2:
                self.bias = self.bias - step
            else:
                value -= step


class WordScores(dict):
    """Scores of words, worked out when first asked for."""

    def __init__(self, data: bytes):
        super().__init__()
        self.buckets = np.frombuffer(data, np.float32)

    def __missing__(self, word: str) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        score = self[word] = float(self.buckets[subwords(word)].mean())
        return score


@lru_cache(maxsize=1)
def word_scores(data: bytes) -> WordScores:
    """The scores of this process, which later tasks go on using."""
    return WordScores(data)


def text_score(text: str, scores: WordScores, bias: float) -> float:
    """Probability that the most toxic passage of a text is toxic; a text without words has that of an empty passage."""
    words = without_runs(np.fromiter(map(scores.__getitem__, WORD.findall(text.lower())), np.float64))
    sums = np.concatenate([[0.0], np.cumsum(words)])
    starts = np.arange(0, max(len(words) - PASSAGE // 2, 1), PASSAGE // 2)
    ends = np.minimum(starts + PASSAGE, len(words))
    top = ((sums[ends] - sums[starts]) / np.maximum(ends - starts, LEAST_PASSAGE)).max()
    return float(1 / (1 + np.exp(-np.clip((top + bias) * PASSAGE, -50, 50))))


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> PassageModel:
    """Fit on at most ``per_class`` documents of each class, chosen by a hash of their key.

    Chosen texts of more than 20,000 characters are not learned from, so the sample is bounded in size too; they are scored like
    all others. Rows without a label, text or key are left out. Without any labelled row the model stays as it began.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    pick = [
        labels.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)
    ]
    sample = F.broadcast(pick[0].unionByName(pick[1]))  # two times per_class keys
    rows = docs.filter(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "toxic").collect()
    rows = sorted(rows, key=lambda r: r["doc_id"])
    return PassageModel().fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_texts(docs: DataFrame, model: PassageModel) -> DataFrame:
    """Score of each row's whole text beside its ``doc_id``. Null texts count as empty; every row gives one row."""
    sent = docs.sparkSession.sparkContext.broadcast((model.vectors @ model.weights).tobytes())  # a float for each bucket
    bias = float(model.bias)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_scores(sent.value)
        for batch in row_slices(batches, "text"):
            scores = [text_score(t or "", words, bias) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def held_out(key: str = "doc_id") -> Column:
    """A fourth of all documents, by their key alone, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fourth."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_on_labels(docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
