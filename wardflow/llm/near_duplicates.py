"""Documents that share most of their five-word shingles, found with Bayesian pruning of candidate pairs.

Documents with equal shingles are one class from the start. Classes whose MinHash values agree in a band meet in a bucket.
There, each pair compares its MinHash values a few at a time and is dropped once it is improbable that its Jaccard
similarity reaches the threshold. The exact similarity of the others decides. Large buckets are cut into blocks, and every
pair of blocks is a task's work of bounded size. Pairs never leave their task: it returns counts and the links of a
spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.buffers import groups_of, mix, row_slices, span_hashes, text_buffer, words
from wardflow.llm.components import connected_components
from wardflow.llm.tables import read_corpus_table
from wardflow.session import materialize

SHINGLE = 5
#: Similarity of linked documents, as a fraction of whole numbers so that ties are exact.
SIMILARITY = (4, 5)
#: A pair at the threshold misses all 20 bands of 4 values with a chance of 3 in 100,000.
BANDS, ROWS = 20, 4
#: MinHash values compared at a time, and the chance of reaching the threshold below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-5
#: Most members and shingles of a block, on average.
BLOCK_ROWS, BLOCK_SHINGLES = 500, 500_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text, with repeats, and the index of each text's first one.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    data, offsets = text_buffer(texts)
    starts, ends, first = words(data, offsets)
    hashes = np.concatenate([span_hashes(data, starts, ends), np.zeros(SHINGLE, np.uint64)])
    n = np.diff(first)
    count = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], count)
    last = np.repeat(first[1:], count)
    out = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < last, hashes[at + k], np.uint64(0))
    return mix(out), bounds


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each set, a row for each; all ones for an empty set."""
    rng = np.random.default_rng(23)
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((len(bounds) - 1, BANDS * ROWS), 0xFFFFFFFF, np.uint32)
    if len(full):
        for k in range(BANDS * ROWS):
            a, b = rng.integers(1, 1 << 63, 2, np.uint64)
            values = ((shingles ^ b) * (a | np.uint64(1))) >> np.uint64(32)
            out[full, k] = np.minimum.reduceat(values, bounds[full])
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key of each band of each signature."""
    parts = signature.reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for r in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return key.view(np.int64)


def least_agreements() -> dict[int, int]:
    """For each number of compared values, the fewest that must agree.

    With even odds beforehand, ``m`` agreements in ``n`` leave a similarity with a Beta(m + 1, n - m + 1) distribution,
    whose upper tail is a binomial sum.
    """
    t = SIMILARITY[0] / SIMILARITY[1]

    def chance(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * t**k * (1 - t) ** (n + 1 - k) for k in range(m + 1))

    return {n: next(m for m in range(n + 1) if chance(m, n) >= TOLERANCE) for n in range(STEP, BANDS * ROWS + 1, STEP)}


def shared_counts(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shingles that the sets ``a[i]`` and ``b[i]`` have in common, for all pairs at once."""
    members, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    sizes = np.array([len(sets[m]) for m in members])
    _, column, n = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(members)), sizes)
    rank = np.cumsum(n > 1) - 1  # a shingle of a single set is shared by no pair
    use = n[column] > 1
    column, owner = rank[column[use]], owner[use]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(members), len(members)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        has = np.zeros((len(members), min(4096, int(column[-1]) + 1 - low)), np.float32)
        has[owner[part], column[part] - low] = 1
        shared += has @ has.T
    return shared[at[: len(a)], at[len(a) :]].astype(np.int64)


def linked_pairs(
    signature: np.ndarray, sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a member in ``first`` and one in ``second`` that reach the similarity and meet in no band before ``band``.

    Both name the members of a block; members in both are paired with each other once.
    """
    left, right = np.flatnonzero(first), np.flatnonzero(second)
    found = [np.zeros((2, 0), np.int64)]
    for rows in np.array_split(left, max(1, len(left) * len(right) // 50_000)):
        same = signature[rows][:, None, :] == signature[right][None, :, :]
        bands = same.reshape(len(rows), len(right), BANDS, ROWS).all(axis=3)
        i, j = np.nonzero(bands[:, :, band] & ~bands[:, :, :band].any(axis=2))
        found.append(np.stack([rows[i], right[j]]))
    a, b = np.concatenate(found, axis=1)
    once = ~(first[b] & second[a]) | (a < b)
    a, b = a[once], b[once]
    agreed = np.zeros(len(a), np.int64)
    for n, least in least_agreements().items():
        agreed += (signature[a, n - STEP : n] == signature[b, n - STEP : n]).sum(axis=1)
        likely = agreed >= least
        a, b, agreed = a[likely], b[likely], agreed[likely]
    if not len(a):
        return a, b
    common = shared_counts(sets, a, b)
    sizes = np.array([len(s) for s in sets])
    linked = common * SIMILARITY[1] >= (sizes[a] + sizes[b] - common) * SIMILARITY[0]
    return a[linked], b[linked]


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each of ``n`` members is connected with through the pairs."""
    root = ids.copy()
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == root).all():
            return root
        root = new


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, "text"):
        shingles, bounds = shingle_sets(batch.column("text"))
        sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        keys = band_keys(signatures(shingles, bounds))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array(map(len, sets), pa.int64()),
                pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, pa.array(keys.ravel())),
            ],
            ["doc_id", "same", "n_shingles", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, "text"):
        shingles, bounds = shingle_sets(batch.column("text"))
        sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        rows = [s.tobytes() for s in signatures(shingles, bounds)]
        same = [blake2b(s, digest_size=16).digest() for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.binary()) for x in (same, rows, sets))], ["rep", "same", "signature", "shingles"]
        )


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups_of(batches, "task"):
        signature = np.stack([np.frombuffer(s.as_buffer(), np.uint32) for s in group["signature"]])
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
        ids, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
        block, low, high = (group[c].to_numpy() for c in ("block", "low", "high"))
        a, b = linked_pairs(signature, sets, block == low, block == high, group["band"][0].as_py())
        if len(a):
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            has = links > 0
            root = smallest_linked(len(ids), a, b, ids)
            same = group["same"].combine_chunks().filter(pa.array(has))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[has]), same, pa.array(links[has].astype(np.int64)), pa.array(root[has])], ["rep", "same", "links", "root"]
            )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class and links of every document: ``doc_id, class_id, n_links``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least 0.8. ``class_id`` is the smallest
    ``doc_id`` that links connect a document with, its own if there are none. ``n_links`` counts the documents linked with it,
    copies included. Null, empty and blank texts are copies of each other. Repeated rows count as copies. Rows without a
    ``doc_id`` are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    sketches = materialize(docs.mapInArrow(_sketch, "doc_id long, same binary, n_shingles long, bands array<long>"))
    classes = sketches.groupBy("same").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    reps = sketches.join(classes.select(F.col("rep").alias("doc_id"), "same", "copies"), ["doc_id", "same"]).dropDuplicates(["doc_id", "same"])
    met = reps.select(F.col("doc_id").alias("rep"), "same", "copies", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    buckets = (
        met.groupBy("bucket", "band")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("same")).alias("members"))
        .filter("n > 1")
        # A bucket with the members of an earlier band's bucket has no pair of its own.
        .groupBy("n", "members")
        .agg(F.min(F.struct("band", "bucket", "size")).alias("first"))
        .select("first.*", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("first.size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    members = materialize(
        met.join(buckets, ["bucket", "band"]).select(
            "rep", "same", "copies", "bucket", "band", "blocks", F.pmod(F.xxhash64("rep", "bucket"), "blocks").cast("int").alias("block")
        )
    )
    # Stored first, so that Spark knows how few documents these are and need not shuffle the texts of all others.
    compared = materialize(members.select(F.col("rep").alias("doc_id")).distinct())
    sets = docs.join(compared, "doc_id").mapInArrow(
        _sets, "rep long, same binary, signature binary, shingles binary"
    )
    # A document's repeated rows are among its copies already.
    sets = sets.dropDuplicates(["rep", "same"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    blocks = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    tasks = members.select("*", other).withColumns(blocks).select(
        "rep", "same", "copies", "band", "block", "low", "high", F.xxhash64("bucket", "low", "high").alias("task")
    )
    found = materialize(
        tasks.join(sets, ["rep", "same"])
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_solve, "rep long, same binary, links long, root long")
    )
    roots = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("same").agg(F.sum("links").alias("links"))
    result = classes.join(linked, "same", "left").join(roots.withColumnRenamed("node", "rep"), "rep", "left").select(
        "same",
        F.coalesce("root", "rep").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return sketches.select("doc_id", "same").join(result, "same").select("doc_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each class, with all its columns; rows without a key stay."""
    others = near_duplicate_classes(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and links of every document."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
