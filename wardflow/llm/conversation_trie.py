"""The prefix trie of conversations, with the words that a shared prefix saves.

Conversations are peeled from the end. At the largest depth, those that end there become nodes. All nodes lose their last
turn, which makes some of them equal; these are merged with each other and with the conversations that end one turn earlier,
and so on up to the root. A node's figures are complete once its level is merged.

Conversations are sorted by their turns and cut into ranges, and each range is peeled by one task, however many share their
first turns. Only nodes on the way to a range's first or last conversation can go on in another range. These few, twice the
depth for each range at most, are peeled once more together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
#: Bytes of a turn in a path: a 128-bit hash of role and text, then the text's number of words.
HASH_BYTES, TURN_BYTES = 16, 20
#: Turns of different conversations in a range, on average.
RANGE_TURNS = 500_000
#: Ids of a node that have all but this many last bits in common are put together before they are hashed.
ID_BITS = 16
NOTHING = sha256(b"").hexdigest()
#: Key, number of words and parent of a node; of a parent that is looked up elsewhere, only the key is known.
Place = tuple[bytes, int | None, "Place | None"]
ROOT: Place = (bytes(HASH_BYTES), 0, None)
NODE = (
    "node binary, words long, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_words long, ends_sha256 string, parent_conv_id long, complete boolean"
)


@dataclass(slots=True)
class Node:
    """A node, or a part of one, with what is known of its members and subtree."""

    place: Place
    depth: int
    conv_id: int
    n_convs: int
    n_children: int = 0
    n_leaves: int = 0
    saved_words: int = 0
    ends: str = NOTHING

    def take(self, other: Node) -> None:
        """Merge another part of the same node."""
        if self.place[1] is None:
            self.place = other.place
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_words += other.saved_words
        if other.ends != NOTHING:
            self.ends = other.ends


def peel(parts: Iterable[Node], unfinished: set[bytes]) -> Iterator[tuple[Node, int | None, bool]]:
    """Every node, its parent's smallest member if known here, and whether the node is complete.

    Nodes in ``unfinished`` have more parts elsewhere. They come out as they are and are not stripped.
    """
    ended: dict[int, list[Node]] = defaultdict(list)
    for part in parts:
        ended[part.depth].append(part)
    surviving: list[Node] = []
    finished: list[Node] = []
    for depth in range(max(ended, default=-1), -1, -1):
        level: dict[bytes, Node] = {}
        for part in surviving + ended.pop(depth, []):
            node = level.setdefault(part.place[0], part)
            if node is not part:
                node.take(part)
        for child in finished:
            parent = child.place[2][0]
            yield child, None if parent in unfinished else level[parent].conv_id, True
        surviving, finished = [], []
        for key, node in level.items():
            if key in unfinished:
                if depth:  # the node above is unfinished too, and must come out even if it has nothing else here
                    surviving.append(Node(node.place[2], depth - 1, node.conv_id, 0))
                yield node, None, False
                continue
            node.n_leaves = node.n_leaves or 1
            node.saved_words += (node.n_convs - 1) * node.place[1]
            finished.append(node)
            if depth:
                surviving.append(Node(node.place[2], depth - 1, node.conv_id, node.n_convs, 1, node.n_leaves, node.saved_words))
    for root in finished:
        yield root, None, True


def place_of(path: bytes) -> Place:
    """The node of a whole path, with all nodes above it."""
    place = ROOT
    for at in range(0, len(path), TURN_BYTES):
        key = blake2b(place[0] + path[at : at + TURN_BYTES], digest_size=HASH_BYTES).digest()
        place = (key, int.from_bytes(path[at + HASH_BYTES : at + TURN_BYTES]), place)
    return place


def _rows(found: Iterator[tuple[Node, int | None, bool]]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in NODE.split(", ")]
    types = [{"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[c.split()[1]] for c in NODE.split(", ")]
    rows = (
        (
            n.place[0], n.place[1], n.place[2] and n.place[2][0], n.depth, n.conv_id, n.n_convs, n.n_children, n.n_leaves,
            n.saved_words, n.ends, parent, complete,
        )
        for n, parent, complete in found
    )
    while part := list(islice(rows, 20_000)):
        yield pa.RecordBatch.from_arrays([pa.array(values, t) for values, t in zip(zip(*part), types)], names)


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = []
    for batch in batches:
        for path, n, low, ends in zip(*(batch[c].to_pylist() for c in ("path", "n", "conv_id", "ends"))):
            parts.append(Node(place_of(path), len(path) // TURN_BYTES, low, n, ends=ends))
    unfinished = set()
    for end in parts[:1] + parts[-1:]:
        place = end.place
        while place:
            unfinished.add(place[0])
            place = place[2]
    yield from _rows(peel(parts, unfinished))


def _peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = []
    for batch in batches:
        for r in batch.to_pylist():
            up = (r["parent"], None, None) if r["depth"] else None
            figures = (r[c] for c in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256"))
            parts.append(Node((r["node"], r["words"], up), *figures))
    yield from _rows(peel(parts, set()))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path, from rows sorted by path and ids; the ids pass through a running hash."""
    path = digest = None
    n = low = 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"path": path, "n": n, "conv_id": low, "ends": digest.hexdigest()}])

    for batch in batches:
        done = []
        for at, size, first, ids in zip(*(batch[c].to_pylist() for c in ("path", "n", "first", "ids"))):
            if at == path:
                digest.update(b"," + ids.encode())
                n += size
                continue
            if digest:
                done.append(row())
            path, digest, n, low = at, sha256(ids.encode()), size, first
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if digest:
        yield row()


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation in order: ``conv_id, turns``; each turn is a hash with its number of words, as hex.

    Turns without a number come first. Equal numbers are ordered by role, then text. Null roles and texts count as empty.
    Repeated rows are turns of their own. Rows without a ``conv_id`` are left out; other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    both = F.substring(F.sha2(F.concat(F.sha2(role, 256), F.sha2(text, 256)), 256), 1, 2 * HASH_BYTES)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS))), 2 * (TURN_BYTES - HASH_BYTES), "0")
    # The beginning of a text orders almost all ties; the hash settles the others without carrying whole texts.
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 100).alias("start"), F.concat(both, words).alias("hash"))
    rows = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t"))["hash"].alias("turns"))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """A row for each different sequence of first turns, from the result of ``turn_sequences``.

    A node's members are the conversations that start with it. ``conv_id`` is the smallest of them and ``parent_conv_id``
    that of the node one turn shorter. ``n_convs``, ``n_children`` and ``n_leaves`` count members, children and the subtree's
    nodes without children. ``saved_words`` sums over the subtree the words of each node's last text, once for every member
    but one. ``ends_sha256`` hashes the ids of the conversations that end there, in order and comma-joined. Conversations
    without turns end at the root. An empty table gives no nodes.
    """
    paths = sequences.select("conv_id", F.unhex(F.array_join("turns", "")).alias("path"))
    ids = F.sort_array(F.collect_list("conv_id"))
    ended = (
        paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("span"))
        .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(ids.cast("array<string>"), ",").alias("ids"))
        .repartition("path")
        .sortWithinPartitions("path", "span")
        .mapInArrow(_hash_ends, "path binary, n long, conv_id long, ends string")
    )
    ended = materialize(ended)
    turns = ended.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    ranges = max(1, math.ceil(turns / TURN_BYTES / RANGE_TURNS))
    peeled = materialize(ended.repartitionByRange(ranges, "path").sortWithinPartitions("path").mapInArrow(_peel_range, NODE))
    rest = materialize(peeled.filter("not complete").coalesce(1).mapInArrow(_peel_rest, NODE))
    known = rest.select(F.col("node").alias("parent"), F.col("conv_id").alias("up"))
    below = peeled.filter("complete").join(known, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "up"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256"]
    return below.select(columns).unionByName(rest.select(columns))
