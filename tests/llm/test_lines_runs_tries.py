"""Common lines, periodic runs and conversation tries against brute force. All texts and chat turns are made up."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from wardflow.llm import conversation_trie, periodic_runs
from wardflow.llm.common_lines import drop_common_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs_by_definition(x):
    found = {}
    for q in range(1, len(x) // 3 + 1):
        i = 0
        while i + q < len(x):
            j = i
            while j + q < len(x) and x[j] == x[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), (i, j + q - i, q))
            i = j + 1
    return sorted(found.values())


def lines_by_definition(rows, least):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    n = collections.Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} if k)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if n[key(line)] < least]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("least", [2, 3])
def test_common_lines(spark, least):
    rows = [
        (1, "Menu\n  one \nÉtat\n"), (2, "\tmenu\r\ntwo\n\n"), (2, "\tmenu\r\ntwo\n\n"), (3, None), (4, ""), (5, "état\nMENU"), (5, "other\nmenu\nmenu"),
        (None, "two\nlast"), (6, "\n".join(f"line {i % 700}" for i in range(3000))), (7, "line 5\nline 6\n　"),
    ]
    docs = spark.createDataFrame([(i, t, 1, "x", 0) for i, t in rows], "doc_id long, text string, line long, places string, same int")
    assert in_order(drop_common_lines(docs, least).collect()) == in_order(lines_by_definition(rows, least))
    assert drop_common_lines(docs.limit(0), least).count() == 0


def test_runs_of_random_sequences():
    rng, found = random.Random(1), 0
    for _ in range(800):
        n, kinds = rng.randrange(260), rng.choice([1, 2, 2, 3, 5, 50])
        x = [rng.randrange(kinds) for _ in range(n)]
        if n > 30:
            start = rng.randrange(n - 10)
            period = 1 + rng.randrange(max(1, (n - start) // 3))
            for i in range(start + period, rng.randrange(start + 1, n + 1)):
                x[i] = x[i - period]
        expected = runs_by_definition(x)
        assert periodic_runs.find_runs(np.array(x, np.int64)) == expected
        found += len(expected)
    assert found > 200


def test_transform_inverts_and_convolves():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 1 << 20, (2, 3, 64)).astype(np.uint64)
    for prime in periodic_runs.PRIMES:
        ta, tb = (periodic_runs.transform(v, prime) for v in (a, b))
        assert (periodic_runs.transform(ta, prime, inverse=True) == a).all()
        product = periodic_runs.transform(ta * tb % np.uint64(prime), prime, inverse=True)
        assert int(product[0, 5]) == sum(int(a[0, i]) * int(b[0, (5 - i) % 64]) for i in range(64)) % prime


def test_collapsed_texts(spark):
    words = [f"w{i % 9}" for i in range(40)]
    long = [str(i) for i in range(5000)] + [f"p{i % 1300}" for i in range(4500)]
    texts = [None, "", " \n", "la " * 30, "a b\tla\n" * 3, " ".join(words), "x " + " ".join(words) + " y", " ".join(long), "é" * 1000, "la " * 30]
    docs = spark.createDataFrame([(i if i else None, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, kept string")
    expected = []
    for i, text in enumerate(texts):
        x = WORD.findall(text or "")
        runs = runs_by_definition(x) if i != 7 else [(5000, 4500, 1300)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        expected.append((i or None, len(x), runs, " ".join(w for k, w in enumerate(x) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.kept) for r in periodic_runs.collapse_runs(docs).collect()]
    assert in_order(got) == in_order(expected)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def trie_by_definition(turns):
    convs = collections.defaultdict(list)
    for c, turn, role, text in turns:
        if c is not None:
            convs[c].append(((turn is not None, turn or 0), role or "", text or ""))
    convs = {c: tuple((r, t) for _, r, t in sorted(v)) for c, v in convs.items()}
    members = collections.defaultdict(list)
    for c, v in convs.items():
        for d in range(len(v) + 1):
            members[v[:d]].append(c)
    rows = []
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        inner = {m[:-1] for m in members if m}
        saved = sum((len(members[m]) - 1) * len(WORD.findall(m[-1][1])) for m in below if m)
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        rows.append(
            (
                min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(m) == len(node) + 1 for m in below),
                sum(m not in inner for m in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


@pytest.mark.parametrize("range_turns", [5, 1_000_000])
def test_conversation_trie(spark, monkeypatch, range_turns):
    monkeypatch.setattr(conversation_trie, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(conversation_trie, "ID_BITS", 2)
    rng = random.Random(3)
    turns = []
    for c in range(60):
        same = rng.random() < 0.7
        for t in range(rng.randrange(1, 6)):
            turns.append((c - 7, t, "user" if t % 2 else "system", f"turn {t} " + ("" if same else str(rng.randrange(3)))))
    # Repeated rows, equal turn numbers, nulls, and one conversation much longer than the others.
    turns += turns[:3] + [(90, None, None, None), (90, 1, "user", "b"), (90, 1, "user", "a"), (None, 1, "user", "x")]
    turns += [(91, t, "user", f"long {t}") for t in range(60)]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, path string")
    nodes = conversation_trie.prefix_trie(conversation_trie.turn_sequences(table))
    assert in_order(nodes.collect()) == in_order(trie_by_definition(turns))
    assert conversation_trie.prefix_trie(conversation_trie.turn_sequences(table.limit(0))).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    empty = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<string>")
    assert [tuple(r) for r in conversation_trie.prefix_trie(empty).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
