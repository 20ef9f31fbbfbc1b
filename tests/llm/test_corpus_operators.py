"""Corpus operators against brute force on small tables with nulls, repeats, ties and odd texts. All texts are made up."""

import collections
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import (
    byte_repeats,
    decontamination,
    mixture,
    near_duplicates,
    personal_data,
    quality_cascade,
    slot_sharding,
    token_counts,
    toxicity,
    word_windows,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, tokens string"


def prose(rng, n, size=60):
    return " ".join(rng.choice(["ka", "lo", "mira", "été", "sun", "b,", "to"]) + str(rng.randrange(size)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    shared, long = prose(rng, 40), prose(rng, 3000, 900)
    rows = [(i, prose(rng, rng.randrange(5, 150))) for i in range(40)]
    rows += [(50, shared), (51, "x " + shared + "\ny"), (52, shared), (53, shared.replace(" ", "\n", 9)), (54, long), (55, long + " end")]
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "one"), (64, "la " * 400), (65, "a" * 1300), (66, "ab\n" * 500), (67, "  　"), (50, shared)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like an operator's own must not matter."""
    return spark.createDataFrame([(i, t, None, "s", "old", "old") for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_earlier_passages(docs, texts, empty):
    words = [(i, WORD.findall(t or "")) for i, t in texts]
    earliest = {}
    for i, w in words:
        for k in range(len(w) - 12):
            key = tuple(w[k : k + 13])
            earliest[key] = min(i, earliest.get(key, i))
    expected = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - 12) if earliest[tuple(w[k : k + 13])] < i for j in range(13)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted(map(tuple, word_windows.remove_earlier_passages(docs).collect())) == sorted(expected)
    assert word_windows.remove_earlier_passages(empty).count() == 0


def test_large_buckets_give_the_same_answer(docs, monkeypatch):
    def removed():
        return sorted(map(tuple, word_windows.remove_earlier_passages(docs).select("doc_id", "n_removed").collect()))

    before = removed()
    monkeypatch.setattr(word_windows, "LARGE_BUCKET", 0)
    assert removed() == before


def test_regular_words_are_told_apart(spark):
    """A word of a and b by the parity of each position's bits has the same polynomial hash as its complement, modulo any power of two."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    rest = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"{word} {rest}"), (2, f"{word.translate(str.maketrans('ab', 'ba'))} {rest}"), (3, f"{word} {rest}")]
    found = word_windows.remove_earlier_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in found.collect()} == {1: 0, 2: 0, 3: 13}


def test_repeated_bytes(docs, texts, empty):
    seen = collections.Counter()
    data = [(i, (t or "").encode()) for i, t in texts]
    for _, b in data:
        seen.update(b[k : k + 400] for k in range(len(b) - 399))
    expected = []
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if seen[b[k : k + 400]] > 1:
                gone[k : k + 400] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((i, len(b), int(gone.sum()), runs, np.frombuffer(b, np.uint8)[~gone].tobytes()))
    got = [(*r[:4], bytes(r[4])) for r in byte_repeats.remove_repeated_bytes(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert byte_repeats.remove_repeated_bytes(empty).count() == 0


@pytest.mark.parametrize("window", [4, 8, 20, 33])
def test_suffix_sorting_finds_equal_windows(window):
    rng = np.random.default_rng(window)
    data = rng.integers(0, 2, 600).astype(np.uint8)
    left = np.concatenate([np.arange(n, 0, -1) for n in (250, 350)])
    strings = [data[i : i + window].tobytes() if left[i] >= window else None for i in range(600)]
    count = collections.Counter(strings)
    assert byte_repeats.equal_windows(data, left, window).tolist() == [s is not None and count[s] > 1 for s in strings]


def test_near_duplicates(spark, empty):
    rng = random.Random(9)
    base = prose(rng, 120).split()
    rows = [(i, " ".join(base[:k] + ["new"] + base[k + 1 :])) for i, k in enumerate(range(0, 120, 8))]
    rows += [(100 + i, prose(rng, 100)) for i in range(20)] + [(200, None), (201, ""), (202, "two words"), (203, "two  words")]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))} for i, t in rows for w in [WORD.findall(t or "")]}
    links = {i: {j for j in sets if j != i and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])} for i in sets}
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in sets}
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.class_id, r.n_links) for r in got.collect()} == {i: (root[i], len(links[i])) for i in sets}
    assert near_duplicates.keep_one_of_each(empty).count() == 0


def test_token_counts(docs, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/{token_counts.VOCABULARY}"
    library = Tokenizer.from_file(path)
    count = token_counts.word_counts(open(path, encoding="utf-8").read()).count
    for odd in ["<|startoftext|>a<|endoftext|>b", "ΟΔΟΣ İ ǅ", "don't WE'LL", "a\x85b　c\x1cd", "é ½²", "😀👍🏽", "abc" * 300, "_-!!"]:
        assert count(odd.encode()) == len(library.encode(odd, add_special_tokens=False).ids), odd
    got = sorted(map(tuple, token_counts.count_tokens(docs, path).collect()))
    assert got == sorted((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts)


def test_toxicity_knows_unseen_spellings():
    rng = random.Random(2)
    clean = [prose(rng, rng.randrange(20, 200)) for _ in range(900)]
    bad = ["grumplefizz", "snorkwadder", "blathermuck"]  # made-up insults
    texts = [t if i % 3 else t + " " + rng.choice(bad) + " " + rng.choice(bad) for i, t in enumerate(clean)]
    model = toxicity.PassageModel().fit(texts, [int(i % 3 == 0) for i in range(900)])
    scores, bias = toxicity.WordScores((model.vectors @ model.weights).tobytes()), float(model.bias)
    fresh = [prose(rng, 150) for _ in range(40)]
    assert np.mean([toxicity.text_score(t, scores, bias) >= toxicity.THRESHOLD for t in fresh]) <= 0.1
    assert np.mean([toxicity.text_score(t + " grumplefizzy snorkwaddder", scores, bias) >= toxicity.THRESHOLD for t in fresh]) >= 0.9
    assert 0 <= toxicity.text_score("", scores, bias) <= 1


def test_toxicity_of_odd_rows(spark, docs, texts, empty):
    """Every row gets one score, equal rows the same; without labels or texts to learn from there are scores too."""
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(20)] + [(60, 1, "x"), (61, 0, "x"), (None, 1, "x"), (3, None, "x")], "doc_id long, toxic int, text string")
    for known in (labels, labels.limit(0)):
        model = toxicity.fit_on_labels(docs, known)
        got = toxicity.score_texts(docs, model).collect()
        assert sorted(r.doc_id for r in got) == sorted(i for i, _ in texts) and all(0 <= r.score <= 1 for r in got)
        by_id = {r.doc_id: r.score for r in got}
        assert by_id[60] == by_id[61] == by_id[62] and by_id[50] == by_id[52]
    assert toxicity.score_texts(empty, toxicity.fit_on_labels(empty, labels)).count() == 0


def test_very_long_words_are_scored_in_bounded_memory():
    tracemalloc.start()
    scores = toxicity.WordScores(np.zeros(toxicity.BUCKETS, np.float32).tobytes())
    assert toxicity.text_score("ab3" * 700_000, scores, 0.0) == 0.5
    assert tracemalloc.get_traced_memory()[1] < 50 << 20
    tracemalloc.stop()


def test_decontamination_finds_edited_items(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, rng.randrange(15, 60), 400)) for i in range(30)] + [(90, None), (91, "too short"), (None, "no key")]
    rows = [(100 + i, prose(rng, 50, 400) + " " + t.upper().replace("7", "8", 1) + "\n" + prose(rng, 30, 400)) for i, t in items[:30]]
    rows += [(i, prose(rng, 200, 400)) for i in range(30)] + [(60, None), (61, "")]
    got = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(100 + i, i) for i in range(30)}


def test_edit_distance_to_nearest_part():
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        return min(row)

    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, 20))) for _ in range(2))
        assert decontamination.nearest_part(a, b) == slow(a, b)


def test_personal_data():
    # Made-up addresses, numbers and keys.
    text = "a@b.cc_d@e.ff 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112 +1 (205) 555-0613"
    found = [(s.kind, text[s.start : s.end]) for s in personal_data.find_spans(text)]
    assert found == [("email", "a@b.cc"), ("email", "_d@e.ff"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("phone", "+1 (205) 555-0613")]
    assert [s.kind for s in personal_data.find_spans("card: 4111-1111-1111-1111, IBAN GB82 WEST 1234 5698 7654 32.")] == ["card", "iban"]
    assert [s.kind for s in personal_data.find_spans('token = "9e4ce7bad5b3c38afb1f" commit 9e4ce7bad5b3c38afb1f')][:1] == ["secret"]
    assert personal_data.find_spans("9" * 100_000 + "x" * 100_000 + "@") == []


def test_quality_statistics(docs, texts):
    def slow(t):
        w = WORD.findall(t)
        windows = collections.Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        again = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again)

    got = quality_cascade.with_text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, got.collect())) == sorted((i, *slow(t or "")) for i, t in texts)
    kept = quality_cascade.keep_good_documents(docs)
    assert kept.columns == docs.columns and {64, 60, 61, 66}.isdisjoint(r.doc_id for r in kept.collect())


def test_shards_are_balanced_and_gapless(docs, spark, empty):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 100 + 8).alias("size"))
    sharded = slot_sharding.assign_shards(many, size=F.col("size"), shards=5).groupBy("shard")
    loads = sharded.agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("d")).collect()
    assert len(loads) == 5 and all((r.low, r.high, r.d) == (0, r.n - 1, r.n) for r in loads)
    assert max(r.b for r in loads) <= 1.01 * min(r.b for r in loads)
    assert slot_sharding.assign_shards(docs).count() == docs.count() and slot_sharding.assign_shards(empty).count() == 0


def test_new_shard_only_takes(spark):
    slots = spark.range(2000).select(F.col("id").cast("int").alias("vslot"), F.lit(1).cast("long").alias("slot_rows"), (F.col("id") % 50 + 10).alias("slot_bytes"))
    old = slot_sharding.plan_slot_map(slots, 4, 2000).cache()
    new = slot_sharding.add_shard(old)
    moved = new.join(old.select("vslot", F.col("shard").alias("was")), "vslot").filter("shard <> was")
    assert {r.shard for r in moved.select("shard").distinct().collect()} == {4}
    loads = [r[1] for r in new.groupBy("shard").agg(F.sum("slot_bytes")).collect()]
    assert len(loads) == 5 and max(loads) <= 1.05 * min(loads)


def test_a_stored_slot_map_is_rebalanced_and_applied(spark, tmp_path):
    folder = str(tmp_path / "map")
    first = spark.range(6_000).select(F.col("id").alias("doc_id"), (F.col("id") % 90 + 8).alias("size"))
    more = spark.range(9_000).select(F.when(F.col("id") < 8_000, F.col("id")).alias("doc_id"), (F.col("id") % 90 + 8).alias("size"))

    def places(docs):
        return slot_sharding.assign_shards(docs, size=F.col("size"), shards=4, folder=folder).toPandas()

    old = places(first).set_index("doc_id")["shard"]
    grown = places(more)
    assert (grown.dropna().set_index("doc_id")["shard"].loc[old.index] == old).all() and set(grown["shard"]) == set(range(4))
    assert slot_sharding.rebalance(spark, folder).select("version").distinct().first()[0] == 2
    assert slot_sharding.read_slot_map(spark, folder, 1).agg(F.max("shard")).first()[0] == 3
    moved = places(more)
    new = moved.dropna().set_index("doc_id")["shard"]
    was = grown.dropna().set_index("doc_id")["shard"].loc[new.index]
    assert set(new[new != was]) == {4} and 0.15 < (moved["shard"] == 4).mean() < 0.25
    for result in (grown, moved):  # rows without a key are numbered too
        slots = result.groupby("shard")["slot"]
        assert (slots.min() == 0).all() and (slots.max() + 1 == slots.nunique()).all() and (slots.nunique() == slots.size()).all()


def test_mixture_meets_its_targets(spark, empty):
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 300), ("b", "x", 50), ("b", "y", 250), (None, "x", 20)], "source string, lang string, tokens long")
    raked = mixture.rake(cells, {"source": 0.5, "lang": {"x": 0.3, "y": 0.7}}).toPandas()
    share = raked.groupby("lang")["weight"].sum()
    assert share["x"] == pytest.approx(0.3, rel=2e-3) and share["y"] == pytest.approx(0.7, rel=2e-3)
    roots = np.sqrt([1200, 300, 20])
    assert raked[raked.source == "a"].weight.sum() == pytest.approx(roots[0] / roots.sum(), rel=2e-3)
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("source"), F.lit(5).alias("tokens"))
    got = mixture.sample_to_targets(docs, {"source": {"a": 0.5, "b": 0.5}}).groupBy("source").count().collect()
    assert got[0]["count"] == pytest.approx(got[1]["count"], rel=0.08)
    assert mixture.sample_to_targets(empty.withColumn("tokens", F.lit(1)), {"source": 0.7}).count() == 0


def test_a_rare_document_does_not_shrink_the_mixture(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") == 0, "new").when(F.col("id") % 5 == 0, "b").otherwise("a").alias("source"),
        F.when(F.col("id") % 4 == 0, "x").otherwise("y").alias("lang"),
        F.lit(5).alias("tokens"),
    )
    margins = {"source": 0.7, "lang": 0.8}
    common = docs.filter("source <> 'new'")
    assert mixture.sample_to_targets(docs, margins).count() >= 0.98 * mixture.sample_to_targets(common, margins).count()
    for share in (0.3, 0.7, 0.95, 1.0):
        got = mixture.sample_to_targets(docs, margins, share=share)
        assert got.count() == pytest.approx(share * 20_000, rel=0.03)
        assert got.filter("sampling_rate > 1").isEmpty()


@pytest.mark.parametrize("n_words", [8, 11, 15, 38, 60])
def test_decontamination_recall_at_the_edit_limit(n_words):
    """Made-up items with as many random edits as the limit allows."""
    rng = random.Random(n_words)
    items = [(i, prose(rng, n_words, 400)) for i in range(200)]

    def edited(text):
        text = list(decontamination.normal_text(text))
        for k in sorted(rng.sample(range(len(text)), len(text) // 5), reverse=True):
            text[k : k + 1] = rng.choice([["q"], [], [text[k], "q"]])
        return "".join(text)

    texts = [decontamination.normal_text(f"{prose(rng, 30, 400)} {edited(t)} {prose(rng, 30, 400)}") for _, t in items]
    found = {(r, i) for r, i, _ in decontamination.ItemIndex(items).matches(texts)}
    assert sum((i, i) in found for i, _ in items) >= 0.98 * len(items)


def test_decontamination_finds_short_items_word_for_word():
    rng = random.Random(8)
    items = [(n, prose(rng, n, 10_000)) for n in range(2, 15)] + [(20, "été"), (21, " ")]
    texts = [f"{prose(rng, n, 10_000)} {t} {prose(rng, 5, 10_000)}" for n, t in items[:13]] + ["un été chaud", "étés", "", items[3][1]]
    found = set(decontamination.ItemIndex(items).matches(texts))
    assert found == {(k, k, 0) for k in range(13)} | {(13, 13, 0), (16, 3, 0)}


def test_decontamination_searches_long_texts_in_pieces(monkeypatch):
    rng = random.Random(5)
    items = [(i, prose(rng, 20, 400)) for i in range(40)]
    text = " ".join(f"{t} {prose(rng, 7, 400)}" for _, t in items)
    monkeypatch.setattr(decontamination, "PIECE", 300)
    assert set(decontamination.ItemIndex(items).matches(["", text])) == {(1, i, 0) for i in range(40)}


def test_links_of_large_buckets_and_repeated_rows_count_once(spark, monkeypatch):
    rng = random.Random(12)
    pairs = [(2 * i, prose(rng, 120, 900)) for i in range(20)]
    rows = [row for i, t in pairs for row in [(i, t), (i + 1, t + " end")]]
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)  # two blocks for each pair

    def classes(rows):
        got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
        return {(r.doc_id, r.class_id, r.n_links) for r in got.collect()}

    assert classes(rows) == {(i + k, i, 1) for i, _ in pairs for k in (0, 1)}
    # The first document is there three times: each row is linked with the two others and the near copy.
    assert classes(rows[:2] + rows[:1] * 2) == {(0, 0, 3), (1, 0, 3)}


def test_account_numbers_end_where_their_country_says():
    # Published example numbers, not real accounts.
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    text = f"IBAN {british} BIC MIDLGB22, {british} {german} 2024, AB12 {german} EUR, {british}1"
    found = [text[s.start : s.end] for s in personal_data.find_spans(text) if s.kind == "iban"]
    assert found == [british, british, german, german]
