"""The whole corpus pipeline on a small folder with odd rows. All texts are made up."""

import random

import pytest

import corpus_pipeline
from wardflow.llm.quality_cascade import default_rules, with_first_failure, with_text_statistics

SCHEMA = "doc_id long, text string, lang string, source string, topic string, tokens long, rep string"


def prose(rng, n):
    return " ".join(rng.choice(["river", "stone", "lamp", "été", "corner"]) + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    item, twin = prose(rng, 30), prose(rng, 120)
    texts = [prose(rng, 100) for _ in range(60)] + [None, "", "short", twin, twin + " end", prose(rng, 60) + " " + item + " " + prose(rng, 60), "la " * 200]
    rows = [(i, t, None if i % 9 == 0 else "en", "web" if i % 3 else "books", "sports", 999, "x") for i, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows + rows[5:7], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_decisions_take_effect_and_columns_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        kept[name] = {r.doc_id for r in docs.collect()}
    assert set(range(60)) | {63} == kept["benchmark decontamination"]
    assert kept["quality rules"] == kept["near duplicates"] | {64} and kept["near duplicates"] == kept["benchmark decontamination"] | {65}
    assert 0.4 * 61 < len(kept["source mixing"]) < 61 and kept["sharding"] == kept["source mixing"]
    assert {(r.topic, r.tokens, r.rep) for r in docs.collect()} == {("sports", 999, "x")}


def test_an_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_the_order_of_the_rules_changes_no_verdict(spark, folder):
    docs, rules = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), default_rules()
    rejected = with_text_statistics(docs)
    for rule in rules.values():
        rejected = rejected.withColumn("bad", rule if "bad" not in rejected.columns else rejected.bad | rule)
    expected = sorted(r.doc_id for r in rejected.filter("bad").collect())
    for order in (list(rules), list(rules)[::-1]):
        assert sorted(r.doc_id for r in with_first_failure(docs, rules, order).filter("_failed is not null").collect()) == expected
