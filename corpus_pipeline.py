"""Prepare a training corpus: filter, de-duplicate, decontaminate, mix and shard documents.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on. Its result is stored, and the next stage
starts from the stored rows. Null and empty texts have no words and go with the first stage. Repeated rows are judged
alike. Other columns stay as they are, whatever their names. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.decontamination import drop_contaminated
from wardflow.llm.mixture import mix_texts
from wardflow.llm.near_duplicates import keep_one_of_each
from wardflow.llm.quality_cascade import keep_good_documents
from wardflow.llm.slot_sharding import assign_shards
from wardflow.llm.tables import read_corpus_table
from wardflow.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a quality rule rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents towards flatter source, language and topic shares."""
    return mix_texts(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
