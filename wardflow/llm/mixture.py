"""Mixing a corpus to target shares by iterative proportional fitting.

Tokens are summed per cell (source, language and topic). The cells are raked: scaled to each margin's
target in turn until all margins hold. A cell's scaled weight over its tokens, times one scale for all cells,
gives the probability with which its documents are sampled. The scale follows from the wanted size of the
sample: cells that have fewer tokens than their target give all of them, and the others make up for it.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import read_corpus_table
from wardflow.session import materialize

log = logging.getLogger(__name__)

#: Target share of a value: its present share to this power. Below 1, large values give way to small ones.
FLATTEN = {"source": 0.7, "lang": 0.8, "topic": 0.9}
#: Expected tokens of the mixed corpus as a share of all tokens. The more it keeps, the less its shares can change.
SAMPLE_SHARE = 0.7
#: The rarest values of a margin are weighed as one value that has at least this share of the tokens.
LEAST_SHARE = 0.01
SWEEPS_PER_JOB = 4
TOLERANCE = 1e-3


def count_words() -> Column:
    """Words of a text as its token weight, at least one so that every document has a weight."""
    return F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1)).cast("long")


def topic_by_marks() -> Column:
    """A coarse topic from marks that a text contains; null and empty texts are prose."""
    text = F.coalesce("text", F.lit(""))
    return (
        F.when(text.contains("icense") | text.contains("opyright"), "notices")
        .when(text.contains(' = "') | text.contains("();"), "code")
        .when(text.contains("@"), "contacts")
        .otherwise("prose")
    )


def rake(cells: DataFrame, margins: dict[str, float | dict[str, float]], sweeps: int = 400) -> DataFrame:
    """Add ``weight`` to ``cells`` (the margins' columns and ``tokens``) so that every margin meets its target.

    A margin is a power of the present shares, or a dictionary of shares by value, in which a value that is not
    named gets none. Under a power, the rarest values count as one, or a single odd document would get a large
    weight. Sweeps end when no margin is off by more than a thousandth of its share. Targets that contradict each other are
    never all met; after ``sweeps`` sweeps a warning says so, and the weights are as near as they came. Cells number
    at most the product of the margins' values, not the documents, so one task holds them.
    """
    everything = Window.partitionBy()
    values = {name: Window.partitionBy(f"_value_{name}") for name in margins}
    cells = cells.coalesce(1).withColumn("weight", F.col("tokens").cast("double"))
    for name, target in margins.items():
        if isinstance(target, dict):
            shares = F.create_map(*[F.lit(x) for pair in target.items() for x in pair])
            value, raw = F.struct(name), F.coalesce(F.try_element_at(shares, F.col(name)), F.lit(0.0))
        else:
            cells = cells.withColumn(f"_size_{name}", F.sum("tokens").over(Window.partitionBy(name)))
            up_to = F.sum("tokens").over(Window.orderBy(f"_size_{name}", name).rangeBetween(Window.unboundedPreceding, 0))
            rare = up_to - F.col(f"_size_{name}") < LEAST_SHARE * F.sum("tokens").over(everything)
            value = F.struct(rare, F.when(~rare, F.col(name)))
            raw = F.pow(F.sum("tokens").over(values[name]) / F.sum("tokens").over(everything), F.lit(target))
        cells = cells.withColumn(f"_value_{name}", value)
        # Each value's raw share counts once, however many cells the value has.
        once = raw / F.count("*").over(values[name])
        cells = cells.withColumn(f"_raw_{name}", raw).withColumn(f"_once_{name}", once)
        cells = cells.withColumn(f"_share_{name}", F.col(f"_raw_{name}") / F.sum(f"_once_{name}").over(everything))
    cells = materialize(cells.drop(*[f"_{x}_{name}" for x in ("size", "raw", "once") for name in margins]))
    for _ in range(0, sweeps, SWEEPS_PER_JOB):
        cells = cells.coalesce(1)
        for _ in range(SWEEPS_PER_JOB):
            for name in margins:
                now = F.sum("weight").over(values[name])
                cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"_share_{name}") / now).otherwise(0.0))
        cells = materialize(cells)
        off = [
            F.abs(F.sum("weight").over(values[name]) - F.col(f"_share_{name}")) > TOLERANCE * F.col(f"_share_{name}")
            for name in margins
        ]
        flags = cells.coalesce(1).select(*[x.alias(f"f{i}") for i, x in enumerate(off)])
        if flags.filter(" or ".join(flags.columns)).isEmpty():
            break
    else:
        log.warning("the margins still miss their targets after %d sweeps", sweeps)
    return cells.drop(*[f"_{x}_{name}" for x in ("share", "value") for name in margins])


def sampling_rates(cells: DataFrame, share: float | None = None) -> DataFrame:
    """Add ``sampling_rate``, at most 1, to raked cells so that the sample is expected to have ``share`` of all tokens.

    Without a share, the sample is as large as it can be while all but the rarest cells meet their target.
    """
    everything = Window.partitionBy()
    ratio, total = F.col("weight") / F.col("tokens"), F.sum("tokens").over(everything)
    cells = cells.coalesce(1).withColumns({"_ratio": ratio, "_total": total})
    if share is None:
        common = F.when(F.col("tokens") >= LEAST_SHARE * F.col("_total"), F.col("_ratio"))
        scale = 1 / F.nullif(F.coalesce(F.max(common).over(everything), F.max("_ratio").over(everything)), F.lit(0.0))
    else:
        # The scale if exactly the cells before this one give all their tokens. Any wrong number of them gives a smaller one.
        order = Window.orderBy(F.desc("_ratio"))
        given = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        cells = cells.withColumn("_scale", (share * F.col("_total") - given) / F.nullif(rest, F.lit(0.0)))
        scale = F.max("_scale").over(everything)
    rate = F.least(F.col("_ratio") * F.coalesce(scale, F.lit(0.0)), F.lit(1.0))
    return cells.withColumn("sampling_rate", rate).drop("_ratio", "_total", "_scale")


def sample_to_targets(
    docs: DataFrame,
    margins: dict[str, float | dict[str, float]] | None = None,
    key: str = "doc_id",
    seed: int = 7,
    share: float | None = None,
) -> DataFrame:
    """Sample documents so that their words meet the target shares in expectation.

    ``docs`` has a column for each margin and ``tokens``. Adds ``sampling_rate``, the probability with which a row
    was kept. ``share`` is the expected size of the sample, as in ``sampling_rates``. The same key always gets the same draw, so repeated rows stay or go
    together, and rows without a key share one draw for each token count. Null values of a margin form a value
    of their own. An empty table gives an empty result.
    """
    margins = margins or FLATTEN
    docs = docs.drop("sampling_rate")
    cells = rake(docs.groupBy(*margins).agg(F.sum("tokens").alias("tokens")), margins)
    rates = materialize(sampling_rates(cells, share).select(*[F.col(c).alias(f"_cell_{c}") for c in margins], "sampling_rate"))
    same = [docs[c].eqNullSafe(rates[f"_cell_{c}"]) for c in margins]
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.when(F.col(key).isNull(), F.col("tokens"))), 11)
    kept = docs.join(rates, same).filter(bits.cast("double") * F.lit(2.0**-53) < F.col("sampling_rate"))
    return kept.drop(*[f"_cell_{c}" for c in margins])


def mix_texts(docs: DataFrame, share: float = SAMPLE_SHARE) -> DataFrame:
    """Sample documents towards flatter source, language and topic shares, with the columns of ``docs``.

    A ``topic`` column of the documents is used as it is; without one, the topic is guessed from marks in the text.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    topic = F.col("topic") if "topic" in docs.columns else topic_by_marks()
    weighed = docs.select(row, "doc_id", "source", "lang", topic.alias("topic"), count_words().alias("tokens"))
    return sample_to_targets(weighed, share=share).select("_row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample all documents towards flatter source, language and topic shares."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", topic_by_marks().alias("topic"), count_words().alias("tokens")
    )
    return sample_to_targets(docs, share=SAMPLE_SHARE)
