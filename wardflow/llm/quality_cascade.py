"""Document quality rules applied as a short-circuit cascade.

Each rule is timed and counted on a sample. The rules then run in the order of rows rejected per second. A text
statistic is worked out when the first rule needs it, and only for documents that no earlier rule has rejected. The order
never changes which documents are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_corpus_table
from wardflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Rows that rules are timed on. They set only the order of the rules.
SAMPLE_ROWS = 1000


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each three-word window; the chance that two of a million windows clash is 3 in 10**8."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _repeated_word_count(hashes: Column) -> Column:
    """Words inside three-word windows that a text has at least twice.

    Most texts repeat no window and are done once their distinct hashes are counted. In the others, hashes are
    sorted with their positions, so equal ones become neighbours; ``n log n`` for any text.
    """
    # One element, so that the sorted windows are worked out once for a text.
    ordered = F.array(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))

    def covered(s: Column) -> Column:
        twice = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.transform(ordered, covered)[0])


def statistic_steps() -> dict[str, Column]:
    """Expressions of all text statistics and of the arrays they come from, each after those that it reads."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return {
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        "_hashes": _window_hashes(F.col("_words")),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_word_count(F.col("_hashes")).cast("long"),
    }


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics that the rules read; a null text counts as an empty one.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_lines``, lines
    with a word; ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, words in three-word windows
    found at least twice; ``n_capitals``. Columns of these names are replaced.
    """
    steps = statistic_steps()
    arrays = [name for name in steps if name.startswith("_")]
    with_arrays = docs.withColumns({name: steps[name] for name in arrays[:2]}).withColumn("_hashes", steps["_hashes"])
    return with_arrays.withColumns({name: c for name, c in steps.items() if name not in arrays}).drop(*arrays)


def default_rules() -> dict[str, Column]:
    """Rules over the text statistics; a rule that is true rejects the document."""
    return {
        "few_words": F.col("n_words") < 50,
        "repeated_windows": F.col("n_repeat_words") * 100 > F.col("n_words") * 50,
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") * 2 > F.col("n_lines"),
        "capitals": F.col("n_capitals") * 10 > F.col("word_chars") * 4,
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
    }


#: What each default rule reads, arrays included. Rules that aren't named here read everything.
RULE_READS = {
    "few_words": ["_words", "n_words"],
    "repeated_windows": ["_words", "_hashes", "n_words", "n_repeat_words"],
    "symbols": ["_words", "n_words", "n_symbols"],
    "repeated_lines": ["_lines", "n_lines", "n_dup_lines"],
    "capitals": ["_words", "word_chars", "n_capitals"],
    "word_length": ["_words", "n_words", "word_chars"],
}


def with_first_failure(docs: DataFrame, rules: dict[str, Column], order: list[str]) -> DataFrame:
    """Add ``_failed``, the first rule in ``order`` that rejects a row; null if none does.

    Statistics that only later rules read are never worked out for a rejected row.
    """
    steps, ready = statistic_steps(), set()
    docs = docs.withColumn("_failed", F.lit(None).cast("string"))
    for name in order:
        for step in RULE_READS.get(name, steps):
            if step not in ready:
                docs = docs.withColumn(step, F.when(F.col("_failed").isNull(), steps[step]))
                ready.add(step)
        docs = docs.withColumn("_failed", F.coalesce("_failed", F.when(rules[name], name)))
    return docs


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejected rows per second of work on a sample of ``docs``, best first."""
    sample = materialize(docs.select("text").limit(sample_rows))
    stats = with_text_statistics(sample)

    def run(rule: Column) -> tuple[float, int]:
        began = time.monotonic()
        rejected = stats.agg(F.count_if(rule)).first()[0]
        return time.monotonic() - began, rejected

    run(F.col("text").isNull())  # the first job also pays for starting up
    idle, _ = run(F.col("text").isNull())
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = run(rule)
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def first_failed_rule(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects a row, null if none does; later rules aren't evaluated."""
    chain = F
    for name in order:
        chain = chain.when(rules[name], name)
    return chain.otherwise(F.lit(None).cast("string"))


def keep_good_documents(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Documents that no rule rejects, with the columns of ``docs``.

    Null and empty texts have no words and are rejected. Repeated rows are judged alike and all stay or go.
    """
    rules = rules or default_rules()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    judged = with_first_failure(docs.select(row, "text"), rules, order_rules(docs, rules))
    # A filter would move below the statistics and repeat their expressions inside each other; a generator stays above them.
    return judged.select(F.explode(F.when(F.col("_failed").isNull(), F.array("_row"))).alias("_row")).select("_row.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the cascade keeps it."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = default_rules()
    base = rules["few_words"] | rules["repeated_windows"]
    verdict = first_failed_rule(rules, order_rules(docs, rules))
    return with_text_statistics(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        verdict.isNull().alias("kept"),
    )
