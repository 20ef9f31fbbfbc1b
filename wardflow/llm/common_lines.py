"""Remove lines that many documents share, such as menus, licence lines and footers.

Each document's distinct normalised lines are hashed and counted over all documents. The places of the common ones go back
to their documents, whose other lines stay in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.buffers import row_slices
from wardflow.llm.tables import read_corpus_table
from wardflow.session import materialize

#: A line is common from so many documents on, and is only looked at if its key has so many code points.
LEAST_DOCUMENTS, LEAST_LENGTH = 10, 1
_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_hashes(text: Column, least_length: int = LEAST_LENGTH) -> Column:
    """A 128-bit hash of each line's key, in order; null for keys that are too short to count.

    The key is the line without blanks at both ends and with A to Z in lower case.
    """

    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(_BLANKS))
        return F.when(F.char_length(key) >= least_length, F.substring(F.unhex(F.sha2(key, 256)), 1, 16))

    return F.transform(F.split(F.translate(text, _UPPER, _LOWER), "\n"), hashed)


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, "text"):
        counts, dropped, kept = [], [], []
        for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
            lines = text.split("\n")
            gone = set(places or ())
            counts.append(len(lines))
            dropped.append(len(gone))
            kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept"],
        )


def drop_common_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every document without the lines found in ``least_documents`` or more: ``doc_id, n_lines, n_dropped, kept``.

    A common line goes from all documents, the first one included. Null and empty texts are one empty line. Repeated rows
    count as documents of their own, null keys included. An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashes = line_hashes(F.col("text"), least_length)
    common = materialize(
        docs.select(F.explode(F.array_distinct(hashes)).alias("line"))
        .filter("line is not null")
        .groupBy("line")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= least_documents)
        .select("line")
    )
    # The text's hash tells rows with the same doc_id apart; equal rows have the same lines to lose.
    row = {"id": F.col("doc_id"), "same": F.xxhash64("text")}
    places = materialize(
        docs.select(*(c.alias(n) for n, c in row.items()), F.posexplode(hashes).alias("place", "line"))
        .filter("line is not null")
        .join(common, "line", "left_semi")
        .groupBy("id", "same")
        .agg(F.collect_set("place").alias("places"))
    )
    found = docs.join(places, row["id"].eqNullSafe(F.col("id")) & (row["same"] == F.col("same")), "left")
    schema = docs.select("doc_id", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"), F.lit("").alias("kept")).schema
    return found.select("doc_id", "text", "places").mapInArrow(_without_lines, schema)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines in, lines dropped and a digest of the rest for every document."""
    kept = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
