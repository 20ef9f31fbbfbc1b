"""Sharding through fixed virtual slots.

Rows are hashed into a fixed number of slots. Only the bytes of each slot are aggregated, and a small
versioned table maps slots to shards. The table is stored: later runs put their rows where the same slots
went before, and rebalancing writes its next version without looking at the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import read_corpus_table
from wardflow.session import materialize, new_output_path, path_exists

SLOTS = 8192
SHARDS = 24


def text_size() -> Column:
    """Stored size of a document: the UTF-8 bytes of its text, none if null, and eight for its key."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def virtual_slot(key: str, size: Column, slots: int = SLOTS) -> Column:
    """The slot of a row, decided by its key alone; rows without a key are spread by their size."""
    hashed = F.when(F.col(key).isNull(), F.xxhash64(F.lit(29), size)).otherwise(F.xxhash64(F.lit(17), F.col(key)))
    return F.pmod(hashed, F.lit(slots)).cast("int")


def plan_slot_map(slot_sizes: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """First version of the slot map: each slot, largest first, goes to the shard with the fewest bytes.

    ``slot_sizes`` has one row for each slot with rows: ``vslot, slot_rows, slot_bytes``. The result has every slot, with its
    ``version`` and ``shard``; slots without rows are dealt out in turn. There are never more than the fixed number of slots, so
    one task plans them.
    """
    by_size = slot_sizes.agg(
        F.sort_array(F.collect_list(F.struct("slot_bytes", "vslot", "slot_rows")), asc=False).alias("s")
    )

    def put(state: Column, slot: Column) -> Column:
        # The array of one element names the chosen shard once for both uses.
        chosen = F.array(F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1)
        return F.transform(
            chosen,
            lambda at: F.struct(
                F.transform(state["loads"], lambda load, i: F.when(i == at, load + slot["slot_bytes"]).otherwise(load)).alias("loads"),
                F.array_append(state["shards"], at).alias("shards"),
            ),
        )[0]

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards")
    )
    placed = by_size.select("s", F.aggregate("s", start, put, lambda state: state["shards"]).alias("shards"))
    used = placed.select(F.explode(F.arrays_zip("s", "shards")).alias("x")).select("x.s.vslot", F.col("x.shards").alias("shard"), "x.s.slot_rows", "x.s.slot_bytes")
    every = slot_sizes.sparkSession.range(slots).select(F.col("id").cast("int").alias("vslot"))
    return every.join(used, "vslot", "left").select(
        F.lit(1).alias("version"),
        "vslot",
        F.coalesce("shard", F.col("vslot") % shards).alias("shard"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("slot_rows", "slot_bytes")),
    )


def add_shard(slot_map: DataFrame) -> DataFrame:
    """Next version of a slot map with one more shard, which takes each other shard's surplus.

    Only slots that enter the new shard change their place.
    """
    totals = slot_map.agg(F.sum("slot_bytes").alias("_all"), (F.max("shard") + 1).alias("_new"))
    own = Window.partitionBy("shard")
    surplus = F.sum("slot_bytes").over(own) - F.col("_all") / (F.col("_new") + 1)
    taken = F.sum("slot_bytes").over(own.orderBy(F.xxhash64("vslot"), "vslot").rowsBetween(Window.unboundedPreceding, 0))
    return slot_map.join(F.broadcast(totals)).select(
        (F.col("version") + 1).alias("version"),
        "vslot",
        F.when(taken <= surplus, F.col("_new")).otherwise(F.col("shard")).alias("shard"),
        "slot_rows",
        "slot_bytes",
    )


def write_slot_map(slot_map: DataFrame, folder: str) -> None:
    """Store a slot map beside its earlier versions."""
    slot_map.write.mode("append").partitionBy("version").parquet(folder)


def read_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Read one version of a stored slot map, by default the latest."""
    maps = spark.read.parquet(folder)
    wanted = F.lit(version) if version is not None else maps.agg(F.max("version")).first()[0]
    return maps.filter(F.col("version") == wanted)


def rebalance(spark: SparkSession, folder: str) -> DataFrame:
    """Add a shard to the latest slot map in ``folder``, store the result as the next version, and return it."""
    write_slot_map(add_shard(read_slot_map(spark, folder)), folder)
    return read_slot_map(spark, folder)


def assign_shards(docs: DataFrame, key: str = "doc_id", size: Column | None = None, shards: int = SHARDS, folder: str | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    ``folder`` keeps the slot map. If it has one, its latest version decides, whatever ``shards`` says, so that known keys stay
    where they are. Otherwise a first version, with near equal bytes over the shards, is planned and stored there, or in a new
    folder of the job's output if none is named. Null and empty texts count as their key alone. Rows with equal keys share a
    virtual slot. Columns of ``docs`` named ``shard`` or ``slot`` are replaced; all others stay. An empty table gives an empty result.
    """
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    size = text_size() if size is None else size
    sized = docs.select(virtual_slot(key, size).alias("vslot"), size.alias("b"))
    slot_sizes = materialize(sized.groupBy("vslot").agg(F.count("*").alias("slot_rows"), F.sum("b").alias("slot_bytes")))
    folder = folder or new_output_path(spark, "slot_map")
    if not path_exists(spark, folder):
        write_slot_map(plan_slot_map(slot_sizes, shards), folder)
    before = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    placed = slot_sizes.join(F.broadcast(read_slot_map(spark, folder).select("vslot", "shard")), "vslot").select(
        F.col("vslot").alias("_vslot"), F.col("shard").alias("_shard"), F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("_first")
    )
    place = F.row_number().over(Window.partitionBy("_vslot").orderBy(key)) - 1
    return (
        docs.withColumn("_vslot", virtual_slot(key, size))
        .join(F.broadcast(placed), "_vslot")  # a row for each virtual slot at most
        .withColumn("shard", F.col("_shard"))
        .withColumn("slot", (F.col("_first") + place).cast("long"))
        .drop("_vslot", "_shard", "_first")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 24 shards of near equal bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, size=F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
