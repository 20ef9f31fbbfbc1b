"""Append-only, retry-safe tables written from ``foreachBatch``.

Each micro-batch writes its rows under ``rows/epoch=<n>/attempt=<id>``, then one row to ``commits``.
A batch replayed after a failure writes a second attempt of the same epoch. Readers keep one committed
attempt per epoch, so a replay never double-counts and a half-written attempt is never read. Keyed
upserts are read as "latest epoch per key" (merge on read).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class EpochLog:
    """A folder of per-epoch parquet writes with a fixed schema."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ddl = ddl

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def write(self, df: DataFrame, epoch: int) -> None:
        """Write one batch's rows as a new attempt of ``epoch`` and commit it."""
        attempt = uuid.uuid4().hex
        target = f"{self.path}/rows/epoch={int(epoch)}/attempt={attempt}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("errorifexists").parquet(target)
        commit = self.spark.range(1).select(F.lit(int(epoch)).cast("long").alias("epoch"), F.lit(attempt).alias("attempt"))
        commit.write.mode("append").parquet(f"{self.path}/commits")

    def read(self) -> DataFrame:
        """Every committed row, one attempt per epoch; columns plus ``epoch``."""
        full = StructType.fromDDL(f"{self.ddl}, epoch bigint, attempt string")
        try:
            commits = self.spark.read.schema("epoch bigint, attempt string").parquet(f"{self.path}/commits")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":  # only a table that was never written is empty
                raise
            return self.spark.createDataFrame([], full).drop("attempt")
        chosen = commits.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
        rows = self.spark.read.schema(full).parquet(f"{self.path}/rows")
        return rows.join(chosen, ["epoch", "attempt"], "left_semi").drop("attempt")

    def latest(self, key: list[str]) -> DataFrame:
        """Rows of each key from the latest epoch that wrote it (an upsert by ``key``)."""
        rows = self.read()
        last = rows.withColumn("_last", F.max("epoch").over(Window.partitionBy(*key)))
        return last.filter(F.col("epoch") == F.col("_last")).drop("_last", "epoch")
