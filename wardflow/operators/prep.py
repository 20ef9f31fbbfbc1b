"""Preprocessing statistics and transforms over long ``(ids..., feature, value)`` tables.

Fitted statistics are a few numbers per feature (a table sized by the column count), joined back
to the rows; clipping, imputation and scaling are column arithmetic on that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.quantiles import exact_quantiles, wide_quantiles
from wardflow.session import materialize


def missingness(long: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` features with most nulls (ties by name), their share of rows and the total of nulls."""
    per = long.groupBy("feature").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"), F.count(F.lit(1)).alias("rows")
    )
    from pyspark.sql import Window

    ranked = per.withColumn("rank", F.row_number().over(Window.orderBy(F.col("nulls").desc(), F.col("feature"))))
    total = F.sum("nulls").over(Window.partitionBy())
    out = ranked.select(
        F.col("rank").cast("int"), "feature", F.col("nulls").cast("bigint"),
        F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double")).alias("share"),
        total.cast("bigint").alias("total_nulls"),
    )
    return out.filter(F.col("rank") <= k)


def empty_features(long: DataFrame) -> DataFrame:
    """Features with no non-null value."""
    return long.groupBy("feature").agg(F.count("value").alias("n")).filter(F.col("n") == 0).select("feature")


def fit_statistics(long: DataFrame, tail: float = 0.01) -> DataFrame:
    """Per feature with a value: the clip bounds ``p1`` and ``p99`` that cut off ``tail`` at each end, the
    median, then the mean and population std after clipping and filling nulls with that median.

    A feature is clipped only when its bounds differ. The median lies between them, so clipping does not
    move it and one pass gives all three.
    """
    probs = [tail, 0.5, 1 - tail]
    q = wide_quantiles(exact_quantiles(long, ["feature"], "value", probs), ["feature"], probs, ["p1", "median", "p99"])
    counts = long.groupBy("feature").agg(F.count("value").alias("non_null")).filter("non_null > 0")
    stats = materialize(counts.join(q, "feature").withColumn("clipped", F.col("p1") < F.col("p99")))  # a row for each feature
    moments = fill(clip(long, stats), stats).groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    return stats.join(moments, "feature").select("feature", "non_null", "p1", "p99", "clipped", "median", "mean", "std")


def clip(long: DataFrame, stats: DataFrame) -> DataFrame:
    """Clip values to [p1, p99] where ``clipped`` is set; nulls stay null (never ``least/greatest``)."""
    j = long.join(F.broadcast(stats.select("feature", "p1", "p99", "clipped")), "feature", "inner")
    v = F.col("value")
    out = F.when(v.isNull(), v).when(F.col("clipped") & (v < F.col("p1")), F.col("p1")).when(
        F.col("clipped") & (v > F.col("p99")), F.col("p99")
    ).otherwise(v)
    return j.withColumn("value", out).drop("p1", "p99", "clipped")


def fill(long: DataFrame, stats: DataFrame) -> DataFrame:
    """Fill nulls with the feature's median."""
    j = long.join(F.broadcast(stats.select("feature", "median")), "feature", "inner")
    return j.withColumn("value", F.coalesce(F.col("value"), F.col("median"))).drop("median")
