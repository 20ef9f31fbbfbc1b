"""Per-key measure summaries (long form) and their pivot into wide feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measure_stats(
    events: DataFrame,
    keys: Sequence[str],
    name: str = "name",
    value: str = "value",
    order: Column | None = None,
) -> DataFrame:
    """mean, min, max, sample std and non-null count of ``value`` per key and measure.

    With ``order`` also the first and last non-null value in that order (ties by the value) and
    ``delta = last - first``. One aggregate with partial (map-side) combining, so a key holding a
    large share of the rows is reduced before the shuffle.
    """
    v = F.col(value)
    aggs = [
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.stddev_samp(v).alias("std"),
        F.count(v).alias("count"),
    ]
    if order is not None:
        keyed = F.when(v.isNotNull(), F.struct(order.alias("o"), v.alias("v")))
        aggs += [F.min(keyed)["v"].alias("first"), F.max(keyed)["v"].alias("last")]
    out = events.groupBy(*keys, name).agg(*aggs)
    if order is not None:
        out = out.withColumn("delta", F.col("last") - F.col("first"))
    return out


def pivot_measures(
    stats: DataFrame,
    key: str,
    names: Sequence[str],
    stat_cols: Sequence[str],
    name: str = "name",
) -> DataFrame:
    """Long ``(key, name, stats...)`` to one row per key with columns ``{name}_{stat}``.

    The pivot values are declared, so the schema is fixed before the job runs. A measure with no
    row for a key is null in every column, its count included.
    """
    wide = stats.groupBy(key).pivot(name, list(names)).agg(*[F.first(s).alias(s) for s in stat_cols])
    return wide.select(key, *[F.col(f"{n}_{s}") for n in names for s in stat_cols])
