"""Exact and approximate quantiles per group, without holding a group's values in one task.

``exact_quantiles`` gives numpy's linear interpolation (position ``p * (n - 1)`` in the sorted
non-null values). Values are reduced to (value, multiplicity) rows, a bounded-memory sketch
(``percentile_approx``) cuts them into ordered buckets, running counts are built bucket by bucket,
and only the values at the requested positions are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.ranking import running_totals


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], buckets: int = 64) -> DataFrame:
    """``(by..., p, value)`` for every group and probability; null when a group has no value.

    Groups with no non-null value still get rows (with null values) if they occur in ``df``, and so
    does a group whose key is null.
    """
    # Struct keys compare null fields as equal, so the joins below keep groups with a null key.
    key, v = F.struct(*by).alias("_key"), F.col(value).cast("double").alias("_v")
    counts = df.select(key, v).groupBy("_key", "_v").agg(F.count("_v").alias("_m"))
    groups = counts.groupBy("_key").agg(
        F.sum("_m").alias("_n"), F.percentile_approx("_v", [i / buckets for i in range(1, buckets)], 10000).alias("_bounds")
    )
    bucket = F.size(F.filter("_bounds", lambda b: b < F.col("_v")))
    valued = counts.filter("_v is not null").join(groups, "_key").select("_key", "_v", "_m", "_n", bucket.alias("_b"))
    counted = running_totals(valued, ["_key"], [F.col("_v")], {"_end": F.col("_m")}, F.col("_b"))

    def place(p: float) -> Column:
        return F.lit(float(p)) * (F.col("_n") - 1)

    wanted = F.array_distinct(F.array(*[f(place(p)) for p in probs for f in (F.floor, F.ceil)]))
    here = F.filter(wanted, lambda r: (r >= F.col("_end") - F.col("_m")) & (r < F.col("_end")))
    found = counted.select("_key", "_v", F.explode(here).alias("_rank"))
    at = found.groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))  # two ranks for each probability

    def interpolated(p: float) -> Column:
        low, high = F.col("_at")[F.floor(place(p))], F.col("_at")[F.ceil(place(p))]
        return F.when(low == high, low).otherwise(low + (place(p) - F.floor(place(p))) * (high - low))

    values = groups.join(at, "_key", "left").select("_key.*", F.array(*map(interpolated, probs)).alias("_q"))
    return _per_prob(values, list(by), probs)


def _per_prob(agg: DataFrame, by: list[str], probs: Sequence[float]) -> DataFrame:
    """One row per group and probability from an array ``_q`` of values in ``probs`` order."""
    values = F.coalesce(F.col("_q"), F.array_repeat(F.lit(None).cast("double"), len(probs)))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), values.alias("value"))
    return agg.select(*by, F.explode(pairs).alias("_pv")).select(*by, "_pv.p", "_pv.value")


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles with rank error about ``1 / accuracy`` of the group size (one pass, bounded memory)."""
    by = list(by)
    agg = df.groupBy(*by).agg(F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy).alias("_q"))
    return _per_prob(agg, by, probs)


def wide_quantiles(q: DataFrame, by: Sequence[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Quantile rows pivoted to one column per probability, named by ``names``."""
    by = list(by)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(n) for p, n in zip(probs, names)]
    return q.groupBy(*by).agg(*aggs)
