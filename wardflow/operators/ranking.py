"""Per-key firsts, and running totals / ranks that stay distributed.

A window over a whole table, or over one class, runs in a single task. ``running_totals`` avoids
that: rows are cut into ordered buckets, bucket totals (a table sized by the bucket count) give
each bucket's starting offset, and the running sum is finished by a window inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    coalesce_nulls: bool = False,
) -> DataFrame:
    """The whole row with the smallest ``order`` per key, as one aggregate (skew-safe, no window).

    ``order`` is a list of ascending sort expressions; make it unique per key to be deterministic.
    With ``coalesce_nulls`` each column instead takes its first non-null value in that order, the
    way a pandas ``groupby().first()`` behaves.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    if coalesce_nulls:
        aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(c) for c in others]
        return df.groupBy(*keys).agg(*aggs).select(*df.columns)
    packed = F.struct(order_struct.alias("_ord"), F.struct(*[F.col(c) for c in others]).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, "_best._row.*").select(*df.columns)


def score_bucket(score: Column, buckets: int = 1024, descending: bool = True) -> Column:
    """Ordered bucket of a probability-like score in [0, 1] (values outside fall in the end buckets)."""
    b = F.floor(score * F.lit(float(buckets))).cast("int")
    b = F.when(b < 0, F.lit(0)).when(b > buckets - 1, F.lit(buckets - 1)).otherwise(b)
    return (F.lit(buckets - 1) - b) if descending else b


def hash_bucket(h: Column, bits: int = 12) -> Column:
    """Ordered bucket of a 64-bit hash: its top ``bits`` bits (monotone in the signed hash)."""
    return F.shiftright(h, 64 - bits)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    values: dict[str, Column],
    bucket: Column,
) -> DataFrame:
    """Add inclusive running sums ``{name}`` of ``values`` over ``order`` within ``by`` groups.

    ``bucket`` must never decrease along ``order``. Work is spread over (group, bucket) tasks; only
    the bucket totals, one row per group and bucket, are windowed as a whole.
    """
    by = list(by)
    tmp = df.withColumn("_bucket", bucket)
    for name, v in values.items():
        tmp = tmp.withColumn(f"_v_{name}", v)
    totals = tmp.groupBy(*by, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in values]
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = tmp.join(offsets, by + ["_bucket"], "left")
    out = joined.select(
        *df.columns,
        *[(F.col(f"_off_{n}") + F.sum(f"_v_{n}").over(inside)).alias(n) for n in values],
    )
    return out


def dense_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "position",
) -> DataFrame:
    """1-based position of each row in ``order`` within ``by`` (rows must be unique in ``order``)."""
    return running_totals(df, by, order, {name: F.lit(1).cast("bigint")}, bucket)
