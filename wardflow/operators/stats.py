"""Outcome-group statistics over long ``(feature, value, group)`` tables.

Features are unpivoted once and every statistic is one grouped aggregate over the long table,
never a job per column. p-values come from the regularized incomplete beta and gamma functions of
the commons-math3 library bundled with Spark, called once per feature through ``reflect``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.quantiles import exact_quantiles, wide_quantiles

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def to_long(df: DataFrame, features: Sequence[str], group: str | None = None, ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot feature columns to ``(ids..., group, feature, value DOUBLE)``; null values are kept."""
    keep = list(ids) + ([group] if group else [])
    cast = df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    return cast.unpivot(keep, list(features), "feature", "value")


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided tail probability of Student's t: ``I_{dof/(dof+t^2)}(dof/2, 1/2)``."""
    x = dof / (dof + t * t)
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, dof / F.lit(2.0), F.lit(0.5)).cast("double")


def chi_square_upper(stat: Column, dof: Column) -> Column:
    """Upper tail probability of the chi-square distribution: ``Q(dof/2, stat/2)``."""
    return F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), dof.cast("double") / F.lit(2.0), stat / F.lit(2.0)).cast("double")


def group_moments(long: DataFrame, group: str = "mortality") -> DataFrame:
    """Non-null count, mean and sample std per feature, overall and for groups 0 and 1."""
    v, g = F.col("value"), F.col(group)
    aggs = [F.count(v).alias("n_all"), F.avg(v).alias("mean_all"), F.stddev_samp(v).alias("std_all")]
    for k in (0, 1):
        vk = F.when(g == k, v)
        aggs += [F.count(vk).alias(f"n_{k}"), F.avg(vk).alias(f"mean_{k}"), F.stddev_samp(vk).alias(f"std_{k}")]
    return long.groupBy("feature").agg(*aggs)


def welch_from_moments(m: DataFrame) -> DataFrame:
    """Welch's unequal-variance t-test of group 0 against group 1 from ``group_moments``."""
    n0, n1 = F.col("n_0").cast("double"), F.col("n_1").cast("double")
    a, b = F.col("std_0") * F.col("std_0") / n0, F.col("std_1") * F.col("std_1") / n1
    se2 = a + b
    ok = (F.col("n_0") >= 2) & (F.col("n_1") >= 2) & (se2 > 0)
    t = (F.col("mean_0") - F.col("mean_1")) / F.sqrt(se2)
    dof = se2 * se2 / (a * a / (n0 - 1) + b * b / (n1 - 1))
    out = m.select("feature", "n_0", "n_1", F.when(ok, t).alias("t_statistic"), F.when(ok, dof).alias("df"))
    return out.withColumn(
        "p_value", F.when(F.col("t_statistic").isNotNull(), student_t_two_sided(F.col("t_statistic"), F.col("df")))
    )


def feature_profile(long: DataFrame) -> DataFrame:
    """Distinct non-null values, min and max per feature, and its kind (binary / continuous / categorical)."""
    prof = long.groupBy("feature").agg(
        F.count_distinct("value").alias("distinct"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    kind = (
        F.when((F.col("min") == 0) & (F.col("max") == 1) & (F.col("distinct") <= 2), F.lit("binary"))
        .when(F.col("distinct") > 5, F.lit("continuous"))
        .otherwise(F.lit("categorical"))
    )
    return prof.select("feature", F.col("distinct").cast("bigint"), "min", "max", kind.alias("kind"))


def level_summary(long: DataFrame, group: str = "mortality") -> DataFrame:
    """Count and % of each feature's reported level: 1 if binary, else the mode (ties to the smallest).

    Percentages divide by every row of the group, null values included.
    """
    prof = feature_profile(long)
    freq = long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
    mode = freq.groupBy("feature").agg(F.max(F.struct(F.col("c"), (-F.col("value")).alias("neg"))).alias("m"))
    levels = prof.join(mode, "feature", "left").select(
        "feature",
        F.when(F.col("kind") == "binary", F.lit(1.0)).otherwise(-F.col("m.neg")).alias("level"),
    )
    g = F.col(group)
    joined = long.join(levels, "feature", "inner")
    hit = F.col("value") == F.col("level")
    agg = joined.groupBy("feature", "level").agg(
        F.count_if(hit).alias("count_all"),
        F.count(F.lit(1)).alias("rows_all"),
        F.count_if(hit & (g == 0)).alias("count_0"),
        F.count_if(g == 0).alias("rows_0"),
        F.count_if(hit & (g == 1)).alias("count_1"),
        F.count_if(g == 1).alias("rows_1"),
    )

    def pct(k: str) -> Column:
        return F.coalesce(F.try_divide(F.lit(100.0) * F.col(f"count_{k}"), F.col(f"rows_{k}").cast("double")), F.lit(0.0))

    return agg.select(
        "feature", "level",
        F.col("count_all").cast("bigint"), pct("all").alias("pct_all"),
        F.col("count_0").cast("bigint"), pct("0").alias("pct_0"),
        F.col("count_1").cast("bigint"), pct("1").alias("pct_1"),
    )


def contingency(long: DataFrame, group: str = "mortality") -> DataFrame:
    """Counts per feature, level (null as -1) and group 0 / 1, for every level that occurs."""
    lvl = F.coalesce(F.col("value"), F.lit(-1.0)).cast("bigint")
    g = F.col(group)
    cells = long.groupBy("feature", lvl.alias("level")).agg(F.count_if(g == 0).alias("c0"), F.count_if(g == 1).alias("c1"))
    rows = F.array(
        F.struct(F.lit(0).alias(group), F.col("c0").alias("count")), F.struct(F.lit(1).alias(group), F.col("c1").alias("count"))
    )
    return cells.select("feature", "level", F.explode(rows).alias("r")).select(
        "feature", "level", F.col(f"r.{group}").alias(group), F.col("r.count").cast("bigint").alias("count")
    )


def chi_square(long: DataFrame, group: str = "mortality") -> DataFrame:
    """Chi-square independence test per feature with one or two distinct non-null values.

    Uses only the groups and levels that occur; Yates' continuity correction when dof = 1.
    """
    prof = feature_profile(long).filter(F.col("distinct").between(1, 2)).select("feature")
    cells = contingency(long, group).join(prof, "feature", "left_semi")
    col_tot = cells.groupBy("feature", group).agg(F.sum("count").alias("ct")).filter(F.col("ct") > 0)
    row_tot = cells.groupBy("feature", "level").agg(F.sum("count").alias("rt")).filter(F.col("rt") > 0)
    n = cells.groupBy("feature").agg(F.sum("count").alias("n"))
    t = cells.join(col_tot, ["feature", group], "inner").join(row_tot, ["feature", "level"], "inner").join(n, "feature")
    e = F.col("rt").cast("double") * F.col("ct") / F.col("n")
    diff = F.abs(F.col("count") - e)
    yates = diff - F.least(F.lit(0.5), diff)
    agg = t.groupBy("feature").agg(
        F.count_distinct("level").alias("r"),
        F.count_distinct(group).alias("c"),
        F.sum(diff * diff / e).alias("plain"),
        F.sum(yates * yates / e).alias("corrected"),
    )
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    ok = (F.col("r") >= 2) & (F.col("c") >= 2)
    stat = F.when(dof == 1, F.col("corrected")).otherwise(F.col("plain"))
    out = prof.join(agg, "feature", "left").select(
        "feature", F.when(ok, dof).cast("bigint").alias("dof"), F.when(ok, stat).alias("statistic")
    )
    return out.withColumn(
        "p_value", F.when(F.col("dof").isNotNull(), chi_square_upper(F.col("statistic"), F.col("dof")))
    )


def level_counts(long: DataFrame, group: str = "mortality", max_levels: int = 5) -> DataFrame:
    """Rows per feature, value and group for features with at most ``max_levels`` distinct values."""
    small = feature_profile(long).filter(F.col("distinct") <= max_levels).select("feature")
    kept = long.filter(F.col("value").isNotNull()).join(small, "feature", "left_semi")
    return kept.groupBy("feature", "value", F.col(group).cast("int").alias(group)).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def box_stats(long: DataFrame, group: str = "mortality") -> DataFrame:
    """Quartiles and whiskers (furthest values within 1.5 IQR of the box) per feature and group."""
    vals = long.filter(F.col("value").isNotNull())
    by = ["feature", group]
    q = wide_quantiles(exact_quantiles(vals, by, "value", [0.25, 0.5, 0.75]), by, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    joined = vals.join(q, by, "inner")
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("whisker_hi"),
    )


def trimmed_values(long: DataFrame, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Non-null values inside each feature's [p_lo, p_hi] (all values when the two are equal)."""
    vals = long.filter(F.col("value").isNotNull())
    q = wide_quantiles(exact_quantiles(vals, ["feature"], "value", [lo, hi]), ["feature"], [lo, hi], ["_p_lo", "_p_hi"])
    joined = vals.join(q, "feature", "inner")
    keep = (F.col("_p_lo") == F.col("_p_hi")) | F.col("value").between(F.col("_p_lo"), F.col("_p_hi"))
    return joined.filter(keep).drop("_p_lo", "_p_hi")


def histogram(long: DataFrame, group: str = "mortality") -> DataFrame:
    """Counts per shared bin and group after trimming to [p1, p99].

    Bin width is the smaller of Sturges' ``range / (log2 n + 1)`` and Freedman-Diaconis'
    ``2 IQR n^(-1/3)`` (ignored when the IQR is 0); a constant feature gets one bin of width 1.
    """
    kept = trimmed_values(long)
    q = wide_quantiles(exact_quantiles(kept, ["feature"], "value", [0.25, 0.75]), ["feature"], [0.25, 0.75], ["q1", "q3"])
    stats = kept.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    spec = stats.join(q, "feature", "inner")
    rng = F.col("hi") - F.col("lo")
    sturges = rng / (F.log2(F.col("n").cast("double")) + F.lit(1.0))
    iqr = F.col("q3") - F.col("q1")
    fd = F.lit(2.0) * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(rng > 0, F.greatest(F.ceil(rng / width), F.lit(1))).otherwise(F.lit(1)).cast("int")
    spec = spec.select(
        "feature",
        bins.alias("bins"),
        F.when(rng > 0, F.col("lo")).otherwise(F.col("lo") - F.lit(0.5)).alias("e0"),
        F.when(rng > 0, F.col("hi")).otherwise(F.col("hi") + F.lit(0.5)).alias("e1"),
    )
    edges = F.transform(
        F.sequence(F.lit(0), F.col("bins")),
        lambda i: F.when(i == F.col("bins"), F.col("e1")).otherwise(
            F.col("e0") + i.cast("double") * ((F.col("e1") - F.col("e0")) / F.col("bins").cast("double"))
        ),
    )
    spec = spec.withColumn("edges", edges)
    inner_edges = F.slice(F.col("edges"), 2, F.greatest(F.col("bins") - 1, F.lit(0)))
    binned = kept.join(spec, "feature", "inner").select(
        "feature", F.col(group).cast("int").alias(group), (F.size(F.filter(inner_edges, lambda e: e <= F.col("value"))) + 1).alias("bin")
    )
    counts = binned.groupBy("feature", "bin", group).agg(F.count(F.lit(1)).alias("count"))
    grid = spec.select("feature", "edges", F.posexplode(F.sequence(F.lit(1), F.col("bins"))).alias("_i", "bin")).select(
        "feature", "bin", F.col("edges")[F.col("bin") - 1].alias("bin_lo"), F.col("edges")[F.col("bin")].alias("bin_hi")
    )
    full = grid.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias(group))
    out = full.join(counts, ["feature", "bin", group], "left")
    return out.select("feature", "bin", group, "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def density_curves(long: DataFrame, group: str = "mortality", points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a shared grid over the trimmed values.

    Bandwidth is Scott's rule ``s * n^(-1/5)``. Each task adds up its rows' kernel contributions
    on the grid with numpy, so the output of a task is bounded by features x groups x points and
    a final grouped sum combines them.
    """
    kept = trimmed_values(long).select("feature", F.col(group).cast("int").alias(group), "value")
    span = kept.groupBy("feature").agg(F.min("value").alias("x0"), F.max("value").alias("x1"))
    bw = kept.groupBy("feature", group).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"))
    bw = bw.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    spec = bw.join(span, "feature", "inner")
    rows = kept.join(spec, ["feature", group], "inner")
    schema = f"feature string, {group} int, point int, x double, s double"

    def partial(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for (feat, g), part in pdf.groupby(["feature", group], sort=False):
                x0, x1, h = float(part["x0"].iloc[0]), float(part["x1"].iloc[0]), float(part["h"].iloc[0])
                grid = np.linspace(x0, x1, points)
                v = part["value"].to_numpy(dtype=float)
                total = np.zeros(points)
                for start in range(0, len(v), 4096):
                    z = (grid[None, :] - v[start : start + 4096, None]) / h
                    total += np.exp(-0.5 * z * z).sum(axis=0)
                out.append(pd.DataFrame({"feature": feat, group: int(g), "point": np.arange(points, dtype=np.int32), "x": grid, "s": total}))
            if out:
                yield pd.concat(out, ignore_index=True)

    sums = rows.select("feature", group, "value", "x0", "x1", "h").mapInPandas(partial, schema)
    total = sums.groupBy("feature", group, "point").agg(F.first("x").alias("x"), F.sum("s").alias("s"))
    norm = total.join(spec.select("feature", group, "n", "h"), ["feature", group], "inner")
    dens = F.col("s") / (F.col("n").cast("double") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi)))
    return norm.select("feature", group, "point", "x", dens.alias("density"))
