"""Classification metrics over any scored table, grouped by a model (or any) column.

Curves need running sums over scores in descending order. Rows are first reduced to one row per
distinct score (map-side combined), then ``running_totals`` adds the cumulative counts bucket by
bucket, so no model's whole score list is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.ranking import running_totals, score_bucket
from wardflow.operators.stats import chi_square_upper


def predicted_class(score: Column, model: Column | None = None, threshold: float = 0.5, strict_models: Sequence[str] = ("logistic",)) -> Column:
    """1 when ``score >= threshold`` (``> threshold`` for the listed models, e.g. logistic), else 0."""
    at_least = score >= F.lit(threshold)
    if model is None or not strict_models:
        return at_least.cast("int")
    return F.when(model.isin(*strict_models), score > F.lit(threshold)).otherwise(at_least).cast("int")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, by: Sequence[str], label: str = "label", pred: str = "predicted") -> DataFrame:
    """tn, fp, fn, tp per group."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def threshold_table(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 from confusion counts (zero denominators give 0)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        *by,
        _ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    )


def classification_report(df: DataFrame, by: Sequence[str], label: str = "label", pred: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    c = confusion(df, by, label, pred)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp

    def cls(hit: Column, predicted: Column, support: Column) -> tuple[Column, Column, Column, Column]:
        p, r = _ratio(hit, predicted), _ratio(hit, support)
        return p, r, _ratio(F.lit(2.0) * p * r, p + r), support

    p1, r1, f1, s1 = cls(tp, tp + fp, tp + fn)
    p0, r0, f0, s0 = cls(tn, tn + fn, tn + fp)
    w0, w1 = _ratio(s0, total), _ratio(s1, total)

    def row(name: str, p, r, f, s) -> Column:
        return F.struct(
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total),
    )
    return c.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def score_steps(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score", buckets: int = 1024) -> DataFrame:
    """One row per group and distinct score, descending: own and cumulative positives / negatives.

    Columns: ``threshold, pos, neg, tp, fp, point`` plus the group's ``P`` and ``N``.
    """
    y = F.col(label)
    steps = df.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    return steps_from_counts(steps, by, buckets)


def steps_from_counts(steps: DataFrame, by: Sequence[str], buckets: int = 1024) -> DataFrame:
    """``score_steps`` from pre-aggregated ``(by..., threshold, pos, neg)`` rows (one per distinct score)."""
    by = list(by)
    cum = running_totals(
        steps,
        by,
        [F.col("threshold").desc()],
        {"tp": F.col("pos"), "fp": F.col("neg"), "point": F.lit(1).cast("bigint")},
        score_bucket(F.col("threshold"), buckets, descending=True),
    )
    totals = steps.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, by, "inner")


def roc_points(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """ROC curve: point 0 at (0, 0), then (fpr, tpr) at every distinct score; collinear points kept."""
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    pts = steps.select(
        *by, F.col("point").cast("int").alias("point"), "threshold",
        F.try_divide(F.col("fp"), N).alias("fpr"), F.try_divide(F.col("tp"), P).alias("tpr"),
    )
    origin = steps.select(*by, "P", "N").distinct().select(
        *by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.when((F.col("N") > 0) & (F.col("P") > 0), F.lit(0.0)).alias("fpr"),
        F.when((F.col("N") > 0) & (F.col("P") > 0), F.lit(0.0)).alias("tpr"),
    )
    pts = pts.withColumn("fpr", F.when(F.col("tpr").isNotNull(), F.col("fpr"))).withColumn(
        "tpr", F.when(F.col("fpr").isNotNull(), F.col("tpr"))
    )
    return origin.unionByName(pts)


def roc_auc(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trapezoid area under the ROC curve (ties count half); null without both classes."""
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    part = (F.col("neg") / N) * ((F.lit(2.0) * F.col("tp") - F.col("pos")) / (F.lit(2.0) * P))
    return steps.groupBy(*by).agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0), F.sum(F.when((F.col("P") > 0) & (F.col("N") > 0), part))).alias("auc_roc")
    )


def paired_auc_differences(df: DataFrame, key: str, by: str = "model", label: str = "label", score: str = "score") -> DataFrame:
    """For each two groups of ``by``, whether their ROC AUC on common keys differs by more than chance (DeLong's test).

    A positive's placement is the share of negatives that score lower, a negative's that of positives that score higher, ties
    counting half. Running totals over the distinct scores give them all. The variance of the difference comes from the
    paired placements. Rows with equal labels and scores are counted together first, so that many ties cost little.
    """
    one, other = (df.select(key, F.col(by).alias(f"{by}_{s}"), F.col(label).alias("y"), F.col(score).alias(f"s_{s}")) for s in "ab")
    pair = [f"{by}_a", f"{by}_b"]
    rows = one.join(other.drop("y"), key).filter(F.col(pair[0]) < F.col(pair[1])).groupBy(*pair, "y", "s_a", "s_b").agg(F.count("*").alias("n"))
    for side in "ab":
        counts = rows.groupBy(*pair, F.col(f"s_{side}").alias("threshold")).agg(
            F.sum(F.when(F.col("y") == 1, F.col("n")).otherwise(0)).alias("pos"), F.sum(F.when(F.col("y") == 0, F.col("n")).otherwise(0)).alias("neg")
        )
        lower = F.try_divide(F.col("N") - F.col("fp") + F.col("neg") / 2, F.col("N"))
        higher = F.try_divide(F.col("tp") - F.col("pos") / 2, F.col("P"))
        placed = steps_from_counts(counts, pair).select(
            *pair, F.col("threshold").alias(f"s_{side}"), lower.alias(f"lower_{side}"), higher.alias(f"higher_{side}")
        )
        rows = rows.join(placed, [*pair, f"s_{side}"])
    dead = F.col("y") == 1
    m, n = F.sum(F.when(dead, F.col("n")).otherwise(0)), F.sum(F.when(~dead, F.col("n")).otherwise(0))

    def spread(here, gap, size):
        """Sample variance of ``gap`` over the rows ``here``, divided by their number."""
        total, squares = (F.sum(F.when(here, F.col("n") * gap**k)) for k in (1, 2))
        return F.when(size > 1, F.greatest(squares - total * total / size, F.lit(0.0)) / ((size - 1) * size))

    found = rows.groupBy(*pair).agg(
        F.sum("n").alias("stays"),
        m.alias("deaths"),
        *(F.when((m > 0) & (n > 0), F.sum(F.when(dead, F.col("n") * F.col(f"lower_{s}"))) / m).alias(f"auc_{s}") for s in "ab"),
        (spread(dead, F.col("lower_a") - F.col("lower_b"), m) + spread(~dead, F.col("higher_a") - F.col("higher_b"), n)).alias("v"),
    )
    found = found.withColumn("difference", F.col("auc_a") - F.col("auc_b")).withColumn("z", F.when(F.col("v") > 1e-18, F.col("difference") / F.sqrt("v")))
    # The square of a standard normal variable has a chi-square distribution.
    p = F.when(F.col("z").isNotNull(), chi_square_upper(F.col("z") * F.col("z"), F.lit(1)))
    return found.select(*pair, "stays", "deaths", "auc_a", "auc_b", "difference", "z", p.alias("p_value"))


def _precision_now_and_before() -> tuple[Column, Column]:
    seen = F.col("tp") + F.col("fp")
    before = seen - F.col("pos") - F.col("neg")
    now = F.col("tp").cast("double") / seen
    prev = F.when(before == 0, F.lit(1.0)).otherwise((F.col("tp") - F.col("pos")).cast("double") / before)
    return now, prev


def pr_points(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Precision-recall curve: point 0 at (recall 0, precision 1), then every distinct score."""
    now, _ = _precision_now_and_before()
    recall = F.when(F.col("P") == 0, F.lit(1.0)).otherwise(F.col("tp").cast("double") / F.col("P"))
    pts = steps.select(*by, F.col("point").cast("int").alias("point"), "threshold", recall.alias("recall"), now.alias("precision"))
    origin = steps.select(*by).distinct().select(
        *by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision")
    )
    return origin.unionByName(pts)


def pr_auc_trapezoid(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trapezoid area under the precision-recall curve from (0, 1); null without positives."""
    now, prev = _precision_now_and_before()
    part = (F.col("pos").cast("double") / F.col("P")) * (now + prev) / F.lit(2.0)
    return steps.groupBy(*by).agg(F.when(F.first("P") > 0, F.sum(F.when(F.col("P") > 0, part))).alias("auc_pr"))


def average_precision(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Step-wise sum of recall gain times precision; null without positives."""
    now, _ = _precision_now_and_before()
    part = (F.col("pos").cast("double") / F.col("P")) * now
    return steps.groupBy(*by).agg(F.when(F.first("P") > 0, F.sum(F.when(F.col("P") > 0, part))).alias("average_precision"))


def evaluation_report(scored: DataFrame, by: Sequence[str], label: str = "label", score: str = "score", pred: str = "predicted") -> DataFrame:
    """One row per group: rows, AUC-ROC, trapezoid AUC-PR, accuracy, precision, recall and F1."""
    by = list(by)
    steps = score_steps(scored, by, label, score)
    counts = confusion(scored, by, label, pred)
    rows = counts.select(*by, (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint").alias("rows"))
    out = (
        rows.join(roc_auc(steps, by), by, "left")
        .join(pr_auc_trapezoid(steps, by), by, "left")
        .join(threshold_table(counts, by), by, "left")
    )
    return out.select(*by, "rows", "auc_roc", "auc_pr", "accuracy", "precision", "recall", "f1")
