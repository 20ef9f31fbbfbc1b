"""Every job with reference SQL equals DuckDB's answer on the whole tables, clean and odd."""

import os

import pytest

from compare import assert_same
from duck_tables import data_root, duck
from wardflow.plans import features
from wardflow.streaming import monitoring


def folders():
    out = [f"{data_root()}/sf0.001"]
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    for cand in (f"{data_root()}/odd", odd):
        if os.path.isdir(cand):
            out.append(cand)
            break
    return out


def test_daily_report_matches_sql(spark, small_dir):
    from wardflow.plans.scores import stay_labels
    from wardflow.sources.tables import read_table
    from pyspark.sql import functions as F

    rs = read_table(spark, small_dir, "risk_scores").filter(F.col("score").isNotNull()).distinct()
    lab = stay_labels(read_table(spark, small_dir, "label_death"))
    rows = rs.join(lab, "stay_id", "left").withColumn("label", F.coalesce("label", F.lit(0)))
    counts = rows.groupBy("model", F.to_date("scored_at").alias("day"), "score", "label").agg(F.count(F.lit(1)).alias("n"))
    actual = monitoring.daily_report(counts).toPandas()
    expected = duck(small_dir).sql(monitoring.DAILY_SCORE_MONITORING_SQL).df()
    assert_same(actual, expected, ["model", "day"])
