"""wardflow: cohort studies and outcome prediction on time-stamped clinical events, as Spark jobs.

Subpackages:

- ``sources``: declared table schemas, readers and writers (parquet, CSV, stored splits, models).
- ``functions``: column expressions (stay times, codes, units, body-mass index).
- ``operators``: generic DataFrame operators (anchored window joins, per-key firsts, measure
  summaries, distributed running sums, statistics, metrics, nearest neighbours, sampling).
- ``plans``: the clinical jobs built from them (cohort, features, Table 1, preprocessing,
  models, evaluation, explanations). Every job takes ``(spark, data_dir)``.
- ``streaming``: the same features and monitors kept current from streaming inputs.
"""

__version__ = "0.1.0"
