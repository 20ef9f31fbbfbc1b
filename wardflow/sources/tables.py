"""Declared schemas of the clinical tables and their readers.

Tables are read with these schemas rather than inferred ones, so every job sees the same types
(keys BIGINT, event times TIMESTAMP_NTZ, ICU stay times as their raw text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "patients": "subject_id BIGINT, gender STRING, anchor_age INT, anchor_year INT, anchor_year_group STRING",
    "admissions": (
        "subject_id BIGINT, hadm_id BIGINT, admittime TIMESTAMP_NTZ, dischtime TIMESTAMP_NTZ, "
        "admission_type STRING, admission_location STRING"
    ),
    "icustays": (
        "subject_id BIGINT, hadm_id BIGINT, stay_id BIGINT, first_careunit STRING, last_careunit STRING, "
        "intime STRING, outtime STRING, los DOUBLE"
    ),
    "label_death": "subject_id BIGINT, hadm_id BIGINT, stay_id BIGINT, deathtime TIMESTAMP_NTZ",
    "chartevents": (
        "subject_id BIGINT, hadm_id BIGINT, stay_id BIGINT, charttime TIMESTAMP_NTZ, storetime TIMESTAMP_NTZ, "
        "itemid INT, value STRING, valuenum DOUBLE, valueuom STRING, warning INT"
    ),
    "labevents": (
        "labevent_id BIGINT, subject_id BIGINT, hadm_id BIGINT, specimen_id BIGINT, itemid INT, "
        "charttime TIMESTAMP_NTZ, storetime TIMESTAMP_NTZ, value STRING, valuenum DOUBLE, valueuom STRING, "
        "ref_range_lower DOUBLE, ref_range_upper DOUBLE, flag STRING, priority STRING, comments STRING"
    ),
    "diagnoses_icd": "subject_id BIGINT, hadm_id BIGINT, seq_num INT, icd_code STRING, icd_version INT",
    "risk_scores": "stay_id BIGINT, model STRING, scored_at TIMESTAMP_NTZ, score DOUBLE",
    "d_items": (
        "itemid INT, label STRING, abbreviation STRING, linksto STRING, category STRING, unitname STRING, "
        "param_type STRING"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a clinical table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (one parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one clinical table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def nan_to_null(col: str = "valuenum") -> F.Column:
    """A reading column with NaN turned into SQL NULL (NaN would count and poison averages)."""
    c = F.col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def read_readings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Chart or lab readings with NaN values already turned into nulls."""
    df = read_table(spark, data_dir, name)
    return df.withColumn("valuenum", nan_to_null("valuenum"))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a header CSV; an empty field is null. Without a schema, types are inferred."""
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write a header CSV folder (no index column); the folder must not exist yet."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a parquet table folder; the folder must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
