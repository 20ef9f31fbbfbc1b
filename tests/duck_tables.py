"""The test tables as DuckDB views."""

import os

import duckdb

TABLES = ["patients", "admissions", "icustays", "label_death", "chartevents", "labevents", "diagnoses_icd", "risk_scores", "d_items"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
