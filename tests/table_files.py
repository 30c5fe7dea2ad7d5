"""The folder with the test tables, and DuckDB over them."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb

INPUT_TABLES = ("variant_calls", "study_registry", "annotation_records", "evidence_updates", "significance_categories")


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with views named like the input tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
