"""Shared fixtures: a local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "txn_ledger",
    "customer_master",
    "mobile_money_feed",
    "bank_wire_feed",
    "ledger_upload",
    "id_requests",
    "stress_scenarios",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="txwatch-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("txwatch-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalise(pdf, columns=None):
    """Order-free comparable form: floats rounded to 6 places, nulls unified."""
    pdf = pdf[columns] if columns is not None else pdf
    pdf = pdf.copy()
    for c in pdf.columns:
        if pdf[c].dtype.kind in "iuf" or str(pdf[c].dtype) in ("Int64", "Int32", "Float64", "boolean"):
            if pdf[c].dtype.kind != "b" and str(pdf[c].dtype) != "boolean":
                pdf[c] = pdf[c].astype(float).round(6)
        pdf[c] = pdf[c].astype(str).replace({"NaT": "None", "nan": "None", "<NA>": "None"})
    return pdf.sort_values(list(pdf.columns)).reset_index(drop=True)
