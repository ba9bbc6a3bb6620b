import os
import tempfile

import duckdb
import pytest

from cohortkit.session import build_session

TABLES = (
    "inpatient_claims",
    "outpatient_claims",
    "carrier_claims",
    "drug_events",
    "beneficiary_summary",
    "ndc_lists",
    "orders",
    "lineitem",
    "customer",
    "part",
)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", **{"spark.sql.shuffle.partitions": "8"})
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table under data_dir."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
