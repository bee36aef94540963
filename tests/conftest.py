import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("purchase_events", "event_lines", "ip_networks", "geo_countries", "ip_network_releases")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="basketlens-test-")
    session = (SparkSession.builder.master("local[4]").appName("basketlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", checkpoint)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="basketlens-scratch-")


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def canonical(rows):
    return sorted((tuple(normalise(v) for v in row) for row in rows),
                  key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def duckdb_rows(data_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
