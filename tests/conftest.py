import decimal
import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from farebox.session import build_session

TABLES = ("trip_records", "taxi_zones", "zone_updates", "vehicle_events", "weather_hourly",
          "borough_grants", "ingest_log", "load_control")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="farebox-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.sql.execution.arrow.pyspark.enabled": "true",
                                   "spark.sql.files.maxPartitionBytes": "1m"})
    yield session
    session.stop()


def duck_views(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (decimal.Decimal, float, np.floating, int, np.integer)):
        f = float(v)
        return None if np.isnan(f) else round(f, 6)
    if isinstance(v, (pd.Timestamp, dt.date, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    return str(v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as comparable tuples (numbers to 6 decimals, lists as tuples), sorted."""
    out = [tuple(_cell(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_rel, rel_tol: float = 1e-6):
    s = spark_df.toPandas()
    d = duck_rel.df()
    assert list(s.columns) == list(d.columns)
    rs, rd = rows_of(s), rows_of(d)
    assert len(rs) == len(rd)
    for a, b in zip(rs, rd):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= rel_tol * max(1.0, abs(x), abs(y)), (a, b)
            else:
                assert x == y, (a, b)
