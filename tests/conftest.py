"""Shared fixtures: one local Spark session and an SQL engine over the same tables."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pytest

from tessera.session import build_session

TABLES = [
    "warehouses", "products", "order_headers", "order_lines", "trips_old", "trips_new",
    "rockets", "launchpads", "landmarks", "launches", "api_objects", "launch_pages", "launch_documents",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tessera-tests-")
    session = build_session(
        "local[4]", app_name="tessera-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
               "spark.checkpoint.dir": os.path.join(work, "checkpoints")},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck():
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir()}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same_rows(spark_df, duck_con, sql, key=None):
    """The Spark result equals the SQL result: same columns, same rows (floats approximately)."""
    columns = spark_df.columns
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    cur = duck_con.execute(sql)
    ref_columns = [d[0] for d in cur.description]
    assert ref_columns == columns, (ref_columns, columns)
    exp = [dict(zip(ref_columns, r)) for r in cur.fetchall()]
    got_rows, exp_rows = rows_of(got, columns), rows_of(exp, columns)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    idx = [columns.index(k) for k in (key or columns)]

    def sort_key(row):
        return tuple((x is None, str(x)) for x in (row[i] for i in idx))

    for g, e in zip(sorted(got_rows, key=sort_key), sorted(exp_rows, key=sort_key)):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
