"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

TABLES = (
    "building_hma", "cenest", "cenbldg", "cenunit", "survey", "survey_staff", "survey_responses",
    "form_events", "post_activity", "video", "menu", "video_changes",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from estatekit.session import build_session

    # Python workers import the library too.
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))
    scratch = tempfile.mkdtemp(prefix="estatekit-tests-")
    session = build_session("estatekit-tests", master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                                        "spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_bag(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_bag(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def assert_same_bag(df, data_dir: str, sql: str):
    cols, expected = duck_bag(data_dir, sql)
    got = spark_bag(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: {sum((expected - got).values())} missing, "
                             f"{sum((got - expected).values())} extra; missing {missing}; extra {extra}")
