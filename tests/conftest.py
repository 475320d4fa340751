import contextlib
import io
import os

import duckdb
import pytest

from larder.session import build_session
from larder.sources.tables import SCHEMAS

PROJECT_TABLES = sorted(SCHEMAS)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    s = build_session("larder-tests", master="local[*]",
                      conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{sf001}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 4) + 0.0
    return v


def normalize(rows):
    """Rows as sorted tuples with doubles rounded to 4 places (None sorts first)."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is not None, v) for v in r))


def assert_same_rows(spark_df, duck_rows):
    got = normalize([tuple(r) for r in spark_df.collect()])
    want = normalize(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


def plan_of(df):
    """The text of the physical plan, results first."""
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()
