"""Shared fixtures: one local Spark session, the table folders, and helpers
that compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = (
    "songs", "song_docs", "artists", "song_info", "tracks", "releases", "tags",
    "file_listing", "array_offsets", "array_values",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("songlake-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="songlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


def folders() -> list[str]:
    """Table folders the oracle tests run on: sf0.01 and, when present, the
    small folder of odd rows."""
    root = os.environ.get("TEST_DATA_DIR", "")
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")) if root else "", "odd")
    for cand in (os.path.join(root, "odd"), odd):
        if root and os.path.isdir(cand):
            out.append(cand)
            break
    return out


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v) or v == 0:
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x, 17) for x in r) for r in df.collect()]


def _shape(v):
    """The row with every float replaced by a marker (used to pair rows)."""
    if isinstance(v, float) and v == v and v not in (float("inf"), float("-inf")):
        return "<float>"
    if isinstance(v, tuple):
        return tuple(_shape(x) for x in v)
    return v


def _floats(v, out: list) -> list:
    if isinstance(v, float) and v == v and v not in (float("inf"), float("-inf")):
        out.append(v)
    elif isinstance(v, tuple):
        for x in v:
            _floats(x, out)
    return out


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality of rows; floats may differ by ``rel`` (summation
    order), NaN equals NaN."""
    g = [tuple(norm(x, 17) for x in r) for r in got]
    w = [tuple(norm(x, 17) for x in r) for r in want]
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    groups: dict = {}
    for side, rows in ((0, g), (1, w)):
        for r in rows:
            groups.setdefault(_shape(r), ([], []))[side].append(sorted(_floats(r, []), key=repr) and _floats(r, []))
    for shape, (a, b) in groups.items():
        assert len(a) == len(b), f"rows like {shape}: {len(a)} got, {len(b)} expected"
        a.sort()
        b.sort()
        for x, y in zip(a, b):
            assert all(math.isclose(p, q, rel_tol=rel, abs_tol=1e-12) for p, q in zip(x, y)), (
                f"rows like {shape}: values {x} != {y}"
            )
