"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

TABLES = ("sample_sheet", "read_pairs", "alignments", "features", "gene_counts", "id_map",
          "gene_sets", "tss", "chrom_sizes", "site_sets", "sites", "de_results")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from seqlake.session import build_session
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    os.environ["PYTHONPATH"] = repo + os.pathsep + os.environ.get("PYTHONPATH", "")
    extra = {}
    session_probe = os.environ.get("SPARK_CONF_CHECKPOINT")
    if session_probe:
        extra["spark.checkpoint.dir"] = session_probe
    s = build_session("seqlake-tests", master="local[4]", shuffle_partitions=4, extra=extra)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="seqlake-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, cols):
    """Rows in the frame's own column order (positional, so n and N may coexist)."""
    assert list(df.columns) == list(cols)
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    got = res.fetchall()
    idx = [names.index(c) if c in names else [n.lower() for n in names].index(c.lower()) for c in cols]
    out = []
    for r in got:
        row = []
        for i in idx:
            v = r[i]
            if hasattr(v, "tolist"):
                v = v.tolist()
            if isinstance(v, __import__("decimal").Decimal):
                v = float(v)
            row.append(v)
        out.append(tuple(row))
    return out


def assert_same_rows(spark_rows, duck_rows, keys_idx=None, rel=1e-6):
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"

    def key(r):
        src = r if keys_idx is None else [r[i] for i in keys_idx]
        return tuple((x is None, _norm(x) if x is not None else 0) for x in src)

    a = sorted(spark_rows, key=key)
    b = sorted(duck_rows, key=key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if u is None or v is None:
                assert u is None and v is None, f"{x} != {y}"
            else:
                assert _close(u, v, rel), f"{x} != {y}"
