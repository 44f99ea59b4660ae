"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from scorelens.schemas import STUDY_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in [*STUDY_TABLES, "critic_reviews"]:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:26] if not hasattr(v, "tzinfo") or v.tzinfo is None else v.astimezone(
            __import__("datetime").timezone.utc).replace(tzinfo=None).isoformat()
    return v


def rows_of_spark(df, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((0, "") if v is None else (1, str(v)) for v in r)


def assert_same_rows(spark_rows, duck_rows, ordered=False, label=""):
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = duck_rows if ordered else sorted(duck_rows, key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows in Spark, {len(b)} in DuckDB"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"{label}: column count differs {x} {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), f"{label} row {i}: {x} != {y}"
            elif isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(float(u), float(v), rel_tol=1e-6,
                                                                          abs_tol=1e-6), f"{label} row {i}: {x} != {y}"
            else:
                assert u == v, f"{label} row {i}: {x} != {y}"
