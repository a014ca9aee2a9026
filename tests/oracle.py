"""Compare a Spark result with reference SQL evaluated by DuckDB on the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("raw_orders", "products", "warehouses", "suppliers", "customers", "receipts")


def duckdb_result(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except Exception:
        pass
    if type(v).__name__ == "datetime":
        if v.tzinfo is not None:
            import datetime as _dt
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return str(a) == str(b)


def assert_same(spark_df, sql: str, source_dir: str, rel: float = 1e-9) -> None:
    """Spark rows equal DuckDB rows, as multisets, with a float tolerance."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, source_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
