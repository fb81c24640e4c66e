"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

import math
from collections import Counter

import duckdb

LINE_TABLES = ("legacy_ride_lines", "modern_ride_lines", "station_lines")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LINE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff_multisets(left: list[tuple], right: list[tuple], digits: int = 6) -> tuple[Counter, Counter]:
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    return a - b, b - a


def _close(a, b, rel: float, tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=tol) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row, digits):
    return tuple((v is None, str(_norm(v, digits))) for v in row)


def close_multisets(left: list[tuple], right: list[tuple], rel: float = 1e-6, tol: float = 1e-9) -> bool:
    """Rows equal after sorting, floats within a relative or absolute tolerance."""
    if len(left) != len(right):
        return False
    a = sorted(left, key=lambda r: _sort_key(r, 2))
    b = sorted(right, key=lambda r: _sort_key(r, 2))
    return all(len(x) == len(y) and all(_close(u, v, rel, tol) for u, v in zip(x, y)) for x, y in zip(a, b))


def assert_same(df, data_dir: str, sql: str, digits: int = 6, tol: float = 1e-9) -> None:
    cols, got = spark_rows(df)
    names, want = duck_rows(data_dir, sql)
    assert [c.lower() for c in cols] == [n.lower() for n in names], (cols, names)
    extra, missing = diff_multisets(got, want, digits)
    if extra or missing:
        # Values may differ in the last digits between engines; accept a small relative error.
        if close_multisets(got, want, tol=tol):
            return
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}"
    )
