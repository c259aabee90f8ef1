"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("txn_log", "complaint_feed", "macro_obs", "txn_clean", "complaint_clean")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "is_integer") is False and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__ in ("int", "float")), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_rows: list, columns: list[str], expected_cols: list[str], expected: list[tuple],
            rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False) -> list[str]:
    """Return a list of problems (empty when equal)."""
    problems = []
    if [c.lower() for c in columns] != [c.lower() for c in expected_cols]:
        problems.append(f"columns {columns} != {expected_cols}")
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
        return problems
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)):
            problems.append(f"row {i}: {g} != {w}")
            if len(problems) > 5:
                break
    return problems
