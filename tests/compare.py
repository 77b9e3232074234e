"""Compare a Spark job's result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["train_flows", "test_flows", "flow_messages", "scored_messages", "explain_requests",
          "card_messages", "feature_dictionary", "tree_nodes", "linear_terms"]


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def normalise(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, folder: str, sql: str, digits: int = 9):
    cols, expected = run_sql(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _close(x, y):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (float, int)):
            if not math.isclose(u, float(v), rel_tol=1e-7, abs_tol=1e-7):
                return False
        elif isinstance(v, float) and isinstance(u, (int,)):
            if not math.isclose(float(u), v, rel_tol=1e-7, abs_tol=1e-7):
                return False
        elif u != v:
            return False
    return True
