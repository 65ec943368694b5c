"""Row-multiset comparison of a Spark result with a DuckDB statement."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["access_lines", "log_files", "raw_log_details", "ip_labels"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return ("n", float(v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _key(row):
    return tuple((k, round(x, 6) if isinstance(x, float) else x) for k, x in (_norm_value(v) for v in row))


def diff(spark_rows, duck_rows, limit=5):
    """Return a list of problems; empty when both multisets agree."""
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
        sa, sb = {_key(r) for r in a}, {_key(r) for r in b}
        problems += [f"only spark: {r}" for r in list(sa - sb)[:limit]]
        problems += [f"only duckdb: {r}" for r in list(sb - sa)[:limit]]
        return problems
    for x, y in zip(a, b):
        if len(x) != len(y):
            return [f"width {len(x)} != {len(y)}"]
        for u, v in zip(x, y):
            nu, nv = _norm_value(u), _norm_value(v)
            if nu[0] == "n" and nv[0] == "n":
                if not math.isclose(nu[1], nv[1], rel_tol=1e-9, abs_tol=1e-9):
                    problems.append(f"{x} != {y}")
                    break
            elif nu != nv:
                problems.append(f"{x} != {y}")
                break
        if len(problems) >= limit:
            break
    return problems
