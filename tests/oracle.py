"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "daily_quotes", "trades", "csv_lines", "forecasts", "tuning_trials", "assets", "market_events",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (dt.date, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _lists_close(a, b, rel, abs_tol) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        x, y = _norm(x), _norm(y)
        if isinstance(x, list) and isinstance(y, list):
            if not _lists_close(x, y, rel, abs_tol):
                return False
        elif x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, str):
            if x != y:
                return False
        elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
            return False
    return True


def frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-6,
                 abs_tol: float = 1e-6) -> list[str]:
    """Problems found comparing two frames keyed by ``key`` (empty when equal)."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"rows {len(got)} != {len(want)}")
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    n = min(len(g), len(w))
    for i in range(n):
        for c in got.columns:
            a, b = _norm(g.at[i, c]), _norm(w.at[i, c])
            if a is None and b is None:
                continue
            if a is None or b is None:
                problems.append(f"row {i} {c}: {a!r} vs {b!r}")
            elif isinstance(a, list) and isinstance(b, list):
                if not _lists_close(a, b, rel, abs_tol):
                    problems.append(f"row {i} {c}: {a!r} vs {b!r}")
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"row {i} {c}: {a!r} vs {b!r}")
            elif a != b and str(a) != str(b):
                problems.append(f"row {i} {c}: {a!r} vs {b!r}")
            if len(problems) > 10:
                return problems
    return problems
