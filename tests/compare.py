"""Order-free comparison of a Spark result with expected rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def frames_equal(got: pd.DataFrame, exp: pd.DataFrame, key: list[str] | None = None,
                 rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two tables, as readable lines (empty when equal)."""
    problems = []
    if list(got.columns) != list(exp.columns):
        return [f"columns differ: {list(got.columns)} vs {list(exp.columns)}"]
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
    cols = list(got.columns)
    order = key or cols

    def rows(df):
        recs = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)]
        idx = [cols.index(c) for c in order]
        return sorted(recs, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in idx)))

    for a, b in zip(rows(got), rows(exp)):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                elif math.isinf(x) or math.isinf(y):
                    ok = x == y
                else:
                    ok = math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                problems.append(f"{c}: {x!r} vs {y!r} in {a}")
                break
        if len(problems) > 5:
            break
    return problems
