"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable

import pandas as pd

REL_TOL = 1e-6
ABS_TOL = 1e-6


def duckdb_views(con, data_dir: str, tables: Iterable[str]) -> None:
    for t in tables:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= max(ABS_TOL, REL_TOL * max(abs(fa), abs(fb)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) \
            if pd.Timestamp(a).tzinfo else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False)]

    def key(r):
        return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float)
                                                 else str(v)) for v in r)
    return sorted(rows, key=key)


def compare_frames(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame) -> list[str]:
    """Differences between two results as multisets of rows (empty when equal)."""
    problems = []
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(ref_pdf.columns)}"]
    if len(spark_pdf) != len(ref_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(ref_pdf)}")
        return problems
    cols = list(spark_pdf.columns)
    for i, (a, b) in enumerate(zip(_rows(spark_pdf, cols), _rows(ref_pdf, cols))):
        for c, x, y in zip(cols, a, b):
            if not _close(x, y):
                problems.append(f"row {i} column {c}: {x!r} vs {y!r}")
                break
        if len(problems) > 5:
            break
    return problems


def plan(df) -> str:
    """The physical plan of a Spark DataFrame as text."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()
