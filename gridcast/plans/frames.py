"""Row-counted frame statistics computed from running sums.

Spark re-aggregates a bounded sliding ROWS frame for every row (about 336
updates per row for a week of half-hours).  A trailing frame of rows
[i-a, i-b] is instead the difference of two lagged running sums, which Spark
evaluates in one streaming pass per partition.  Values are shifted by the
partition's first non-null reading so the sums stay small.  Rounding in the
sums would give a flat stretch of readings a small deviation, so the length of
the current run of equal readings is kept too: a frame inside one run has a
deviation of exactly zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(keys: Sequence[str], time_col: str):
    return Window.partitionBy(*keys).orderBy(time_col)


def add_running_sums(df: DataFrame, value_col: str, keys: Sequence[str], time_col: str,
                     prefix: str) -> DataFrame:
    """Add ``{prefix}_shift``, ``_c``, ``_s``, ``_q`` and ``_r``.

    They hold the first reading, the running count, sum and sum of squares of
    the differences from it, and the number of equal readings up to the row.
    """
    w = ordered(keys, time_col)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value_col)
    df = df.withColumn(f"{prefix}_shift", F.first(v, ignorenulls=True).over(whole))
    dev = v - F.col(f"{prefix}_shift")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    count = F.col(f"{prefix}_c")
    df = (df.withColumn(f"{prefix}_c", F.count(v).over(upto))
          .withColumn(f"{prefix}_r", F.last(v, ignorenulls=True).over(earlier)))
    # the number of the reading that began the current run
    began = F.max(F.when(v.isNotNull() & ~v.eqNullSafe(F.col(f"{prefix}_r")), count)).over(upto)
    return (df.withColumn(f"{prefix}_r", count - began + 1)
              .withColumn(f"{prefix}_s", F.coalesce(F.sum(dev).over(upto), F.lit(0.0)))
              .withColumn(f"{prefix}_q", F.coalesce(F.sum(dev * dev).over(upto), F.lit(0.0))))


def _frame_part(prefix: str, part: str, lag: int, w) -> Column:
    col = F.col(f"{prefix}_{part}")
    if lag == 0:
        return col
    return F.lag(col, lag).over(w)


def frame_mean_std(prefix: str, keys: Sequence[str], time_col: str, start_back: int,
                   end_back: int, min_count: int) -> tuple[Column, Column]:
    """Mean and sample std of the non-null values in rows [i-start_back, i-end_back].

    Both are null unless the frame holds at least ``min_count`` non-null
    values (and the std needs two).  Requires :func:`add_running_sums`.
    """
    w = ordered(keys, time_col)
    hi = end_back             # running total up to row i-end_back
    lo = start_back + 1       # minus running total up to row i-start_back-1

    def span(part: str) -> Column:
        upper = _frame_part(prefix, part, hi, w)
        lower = F.coalesce(_frame_part(prefix, part, lo, w), F.lit(0))
        return upper - lower

    n = span("c")
    s = span("s")
    q = span("q")
    ok = n >= F.lit(max(min_count, 1))
    mean = F.when(ok, F.col(f"{prefix}_shift") + s / n)
    var = (q - s * s / n) / (n - 1)
    flat = _frame_part(prefix, "r", hi, w) >= n
    std = F.when(ok & (n >= 2), F.when(flat, F.lit(0.0)).otherwise(F.sqrt(F.greatest(var, F.lit(0.0)))))
    return mean, std


def drop_running_sums(df: DataFrame, prefix: str) -> DataFrame:
    return df.drop(*[f"{prefix}_{p}" for p in ("shift", "c", "s", "q", "r")])
