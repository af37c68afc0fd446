"""Time-ordered train/validation splits per (series, area_id)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_KEY = ("series", "area_id")


def _cut(n, valid_frac: float):
    # binary double arithmetic, as a float product: 90 rows at 0.3 keep 62
    return F.floor(n.cast("double") * F.lit(float(1.0 - valid_frac)))


def temporal_split(df: DataFrame, valid_frac: float = 0.2, keys: Sequence[str] = PAIR_KEY,
                   time_col: str = "startTime", min_train: int = 0) -> DataFrame:
    """Add ``split``: the earliest floor(n*(1-valid_frac)) rows of each pair are 'train'.

    ``min_train`` raises the cut to at least that many rows (1 for the
    chronological split of the feature evaluation).
    """
    w = Window.partitionBy(*keys).orderBy(time_col)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = _cut(n, valid_frac)
    if min_train:
        cut = F.greatest(F.lit(min_train).cast("bigint"), cut)
    return df.withColumn("split", F.when(F.row_number().over(w) <= cut, "train")
                                   .otherwise("valid"))


def chronological_split(wide: DataFrame, valid_frac: float = 0.2, keys: Sequence[str] = PAIR_KEY,
                        time_col: str = "startTime",
                        required: Sequence[str] = ("actual", "forecast")) -> DataFrame:
    """Split the complete rows (``required`` all non-null), keeping one training row at least."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return temporal_split(wide.where(cond), valid_frac, keys, time_col, min_train=1)
