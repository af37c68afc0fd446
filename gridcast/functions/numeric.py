"""Numeric coercion and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number such as 1234.0, -5, .5 or 1e3.  Text with
# thousands separators, NaN, infinities or type suffixes is not a reading.
NUMBER_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Missing readings are null, never NaN (NaN sorts above every number)."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def parse_reading(text) -> Column:
    """Strictly parse a reading held as text: a plain number or null."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_SHAPE), text.try_cast("double"))


def round_half_even(c, digits: int) -> Column:
    """Round the scaled double to the nearest integer, ties to even."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
