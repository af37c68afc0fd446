"""Time parsing and calendar expressions (UTC throughout)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted publication/start time layouts: 2025-01-31T17:30:00Z,
# 2025-01-31T17:30:00.000Z and 2025-01-31 17:30:00+00:00.  Anything else,
# including other offsets and impossible dates, parses to null.
TIME_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{3})?Z"
              r"| [0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00)\z")
# The first and most frequent of them, as a LIKE pattern.
PLAIN_SHAPE = "____-__-__T__:__:__Z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_layout_ok(c) -> Column:
    """True when the text has one of the accepted layouts, digit for digit."""
    return _col(c).rlike(TIME_SHAPE)


def parse_utc(c) -> Column:
    """Parse a raw feed time string to a UTC timestamp; bad text gives null.

    The layout check pins the text to the accepted forms, so Spark's native
    string-to-timestamp cast (much cheaper than a pattern parser) cannot
    accept anything looser.

    Times are read without their zone, as reading a zone takes longer than
    all the rest; they are UTC like the session.  In the most frequent layout
    the cast refuses anything but digits between the separators, except for a
    blank or point at the end, so only the last character is checked.
    """
    c = _col(c)
    plain = c.like(PLAIN_SHAPE) & F.substring(c, 19, 1).between("0", "9")
    # the other layouts have milliseconds before a Z, or end in +00:00
    end = F.when(c.endswith("Z"), 23).otherwise(19)
    return F.when(plain, F.substring(c, 1, 19).try_cast("timestamp")) \
            .when(time_layout_ok(c), c.substr(F.lit(1), end).try_cast("timestamp"))


def utc_date(c) -> Column:
    return F.to_date(_col(c))


def settlement_period(c) -> Column:
    """Half-hour number 1..48 of the UTC day: (hour*60 + minute) div 30 + 1."""
    c = _col(c)
    return (F.floor((F.hour(c) * 60 + F.minute(c)) / 30) + 1).cast("smallint")


def day_of_week(c) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(c))


def day_cutoff(start) -> Column:
    """D-1 23:59:59 for the UTC date D of ``start``: the day-ahead publication cutoff."""
    day_start = F.to_timestamp(F.to_date(_col(start)))
    return day_start - F.expr("INTERVAL 1 SECOND")


def hour_sin(c) -> Column:
    return F.sin(F.hour(_col(c)) * F.lit(2.0 * math.pi / 24.0))


def hour_cos(c) -> Column:
    return F.cos(F.hour(_col(c)) * F.lit(2.0 * math.pi / 24.0))


def utc_iso(c) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ssZ."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")
