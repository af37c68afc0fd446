import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.functions.numeric import parse_reading, round_half_even
from gridcast.functions.times import parse_utc, settlement_period


def test_parse_utc_accepts_three_layouts_and_rejects_the_rest(spark):
    rows = [("2025-01-31T17:30:00Z",), ("2025-01-31T17:30:00.000Z",),
            ("2025-01-31 17:30:00+00:00",), ("",), ("N/A",), ("pending",),
            ("2025-02-30T10:00:00Z",), ("2025-13-01T25:61:00Z",), (None,),
            ("2025-01-31T17:30:00+01:00",), ("2025-01-31 17:30:00",),
            ("2025-01-31T17:30:0 Z",), ("2025-01-31T17:30:0.Z",), ("2025-01-31T17:30:0ZZ",)]
    out = spark.createDataFrame(rows, "s string").select(parse_utc("s").alias("t")).collect()
    want = dt.datetime(2025, 1, 31, 17, 30)
    assert [r.t for r in out[:3]] == [want, want, want]
    assert all(r.t is None for r in out[3:])


def test_times_are_read_in_one_cast(spark):
    rows = spark.createDataFrame([("2025-01-31T17:30:00.250Z",), ("2025-01-31 17:30:00+00:00",)], "s string")
    read = rows.select(parse_utc("s").alias("t"))
    assert [r.t.microsecond for r in read.collect()] == [250_000, 0]
    assert "timestamp_ntz" not in read._jdf.queryExecution().optimizedPlan().toString()


def test_settlement_period_numbers(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2024-01-01T00:29:00Z",),
                                ("2024-01-01T00:30:00Z",), ("2024-01-01T23:30:00Z",)], "s string")
    got = [r.p for r in df.select(settlement_period(parse_utc("s")).alias("p")).collect()]
    assert got == [1, 1, 2, 48]


def test_parse_reading_is_strict(spark):
    df = spark.createDataFrame([("1e3",), ("1,000",), ("NaN",), ("",), ("1234.0",), (None,),
                                ("1.5d",), ("-7",)], "s string")
    got = [r.v for r in df.select(parse_reading("s").alias("v")).collect()]
    assert got == [1000.0, None, None, None, 1234.0, None, None, -7.0]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (-2.5,), (1.005,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 1).alias("r")).collect()]
    assert got == [0.2, 0.4, -2.5, 1.0]


def _reference_parse(text):
    import datetime as dt
    import re

    layouts = ((r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ"),
               (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", "%Y-%m-%dT%H:%M:%S.%fZ"),
               (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00", "%Y-%m-%d %H:%M:%S+00:00"))
    for shape, fmt in layouts:
        if text is not None and re.fullmatch(shape, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def test_parse_utc_matches_reference_on_mutations(spark):
    import random

    from pyspark.sql import functions as F

    from gridcast.functions.times import parse_utc

    rng = random.Random(11)
    seeds = ["2025-01-31T17:30:00Z", "2025-01-31T17:30:00.123Z", "2025-01-31 17:30:00+00:00",
             "2024-02-29T23:59:59Z", "2025-02-29T00:00:00Z"]
    chars = "0123456789-:T Z.+ab/"
    texts = [None, ""]
    for _ in range(20000):
        s = list(rng.choice(seeds))
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randrange(len(s) + 1)
            op = rng.random()
            if op < 0.5 and pos < len(s):
                s[pos] = rng.choice(chars)
            elif op < 0.75:
                s.insert(pos, rng.choice(chars))
            elif pos < len(s):
                del s[pos]
        text = "".join(s)
        # collecting years near 0 through Python's datetime fails, so such texts are left out
        if not text.startswith("0"):
            texts.append(text)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_utc("t").alias("ts")).collect()}
    for t in texts:
        assert got[t] == _reference_parse(t), t
