"""Body shapes, quarantine and record flattening of landed responses."""

import datetime as dt

import pytest

from gridcast.sources.payloads import json_payload_rows, payload_quarantine

SCHEMA = ("payload_id bigint, dataset_code string, area_id bigint, request_day date, "
          "http_status int, body string")
DAY = dt.date(2025, 11, 10)

# Response bodies made up for the test: every shape, odd readings and broken bodies.
BODIES = {
    1: '[{"publishTime":"2025-11-09T22:00:00Z","startTime":"2025-11-10T00:00:00Z",'
       '"settlementDate":"2025-11-10","settlementPeriod":1,"nationalDemand":1234.0},'
       '{"publishTime":"2025-11-09T22:00:00Z","startTime":"2025-11-10T00:30:00Z",'
       '"settlementPeriod":"2","nationalDemand":"1e3"}]',
    2: '{"metadata":{"count":2},"data":[{"startTime":"2025-11-10T01:00:00Z",'
       '"nationalDemand":"1,234.0"},{"startTime":"2025-11-10T01:30:00Z","nationalDemand":"NaN"}]}',
    3: '{"startTime":["2025-11-10T02:00:00Z","2025-11-10T02:30:00Z"],'
       '"fuelType":["WIND","GAS"],"generation":[5,""]}',
    4: '{"data":[]}',
    5: "42",
    6: '{"data": [',
    7: None,
    8: "null",
    9: '[{"nationalDemand": 1}] trailing',
    10: '[{"nationalDemand": 7}]\n',
    11: "503 Service Unavailable",
    12: '{"data": [{"nationalDemand": 1}]}{"data": [{"nationalDemand": 2}]}',
    13: "1] x",
}
DATASETS = [("demand_forecast", "nationalDemand"), ("fuel_generation", "generation")]


@pytest.fixture(scope="module")
def payloads(spark):
    code = {1: "demand_forecast", 2: "demand_forecast", 3: "fuel_generation"}
    rows = [(pid, code.get(pid, "demand_forecast"), 7, DAY, 200, body)
            for pid, body in BODIES.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def datasets(spark):
    return spark.createDataFrame(DATASETS, "dataset_code string, value_field string")


def test_quarantine_reasons(payloads):
    got = {r["payload_id"]: r["reason"] for r in payload_quarantine(payloads).collect()}
    assert got == {5: "scalar", 6: "malformed", 7: "null", 8: "scalar", 9: "malformed",
                   11: "malformed", 12: "malformed", 13: "malformed"}


def test_records_of_every_shape(payloads, datasets):
    rows = {(r["payload_id"], r["rec_no"]): r for r in json_payload_rows(payloads, datasets).collect()}
    assert sorted(rows) == [(1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (3, 1), (10, 0)]
    assert rows[(10, 0)]["value"] == 7.0
    assert rows[(1, 0)]["value"] == 1234.0 and rows[(1, 0)]["settlementPeriod"] == 1
    assert rows[(1, 1)]["value"] == 1000.0 and rows[(1, 1)]["settlementPeriod"] == 2
    assert rows[(1, 1)]["settlementDate"] is None
    assert rows[(1, 0)]["startTime"] == "2025-11-10T00:00:00Z"
    assert rows[(2, 0)]["value"] is None and rows[(2, 1)]["value"] is None
    assert rows[(3, 0)]["fuelType"] == "WIND" and rows[(3, 0)]["value"] == 5.0
    assert rows[(3, 1)]["value"] is None and rows[(3, 1)]["startTime"] == "2025-11-10T02:30:00Z"
    assert rows[(1, 0)]["fuelType"] is None


def test_repeated_payload_repeats_rows(spark, payloads, datasets):
    again = payloads.where("payload_id = 1").selectExpr("payload_id + 100 AS payload_id",
                                                        "dataset_code", "area_id", "request_day",
                                                        "http_status", "body")
    out = json_payload_rows(payloads.unionByName(again), datasets)
    assert out.where("payload_id = 101").count() == 2
