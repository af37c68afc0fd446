"""Fetching planned requests from the grid data service in parallel, landing raw responses.

The request plan is a DataFrame; ``fetch_requests`` spreads it over tasks
and each task performs its requests through a transport, returning rows in
the layout of the landed-response table (payload_id, dataset_code, area_id,
request_day, fetched_at, http_status, body).  Two transports exist:

* :class:`HttpTransport` GETs ``<base_url>/<route>?<query>`` with
  ``Cache-Control: no-cache``, a timeout, and retries with exponential
  backoff on 429 and 5xx answers;
* :class:`FolderTransport` answers from a folder of canned responses stored
  as Parquet under ``dataset_code=/area_id=/request_day=`` folders, for
  offline replays and tests.

Landing appends; repeated fetches of one request are resolved downstream
(identical bodies count once, the missing-request list drives a resume).
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.sources.tables import require_columns

RESPONSE_SCHEMA = ("dataset_code string, area_id bigint, request_day date, "
                   "fetched_at timestamp, http_status int, body string")
PLAN_COLUMNS = ("dataset_code", "area_id", "request_day", "route", "query")
RETRY_STATUS = (429, 500, 502, 503, 504)


@dataclass(frozen=True)
class HttpTransport:
    """GET requests against the service at ``base_url``."""

    base_url: str
    timeout: float = 30.0
    retries: int = 4
    backoff: float = 1.0

    def get(self, request: dict) -> tuple[int, str | None]:
        url = f"{self.base_url.rstrip('/')}/{request['route']}?{request['query']}"
        req = urllib.request.Request(url, headers={"Cache-Control": "no-cache",
                                                   "Accept": "application/json"})
        status, body = 0, None
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
                if status not in RETRY_STATUS:
                    return status, body
            except (OSError, http.client.HTTPException):  # no answer, or dropped while reading
                status, body = 0, None
            time.sleep(self.backoff * (2 ** attempt))
        return status, body


@dataclass(frozen=True)
class FolderTransport:
    """Canned responses: one Parquet data set per request key under ``root``."""

    root: str

    def get(self, request: dict) -> tuple[int, str | None]:
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        path = (f"{self.root.rstrip('/')}/dataset_code={request['dataset_code']}"
                f"/area_id={request['area_id']}/request_day={request['request_day']}")
        fs, where = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
        if fs.get_file_info(where).type == pafs.FileType.NotFound:
            return 404, None
        table = pq.read_table(where, filesystem=fs, columns=["http_status", "body"])
        if table.num_rows == 0:
            return 404, None
        return int(table.column("http_status")[0].as_py()), table.column("body")[0].as_py()


def fetch_requests(plan: DataFrame, transport, parallelism: int | None = None) -> DataFrame:
    """Perform every planned request; one response row per request.

    ``parallelism`` is the number of tasks the plan is spread over, by default
    the session's shuffle partitions; each task fetches its requests in turn,
    so it also bounds the number of concurrent requests.
    """
    require_columns(plan, PLAN_COLUMNS, "request plan")
    rows = plan.select(*PLAN_COLUMNS)
    tasks = parallelism or int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "dataset_code", "area_id", "request_day")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for req in batch.to_dict("records"):
                status, body = transport.get(req)
                out.append({"dataset_code": req["dataset_code"], "area_id": req["area_id"],
                            "request_day": req["request_day"],
                            "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                            "http_status": int(status), "body": body})
            yield pd.DataFrame(out, columns=["dataset_code", "area_id", "request_day",
                                             "fetched_at", "http_status", "body"])

    fetched = rows.mapInPandas(fetch, RESPONSE_SCHEMA)
    key = F.xxhash64("dataset_code", "area_id", "request_day", "fetched_at", "body")
    return fetched.select(key.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("payload_id"), *[
        c.split(" ")[0] for c in RESPONSE_SCHEMA.split(", ")])


def land_responses(responses: DataFrame, out_dir: str) -> None:
    """Append fetched responses to the landed-response table at ``out_dir``."""
    responses.write.mode("append").partitionBy("request_day").parquet(out_dir)


def write_canned_responses(responses: DataFrame, root: str) -> None:
    """Store responses where :class:`FolderTransport` finds them (one per request key)."""
    (responses.select("dataset_code", "area_id", "request_day", "http_status", "body")
     .repartition("dataset_code", "area_id", "request_day")
     .write.mode("errorifexists").partitionBy("dataset_code", "area_id", "request_day")
     .parquet(root))
