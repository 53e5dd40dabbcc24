"""The ticket API as a Spark data source.

The API serves incidents in pages (``sysparm_limit`` rows from
``sysparm_offset``), restricted to the eleven requested fields and optionally
filtered and ordered by ``sysparm_query``.  A scan reads pages until a page is
shorter than the page size.

Spark-side the scan is parallel: partition *i* of *N* reads pages *i*, *i+N*,
*i+2N*, ... and stops at its own first short page, so no page count is needed
up front and every page before the end is read by exactly one task.  Keep *N*
modest: the API rate-limits.

Retries follow the API client: 429, 500, 502, 503, 504, timeouts and
connection errors are retried up to four attempts in all, waiting 1, 2 and
4 seconds; any other status fails the scan at once, as does a 200 whose body
is empty, not JSON, or lacks a ``result`` array.

A filter ``sys_updated_on >= '<time>'`` on the loaded DataFrame is pushed to
the API as an inclusive, update-ordered source-side query (this needs
``spark.sql.python.filterPushdown.enabled``, which ``read_incidents`` sets).
A reader keeps the filters it was given, so load the source afresh for each
scan rather than reusing one loaded DataFrame with different filters.

The source can also be followed as a stream (``follow_changes``).  The stream's
offset is the checkpoint: the greatest update time read so far.  Each
micro-batch reads from five minutes before it, inclusive, up to the newest
update at that moment, so changes that surface late and whatever a stop cut off
are read again.  Rows may therefore come twice; merging by incident and update
time removes them.
"""

from __future__ import annotations

import base64
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    GreaterThanOrEqual,
    InputPartition,
)

from ticketlake.functions.parsing import RAW_FIELDS

PAGE_SIZE = 10
RETRYABLE_STATUS = (429, 500, 502, 503, 504)
OVERLAP = timedelta(minutes=5)
RETRY_WAITS = (1.0, 2.0, 4.0)  # seconds before the 2nd, 3rd and 4th attempt
TIMEOUT_SECONDS = 30
SOURCE_NAME = "ticket_api"
SCHEMA = "page_offset int, element_index int, " + ", ".join(f"{f} string" for f in RAW_FIELDS)


class TransportError(Exception):
    """A timeout or connection error: the request may be retried."""


class ApiError(RuntimeError):
    """A response that fails the scan (bad status or unusable body)."""


class HttpTransport:
    """GET requests against ``<base_url>/api/now/table/incident`` with basic auth."""

    def __init__(self, base_url: str, user: str = "", password: str = "", timeout: float = TIMEOUT_SECONDS):
        self.base_url = base_url.rstrip("/")
        self.user = user
        self.password = password
        self.timeout = timeout

    def __call__(self, params: dict):
        url = f"{self.base_url}/api/now/table/incident?{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        if self.user:
            token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
            request.add_header("Authorization", f"Basic {token}")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            raise TransportError(str(err)) from err


def page_params(offset: int, limit: int, query: str | None) -> dict:
    params = {"sysparm_limit": limit, "sysparm_offset": offset, "sysparm_fields": ",".join(RAW_FIELDS)}
    if query:
        params["sysparm_query"] = query
    return params


def incremental_query(lower_bound: str, upper_bound: str | None = None) -> str:
    """Inclusive bounds on update time, oldest first."""
    upper = f"^sys_updated_on<={upper_bound}" if upper_bound else ""
    return f"sys_updated_on>={lower_bound}{upper}^ORDERBYsys_updated_on"


NEWEST_FIRST = "ORDERBYDESCsys_updated_on"
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def _time(text: str | None) -> datetime | None:
    try:
        return datetime.strptime(text or "", TIME_FORMAT)
    except ValueError:
        return None


def fetch_page(transport, params: dict, sleep=time.sleep, waits=RETRY_WAITS) -> list:
    """One page's ``result`` list, with the retry policy applied."""
    for attempt in range(len(waits) + 1):
        try:
            status, body = transport(params)
        except TransportError:
            status, body = None, ""
        if status == 200:
            try:
                doc = json.loads(body) if body else None
            except ValueError as err:
                raise ApiError(f"page at offset {params['sysparm_offset']}: body is not JSON") from err
            if not isinstance(doc, dict) or not isinstance(doc.get("result"), list):
                raise ApiError(f"page at offset {params['sysparm_offset']}: no result array")
            return doc["result"]
        if status is not None and status not in RETRYABLE_STATUS:
            raise ApiError(f"page at offset {params['sysparm_offset']}: status {status}")
        if attempt < len(waits):
            sleep(waits[attempt])
    raise ApiError(f"page at offset {params['sysparm_offset']}: gave up after {len(waits) + 1} attempts")


def _text(value):
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


class _Reader(DataSourceReader):
    def __init__(self, transport, sleep, options: dict):
        self.transport = transport
        self.sleep = sleep
        self.page_size = int(options.get("pageSize", PAGE_SIZE))
        self.partitions_n = int(options.get("partitions", 1))
        self.query = options.get("query")

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, GreaterThanOrEqual) and f.attribute == ("sys_updated_on",) and self.query is None:
                self.query = incremental_query(str(f.value))
            else:
                yield f

    def partitions(self):
        return [InputPartition(i) for i in range(self.partitions_n)]

    def read(self, partition):
        yield from self.pages_from(partition.value, self.query)

    def pages_from(self, page: int, query: str | None):
        """Rows of every ``partitions_n``-th page until one is short."""
        while True:
            offset = page * self.page_size
            rows = fetch_page(self.transport, page_params(offset, self.page_size, query), self.sleep)
            for i, record in enumerate(rows):
                record = record if isinstance(record, dict) else {}
                yield (offset, i, *[_text(record.get(f)) for f in RAW_FIELDS])
            if len(rows) < self.page_size:
                return
            page += self.partitions_n


class _Changes(DataSourceStreamReader):
    """Micro-batches of changes between two checkpoints."""

    def __init__(self, reader: _Reader, options: dict):
        self.reader = reader
        self.start = options["since"]
        self.overlap = timedelta(seconds=float(options.get("overlapSeconds", OVERLAP.total_seconds())))

    def initialOffset(self):
        return {"checkpoint": self.start}

    def latestOffset(self):
        """The newest valid update time at the API; junk texts may sort before it."""
        page = 0
        while True:
            params = page_params(page * self.reader.page_size, self.reader.page_size, NEWEST_FIRST)
            rows = fetch_page(self.reader.transport, params, self.reader.sleep)
            times = [t for t in (_time(_text(r.get("sys_updated_on"))) for r in rows if isinstance(r, dict)) if t]
            if times:
                return {"checkpoint": max(times).strftime(TIME_FORMAT)}
            if len(rows) < self.reader.page_size:
                return {"checkpoint": self.start}
            page += 1

    def partitions(self, start, end):
        low = (_time(start["checkpoint"]) - self.overlap).strftime(TIME_FORMAT)
        query = incremental_query(low, end["checkpoint"])
        return [InputPartition((i, query)) for i in range(self.reader.partitions_n)]

    def read(self, partition):
        page, query = partition.value
        yield from self.reader.pages_from(page, query)


class TicketApiSource(DataSource):
    """``spark.read.format("ticket_api")``; see ``register``."""

    transport = None
    sleep = staticmethod(time.sleep)

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        transport = self.transport
        if transport is None:
            transport = HttpTransport(
                self.options["url"], self.options.get("user", ""), self.options.get("password", ""),
                float(self.options.get("timeout", TIMEOUT_SECONDS)),
            )
        return _Reader(transport, type(self).sleep, dict(self.options))

    def streamReader(self, schema):
        return _Changes(self.reader(schema), dict(self.options))


def register(spark: SparkSession, transport=None, sleep=None) -> str:
    """Register the source (optionally with a transport and a sleep function)."""
    attrs = {}
    if transport is not None:
        attrs["transport"] = transport
    if sleep is not None:
        attrs["sleep"] = staticmethod(sleep)
    source = type("BoundTicketApiSource", (TicketApiSource,), attrs) if attrs else TicketApiSource
    spark.dataSource.register(source)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return SOURCE_NAME


def read_incidents(spark: SparkSession, partitions: int = 1, since: str | None = None, **options) -> DataFrame:
    """A fresh scan of the API; ``since`` keeps rows updated at or after it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    df = spark.read.format(SOURCE_NAME).option("partitions", partitions).options(**options).load()
    return df.where(F.col("sys_updated_on") >= F.lit(since)) if since else df


def changes_since_checkpoint(
    spark: SparkSession,
    checkpoint: datetime | None,
    as_of: datetime,
    overlap: timedelta = OVERLAP,
    lookback: timedelta = timedelta(days=1),
    partitions: int = 1,
    **options,
) -> DataFrame:
    """Incremental read: from ``checkpoint - overlap``, or the last ``lookback``."""
    start = checkpoint - overlap if checkpoint is not None else as_of - lookback
    return read_incidents(spark, partitions, since=start.strftime("%Y-%m-%d %H:%M:%S"), **options)


def follow_changes(spark: SparkSession, since: datetime, partitions: int = 1, **options) -> DataFrame:
    """The API's changes as a stream, from five minutes before ``since``.

    ``since`` is the saved checkpoint of the pipeline.  Once the stream has a
    checkpoint of its own it goes on from there instead.
    """
    reader = spark.readStream.format(SOURCE_NAME).option("partitions", partitions)
    return reader.option("since", since.strftime(TIME_FORMAT)).options(**options).load()
