"""``rest_json``: a Spark data source that fetches a paged JSON API.

Each input partition holds a range of page numbers and is fetched on an
executor, so a large directory is read in parallel.  Every HTTP attempt
becomes one row -- the same shape as the landing table of API responses
(``snapshot_id, page, attempt, requested_at, status, url, body``) -- and the
landing parser downstream decides which responses are usable.

Retries: a page is tried up to ``max_attempts`` times (default 3),
``retry_delay`` seconds apart (default 10), but only after a transient
failure (HTTP 429 or 5xx, a connection error, or a 200 whose body is not a whole
JSON array); 404 and other client
errors are recorded once and not retried.  Spark's own task retries
multiply these, so keep ``spark.task.maxFailures`` in mind.

Options: ``url`` (with a ``{page}`` placeholder), ``pages`` (how many),
``first_page`` (default 1), ``pages_per_partition`` (default 50),
``snapshot_id`` (default: the fetch start time, as a snapshot name),
``timeout`` seconds, and ``transport`` (``module:function`` returning
``(status, body)`` for a URL, for tests or custom clients).

Usage::

    spark.dataSource.register(RestJsonDataSource)
    spark.read.format("rest_json").option("url", ".../breweries?page={page}&per_page=200") \\
        .option("pages", 40).load()
"""

from __future__ import annotations

import datetime as dt
import http.client
import importlib
import itertools
import json
import sys
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = (
    "request_id long, snapshot_id string, page int, attempt int, requested_at timestamp, "
    "status int, url string, body string"
)
TRANSIENT = {429, 500, 502, 503, 504}


def urllib_transport(url: str, timeout: float) -> tuple[int, str | None]:
    """GET ``url``; return (status, body).  ``file://`` reads give 200 or 404."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return getattr(r, "status", None) or 200, r.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", "replace") if e.fp else None
        return e.code, body
    except urllib.error.URLError as e:
        if isinstance(e.reason, FileNotFoundError) or "No such file" in str(e.reason):
            return 404, None
        raise


def _load_transport(spec: str | None):
    if not spec:
        return urllib_transport
    module, _, func = spec.partition(":")
    return getattr(importlib.import_module(module), func)


def is_array(body: str | None) -> bool:
    """Whether a response body is a whole JSON array."""
    try:
        return isinstance(json.loads(body or ""), list)
    except ValueError:
        return False


def fetch_page(url, page, snapshot_id, transport, max_attempts, delay, timeout, request_base, usable=is_array):
    """Rows for every attempt at one page."""
    rows = []
    for attempt in range(1, max_attempts + 1):
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, body = transport(url, timeout)
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as e:
            status, body = 503, f"connection error: {e}"
        rows.append((request_base + attempt, snapshot_id, page, attempt, at, status, url, body))
        again = status in TRANSIENT or (status == 200 and not usable(body))
        if not again or attempt == max_attempts:
            break
        time.sleep(delay)
    return rows


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class RestJsonReader(DataSourceReader):
    def __init__(self, options: dict, snapshot_id: str):
        self.url = options["url"]
        self.pages = int(options["pages"])
        self.first = int(options.get("first_page", 1))
        self.per_partition = int(options.get("pages_per_partition", 50))
        self.max_attempts = int(options.get("max_attempts", 3))
        self.delay = float(options.get("retry_delay", 10))
        self.timeout = float(options.get("timeout", 30))
        self.transport = options.get("transport")
        self.snapshot_id = snapshot_id

    def partitions(self):
        last = self.first + self.pages - 1
        return [
            PageRange(p, min(p + self.per_partition - 1, last))
            for p in range(self.first, last + 1, self.per_partition)
        ]

    def read(self, partition: PageRange):
        transport = _load_transport(self.transport)
        for page in range(partition.first, partition.last + 1):
            url = self.url.replace("{page}", str(page))
            # Request ids are unique per page and attempt within one fetch run.
            base = page * 1000
            yield from fetch_page(url, page, self.snapshot_id, transport, self.max_attempts, self.delay, self.timeout, base)


class RestJsonDataSource(DataSource):
    """Paged JSON API as a batch source of raw responses."""

    @classmethod
    def name(cls) -> str:
        return "rest_json"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        snapshot_id = self.options.get("snapshot_id") or (
            dt.datetime.now(dt.timezone.utc).strftime("%Y_%m_%d_%H_%M_%S") + "_breweries"
        )
        return RestJsonReader(self.options, snapshot_id)


REPLAY_SCHEMA = (
    "snapshot_id string, page int, attempt int, request_id bigint, requested_at timestamp, "
    "status int, body string, usable boolean, sent_at timestamp"
)


def replay(recording, retry_delay: float = 10, max_attempts: int = 3):
    """Fetch every page of recorded responses again, by the same rules as a live page.

    ``recording`` holds ``usable`` besides the columns of this source.  The nth
    request for a page gets its nth recorded response.  One row per request
    sent, with the response as recorded and the time of the request; save the
    result, since reading it again would send the requests again.
    """
    import pyarrow as pa

    columns = ["snapshot_id", "page", "request_id", "requested_at", "status", "url", "body", "usable"]

    def run(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for (name, page), responses in itertools.groupby(rows, lambda r: (r["snapshot_id"], r["page"])):
            recorded = list(itertools.islice(responses, max_attempts))
            answers = iter(recorded)
            given = []

            def answer(url, timeout, answers=answers, given=given):
                given.append(next(answers))
                return given[-1]["status"], given[-1]["body"]

            sent = fetch_page(
                recorded[0]["url"], page, name, answer, len(recorded), retry_delay, None, 0, lambda body, given=given: given[-1]["usable"]
            )
            found = [
                {**r, "attempt": s[3], "sent_at": s[4].replace(tzinfo=dt.timezone.utc)} for r, s in zip(given, sent, strict=True)
            ]
            yield pa.RecordBatch.from_pylist(found, schema=result)

    zone = pa.timestamp("us", "UTC")
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), zone, pa.int32(), pa.string(), pa.bool_(), zone]
    result = pa.schema(list(zip([part.split()[0] for part in REPLAY_SCHEMA.split(", ")], kinds, strict=True)))
    by_page = recording.select(*columns).repartition("snapshot_id", "page")
    return by_page.sortWithinPartitions("snapshot_id", "page", "requested_at", "request_id").mapInArrow(run, REPLAY_SCHEMA)


def register(spark) -> None:
    """Register ``rest_json`` with the session.

    This module uses only the standard library, so it is shipped to the
    Python workers by value: executors need not have the package installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(RestJsonDataSource)
