"""Fetch planned pages from the web source concurrently, and log every attempt.

The module is pickled by value and shipped with the task, so executors need nothing installed
beyond Spark's own dependencies.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from veilmart.sources.schemas import API_RESPONSES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Page = Mapping[str, Any]
# Sends one request for a planned page with the given timeout; returns the status and the body.
Transport = Callable[[Page, float], tuple[int, str]]

# Bodies can be large, so a task buffers at most this many pages per connection.
_PAGES_PER_CONNECTION = 16


@dataclass(frozen=True)
class RetryPolicy:
    """The backoff delay before each retry and the request timeout, in seconds."""

    waits: tuple[float, ...] = (1.0, 2.0)
    timeout: float = 20.0

    @property
    def attempts(self) -> int:
        """The maximum number of attempts per page."""
        return len(self.waits) + 1


@dataclass(frozen=True)
class HttpTransport:
    """Requests a page from the persons endpoint at ``url``."""

    url: str

    def __call__(self, page: Page, timeout: float) -> tuple[int, str]:
        # Map the page's options to the API's query parameter names.
        query = {
            "gender": page["gender"],
            "_quantity": page["quantity"],
            "_seed": page["request_seed"],
        }
        separator = "&" if "?" in self.url else "?"
        try:
            response = urlopen(
                f"{self.url}{separator}{urlencode(query)}", timeout=timeout
            )
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )


@dataclass(frozen=True)
class WebSource:
    """Fetches pages through ``transport`` with at most ``tasks * connections`` concurrent requests.

    ``tasks`` defaults to the cluster's default parallelism.
    """

    transport: Transport
    policy: RetryPolicy = RetryPolicy()
    tasks: int | None = None
    connections: int = 10

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Send the planned ``requests``; return a row per attempt in the ``api_responses`` schema.

        A page that exhausts its retries only logs failed attempts; it never fails the job.
        Every action on the result resends the requests, so write it to a table before using it.
        """
        num_tasks = self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        repartitioned = requests.repartition(num_tasks, "run_id", "page_no")
        return repartitioned.mapInArrow(self._fetch_partition, API_RESPONSES)

    def _fetch_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(API_RESPONSES)
        chunk_size = self.connections * _PAGES_PER_CONNECTION
        fetch_page = partial(request_page, transport=self.transport, policy=self.policy)
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, chunk_size):
                    logs = pool.map(
                        fetch_page, batch.slice(offset, chunk_size).to_pylist()
                    )
                    yield pa.RecordBatch.from_pylist(
                        [row for log in logs for row in log], schema
                    )


def request_page(
    page: Page, transport: Transport, policy: RetryPolicy
) -> list[dict[str, Any]]:
    """Request a page until a response is usable or retries are exhausted; return all attempts."""
    log = []
    for attempt, delay in enumerate((0.0, *policy.waits), start=1):
        if delay:
            time.sleep(delay)
        requested_at = datetime.now(UTC)
        start_time = time.monotonic()
        try:
            status, body = transport(page, policy.timeout)
        except (OSError, HTTPException):
            status, body = None, None
        log.append(
            {
                "run_id": page["run_id"],
                "page_no": page["page_no"],
                "attempt": attempt,
                "requested_at": requested_at,
                "elapsed_ms": round((time.monotonic() - start_time) * 1000),
                "http_status": status,
                "body": body,
            }
        )
        if _is_usable(status, body):
            break
    return log


def _is_usable(status: int | None, body: str | None) -> bool:
    if status is None or body is None or not 200 <= status <= 299:
        return False
    try:
        payload = json.loads(body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return False
    return isinstance(payload, dict) and isinstance(payload.get("data"), list)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
