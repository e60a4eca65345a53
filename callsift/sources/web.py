"""Rate-limited HTTP fetching on executors. Pages are captured as served, without executing scripts."""

import socket
import ssl
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException, InvalidURL
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_DELAY_SECONDS = 2
TIMEOUT_SECONDS = 20
USER_AGENT = "callsift"

RESPONSE_SCHEMA = """
    site_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, stored_at TIMESTAMP_NTZ, status INT, redirect_to STRING,
    elapsed_ms INT, fetch_error STRING, html STRING"""

_FAILURE_EXCEPTIONS = {
    "timeout": TimeoutError,
    "certificate error": ssl.SSLError,
    "connection reset": ConnectionError,
    "invalid address": (socket.gaierror, InvalidURL, ValueError),
}

# Takes a URL and a timeout; returns `status`, `html` and `redirect_to`, or `fetch_error` on failure.
HttpGetter = Callable[[str, float], dict]


class _RedirectRecorder(HTTPRedirectHandler):
    def __init__(self) -> None:
        self.hops: list[str] = []

    def redirect_request(self, request, body, code, message, headers, new_url):
        if new_url in self.hops or len(self.hops) >= self.max_redirections:
            raise HTTPException("too many redirects")
        self.hops.append(new_url)
        _validate_http_url(new_url)
        return super().redirect_request(request, body, code, message, headers, new_url)


def _validate_http_url(url: str) -> None:
    # URLs come from untrusted pages and manually maintained lists, and must never open a local file.
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"Not a web address: {url}")


def http_get(url: str, timeout: float) -> dict:
    """Fetch a URL, following redirects. HTTP error statuses are returned as normal responses."""
    redirects = _RedirectRecorder()
    try:
        _validate_http_url(url)
        request = Request(
            quote(url, safe="%/:?#[]@!$&'()*+,;="), headers={"User-Agent": USER_AGENT}
        )
        try:
            response = build_opener(redirects).open(request, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            html = _decode_body(response.read(), response.headers.get_content_charset())
        result = {"status": response.status, "html": html}
    except (OSError, HTTPException, ValueError) as error:
        causes = error, getattr(error, "reason", None)
        labels = (
            label
            for label, exc_type in _FAILURE_EXCEPTIONS.items()
            for cause in causes
            if isinstance(cause, exc_type)
        )
        result = {"fetch_error": next(labels, str(error))}
    return result | {"redirect_to": next(iter(redirects.hops), None)}


def _decode_body(body: bytes, charset: str | None) -> str:
    try:
        return body.decode(charset or "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def fetch(
    urls: DataFrame,
    http_getter: HttpGetter = http_get,
    pause: float = REQUEST_DELAY_SECONDS,
    timeout: float = TIMEOUT_SECONDS,
    concurrency_per_site: int = 1,
) -> DataFrame:
    """Fetch one response per `site_id` and `url`. Write the result immediately: every evaluation repeats the requests.

    Each site's URLs are salted across up to `concurrency_per_site` partitions. Each partition sends its requests
    sequentially and waits `pause` seconds between requests to the same site.
    """
    schema = StructType.fromDDL(RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_request_at = {}
        for url_row in (row for batch in batches for row in batch.to_pylist()):
            time.sleep(
                max(next_request_at.get(url_row["site_id"], 0) - time.monotonic(), 0)
            )
            fetched_at = _utc_now()
            start_time = time.monotonic()
            response = http_getter(url_row["url"], timeout)
            next_request_at[url_row["site_id"]] = time.monotonic() + pause
            timings = {
                "fetched_at": fetched_at,
                "stored_at": _utc_now(),
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            }
            yield pa.RecordBatch.from_pylist(
                [url_row | response | timings], arrow_schema
            )

    # An explicit partition count stops AQE from coalescing this small input and running all requests in one task.
    n_partitions = urls.sparkSession.sparkContext.defaultParallelism
    salt = F.pmod(F.xxhash64("url"), concurrency_per_site)
    return (
        urls.select("site_id", "url")
        .repartition(n_partitions, "site_id", salt)
        .mapInArrow(fetch_partition, schema)
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
