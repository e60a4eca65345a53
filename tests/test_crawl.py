"""Tests for the crawler using mocked sites. No test opens a network connection."""

import io
import socket
import ssl
from datetime import timedelta
from email import message_from_string
from itertools import pairwise
from urllib.error import URLError
from urllib.request import HTTPSHandler
from urllib.response import addinfourl

import pytest

from callsift.plans.crawl import live_crawl
from callsift.plans.harvest.run import all_calls
from callsift.sources import web
from tests import awkward
from tests.awkward import (
    CATALOG,
    PORTAL,
    box,
    journal_card,
    journal_page,
    publication_card,
    update,
)


@pytest.fixture
def answers(monkeypatch):
    """Mock HTTPS requests with a dict mapping each URL to a (status, headers, body) tuple or an exception."""
    responses = {}

    def fake_https_open(handler, request):
        if isinstance(responses[request.full_url], Exception):
            raise responses[request.full_url]
        status, headers, body = responses[request.full_url]
        response = addinfourl(
            io.BytesIO(body), message_from_string(headers), request.full_url, status
        )
        response.msg = "made up"
        return response

    monkeypatch.setattr(HTTPSHandler, "https_open", fake_https_open)
    return responses


def test_follows_redirects_and_records_first_hop(answers):
    answers[f"{PORTAL}/a%20%C3%A9"] = 301, "Location: /b", b""
    answers[f"{PORTAL}/b"] = 302, "Location: /c", b""
    answers[f"{PORTAL}/c"] = (
        200,
        "Content-Type: text/html; charset=latin-1",
        "é".encode("latin-1"),
    )
    assert web.http_get(f"{PORTAL}/a é", 1) == {
        "status": 200,
        "html": "é",
        "redirect_to": f"{PORTAL}/b",
    }


def test_http_error_status_is_returned_as_response(answers):
    answers[PORTAL] = 503, "Content-Type: text/html; charset=unheard-of", b"Busy"
    assert web.http_get(PORTAL, 1) == {
        "status": 503,
        "html": "Busy",
        "redirect_to": None,
    }


@pytest.mark.parametrize(
    ("failure", "fetch_error"),
    [
        (URLError(TimeoutError()), "timeout"),
        (URLError(ssl.SSLCertVerificationError()), "certificate error"),
        (ConnectionResetError(), "connection reset"),
        (URLError(socket.gaierror()), "invalid address"),
        ((302, "Location: ftp://files.example/", b""), "invalid address"),
        ((302, f"Location: {PORTAL}/a", b""), "too many redirects"),
    ],
)
def test_failed_request_records_fetch_error(answers, failure, fetch_error):
    answers[f"{PORTAL}/a"] = failure
    response = web.http_get(f"{PORTAL}/a", 1)
    assert (response.get("status"), response.get("fetch_error")) == (None, fetch_error)


def test_rejects_file_urls():
    assert web.http_get(f"file://{__file__}", 1)["fetch_error"] == "invalid address"


def test_requests_to_same_site_are_rate_limited(spark):
    urls_df = spark.createDataFrame(
        [(1, f"{PORTAL}/{n}") for n in range(4)], "site_id BIGINT, url STRING"
    )
    captures = web.fetch(
        urls_df, lambda url, timeout: {"status": 200, "html": url}, pause=0.2
    ).collect()
    timestamps = sorted(capture.fetched_at for capture in captures)
    assert len({capture.url for capture in captures}) == 4
    assert all(
        later - earlier >= timedelta(seconds=0.19)
        for earlier, later in pairwise(timestamps)
    )


def test_crawl_fetches_only_required_pages_exactly_once(spark, tmp_path):
    required_pages = {
        f"{PORTAL}/s=1": journal_card("/j/1") + journal_card(None),
        f"{PORTAL}/s=2": journal_card("/j/1") + journal_card("/j/dead"),
        f"{PORTAL}/s=3": "No results",
        f"{PORTAL}/j/1": journal_page(
            "One", "1/updates", [("/c/listed", "CFP listed")], ["/j/related"]
        ),
        f"{PORTAL}/j/dead": None,
        f"{PORTAL}/j/1/updates": update("/c/1", "CFP searched")
        + update("/news", "Society news"),
        f"{PORTAL}/c/1": box("div", "app-page-content", "Submissions due: 1 May 2026"),
        f"{CATALOG}/calls": publication_card("/x", "Catalogued"),
        f"{CATALOG}/x": box("div", "cfp-item", "<p>About</p>"),
    }
    tables = awkward.build_site_tables()
    tables.target("search", f"{PORTAL}/s=")
    tables.target("catalog", f"{CATALOG}/calls", site_id=2)
    tables.target("board", None)
    tables.add(
        "watchlists",
        target_id=tables.target("watchlist", None),
        file_name="a.txt",
        body=f"{PORTAL}/j/1",
    )
    data_dir = tables.write(tmp_path)
    (tmp_path / "captures.parquet").unlink()

    def fake_get(url, timeout):
        return (
            {"status": 200, "html": required_pages[url]}
            if required_pages.get(url)
            else {"fetch_error": "timeout"}
        )

    captures_df = live_crawl(spark, data_dir, data_dir, pause=0, get=fake_get)
    assert sorted(capture.url for capture in captures_df.collect()) == sorted(
        required_pages
    )
    assert [
        (call.title, call.deadline, call.summary)
        for call in sorted(all_calls(spark, data_dir).collect())
    ] == [
        ("CFP searched", "1 May 2026", None),
        ("Catalogued", None, "About"),
        ("CFP listed", None, None),
    ]


def test_second_crawl_appends_with_new_ids(spark, tmp_path):
    tables = awkward.build_site_tables()
    for name in ("a", "b"):
        tables.target("board", f"{PORTAL}/{name}")
    data_dir = tables.write(tmp_path / "tables")
    for expected_ids in ([1, 2], [3, 4]):
        captures_df = live_crawl(
            spark,
            data_dir,
            str(tmp_path),
            pause=0,
            get=lambda url, timeout: {"status": 404},
        )
        assert (
            sorted(capture.capture_id for capture in captures_df.collect())
            == expected_ids
        )
