"""Resolve hrefs to URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import let
from callsift.functions.text import substring_before_first, starts_with_any, strip

WEB_SCHEMES = ("http://", "https://")

_HAS_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
# Capture groups: scheme and authority, path, query.
_URL_PARTS = r"(?s)^([^:]*:(?://[^/?]*)?)([^?]*)(.*)"


def is_http_url(url: Column) -> Column:
    return starts_with_any(url, WEB_SCHEMES)


def prepend_base_url(base_url: Column | str, href: Column | str) -> Column:
    """Build a report link by concatenating the base URL and the href, even if the href is already absolute."""
    return F.concat(base_url, href)


def prepend_base_url_unless_https(base_url: Column | str, href: Column) -> Column:
    """Apply `prepend_base_url`, leaving hrefs that start with 'https' unchanged."""
    return F.when(href.startswith("https"), href).otherwise(
        prepend_base_url(base_url, href)
    )


def resolved(url: Column, href: Column) -> Column:
    """Strip the href, drop its fragment and resolve it against the page `url` per RFC 3986, section 5.2.

    Case, percent-encoding and query strings are preserved. If `url` is not an HTTP(S) URL, the href is left unresolved.
    """
    return let(
        substring_before_first(strip(href), "#"),
        lambda reference: _resolve_url(url, reference),
    )


def _resolve_url(url: Column, reference: Column) -> Column:
    page_url = substring_before_first(url, "#")
    url_without_query = substring_before_first(page_url, "?")
    origin = F.substring_index(url_without_query, "/", 3)
    directory_url = F.when(
        url_without_query == origin, F.concat(origin, F.lit("/"))
    ).otherwise(F.regexp_extract(url_without_query, r"(?s)^.*/", 0))
    absolute_url = (
        F.when(
            reference.startswith("//"),
            F.concat(substring_before_first(url, "/"), reference),
        )
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(reference.rlike(_HAS_SCHEME), reference)
        .otherwise(F.concat(directory_url, reference))
    )
    return (
        F.when(~is_http_url(url), reference)
        .when(reference == "", page_url)
        .when(reference.startswith("?"), F.concat(url_without_query, reference))
        .otherwise(let(absolute_url, _remove_dot_segments))
    )


def _remove_dot_segments(address: Column) -> Column:
    origin, path, query = (
        F.regexp_extract(address, _URL_PARTS, group) for group in (1, 2, 3)
    )
    # A trailing '.' or '..' refers to a directory, so the normalized path must end with a slash.
    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), F.lit(2)), "/"
    )
    normalized_path = F.aggregate(
        segments,
        F.lit(""),
        lambda acc, segment: F.when(segment == ".", acc)
        .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
        .otherwise(F.concat(acc, F.lit("/"), segment)),
    )
    return F.when(
        address.contains("/.") & path.startswith("/"),
        F.concat(origin, normalized_path, query),
    ).otherwise(address)
