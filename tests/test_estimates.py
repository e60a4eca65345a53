from collections import defaultdict
from datetime import date

from callsift.plans import estimates
from tests.brute.archive import group_by, load
from tests.brute.pages import extract_links


def assert_distinct_estimate_close(row, links):
    assert row.n_links == len(links)
    assert abs(row.distinct_links - len(set(links))) <= max(3, 0.05 * len(set(links)))


def test_approx_link_counts_by_month_overall_and_by_date_range(
    spark, data_dir, tmp_path
):
    links_by_site_month = defaultdict(list)
    in_range_links = defaultdict(list)
    for capture in load(data_dir).ok_captures:
        for link in extract_links(capture):
            links_by_site_month[capture.site_id, None].append(link)
            links_by_site_month[
                capture.site_id, capture.fetched_at.date().replace(day=1)
            ].append(link)
            if 2 <= capture.fetched_at.month <= 4:
                in_range_links[capture.site_id].append(link)
    rows = estimates.approx_link_counts(spark, data_dir, str(tmp_path)).collect()
    assert len(rows) == len(links_by_site_month)
    for row in rows:
        assert_distinct_estimate_close(
            row, links_by_site_month[row.site_id, row.month_start]
        )

    sketches_df = spark.read.parquet(f"{tmp_path}/link-sketches")
    rows = estimates.estimate_links_in_month_range(
        sketches_df, date(2025, 2, 15), date(2025, 4, 1)
    ).collect()
    assert len(rows) == len(in_range_links)
    for row in rows:
        assert_distinct_estimate_close(row, in_range_links[row.site_id])


def test_fetch_time_percentiles(spark, data_dir):
    captures_by_site = group_by(
        (
            capture
            for capture in load(data_dir).captures
            if capture.elapsed_ms is not None
        ),
        lambda capture: capture.site_id,
    )
    rows = estimates.approx_fetch_times(spark, data_dir).collect()
    assert len(rows) == len(captures_by_site)
    for row in rows:
        latencies = [capture.elapsed_ms for capture in captures_by_site[row.site_id]]
        assert (row.n_requests, row.n_over_limit) == (
            len(latencies),
            sum(latency > 20_000 for latency in latencies),
        )
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert estimate in latencies
            assert sum(latency < estimate for latency in latencies) <= (
                quantile + 0.005
            ) * len(latencies)
            assert sum(latency <= estimate for latency in latencies) >= (
                quantile - 0.005
            ) * len(latencies)


def test_seen_link_screen_has_no_false_negatives(spark, data_dir):
    known_links = {row.link for row in load(data_dir).sheet_values()}
    candidates = {
        link for page in load(data_dir).pages.values() for link in extract_links(page)
    }
    rows = estimates.seen_link_screen(spark, data_dir).collect()
    maybe_seen = {row.link for row in rows if row.maybe_seen}
    assert sorted(row.link for row in rows) == sorted(candidates)
    assert maybe_seen >= candidates & known_links != set()
    assert len(maybe_seen - known_links) <= 0.01 * len(candidates - known_links) + 5
