"""Reference results derived from the ordered capture history, including the final state of the streams."""

from datetime import datetime, time, timedelta
from itertools import groupby, pairwise

from tests.brute import pages, titles
from tests.brute.archive import group_by
from tests.brute.dom import due


def _find_value_runs(observations):
    """Return (run number, value, captures, end time) for each run of equal values in (capture, value) pairs."""
    runs = [
        (value, [capture for capture, _ in run])
        for value, run in groupby(observations, lambda pair: pair[1])
    ]
    end_times = [captures[0].fetched_at for _, captures in runs[1:]] + [None]
    return [
        (run_no, *run, end_time)
        for run_no, (run, end_time) in enumerate(zip(runs, end_times), 1)
    ]


def _group_observations(archive, extract_values):
    """Group (capture, value) pairs by URL and key, keeping the first value per key in each capture."""
    series = {}
    for capture in archive.ok_captures:
        for key, value in dict(reversed(list(extract_values(capture.dom)))).items():
            series.setdefault((capture.url, key), []).append((capture, value))
    return series.items()


def page_versions(archive):
    for (url, _), observations in _group_observations(
        archive, lambda dom: [(None, dom.text)]
    ):
        for version, text, captures, valid_to in _find_value_runs(observations):
            yield url, version, captures[0].capture_id, captures[
                0
            ].fetched_at, valid_to, len(captures), len(text)


def deadline_history(archive):
    def extract_deadlines(dom):
        return [
            (card[2], card[4])
            for card in pages.extract_cards(dom)
            if card[2] is not None
        ]

    for key, observations in _group_observations(archive, extract_deadlines):
        previous_due_date = None
        for version, deadline, captures, valid_to in _find_value_runs(observations):
            shift_days = (
                (due(deadline) - previous_due_date).days
                if previous_due_date and due(deadline)
                else None
            )
            yield *key, version, deadline, captures[0].fetched_at, valid_to, shift_days
            previous_due_date = due(deadline)


def _catalog_hrefs(capture):
    return {card.one("a.anchor").href for card in capture.dom.all("li.publication")}


def call_lifetimes(archive):
    for url, url_captures in group_by(
        filter(_catalog_hrefs, archive.ok_captures), lambda capture: capture.url
    ).items():
        snapshots = [(capture, _catalog_hrefs(capture)) for capture in url_captures]
        for href in set().union(*(hrefs for _, hrefs in snapshots)) - {None}:
            listed_runs = [
                run
                for run in _find_value_runs(
                    (capture, href in hrefs) for capture, hrefs in snapshots
                )
                if run[1]
            ]
            for run_no, (_, _, captures, end_time) in enumerate(listed_runs, 1):
                yield url, href, run_no, captures[0].fetched_at, captures[
                    -1
                ].fetched_at, end_time, len(captures)


def call_sightings(archive):
    return {
        (archive.base(capture) + href, title, capture.capture_id, capture.url)
        for capture in archive.captures
        for _, title, href, is_call, _, _ in pages.extract_cards(capture.dom)
        if is_call and href is not None
    }


def _extract_posts(dom):
    for card in dom.all("div.callForPaperPostContainer"):
        title = card.one("div.callForPaperPostTitle")
        yield title.glued, title.one("a").href, card.one(
            "span.callForPaperPostNominationDeadline"
        ).glued


def stream_board_matches(archive):
    keyword_sets = archive.table("keyword_sets")
    for capture in archive.ok_captures:
        for pos, post in enumerate(_extract_posts(capture.dom), 1):
            yield from (
                (capture.capture_id, pos, keyword_set.set_id, *post)
                for keyword_set in keyword_sets
                if titles.first_term(keyword_set, post[0])
            )


def stream_current_listings(archive):
    for url, capture in {
        capture.url: capture
        for capture in archive.captures
        if capture.dom.one("li.search__item")
    }.items():
        for pos, item in enumerate(capture.dom.all("li.search__item"), 1):
            heading = item.one("h3.meta__title")
            yield url, pos, capture.capture_id, heading.text, heading.one(
                "a[href]"
            ).href, item.one("p.volume-issue").text


def board_observations(archive):
    def extract_due_dates(dom):
        return [
            (link, due(deadline))
            for _, link, deadline in _extract_posts(dom)
            if link is not None and due(deadline)
        ]

    return _group_observations(archive, extract_due_dates)


def stream_deadline_changes(archive):
    for (url, link), observations in board_observations(archive):
        for (_, old_due_date), (capture, new_due_date) in pairwise(observations):
            if old_due_date != new_due_date:
                direction = "extended" if new_due_date > old_due_date else "shortened"
                yield capture.capture_id, link, url, capture.fetched_at, old_due_date, new_due_date, direction


def stream_closing_reminders(archive):
    """Yield deadline reminders, evaluating each call when an observation of it arrives and at every midnight."""
    start, end = (
        agg_fn(capture.stored_at for capture in archive.captures)
        for agg_fn in (min, max)
    )
    day_starts = (
        datetime.combine(start.date(), time()) + timedelta(offset)
        for offset in range((end - start).days + 2)
    )
    midnights = {midnight for midnight in day_starts if midnight <= end}
    for (url, link), observations in board_observations(archive):
        events_by_time = group_by(
            enumerate(observations), lambda event: event[1][0].stored_at
        )
        state, notified_dates = [], set()
        for now in sorted(midnights | events_by_time.keys()):
            state = [
                (index, (capture, due_date))
                for index, (capture, due_date) in state
                if due_date >= now.date()
            ]
            state = sorted(state + events_by_time[now], key=lambda event: event[0])[-1:]
            for _, (capture, due_date) in state:
                if (
                    due_date not in notified_dates
                    and 0 <= (due_date - now.date()).days <= 14
                ):
                    notified_dates.add(due_date)
                    yield url, link, due_date, now, capture.capture_id


def stream_card_details(archive):
    captures_by_url = group_by(archive.ok_captures, lambda capture: capture.url)
    for listing in archive.ok_captures:
        for link in (
            archive.base(listing) + href for href in _catalog_hrefs(listing) - {None}
        ):
            window = listing.fetched_at, listing.fetched_at + timedelta(hours=1)
            match = next(
                (
                    capture
                    for capture in captures_by_url[link]
                    if window[0] <= capture.fetched_at <= window[1]
                ),
                None,
            )
            detail = (
                (match.capture_id, pages.extract_catalog_summary(match.dom)[0])
                if match
                else (None, None)
            )
            yield listing.capture_id, link, *detail
