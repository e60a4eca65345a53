"""Reference implementations of the six harvest jobs, run per target, and their derived datasets."""

import re
from collections import Counter
from datetime import date, datetime
from functools import cache
from itertools import count, takewhile

from tests.brute import pages
from tests.brute.archive import Row, coalesce, group_by, concat_url
from tests.brute.dom import due, resolve_url

FIELDS = "journal journal_link kind title link deadline summary details".split()
REPORT_FIELDS = {
    "search": "journal journal_link title link deadline summary".split(),
    "watchlist": "journal title link deadline".split(),
    "catalog": "title journal deadline link summary".split(),
    "board": "kind title link summary deadline".split(),
    "library": "journal title link details".split(),
    "homepage": "title link deadline".split(),
}
HEADERS = {
    "search": (
        "Nome do Jornal",
        "Link do Jornal",
        "Título do Update",
        "Link do Update",
        "Prazo de Submissão",
        "Resumo",
    ),
    "watchlist": ("Journal", "Special Issue Title", "Link", "Submission Deadline"),
    "catalog": ("Título", "Revista", "Submission Deadline", "Link", "Resumo"),
    "board": ("Tipo", "Título", "Link", "Resumo", "Deadline"),
    "library": ("Revista", "Titulo", "Link", "detalhes"),
}
JOURNAL_CARD = "li.app-card-open"
SECTION = "div[id=open+special+issues]"
TODAY = date(2025, 7, 1)


class Placeholder(str):
    """Fallback text for a missing value. Compares as a plain string but is distinguishable by type."""


def result_pages(archive, target):
    if target.start_url is None:
        return []
    return list(
        takewhile(
            bool,
            (archive.dom(f"{target.start_url}{n}").all(JOURNAL_CARD) for n in count(1)),
        )
    )


def iter_search_journals(archive, target):
    for page_no, cards in enumerate(result_pages(archive, target), 1):
        for pos, card in enumerate(cards, 1):
            heading = card.one("h3.app-card-open__heading")
            href = heading.one("a").href
            link = (
                href
                if (href or "").startswith("https")
                else concat_url(archive.base(target), href)
            )
            updates_href = (
                archive.dom(link).one("a[data-test=view-all-updates-button]").href
            )
            yield page_no, pos, heading.text, link, (
                None if updates_href is None else resolve_url(link, updates_href)
            )


def _harvest_search(archive, target, is_call=pages.is_call, budget=500):
    rows = {}
    for _, _, journal, journal_link, updates_url in iter_search_journals(
        archive, target
    ):
        for _, title, href, _, deadline, status in pages.extract_cards(
            archive.dom(updates_url)
        ):
            if is_call(title) and href is not None:
                link = archive.base(target) + href
                deadline_by_status = {
                    "found": deadline,
                    "not_in_card": Placeholder(
                        "Prazo não encontrado na descrição inicial"
                    ),
                    "missing": coalesce(
                        pages.extract_detail_deadline(archive.dom(link))[1],
                        Placeholder("Prazo não claramente definido"),
                    ),
                }
                summary = coalesce(
                    pages.extract_portal_summary(archive.dom(link), budget)[0],
                    Placeholder("Resumo não disponível"),
                )
                rows.setdefault(
                    link,
                    (
                        journal,
                        journal_link,
                        title,
                        link,
                        deadline_by_status[status],
                        summary,
                    ),
                )
    return rows.values()


def _harvest_watchlist(archive, target, is_call=pages.is_call):
    for dom in (
        archive.dom(url, must_be_ok=True) for url in archive.listed(target.target_id)
    ):
        journal = coalesce(
            pages.extract_masthead(dom), Placeholder("Nome do journal não encontrado")
        )
        for item in dom.one("ul[data-test=updates]").all("li.c-list-bullets"):
            anchor = item.one(pages.UPDATE_LINK)
            teaser = item.one(pages.UPDATE_TEXT)
            deadline = Placeholder("Não há prazo de submissão")
            if teaser:
                deadline = Placeholder("Não há prazo de submissão claramente definido")
            if re.search("Submission [Dd]eadline:", teaser.text or ""):
                deadline = pages.extract_term_and_deadline(
                    teaser.text, ["submission deadline:"]
                )[1]
            if is_call(anchor.text):
                yield journal, anchor.text, concat_url(
                    archive.base(target), anchor.href
                ), deadline


def _harvest_catalog(archive, target, budget=500):
    for card in archive.dom(target.start_url).all("li.publication"):
        notes, journal_line = card.all("div.text-s"), card.one("p.publication-text")
        deadlines = [
            note.one("strong").text
            for note in notes
            if "Submission deadline:" in note.text
        ]
        matches = filter(
            None, (re.search("(?s)Submission.*", note.text) for note in notes)
        )
        deadlines += [match[0].rpartition(":")[2].strip() for match in matches]
        link = concat_url(archive.base(target), card.one("a.anchor").href)
        summary, source = pages.extract_catalog_summary(archive.dom(link), budget)
        if link is not None and link not in archive.pages:
            summary = "Erro ao acessar o link"
        yield (
            coalesce(
                card.one("span.anchor-text").text, Placeholder("Título não encontrado")
            ),
            (
                journal_line.text.partition("•")[0].strip()
                if journal_line
                else Placeholder("Revista não encontrada")
            ),
            coalesce(*deadlines, Placeholder("Data não encontrada")),
            coalesce(link, Placeholder("Link não encontrado")),
            (
                summary
                if source in ("container", "first_paragraph")
                else Placeholder(summary)
            ),
        )


def _harvest_board(archive, target):
    for card in archive.dom(target.start_url, must_be_ok=True).all(
        "div.callForPaperPostContainer"
    ):
        title = card.one("div.callForPaperPostTitle")
        yield (
            card.attrs.get("data-callforpaper-type", Placeholder("No type")),
            coalesce(title.glued, Placeholder("No title")),
            title.one("a").href if title.one("a") else Placeholder("No link"),
            coalesce(
                card.one("div.callForPaperPostSummary").glued, Placeholder("No summary")
            ),
            coalesce(
                card.one("span.callForPaperPostNominationDeadline").glued,
                Placeholder("No deadline"),
            ),
        )


def _harvest_library(archive, target):
    for card in archive.dom(target.start_url).all("li.search__item"):
        heading = card.one("h3.meta__title")
        yield (
            coalesce(
                *(anchor.text for anchor in card.all("a[href]")[1:]),
                Placeholder("Revista não encontrada"),
            ),
            coalesce(heading.text, Placeholder("Título não encontrado")),
            coalesce(
                concat_url(archive.base(target), heading.one("a[href]").href),
                Placeholder("Link não encontrado"),
            ),
            coalesce(
                card.one("p.volume-issue").text, Placeholder("Data não encontrada")
            ),
        )


def _harvest_homepage(archive, target):
    for paragraph in (
        archive.dom(target.start_url, must_be_ok=True).one(SECTION).all("p")
    ):
        if anchor := paragraph.one("a.is-external"):
            yield anchor.text, anchor.href, coalesce(
                paragraph.one("em").text, Placeholder("No deadline")
            )


HARVESTERS = dict(
    zip(
        REPORT_FIELDS,
        (
            _harvest_search,
            _harvest_watchlist,
            _harvest_catalog,
            _harvest_board,
            _harvest_library,
            _harvest_homepage,
        ),
    )
)


@cache
def report(archive, job):
    return [
        (target.target_id, pos, *row)
        for target in archive.of_job(job)
        for pos, row in enumerate(HARVESTERS[job](archive, target), 1)
    ]


def homepage_report(archive):
    return [
        (*row, f"Title: {row[2]}\nLink: {row[3] or ''}\n{row[4]}")
        for row in report(archive, "homepage")
    ]


@cache
def calls(archive):
    targets = {target.target_id: target for target in archive.targets}
    rows = []
    for job, field_names in REPORT_FIELDS.items():
        for target_id, pos, *values in report(archive, job):
            display_values = dict.fromkeys(FIELDS) | dict(zip(field_names, values))
            clean_values = {
                name: None if isinstance(value, Placeholder) else value
                for name, value in display_values.items()
            }
            rows.append(
                Row(
                    **vars(targets[target_id]),
                    pos=pos,
                    shown=Row(**display_values),
                    **clean_values,
                )
            )
    return sorted(rows, key=lambda call: (call.target_id, call.pos))


def all_calls(archive):
    not_in_card_placeholders = (
        "Prazo não encontrado na descrição inicial",
        "Não há prazo de submissão claramente definido",
    )
    for call in calls(archive):
        deadline_null_reason = (
            "not_in_card"
            if call.shown.deadline in not_in_card_placeholders
            else "missing"
        )
        summary_null_reason = "missing"
        if (
            call.job in ("search", "catalog")
            and call.link is not None
            and call.link not in archive.pages
        ):
            summary_null_reason = "no_page"
        yield (
            *(
                call.target_id,
                call.pos,
                call.site_id,
                call.job,
                call.journal,
                call.journal_link,
                call.kind,
                call.title,
            ),
            *(
                call.link,
                call.deadline,
                deadline_null_reason if call.deadline is None else "found",
            ),
            *(
                call.summary,
                summary_null_reason if call.summary is None else "found",
                call.details,
            ),
        )


def report_csv_export(archive):
    return [
        (call.target_id, call.pos, call.site_id, call.job, *map(vars(call).get, FIELDS))
        for call in calls(archive)
    ]


def harvest_resume(archive):
    calls_by_target = group_by(calls(archive), lambda call: call.target_id)
    for target in archive.targets:
        rows = calls_by_target[target.target_id]
        links = {call.link for call in rows} - {None}
        yield target.target_id, target.job, len(rows), len(links), sum(
            call.deadline is not None for call in rows
        )


def search_journals(archive):
    return [
        (target.target_id, *row)
        for target in archive.of_job("search")
        for row in iter_search_journals(archive, target)
    ]


def search_paging(archive):
    listing_urls = [
        url for url, page in archive.pages.items() if page.dom.one(JOURNAL_CARD)
    ]
    for target in archive.of_job("search"):
        pages_read = result_pages(archive, target)
        stop_capture = None
        paginated_urls = []
        if target.start_url is not None:
            stop_capture = archive.latest.get(
                f"{target.start_url}{len(pages_read) + 1}"
            )
            paginated_urls = [
                url
                for url in listing_urls
                if re.fullmatch(re.escape(target.start_url) + "[1-9][0-9]*", url)
            ]
        reason = (
            "not_captured"
            if stop_capture is None
            else "no_response" if stop_capture.html is None else "no_cards"
        )
        yield target.target_id, len(pages_read), sum(map(len, pages_read)), reason, len(
            paginated_urls
        ) - len(pages_read)


def target_outcomes(archive):
    for target in (
        target
        for target in archive.targets
        if target.job in HARVESTERS.keys() - {"watchlist"}
    ):
        url = coalesce(*archive.entries(target))
        capture = archive.latest.get(
            url, Row(status=None, fetched_at=None, html=None, ok=False)
        )
        cards = (
            archive.dom(url).all(JOURNAL_CARD)
            if target.job == "search"
            else list(HARVESTERS[target.job](archive, target))
        )
        failure_checks = {
            "no_url": url is None,
            "not_captured": url not in archive.latest,
            "no_response": capture.html is None,
            "bad_status": target.job in ("board", "homepage") and not capture.ok,
            "no_section": target.job == "homepage"
            and not archive.dom(url).one(SECTION),
            "no_cards": not cards,
        }
        outcome = next(
            (check for check, failed in failure_checks.items() if failed), "ok"
        )
        yield target.target_id, target.job, outcome, len(
            cards
        ), capture.status, capture.fetched_at


def _search_issues(archive, target):
    for page_no, pos, _, link, updates_url in iter_search_journals(archive, target):
        failure_checks = {
            "no_journal_link": link is None,
            "no_journal_page": link not in archive.pages,
            "no_updates_button": not archive.dom(link).one(
                "a[data-test=view-all-updates-button]"
            ),
            "no_updates_href": updates_url is None,
            "no_updates_page": updates_url not in archive.pages,
        }
        for reason in [check for check, failed in failure_checks.items() if failed][:1]:
            yield "journal", reason, f"{target.start_url}{page_no}", pos
        for update_pos, _, href, is_call, *_ in pages.extract_cards(
            archive.dom(updates_url)
        ):
            if is_call and href is None:
                yield "card", "no_href", updates_url, update_pos


def _watchlist_issues(archive, target):
    if not archive.listed(target.target_id):
        yield "target", "empty_list", None, None
    for line_no, line in enumerate(
        re.split("\r\n|\r|\n", archive.lists.get(target.target_id, "")), 1
    ):
        url = line.strip()
        capture = archive.latest.get(line.strip())
        if url and not (capture and capture.ok):
            reason = (
                "not_captured"
                if not capture
                else "no_response" if capture.html is None else "bad_status"
            )
            yield "journal", reason, url, line_no
        updates = (
            archive.dom(url, must_be_ok=True)
            .one("ul[data-test=updates]")
            .all("li.c-list-bullets")
        )
        for pos, anchor in enumerate(
            (update.one(pages.UPDATE_LINK) for update in updates), 1
        ):
            if pages.is_call(anchor.text) and anchor.href is None:
                yield "card", "no_href", url, pos


def harvest_issues(archive):
    entry_urls = {
        target.target_id: coalesce(*archive.entries(target))
        for target in archive.targets
    }
    for target_id, job, outcome, *_ in target_outcomes(archive):
        if outcome != "ok":
            yield target_id, job, "target", outcome, entry_urls[target_id], None
    for job, find_issues in (
        ("search", _search_issues),
        ("watchlist", _watchlist_issues),
    ):
        for target in archive.of_job(job):
            yield from (
                (target.target_id, job, *issue)
                for issue in find_issues(archive, target)
            )
    for call in calls(archive):
        if call.link is None and call.job != "watchlist":
            yield call.target_id, call.job, "card", "no_href", call.start_url, call.pos
    watchlist_target_ids = {target.target_id for target in archive.of_job("watchlist")}
    for file in archive.table("watchlists"):
        if file.target_id not in watchlist_target_ids:
            yield file.target_id, "watchlist", "list", "no_target", file.file_name, None


def target_report_files(archive):
    for target in (target for target in archive.targets if target.job in HEADERS):
        rows = list(HARVESTERS[target.job](archive, target))
        is_ok_board = (
            target.job == "board"
            and target.start_url in archive.pages
            and archive.pages[target.start_url].ok
        )
        if rows or is_ok_board or target.job in ("search", "watchlist"):
            for row_index, cells in enumerate([HEADERS[target.job], *rows]):
                yield target.target_id, row_index, *(cell or "" for cell in cells), *[
                    None
                ] * (6 - len(cells))


def stored_page_harvest(archive):
    return (row for row in all_calls(archive) if row[3] in ("search", "catalog"))


def report_workbooks(archive):
    for target_id, row_index, *cells in target_report_files(archive):
        yield target_id, "Sheet1", row_index + 1, *(
            cell and cell[:32_767] for cell in cells
        )


def search_report_backfill(archive):
    for as_of_date in (date(2025, 3, 1), date(2025, 5, 1), date(2025, 7, 1)):
        yield from (
            (as_of_date, *row)
            for row in report(
                archive.where(lambda capture: capture.fetched_at.date() < as_of_date),
                "search",
            )
        )


def incremental_catalog_refresh(archive):
    def get_stored_month(capture):
        return capture.stored_at.date().replace(day=1)

    rows, last_changed_month = {}, {}
    for month in sorted(set(map(get_stored_month, archive.captures))):
        snapshot = archive.where(lambda capture: get_stored_month(capture) <= month)
        previous_rows, rows = rows, group_by(
            report(snapshot, "catalog"), lambda row: row[0]
        )
        last_changed_month |= {
            target_id: month
            for target_id in rows
            if rows[target_id] != previous_rows.get(target_id)
        }
    return [
        (*row, last_changed_month[target_id])
        for target_id in rows
        for row in rows[target_id]
    ]


def field_completeness(archive):
    for (site_id, job), rows in group_by(
        calls(archive), lambda call: (call.site_id, call.job)
    ).items():
        for name in REPORT_FIELDS[job]:
            value_counts = Counter(
                value and value.strip()
                for value in (getattr(call, name) for call in rows)
            )
            yield site_id, job, name, len(rows), value_counts[None], value_counts[""], (
                len(rows) - value_counts[None] - value_counts[""]
            ) / len(rows)


def watchlist_coverage(archive):
    linked_calls = [
        call
        for call in calls(archive)
        if call.job in ("search", "watchlist") and call.link is not None
    ]
    for link, rows in group_by(linked_calls, lambda call: call.link).items():
        search_ids, watchlist_ids = (
            [call.target_id for call in rows if call.job == job]
            for job in ("search", "watchlist")
        )
        found_by = "both" if search_ids and watchlist_ids else rows[0].job
        counts = (
            len(set(search_ids)),
            len(set(watchlist_ids)),
            len(watchlist_ids) - len(set(watchlist_ids)),
        )
        yield link, found_by, rows[0].shown.journal, rows[0].title, *counts


def wanted_addresses(archive):
    calls_by_target = group_by(calls(archive), lambda call: call.target_id)
    for target in archive.targets:
        urls = set(archive.entries(target))
        if target.job == "search":
            urls.update(
                url
                for journal in iter_search_journals(archive, target)
                for url in journal[3:]
            )
        if target.job in ("search", "catalog"):
            urls.update(call.link for call in calls_by_target[target.target_id])
        yield from ((url, target) for url in urls - {None})


def fetch_frontier(archive):
    pending = []
    for url, requests in group_by(
        wanted_addresses(archive), lambda request: request[0]
    ).items():
        capture = archive.latest.get(url)
        reason = "new" if capture is None else "retry" if not capture.ok else "stale"
        if reason != "stale" or capture.fetched_at < datetime(2025, 6, 1):
            pending.append(
                (
                    min(target.site_id for _, target in requests),
                    reason,
                    -len(requests),
                    url,
                )
            )
    for queue in group_by(sorted(pending), lambda entry: entry[0]).values():
        yield from (
            (url, site_id, reason, -n, 2 * index)
            for index, (site_id, reason, n, url) in enumerate(queue)
        )


def open_calls(archive):
    calls_by_link = group_by(
        (call for call in calls(archive) if call.link and due(call.deadline)),
        lambda call: call.link,
    )
    deduplicated = [
        max(rows, key=lambda call: due(call.deadline))
        for rows in calls_by_link.values()
    ]
    open_rows = sorted(
        (due(call.deadline), call.link, call)
        for call in deduplicated
        if due(call.deadline) >= TODAY
    )
    for rank, (due_date, link, call) in enumerate(open_rows, 1):
        n_targets = len({other.target_id for other in calls_by_link[link]})
        yield link, rank, call.site_id, call.journal, call.title, due_date, (
            due_date - TODAY
        ).days, n_targets


def deadline_calendar(archive):
    def get_deadline_month(call):
        return due(call.deadline) and due(call.deadline).replace(day=1)

    grains = {
        "subject_month": lambda call: (call.subject, get_deadline_month(call)),
        "subject": lambda call: (call.subject, None),
        "month": lambda call: (None, get_deadline_month(call)),
        "total": lambda call: (None, None),
    }
    for grain, key_fn in grains.items():
        for group_key, rows in group_by(
            (call for call in calls(archive) if call.link), key_fn
        ).items():
            yield grain, *group_key, len({call.link for call in rows}), len(
                {call.site_id for call in rows}
            ), len(rows)
