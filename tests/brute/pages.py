"""Reference implementations of page-level extraction."""

from collections import Counter

from tests.brute.archive import coalesce, group_by
from tests.brute.dom import NULL_ELEMENT, due, parse, resolve_url

CARD_TERMS = ["submission deadline:", "submissions due:"]
PORTAL_LABELS = ("guest editor", "section editor", "submission deadline")
CATALOG_LABELS = (
    "Guest editors:",
    "Guest Editors:",
    "Guest Editor:",
    "GUEST EDITOR",
    "Contact",
    "Manuscript submission information",
)
UPDATE_LINK = "a.app-card-highlight__heading-link"
UPDATE_TEXT = "div.app-card-highlight__text"


def is_call(title):
    return any(
        keyword in (title or "").lower()
        for keyword in ("call for papers", "special issue", "cfp")
    )


def extract_term_and_deadline(text, terms):
    for start in range(len(text or "")):
        for term in terms:
            if text[start : start + len(term)].lower() == term:
                return (
                    term,
                    text[start + len(term) :].partition("Guest Editors:")[0].strip(),
                )
    return None, None


def take_within_budget(texts, budget):
    return [
        text for pos, text in enumerate(texts, 1) if len("".join(texts[:pos])) <= budget
    ]


def extract_cards(dom):
    for pos, card in enumerate(dom.all("article.app-card-highlight"), 1):
        anchor = card.one(UPDATE_LINK)
        teaser = card.one(UPDATE_TEXT)
        deadline = extract_term_and_deadline(teaser.text, CARD_TERMS)[1]
        status = (
            "missing" if not teaser else "not_in_card" if deadline is None else "found"
        )
        yield pos, anchor.text, anchor.href, is_call(anchor.text), deadline, status


def extract_detail_deadline(dom):
    return extract_term_and_deadline(
        dom.one("div.app-page-content").text, [*CARD_TERMS, "submission system closes:"]
    )


def extract_portal_summary(dom, budget=500):
    if not dom.one(".c-list-bullets"):
        return None, None
    classes = "c-list-bullets app-content-page app-coremedia-content-page"
    container = next(
        (div for div in dom.all("div") if div.classes == classes), NULL_ELEMENT
    )
    texts = iter([p.text for p in container.all("p")])
    candidates = [
        next(texts, text) if text.lower().startswith(PORTAL_LABELS) else text
        for text in texts
    ]
    if summary_parts := take_within_budget(candidates, budget):
        return " ".join(summary_parts), "container"
    fallback_texts = [
        p.text
        for p in dom.all("p")
        if all(label not in p.text.lower() for label in PORTAL_LABELS)
    ]
    summary = " ".join(fallback_texts[:3])
    return (
        (summary[:budget] + "..." * (len(summary) > budget), "generic")
        if fallback_texts
        else (None, "none")
    )


def extract_catalog_summary(dom, budget=500):
    container = dom.one("div.cfp-item")
    if not container:
        return "Resumo não encontrado", "no_container"
    texts = [p.glued for p in container.all("p")]
    candidates = [
        text for text in texts if all(label not in text for label in CATALOG_LABELS)
    ]
    if summary_parts := take_within_budget(candidates, budget):
        return " ".join(summary_parts), "container"
    return (
        (dom.one("p").glued[:budget], "first_paragraph")
        if dom.one("p")
        else ("Resumo não disponível", "none")
    )


def extract_masthead(dom):
    return (
        dom.one("h1.app-journal-masthead__title")
        or dom.one(".app-journal-masthead__title")
    ).text


def extract_links(capture):
    return [
        resolve_url(capture.url, anchor.href) for anchor in capture.dom.all("a[href]")
    ]


def extract_rule_values(rule, dom):
    for element in (element for element in dom.descendants if element.fits(rule.card)):
        for step_no, step in enumerate(rule.steps, 1):
            match_no = rule.nth if step_no == len(rule.steps) else 1
            element = dict(
                enumerate(
                    (
                        descendant
                        for descendant in element.descendants
                        if descendant.fits(step)
                    ),
                    1,
                )
            ).get(match_no, NULL_ELEMENT)
        yield (
            getattr(element, rule.take)
            if rule.take in ("text", "raw", "glued")
            else element.attrs.get(rule.take.lower())
        )


def update_cards(archive):
    return [
        (url, *card)
        for url, page in archive.pages.items()
        for card in extract_cards(page.dom)
    ]


def detail_deadlines(archive):
    return [
        (url, *extract_detail_deadline(page.dom))
        for url, page in archive.pages.items()
        if page.dom.one("div.app-page-content")
    ]


def portal_summaries(archive):
    return [
        (url, *extract_portal_summary(page.dom))
        for url, page in archive.pages.items()
        if page.dom.one(".c-list-bullets")
    ]


def catalog_summaries(archive):
    return [
        (url, *extract_catalog_summary(page.dom))
        for url, page in archive.pages.items()
        if archive.layout(page) == "catalog"
    ]


def journal_directory(archive):
    watchlist_counts = Counter(
        url for target_id in archive.lists for url in set(archive.listed(target_id))
    )
    for url, page in archive.pages.items():
        name = extract_masthead(page.dom)
        section = page.dom.one("ul[data-test=updates]")
        if page.ok and (name is not None or section):
            updates = section.all("li.c-list-bullets")
            n_calls = sum(is_call(update.one(UPDATE_LINK).text) for update in updates)
            yield url, name, bool(
                page.dom.one("a[data-test=view-all-updates-button]")
            ), len(updates), n_calls, watchlist_counts[url]


def card_quarantine(archive):
    card_types = {
        "journal": "li.app-card-open h3.app-card-open__heading a",
        "update": f"article.app-card-highlight {UPDATE_LINK}",
        "catalog": "li.publication a.anchor",
        "board": "div.callForPaperPostContainer div.callForPaperPostTitle a",
        "library": "li.search__item h3.meta__title a",
    }
    for card_type, path in card_types.items():
        card_selector, *steps = path.split()
        for url, page in archive.pages.items():
            for pos, card in enumerate(page.dom.all(card_selector), 1):
                anchor = card
                for step in steps:
                    anchor = anchor.one(step)
                failure_checks = {
                    "no_anchor": not anchor,
                    "no_href": anchor.href is None,
                    "blank_href": not (anchor.href or "").strip(),
                    "swallows_card": card.one(card_selector),
                }
                yield from [
                    (url, card_type, pos, check, card.text)
                    for check, failed in failure_checks.items()
                    if failed
                ][:1]


def link_repairs(archive):
    for url, page in archive.pages.items():
        anchors = page.dom.all(UPDATE_LINK) + page.dom.all("a.anchor")
        anchors += [
            anchor
            for heading in page.dom.all("h3.meta__title")
            for anchor in heading.all("a")
        ]
        for href in {anchor.href for anchor in anchors if (anchor.href or "").strip()}:
            reported_url = archive.base(page) + href
            resolved_url = resolve_url(url, href)
            if reported_url != resolved_url:
                yield url, href, reported_url, resolved_url, resolved_url in archive.pages and reported_url not in archive.pages


def deadline_crosscheck(archive):
    cards = [
        (archive.base(page) + href, due(deadline))
        for page in archive.pages.values()
        for _, _, href, is_call_card, deadline, _ in extract_cards(page.dom)
        if is_call_card and href is not None
    ]
    for link, group in group_by(cards, lambda card: card[0]).items():
        card_date = max((due_date for _, due_date in group if due_date), default=None)
        detail_date = due(extract_detail_deadline(archive.dom(link))[1])
        if card_date and detail_date:
            status = "agree" if card_date == detail_date else "conflict"
            diff_days = (detail_date - card_date).days
        else:
            status = (
                "card_only"
                if card_date
                else "detail_only" if detail_date else "unknown"
            )
            diff_days = None
        yield link, len(group), card_date, detail_date, status, diff_days


def page_elements(archive):
    for url, page in archive.pages.items():
        positions = {page.dom: None}
        depths = {page.dom: 0}
        for pos, element in enumerate(page.dom.descendants, 1):
            positions[element], depths[element] = pos, depths[element.parent] + 1
            element_fields = (
                element.tag,
                element.classes,
                element.attrs.get("id"),
                len(element.descendants),
            )
            yield url, pos, positions[element.parent], depths[element], *element_fields


def paragraph_texts(archive):
    for url, page in archive.pages.items():
        yield from (
            (url, pos, p.raw, p.text, p.glued)
            for pos, p in enumerate(page.dom.all("p"), 1)
        )


def page_links(archive):
    for url, page in archive.pages.items():
        for pos, (anchor, link) in enumerate(
            zip(page.dom.all("a[href]"), extract_links(page)), 1
        ):
            yield url, pos, anchor.href, anchor.text, link, link in archive.pages


def web_page_fields(archive):
    for page in archive.table("pages"):
        dom = parse(page.html)
        article = dom.one("article")
        anchors = dom.all("a[href]")
        texts = (
            dom.one("title").text,
            article.one("h1").text,
            article.text,
            dom.one("div.ad").glued,
            dom.one("footer").text,
        )
        yield page.page_id, *texts, len(anchors), (
            anchors[1].href if anchors[1:] else None
        )


def profile_extract(archive):
    for rule in archive.table("field_rules"):
        for page in (
            page
            for page in archive.pages.values()
            if archive.layout(page) == rule.layout
        ):
            for pos, value in enumerate(extract_rule_values(rule, page.dom), 1):
                yield rule.rule_id, page.url, pos, rule.field_name, coalesce(
                    value, rule.fallback
                ), value is not None


def selector_drift(archive):
    for rule in archive.table("field_rules"):
        captures = [
            capture
            for capture in archive.ok_captures
            if archive.layout(capture) == rule.layout
        ]
        captures_by_site_month = group_by(
            captures,
            lambda capture: (capture.site_id, capture.fetched_at.date().replace(day=1)),
        )
        previous_counts = {}
        for (site_id, month), group in sorted(captures_by_site_month.items()):
            values = [
                value
                for capture in group
                for value in extract_rule_values(rule, capture.dom)
            ]
            n_matches = sum(value is not None for value in values)
            previous_n_matches, previous_n_captures = previous_counts.get(
                site_id, (0, 1)
            )
            drifted = 2 * n_matches * previous_n_captures < previous_n_matches * len(
                group
            )
            yield rule.rule_id, site_id, month, len(group), len(
                values
            ), n_matches, drifted
            previous_counts[site_id] = n_matches, len(group)
