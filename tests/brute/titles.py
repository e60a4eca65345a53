"""Reference implementations of the call registry, keyword matching, search and title similarity."""

import math
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

from tests.brute import harvest
from tests.brute.archive import Row, coalesce, group_by
from tests.brute.dom import words


def registry(archive):
    sheets = {sheet.sheet_id: sheet for sheet in archive.table("sheets")}
    rows = [
        row for row in archive.sheet_values() if row.link and row.sheet_id in sheets
    ]
    rows.sort(
        key=lambda row: (sheets[row.sheet_id].saved_at, row.sheet_id, -row.row_no),
        reverse=True,
    )
    return {
        link: Row(
            target_id=sheets[group[0].sheet_id].target_id,
            **{
                name: coalesce(*(getattr(row, name) for row in group))
                for name in ("title", "deadline", "summary")
            },
        )
        for link, group in group_by(rows, lambda row: row.link).items()
    }


def call_registry_merge(archive):
    stored = registry(archive)
    incoming = group_by(harvest.calls(archive), lambda call: call.link)
    for link in filter(None, stored.keys() | incoming.keys()):
        existing = stored.get(link, Row(title=None, deadline=None))
        title = coalesce(
            *(call.title or None for call in incoming[link]), existing.title
        )
        deadline = coalesce(
            *(call.deadline or None for call in incoming[link]), existing.deadline
        )
        outcome = (
            "unchanged"
            if (title, deadline) == (existing.title, existing.deadline)
            else "updated"
        )
        outcome = (
            "inserted"
            if link not in stored
            else outcome if incoming[link] else "not_seen"
        )
        yield link, title, deadline, existing.deadline, outcome


def first_term(keyword_set, title):
    normalize = str.lower if keyword_set.ignore_case else str
    if title is None or any(
        term and normalize(term) in normalize(title)
        for term in keyword_set.blocked or ()
    ):
        return None
    term_offsets = [
        (normalize(title).find(normalize(term)), term)
        for term in keyword_set.terms or ()
        if term
    ]
    matches = [
        match
        for match in term_offsets
        if match[0] == 0 or (match[0] > 0 and not keyword_set.prefix_only)
    ]
    return min(matches, key=lambda match: match[0])[1] if matches else None


def custom_harvest(archive):
    for keyword_set in archive.table("keyword_sets"):
        match_title = partial(first_term, keyword_set)
        for target in archive.of_job("search"):
            for pos, (journal, _, *rest) in enumerate(
                harvest.HARVESTERS["search"](archive, target, match_title, 200), 1
            ):
                yield keyword_set.set_id, target.target_id, pos, "search", journal, *rest
        for target in archive.of_job("watchlist"):
            for pos, row in enumerate(
                harvest.HARVESTERS["watchlist"](archive, target, match_title), 1
            ):
                yield keyword_set.set_id, target.target_id, pos, "watchlist", *row, None
    for target in archive.of_job("catalog"):
        for pos, (title, journal, deadline, link, summary) in enumerate(
            harvest.HARVESTERS["catalog"](archive, target, 200), 1
        ):
            yield None, target.target_id, pos, "catalog", journal, title, link, deadline, summary


def keyword_digest(archive):
    calls = list(harvest.open_calls(archive))
    for keyword_set in archive.table("keyword_sets"):
        matching_calls = [
            (call[0], call[4], call[5])
            for call in calls
            if first_term(keyword_set, call[4])
        ]
        for rank, (link, title, due_date) in enumerate(matching_calls[:10], 1):
            yield keyword_set.set_id, rank, link, title, due_date, len(
                matching_calls
            ), f"Title: {title}\nLink: {link}\nDeadline: {due_date}"


def call_search(archive):
    documents = {
        link: Counter(words(call.title) + words(call.summary))
        for link, call in registry(archive).items()
    }
    doc_freq = Counter(word for document in documents.values() for word in document)
    mean_length = sum(document.total() for document in documents.values()) / max(
        len(documents), 1
    )

    def compute_bm25(word, document):
        idf = math.log(
            1 + (len(documents) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
        )
        return (
            idf
            * 2.2
            * document[word]
            / (document[word] + 1.2 * (0.25 + 0.75 * document.total() / mean_length))
        )

    for keyword_set in archive.table("keyword_sets"):
        query = {word for term in keyword_set.terms or () for word in words(term)}
        scores = {
            link: sum(compute_bm25(word, document) for word in query & document.keys())
            for link, document in documents.items()
            if query & document.keys()
        }
        top_links = sorted(scores, key=lambda link: (-round(scores[link], 9), link))[
            :10
        ]
        yield from (
            (keyword_set.set_id, rank, link, scores[link])
            for rank, link in enumerate(top_links, 1)
        )


def find_similar_pairs(word_sets, threshold=Fraction(4, 5)):
    for (left_key, left_words), (right_key, right_words) in combinations(
        sorted(word_sets.items()), 2
    ):
        intersection_size = len(left_words & right_words)
        union_size = len(left_words | right_words)
        if intersection_size and Fraction(intersection_size, union_size) >= threshold:
            yield left_key, right_key, intersection_size / union_size


def similar_calls(archive):
    stop_words = {"call", "for", "papers", "special", "issue", "cfp"}
    word_sets = {
        link: set(words(call.title)) - stop_words
        for link, call in registry(archive).items()
    }
    return find_similar_pairs(
        {link: word_set for link, word_set in word_sets.items() if len(word_set) >= 4}
    )
