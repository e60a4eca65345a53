"""Reference graph algorithms over redirects, links and shared titles."""

import numpy as np

from tests.brute.archive import group_by
from tests.brute.dom import words
from tests.brute.pages import extract_links


def redirect_chains(archive):
    redirects = {
        url: capture.redirect_to
        for url, capture in archive.latest.items()
        if capture.redirect_to is not None
    }
    for url in redirects:
        current_url, visited = url, set()
        while current_url in redirects and current_url not in visited:
            visited.add(current_url)
            current_url = redirects[current_url]
        if current_url in redirects:
            yield url, None, None, "loop"
        else:
            yield url, current_url, len(visited), (
                "not_captured"
                if current_url not in archive.latest
                else ["failed", "ok"][archive.latest[current_url].ok]
            )


def suggested_items(baskets, eligible, count):
    item_baskets = {
        item: {key for key in baskets if item in baskets[key]}
        for item in set().union(*baskets.values())
    }
    for key, basket in baskets.items():
        scored = []
        for candidate in (item_baskets.keys() & eligible) - basket:
            similarities = [
                len(item_baskets[item] & item_baskets[candidate])
                / (len(item_baskets[item]) * len(item_baskets[candidate])) ** 0.5
                for item in basket
            ]
            scored += [
                (candidate, sum(similarities), sum(map(bool, similarities)))
            ] * any(similarities)
        top_suggestions = sorted(
            scored, key=lambda suggestion: (-round(suggestion[1], 9), suggestion[0])
        )[:count]
        yield from (
            (key, rank, *suggestion)
            for rank, suggestion in enumerate(top_suggestions, 1)
        )


def watchlist_suggestions(archive):
    final_urls = {chain[0]: chain[1] for chain in redirect_chains(archive)}
    dead_urls = {
        url for url, capture in archive.latest.items() if capture.status in (404, 410)
    }

    def get_journal_urls(target_id):
        lines = (line for line in archive.listed(target_id) if line.split() == [line])
        return (
            {
                final_urls.get(url, url)
                for url in lines
                if url.startswith(("http://", "https://"))
            }
            - dead_urls
            - {None}
        )

    ok_urls = {url for url, page in archive.pages.items() if page.ok}
    return suggested_items(
        {target_id: get_journal_urls(target_id) for target_id in archive.lists},
        ok_urls,
        10,
    )


def find_nearest_roots(roots, successors):
    visited = frontier = {root: (0, root) for root in roots}
    while frontier:
        candidates = [
            (node, depth + 1, root)
            for src, (depth, root) in frontier.items()
            for node in successors(src)
        ]
        frontier = {
            node: (depth, root)
            for node, depth, root in sorted(candidates, reverse=True)
            if node not in visited
        }
        visited = visited | frontier
    return visited


def crawl_depths(archive):
    roots = {
        url for target in archive.targets for url in archive.entries(target)
    } & archive.pages.keys()
    nearest_roots = find_nearest_roots(
        roots, lambda url: archive.pages.keys() & extract_links(archive.pages[url])
    )
    return [(url, *nearest_roots.get(url, (None, None))) for url in archive.pages]


def connected_components(nodes, cliques):
    """Map each node to its connected component, treating all members of a clique as connected."""
    components = {node: {node} for node in nodes}
    for clique in cliques:
        merged = set().union(*(components[node] for node in clique))
        components |= dict.fromkeys(merged, merged)
    return components


def call_groups(archive):
    rows = [row for row in archive.sheet_values() if row.link]
    by_title = group_by(rows, lambda row: tuple(words(row.title)))
    cliques = [
        {row.link for row in group}
        for title, group in by_title.items()
        if len(title) >= 5
    ]
    return [
        (link, min(group), len(group))
        for link, group in connected_components(
            {row.link for row in rows}, cliques
        ).items()
    ]


def page_rank(successors):
    """Compute exact PageRank scores by solving the linear system for the stationary distribution."""
    node_index = {node: index for index, node in enumerate(successors)}
    transitions = np.zeros((len(node_index), len(node_index)))
    for src, neighbors in successors.items():
        transitions[
            [node_index[dst] for dst in neighbors or node_index], node_index[src]
        ] = 1 / len(neighbors or node_index)
    teleport_probs = np.full(len(node_index), 0.15) / len(node_index)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - 0.85 * transitions, teleport_probs
            ),
        )
    )


def journal_rank(archive):
    journals = {
        url: page
        for url, page in archive.pages.items()
        if page.ok
        and page.redirect_to is None
        and page.dom.one(".app-journal-masthead__title")
    }
    successors = {
        url: (journals.keys() & extract_links(page)) - {url}
        for url, page in journals.items()
    }
    for url, score in page_rank(successors).items():
        yield url, sum(url in neighbors for neighbors in successors.values()), score
