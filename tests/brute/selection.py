"""Brute-force element selection by DOM traversal, and random selectors paired with reference evaluators."""

from tests.brute.dom import parse


def ancestors(node):
    ancestor_nodes = []
    while (node := node.parent) is not None:
        ancestor_nodes.append(node)
    return ancestor_nodes


def children(node):
    return [descendant for descendant in node.descendants if descendant.parent is node]


def siblings(node):
    return children(node.parent) if node.parent is not None else [node]


def beyond(node, nodes):
    return nodes[nodes.index(node) + 1 :]


def document_nodes(node):
    root = [node, *ancestors(node)][-1]
    return [root, *root.descendants]


# Maps each XPath axis to a function returning its nodes, nearest first.
AXES = {
    "self": lambda node: [node],
    "child": children,
    "parent": lambda node: ancestors(node)[:1],
    "descendant": lambda node: node.descendants,
    "ancestor": ancestors,
    "descendant-or-self": lambda node: [node, *node.descendants],
    "ancestor-or-self": lambda node: [node, *ancestors(node)],
    "following-sibling": lambda node: beyond(node, siblings(node)),
    "preceding-sibling": lambda node: beyond(node, siblings(node)[::-1]),
    "following": lambda node: [
        other
        for other in beyond(node, document_nodes(node))
        if other not in node.descendants
    ],
    "preceding": lambda node: [
        other
        for other in beyond(node, document_nodes(node)[::-1])
        if other not in ancestors(node)
    ],
}


def named(axis, node, tag):
    return [
        other for other in AXES[axis](node) if other.tag and tag in ("*", other.tag)
    ]


def _is_first_paragraph_in_main(node):
    is_first = node.tag == "p" and node.parent.descendants[0] is node
    return is_first and any(
        div.parent.tag == "main" for div in named("ancestor", node, "div")
    )


def _follows_a_heading(node):
    preceding_tags = (
        [sibling.tag for sibling in AXES["preceding-sibling"](node)]
        if node.tag in ("div", "p")
        else []
    )
    return "h3" in (preceding_tags[:1] if node.tag == "div" else preceding_tags)


def _is_second_block_of_a_strong_item(node):
    item = node.parent
    return (
        item.tag == "li"
        and item.all("strong")
        and node in named("child", item, "div")[1:2]
    )


def _is_submission_heading(node):
    is_title = node.tag == "a" and node.parent.tag == "h3"
    return is_title and any(
        "Submission" in div.raw
        for div in named("following-sibling", node.parent, "div")
    )


DEFAULT_SELECTOR_PREDICATES = (
    lambda node: node.matches("li.publication"),
    lambda node: node.matches(".app-journal-masthead__title"),
    lambda node: node.matches("a[data-test=view-all-updates-button]"),
    _is_first_paragraph_in_main,
    _follows_a_heading,
    lambda node: node.tag == "a"
    and (node.href or "").startswith("https")
    and not node.matches(".is-external")
    and any(ancestor.attrs.get("id") == "main" for ancestor in ancestors(node)),
    _is_second_block_of_a_strong_item,
    _is_submission_heading,
)


def matches(root, predicate):
    selected = (
        (pos, node) for pos, node in enumerate(root.descendants, 1) if predicate(node)
    )
    return [
        (pos, match_no, node.tag, node.text, node.href)
        for match_no, (pos, node) in enumerate(selected, 1)
    ]


def selector_matches(archive):
    for url, page in archive.pages.items():
        for selector_no, predicate in enumerate(DEFAULT_SELECTOR_PREDICATES, 1):
            yield from (
                (selector_no, url, *match) for match in matches(page.dom, predicate)
            )


def selector_records(archive):
    for url, page in archive.pages.items():
        for record_no, card in enumerate(page.dom.all("li.publication"), 1):
            deadline_nodes = (
                node
                for node in card.all("strong")
                if "Submission deadline:" in node.parent.raw
            )
            deadline = next(
                (node.text for node in deadline_nodes if node.parent.tag == "div"), None
            )
            yield url, record_no, card.one("span.anchor-text").text, card.one(
                "a.anchor"
            ).href, deadline


def page_sql(archive):
    for page in archive.table("pages"):
        root = parse(page.html)
        nav_links = (
            link for link in root.all("a[href]") if named("ancestor", link, "nav")
        )
        for pos, link in enumerate(nav_links, 1):
            yield page.page_id, root.one("title").text, pos, link.text, link.href


TAGS = ("a", "b", "p")


def random_page(rng):
    attributes = [
        "",
        "",
        " class=x",
        " class='x y'",
        " id=i+1",
        " href",
        " href='ab-c d'",
        " href=Ab",
    ]
    parts = [f"<{tag}{rng.choice(attributes)}>" for tag in TAGS * 4] + [
        f"</{tag}>" for tag in TAGS * 3
    ]
    return "".join(
        rng.choices(
            [*parts, "<br>", "a", "b", " ab  c", "<!---->"], k=rng.randrange(60)
        )
    )


def place(node, of_type=False, from_last=False):
    sibling_nodes = [
        sibling for sibling in siblings(node) if sibling.tag == node.tag or not of_type
    ]
    return sibling_nodes[:: -1 if from_last else 1].index(node) + 1


CSS_FILTERS = {
    "": lambda node: True,
    ".x": lambda node: node.matches(".x"),
    ":not(.y)": lambda node: not node.matches(".y"),
    ":not(b):not(:last-child)": lambda node: node.tag != "b"
    and place(node, from_last=True) > 1,
    r"#\69\+1": lambda node: node.attrs.get("id") == "i+1",
    "[HREF]": lambda node: node.href is not None,
    "[href='']": lambda node: node.href == "",
    "[href^=ab]": lambda node: node.href == "ab-c d",
    '[ href $= "b" ]': lambda node: node.href == "Ab",
    "[href*='b']:not([href*=''])": lambda node: bool(node.href),
    "[href~=d][href|=ab]:not([href~='ab-c d'])": lambda node: node.href == "ab-c d",
    ":root": lambda node: node.parent.tag is None,
    ":empty": lambda node: not node.descendants and not node.pieces,
    ":first-child": lambda node: place(node) == 1,
    ":only-child": lambda node: len(siblings(node)) == 1,
    ":nth-child(even)": lambda node: place(node) % 2 == 0,
    ":nth-child(-n + 2)": lambda node: place(node) <= 2,
    ":nth-last-child(3n-1)": lambda node: place(node, from_last=True) % 3 == 2,
    ":last-of-type": lambda node: place(node, True, True) == 1,
    ":nth-of-type(n+2)": lambda node: place(node, True) >= 2,
}
CSS_COMBINATORS = {
    " ": ancestors,
    " > ": AXES["parent"],
    "~": AXES["preceding-sibling"],
    " +": lambda node: AXES["preceding-sibling"](node)[:1],
}


def random_css(rng, length):
    """Return a random CSS selector and an equivalent element predicate."""
    tag = rng.choice([*TAGS, "*", "*"])
    css_filter = rng.choice(list(CSS_FILTERS))
    combinator = rng.choice(list(CSS_COMBINATORS))
    left_selector, matches_left = (
        random_css(rng, length - 1) if length > 1 else ("", None)
    )

    def matches_selector(node):
        matches_self = (
            node.tag and tag in ("*", node.tag) and CSS_FILTERS[css_filter](node)
        )
        return matches_self and (
            not left_selector
            or any(map(matches_left, CSS_COMBINATORS[combinator](node)))
        )

    return (
        f"{left_selector and left_selector + combinator}{tag.upper()}{css_filter}",
        matches_selector,
    )


XPATH_PREDICATES = {
    "@href": lambda node: node.href is not None,
    "@class='x'": lambda node: node.classes == "x",
    "@class != 'x'": lambda node: node.classes not in (None, "x"),
    "contains(@href, 'b-')": lambda node: "b-" in (node.href or ""),
    "contains(., 'ab')": lambda node: "ab" in node.raw,
    'contains(.,"ba")': lambda node: "ba" in node.raw,
    "starts-with(., 'a') or (@id and not(*))": lambda node: node.raw.startswith("a")
    or ("id" in node.attrs and not children(node)),
    "normalize-space() = 'ab c'": lambda node: node.raw.split() == ["ab", "c"],
    "not(normalize-space(.))": lambda node: not node.text,
    "text() = 'b'": lambda node: "b" in node.own_pieces,
    "contains(text(), 'a')": lambda node: "a" in "".join(node.own_pieces[:1]),
    "* = 'a'": lambda node: any(child.raw == "a" for child in children(node)),
    "../a/@href": lambda node: any(
        anchor.href is not None for anchor in named("child", node.parent, "a")
    ),
}
XPATH_POSITIONS = {
    "1": slice(0, 1),
    "2": slice(1, 2),
    "last()": slice(-1, None),
    "position() > 1": slice(1, None),
}
XPATH_POSITIONS |= {"last() - 1": slice(-2, -1), "position()<3": slice(0, 2)}
POSITIONAL_AXES = (
    "descendant",
    "ancestor",
    "following",
    "following-sibling",
    "preceding-sibling",
)


def random_predicate(rng, axis, depth, allow_positional):
    """Return a random XPath predicate and an equivalent function that filters a list of nodes."""
    sample = rng.random()
    if sample < 0.45 and (
        axis == "child" or axis in POSITIONAL_AXES and allow_positional
    ):
        expr = rng.choice(list(XPATH_POSITIONS)[: None if axis == "child" else 2])
        return expr, lambda nodes: nodes[XPATH_POSITIONS[expr]]
    if sample < 0.75 and depth:
        expr, evaluate_path = random_path(rng, depth - 1)
        return f".{expr}", lambda nodes: list(filter(evaluate_path, nodes))
    expr = rng.choice(list(XPATH_PREDICATES))
    return expr, lambda nodes: list(filter(XPATH_PREDICATES[expr], nodes))


def random_path(rng, depth, first_axis=None):
    """Return a random XPath with a leading slash and a function mapping a context node to the selected node set."""
    steps = []
    for _ in range(rng.choice([1, 2, 2])):
        axis = (not steps and first_axis) or rng.choice(
            [*AXES, *POSITIONAL_AXES, "child", "//"]
        )
        predicates = []
        for _ in range(rng.choice([0, 1, 1, 2])):
            allow_positional = not any(
                expr in XPATH_POSITIONS for expr, _ in predicates
            )
            predicates.append(
                random_predicate(
                    rng, axis.replace("//", "child"), depth, allow_positional
                )
            )
        steps.append((axis, rng.choice([*TAGS, "*", "*", "*"]), predicates))

    def evaluate_path(context_node):
        node_set = {context_node}
        for axis, tag, predicates in steps:
            if axis == "//":
                node_set, axis = {
                    descendant
                    for node in node_set
                    for descendant in AXES["descendant-or-self"](node)
                }, "child"
            node_lists = [named(axis, node, tag) for node in node_set]
            for _, filter_nodes in predicates:
                node_lists = list(map(filter_nodes, node_lists))
            node_set = set().union(*node_lists)
        return node_set

    step_exprs = (
        ("//" if axis == "//" else f"/{axis}::")
        + tag
        + "".join(f"[{expr}]" for expr, _ in predicates)
        for axis, tag, predicates in steps
    )
    return "".join(step_exprs), evaluate_path
