"""Selector execution plans: lists of steps, each deriving a node set of a page's elements from earlier sets.

A node set is a sorted array of positions, where 0 is the document. Whole sets are combined by binary search or hashing
(Gottlob, Koch and Pichler 2002), so there is no backtracking and a step takes about O(n log n) regardless of nesting
depth. A single Spark expression folds over the steps. Because steps are data, it handles any selector, including one
read from a column, and selectors with a common prefix share their first steps.
"""

from typing import NamedTuple

from callsift.functions.text import STRIP_CHARS

DOCUMENT = 0
STEPS_TYPE = "ARRAY<STRUCT<op: STRING, a: INT, b: INT, name: STRING, text: STRING, n: INT, m: INT>>"
MATCH_COLUMNS = "pos INT, match_no INT, tag STRING, element_text STRING, href STRING, attrs MAP<STRING, STRING>"

# Maps each axis to its inverse.
INVERSE_AXES = {
    "child": "parent",
    "descendant": "ancestor",
    "following-sibling": "preceding-sibling",
    "self": "self",
}
INVERSE_AXES |= {"descendant-or-self": "ancestor-or-self", "following": "preceding"}
INVERSE_AXES |= {inverse: axis for axis, inverse in INVERSE_AXES.items()}


class Step(NamedTuple):
    """An operation from `OPERATIONS`, the IDs `a` and `b` of its input node sets, and its arguments."""

    op: str
    a: int = DOCUMENT
    b: int = DOCUMENT
    name: str | None = None
    text: str | None = None
    n: int = 0
    m: int = 0


class StepPlan:
    """The execution plan for one or more selectors. Identical steps are deduplicated."""

    def __init__(self) -> None:
        self._numbers: dict[Step, int] = {}

    def add(self, op: str, *set_ids: int, **arguments: str | int | None) -> int:
        """Add a step and return the ID of its output node set."""
        return self._numbers.setdefault(
            Step(op, *set_ids, **arguments), len(self._numbers) + 1
        )

    def along(self, axis: str, context_nodes: int, candidates: int) -> int:
        """Add steps that select the candidates on `axis` of at least one context node, and return the set's ID."""
        if axis.endswith("-or-self"):
            return self.add(
                "union",
                *(
                    self.add(part, context_nodes, candidates)
                    for part in axis.split("-or-")
                ),
            )
        return self.add(axis, context_nodes, candidates)

    def records(self) -> list[dict]:
        return [step._asdict() for step in self._numbers]


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_at_most_sql(keys: str, limit: str) -> str:
    """Build SQL that counts the sorted `keys` less than or equal to `limit`, using binary search."""
    next_count = "so_far + shiftleft(1, bit)"
    merge_expr = f"if(get({keys}, {next_count} - 1) <= {limit}, {next_count}, so_far)"
    return f"aggregate(sequence(int(log2(size({keys}) + 1)), 0), 0, (so_far, bit) -> {merge_expr})"


def _any_between_sql(keys: str, low: str, high: str) -> str:
    return f"get({keys}, {_count_at_most_sql(keys, high)} - 1) >= {low}"


def _last_descendant_sql(pos: str) -> str:
    return f"coalesce({pos} + get(elements, {pos} - 1).n_descendants, size(elements))"


def _concat_pieces_sql(start: str, count: str) -> str:
    return f"array_join(slice(pieces, {start}, {count}), '')"


_A, _B = "sets[step.a]", "sets[step.b]"
# These SQL fragments refer to the element at position p.
_CURRENT_ELEMENT = "get(elements, p - 1)"
_PARENT = f"coalesce({_CURRENT_ELEMENT}.parent_pos, -1)"
_LAST = _last_descendant_sql("p")
_FIRST_PIECE = f"coalesce({_CURRENT_ELEMENT}.first_piece, 1)"
_N_PIECES = f"coalesce({_CURRENT_ELEMENT}.n_pieces, size(pieces))"
_TEXT = _concat_pieces_sql(_FIRST_PIECE, _N_PIECES)
_STRIPPED_TEXT = f"btrim({_TEXT}, '{STRIP_CHARS}')"
_NORMALIZED_TEXT = rf"trim(regexp_replace({_TEXT}, r'[ \t\r\n]+', ' '))"
_NEXT_SIBLING = f"if({_LAST} < {_last_descendant_sql(_PARENT)}, {_LAST} + 1, -1)"
# Adding _FAMILY to a position gives a composite sort key that groups siblings by parent.
_FAMILY = f"shiftleft(bigint({_PARENT}), 32)"
_GREATEST_POSITION = str(2**32 - 1)


def _with_sibling_keys_sql(nodes: str, body: str) -> str:
    return _let_sql("keys", f"sort_array(transform({nodes}, p -> {_FAMILY} + p))", body)


def _has_sibling_between_sql(low: str, high: str) -> str:
    """Build SQL that selects the nodes in b with a sibling in a between positions `low` and `high`."""
    return _with_sibling_keys_sql(
        _A,
        f"filter({_B}, p -> {_any_between_sql('keys', f'{_FAMILY} + {low}', f'{_FAMILY} + {high}')})",
    )


def _with_end_positions_sql(nodes: str, body: str) -> str:
    return _let_sql("ends", f"sort_array(transform({nodes}, p -> {_LAST}))", body)


def _count_ancestors_sql(nodes: str) -> str:
    """Build SQL that counts the `nodes` opened before p and not yet closed. Their `ends` must be in scope."""
    return f"({_count_at_most_sql(nodes, 'p - 1')} - {_count_at_most_sql('ends', 'p - 1')})"


def _nth_sibling_filter_sql(sign: int) -> str:
    """Build SQL that keeps nodes ranked n*k + m (k >= 0) among their siblings in the set, optionally per tag."""
    sort_key = f"named_struct('parent', {_PARENT}, 'tag', if(step.name = 'of type', {_CURRENT_ELEMENT}.tag, ''), 'pos', {sign} * p)"
    group_start = (
        f"named_struct('parent', own.parent, 'tag', own.tag, 'pos', {1 - 2**31})"
    )
    is_in_series = (
        "if(step.n = 0, beyond = 0, beyond % step.n = 0 AND beyond div step.n >= 0)"
    )
    predicate = _let_sql(
        "beyond",
        f"bigint(place) + 1 - {_count_at_most_sql('keys', group_start)} - step.m",
        is_in_series,
    )
    matched = f"sort_array(transform(filter(keys, (own, place) -> {predicate}), own -> abs(own.pos)))"
    return _let_sql("keys", f"sort_array(transform({_A}, p -> {sort_key}))", matched)


def _contains_text_sql() -> str:
    """Build a substring filter. k characters span at most k pieces, so no more are concatenated for any element."""
    k = "length(step.text)"
    end_piece = f"{_FIRST_PIECE} + {_N_PIECES}"
    match_starts = f"filter(sequence(1, size(pieces) + 1), start -> contains({_concat_pieces_sql('start', k)}, step.text))"
    suffix = _concat_pieces_sql(
        f"greatest({end_piece} - {k}, {_FIRST_PIECE})", f"least({k}, {_N_PIECES})"
    )
    has_match = _any_between_sql("hits", _FIRST_PIECE, f"{end_piece} - {k}")
    predicate = f"contains({suffix}, step.text) OR {_N_PIECES} > {k} AND {has_match}"
    can_match = f"size({_A}) > 0 AND contains(array_join(pieces, ''), step.text)"
    return f"if({can_match}, {_let_sql('hits', match_starts, f'filter({_A}, p -> {predicate})')}, array())"


def _own_text_match_sql() -> str:
    """Build SQL that keeps nodes with a matching direct text piece. If n is 1, only the first such piece is tested.

    A piece's depth is the number of elements still open at that point, and its parent is the last one at that depth.
    """
    ends = "sort_array(transform(elements, one -> one.first_piece + one.n_pieces))"
    keys = "sort_array(transform(elements, one -> array(one.depth, one.first_piece, one.pos)))"
    search_key = f"array({_count_at_most_sql('starts', 'i + 1')} - {_count_at_most_sql('ends', 'i + 1')}, i + 2)"
    parent = _let_sql(
        "place",
        search_key,
        f"coalesce(get(keys, {_count_at_most_sql('keys', 'place')} - 1)[2], {DOCUMENT})",
    )
    is_candidate = "step.n = 0 OR NOT get(owned, k - 1)[0] <=> own[0]"
    matched = f"filter(owned, (own, k) -> ({is_candidate}) AND regexp_instr(pieces[own[1]], step.text) > 0)"
    pieces_by_parent = (
        f"sort_array(transform(pieces, (piece, i) -> array({parent}, i)))"
    )
    pieces_by_parent = _let_sql(
        "starts",
        "elements.first_piece",
        _let_sql("ends", ends, _let_sql("keys", keys, pieces_by_parent)),
    )
    return f"array_intersect({_A}, {_let_sql('owned', pieces_by_parent, f'transform({matched}, own -> own[0])')})"


def _pick_positions_sql(
    position: str, low: str = "0", high: str = _GREATEST_POSITION
) -> str:
    checked_position = _let_sql(
        "found", position, f"if(found BETWEEN {low} AND {high}, int(found), -1)"
    )
    return f"transform({_A}, p -> {checked_position})"


def _pick_sibling_sql(index: str) -> str:
    return _with_sibling_keys_sql(
        _B, _pick_positions_sql(f"get(keys, {index}) - {_FAMILY}")
    )


def _pick_ancestor_sql() -> str:
    """Build SQL for the m-th ancestor in b: the last node before p that has m fewer ancestors in b than p has."""
    keys = f"sort_array(transform({_B}, p -> shiftleft(bigint({_count_ancestors_sql(_B)}), 32) + p))"
    level = f"shiftleft(bigint({_count_ancestors_sql(_B)} - step.m), 32)"
    ancestor = _let_sql(
        "level",
        level,
        f"get(keys, {_count_at_most_sql('keys', 'level + p')} - 1) - level",
    )
    return _with_end_positions_sql(
        _B, _let_sql("keys", keys, _pick_positions_sql(ancestor))
    )


OPERATIONS = {
    "elements": "filter(elements, element -> step.name IS NULL OR element.tag = step.name).pos",
    "union": f"sort_array(array_union({_A}, {_B}))",
    "except": f"array_except({_A}, {_B})",
    # Filters: the nodes in a that satisfy a predicate. Match operations treat `text` as a regular expression.
    "class": f"filter({_A}, p -> array_contains({_CURRENT_ELEMENT}.classes, step.name))",
    "attribute matches": f"filter({_A}, p -> regexp_instr({_CURRENT_ELEMENT}.attrs[step.name], step.text) > 0)",
    "text matches": f"filter({_A}, p -> regexp_instr({_TEXT}, step.text) > 0)",
    "words match": f"filter({_A}, p -> regexp_instr({_NORMALIZED_TEXT}, step.text) > 0)",
    "text contains": _contains_text_sql(),
    "own text matches": _own_text_match_sql(),
    "empty": f"filter({_A}, p -> {_CURRENT_ELEMENT}.n_descendants + {_CURRENT_ELEMENT}.n_pieces = 0)",
    "first child": f"filter({_A}, p -> {_PARENT} = p - 1)",
    "nth": _nth_sibling_filter_sql(1),
    "nth from last": _nth_sibling_filter_sql(-1),
    # Axes: the nodes in b on the given axis of any node in a.
    "self": f"array_intersect({_B}, {_A})",
    "child": f"filter({_B}, p -> {_any_between_sql(_A, _PARENT, _PARENT)})",
    "parent": f"array_intersect({_B}, transform({_A}, p -> {_PARENT}))",
    "descendant": _with_end_positions_sql(
        _A, f"filter({_B}, p -> {_count_ancestors_sql(_A)} > 0)"
    ),
    "ancestor": f"filter({_B}, p -> {_any_between_sql(_A, 'p + 1', _LAST)})",
    "next-sibling": f"array_intersect({_B}, transform({_A}, p -> {_NEXT_SIBLING}))",
    "following-sibling": _has_sibling_between_sql("0", "p - 1"),
    "preceding-sibling": _has_sibling_between_sql("p + 1", _GREATEST_POSITION),
    "following": _let_sql(
        "ended",
        f"array_min(transform({_A}, p -> {_LAST}))",
        f"filter({_B}, p -> p > ended)",
    ),
    "preceding": f"filter({_B}, p -> {_LAST} < try_element_at({_A}, -1))",
    # Positional lookups: for each node in a, the m-th node in b on its axis, or -1.
    "pick descendant": _pick_positions_sql(
        f"get({_B}, {_count_at_most_sql(_B, 'p')} + step.m - 1)", "p", _LAST
    ),
    "pick following": _pick_positions_sql(
        f"get({_B}, {_count_at_most_sql(_B, _LAST)} + step.m - 1)"
    ),
    "pick following-sibling": _pick_sibling_sql(
        f"{_count_at_most_sql('keys', f'{_FAMILY} + p')} + step.m - 1"
    ),
    "pick preceding-sibling": _pick_sibling_sql(
        f"{_count_at_most_sql('keys', f'{_FAMILY} + p - 1')} - step.m"
    ),
    "pick ancestor": _pick_ancestor_sql(),
    # The nodes in a whose lookup result, listed in b, is in the node set with ID n.
    "picking": f"filter({_A}, (p, place) -> {_any_between_sql('sets[step.n]', f'{_B}[place]', f'{_B}[place]')})",
}


def node_sets_sql(steps: str) -> str:
    """Build SQL that evaluates `steps` on the row's `elements` and `pieces`, returning the array of all node sets."""
    cases = " ".join(
        f"WHEN step.op = '{op}' THEN {op_expr}" for op, op_expr in OPERATIONS.items()
    )
    step_expr = (
        f"CASE WHEN size({_A}) = 0 AND step.op != 'union' THEN array() {cases} END"
    )
    initial_sets = f"CAST(array(array({DOCUMENT})) AS ARRAY<ARRAY<INT>>)"
    return f"aggregate({steps}, {initial_sets}, (sets, step) -> array_append(sets, {step_expr}))"


def matches_sql(nodes: str) -> str:
    """Build SQL that returns a `MATCH_COLUMNS` struct for each element in a node set."""
    fields = (
        f"'pos', p, 'match_no', place + 1, 'tag', {_CURRENT_ELEMENT}.tag, 'element_text', {_STRIPPED_TEXT}, "
        f"'href', {_CURRENT_ELEMENT}.attrs['href'], 'attrs', {_CURRENT_ELEMENT}.attrs"
    )
    return f"transform(array_remove({nodes}, {DOCUMENT}), (p, place) -> named_struct({fields}))"


def value_sql(position: str, attribute: str | None) -> str:
    """Build SQL for an element's `attribute`, or its stripped text if none is given. Position -1 yields null."""
    value = f"{_CURRENT_ELEMENT}.attrs['{attribute}']" if attribute else _STRIPPED_TEXT
    return _let_sql("p", position, f"if(p < 0, NULL, {value})")
