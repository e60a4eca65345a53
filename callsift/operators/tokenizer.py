"""Tokenize HTML into elements and text nodes. This is the only step that runs in Python, on Arrow batches inside tasks.

Matching end tags to start tags requires a stack, which no Spark function provides. Parsing is simple and lenient: tags
are never implied, so an unclosed <p> contains the following ones; an end tag closes the nearest open element with the
same name and is ignored if there is none; scripts, styles and comments contribute neither markup nor text; a tag
truncated by the end of the input is treated as text.

All pages in a batch are processed together, using vectorized operations over their bytes. A token is a tag, a comment
or the end of a page. Python loops only visit each distinct tag once, plus the few tokens that the vectorized steps
cannot resolve.
"""

import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Elements that never have content, in current and legacy HTML.
VOID_TAGS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input isindex keygen link menuitem meta "
    "nextid param source spacer track wbr".split()
)
RAW_TEXT_TAGS = ("script", "style")
VERBATIM_TAGS = ("pre", "textarea")
ASCII_WHITESPACE = " \t\n\f\r"

# Intermediate arrays use several times as much memory as the HTML, so large batches are processed in chunks.
PORTION_BYTES = 4 << 20

# Each entry selects elements by tag, and by either a class or an attribute (name, value) pair. None is a wildcard.
ElementFilter = frozenset[tuple[str | None, str | tuple[str, str | None] | None]]

_OPEN, _LEAF, _CLOSE, _COMMENT, _PAGE_END = range(5)

_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)[^>=]*+)*+"""
_RAW_TEXT = "|".join(
    rf"(?i:{tag}(?=[\s/>]){_TAG_BODY}(?<!/)>.*?(?:</{tag}\s*>|\Z))"
    for tag in RAW_TEXT_TAGS
)
_MARKUP = re.compile(
    rf"(?s)<(?:/[^>]*+>|{_RAW_TEXT}|[a-zA-Z]{_TAG_BODY}>|!--.*?(?:-->|\Z)|[!?][^>]*+>?)".encode()
)
_COMPLETE_MARKUP = (
    r"""(?s)^<(?:/?[a-zA-Z][^"'=]*(?:="[^"]*"[^"'=]*)*|!--.*--|![a-zA-Z].*)>$"""
)
_IS_MARKUP_START = np.array(
    [bool(re.match("[a-zA-Z/!?]", chr(byte))) for byte in range(256)]
)
_TAG_NAME = re.compile(r"(?a)<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(
    r"""(?a)[\s/]*([^\s/>][^\s/=>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_SELF_CLOSING = re.compile(r"(?a)[\s/]*/>")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{4000,}")
_TOKEN_INFO_TYPE = pa.struct(
    {
        "kind": pa.int8(),
        "is_wanted": pa.bool_(),
        "tag": pa.string(),
        "classes": pa.list_(pa.string()),
        "attrs": pa.map_(pa.string(), pa.string()),
    }
)


def tokenize(
    batches: Iterable[pa.RecordBatch], wanted: ElementFilter, all_text: bool
) -> Iterator[pa.RecordBatch]:
    """Replace the `html` column with `elements` and `pieces` (text nodes). Null HTML is treated as an empty page."""
    for batch in batches:
        sizes = pc.binary_length(batch["html"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // PORTION_BYTES, prepend=-1)
        ).tolist()
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], batch.num_rows]):
            chunk = batch[start:stop]
            elements, text_nodes = _parse_batch(chunk["html"], wanted, all_text)
            yield chunk.drop_columns("html").append_column(
                "elements", elements
            ).append_column("pieces", text_nodes)


def _parse_batch(
    html: pa.Array, wanted: ElementFilter, all_text: bool
) -> tuple[pa.Array, pa.Array]:
    pages = pa.concat_arrays([html.cast(pa.binary()).fill_null(b"")])
    page_ends = np.cumsum(pc.binary_length(pages).to_numpy())
    data = pages.buffers()[2][: page_ends[-1]].to_pybytes()
    token_starts, token_ends = _find_tokens(data, page_ends)
    tokens = _slice_strings(data, token_starts, token_ends).dictionary_encode()
    text_starts = np.append(0, token_ends[:-1])

    wanted_tags = {tag for tag, _ in wanted}
    token_info = pa.array(
        [
            _parse_markup_token(markup, wanted, wanted_tags)
            for markup in tokens.dictionary.to_pylist()
        ],
        _TOKEN_INFO_TYPE,
    )
    codes = tokens.indices.to_numpy()

    def expand_to_tokens(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)[codes]

    kinds = expand_to_tokens(token_info.field("kind"))
    is_wanted = expand_to_tokens(token_info.field("is_wanted"))
    closing_tokens = _find_closing_tokens(
        kinds, expand_to_tokens(token_info.field("tag").dictionary_encode().indices)
    )
    depths = _count_enclosing(is_wanted, closing_tokens)
    in_verbatim = (
        _count_enclosing(
            expand_to_tokens(
                pc.is_in(token_info.field("tag"), pa.array(VERBATIM_TAGS))
            ),
            closing_tokens,
        )
        > 0
    )
    has_text = (text_starts < token_starts) & (all_text | (depths > 0))
    text_nodes = _normalize_text_nodes(
        _slice_strings(data, text_starts[has_text], token_starts[has_text]),
        in_verbatim[has_text],
    )

    element_cumsum = np.cumsum(is_wanted)
    text_cumsum = np.cumsum(has_text)
    page_end_tokens = np.flatnonzero(kinds == _PAGE_END)
    start_tokens = np.flatnonzero(is_wanted)
    element_offsets = np.append(0, element_cumsum[page_end_tokens])
    text_offsets = np.append(0, text_cumsum[page_end_tokens])
    page_indices = np.searchsorted(page_end_tokens, start_tokens)
    positions = element_cumsum[start_tokens] - element_offsets[page_indices]
    int_fields = {
        "pos": positions,
        "parent_pos": np.where(
            depths[start_tokens] > 0, positions[_find_parents(depths[start_tokens])], 0
        ),
        "depth": depths[start_tokens] + 1,
        "n_descendants": element_cumsum[closing_tokens[start_tokens]]
        - element_cumsum[start_tokens],
        "first_piece": text_cumsum[start_tokens] - text_offsets[page_indices] + 1,
        "n_pieces": text_cumsum[closing_tokens[start_tokens]]
        - text_cumsum[start_tokens],
    }
    fields = {
        name: pa.array(values.astype(np.int32)) for name, values in int_fields.items()
    }
    fields |= {
        name: token_info.field(name).take(codes[start_tokens])
        for name in ("tag", "classes", "attrs")
    }
    return (
        pa.ListArray.from_arrays(
            element_offsets,
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        ),
        pa.ListArray.from_arrays(text_offsets, text_nodes),
    )


def _find_tokens(data: bytes, page_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of all tokens. Most span from '<' to the next '>'; the rest are matched individually."""
    chars = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(chars[:-1] == ord("<"))
    starts = starts[_IS_MARKUP_START[chars[starts + 1]]]
    closing_brackets = np.append(np.flatnonzero(chars == ord(">")), len(data))
    limits = page_ends[np.searchsorted(page_ends, starts, "right")]
    ends = np.minimum(
        closing_brackets[np.searchsorted(closing_brackets, starts)] + 1, limits
    )
    is_first = np.diff(ends, prepend=-1) > 0
    starts = starts[is_first]
    ends = ends[is_first]
    limits = limits[is_first]

    candidates = _slice_strings(data, starts, ends).dictionary_encode()
    is_ambiguous = pc.or_(
        pc.invert(pc.match_substring_regex(candidates.dictionary, _COMPLETE_MARKUP)),
        pc.match_substring_regex(
            candidates.dictionary, f"(?i)^<(?:{'|'.join(RAW_TEXT_TAGS)})"
        ),
    )
    ambiguous = np.flatnonzero(is_ambiguous.take(candidates.indices))
    is_markup = np.ones(len(starts), bool)
    scan_pos = 0
    for token, start, limit in zip(
        ambiguous.tolist(), starts[ambiguous].tolist(), limits[ambiguous].tolist()
    ):
        if start >= scan_pos:
            match = _MARKUP.match(data, start, limit)
            ends[token] = scan_pos = match.end() if match else limit
            is_markup[token] = match is not None
    is_markup[1:] &= starts[1:] >= np.maximum.accumulate(ends)[:-1]
    starts, ends = starts[is_markup], ends[is_markup]

    insert_indices = np.searchsorted(starts, page_ends)
    return np.insert(starts, insert_indices, page_ends), np.insert(
        ends, insert_indices, page_ends
    )


def _slice_strings(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the strings at the given byte ranges, which must be in ascending order."""
    offsets = np.zeros(2 * len(starts) + 1, np.int32)
    offsets[1::2], offsets[2::2] = starts, ends
    with_gaps = pa.StringArray.from_buffers(
        2 * len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


def _parse_markup_token(
    markup: str, wanted: ElementFilter, wanted_tags: set[str | None]
) -> tuple:
    tag_match = _TAG_NAME.match(markup)
    if tag_match is None:
        return _COMMENT if markup else _PAGE_END, False, "", None, None
    tag = tag_match[2].lower()
    pos = tag_match.end()
    attrs = {}
    if tag_match[1]:
        return _CLOSE, False, tag, None, None
    kind = _LEAF if tag in VOID_TAGS or tag in RAW_TEXT_TAGS else _OPEN
    if tag not in wanted_tags and None not in wanted_tags and not markup.endswith("/>"):
        return kind, False, tag, None, None
    while markup[pos] != ">" and (attr_match := _ATTRIBUTE.match(markup, pos)):
        attrs[attr_match[1].lower()] = _decode_char_refs(
            attr_match[2] or attr_match[3] or attr_match[4] or ""
        )
        pos = attr_match.end()
    if markup[pos] != ">" and _SELF_CLOSING.match(markup, pos):
        kind = _LEAF
    classes = attrs["class"].split() if "class" in attrs else None
    for qualifier in (
        None,
        *(classes or ()),
        *attrs.items(),
        *[(name, None) for name in attrs],
    ):
        if (tag, qualifier) in wanted or (None, qualifier) in wanted:
            return kind, True, tag, classes, list(attrs.items())
    return kind, False, tag, None, None


def _find_closing_tokens(kinds: np.ndarray, tag_ids: np.ndarray) -> np.ndarray:
    """Return the index of the token that closes each start tag. All other tokens map to their own index."""
    closing_tokens = np.arange(len(kinds))
    pending = np.flatnonzero((kinds != _LEAF) & (kinds != _COMMENT))
    # Adjacent matching start and end tags always form a pair. Remove them in bulk until a pass finds too few to pay off.
    while True:
        left, right = pending[:-1], pending[1:]
        pairs = np.flatnonzero(
            (kinds[left] == _OPEN)
            & (kinds[right] == _CLOSE)
            & (tag_ids[left] == tag_ids[right])
        )
        if len(pairs) * 50 <= len(pending):
            break
        closing_tokens[left[pairs]] = right[pairs]
        pending = np.delete(pending, np.append(pairs, pairs + 1))

    stack, n_open = [], [0] * (tag_ids.max() + 1)
    for token, kind, tag_id in zip(
        pending.tolist(), kinds[pending].tolist(), tag_ids[pending].tolist()
    ):
        if kind == _OPEN:
            stack.append((token, tag_id))
            n_open[tag_id] += 1
        elif n_open[tag_id] or kind == _PAGE_END:
            closed_tag_id = None
            while stack and closed_tag_id != tag_id:
                start, closed_tag_id = stack.pop()
                closing_tokens[start] = token
                n_open[closed_tag_id] -= 1
    return closing_tokens


def _count_enclosing(mask: np.ndarray, closing_tokens: np.ndarray) -> np.ndarray:
    """Count the elements selected by `mask` that are open immediately before each token."""
    depth_delta = mask - np.bincount(
        closing_tokens[mask], minlength=len(closing_tokens)
    )
    return np.cumsum(depth_delta) - depth_delta


def _find_parents(depths: np.ndarray) -> np.ndarray:
    """Return the index of each nested element's parent: the nearest preceding element one level up."""
    keys = depths * len(depths) + np.arange(len(depths))
    sorted_keys = np.sort(keys)
    return sorted_keys[np.searchsorted(sorted_keys, keys - len(depths)) - 1] % max(
        len(depths), 1
    )


def _decode_char_refs(text: str) -> str:
    """Decode character references. Numbers too long for Python to parse are invalid, like out-of-range code points."""
    return unescape(_OVERLONG_CHAR_REF.sub("&#0", text)) if "&" in text else text


def _normalize_text_nodes(text_nodes: pa.Array, is_verbatim: np.ndarray) -> pa.Array:
    """Decode character references and collapse each whitespace-only node to one character unless it is verbatim."""
    is_escaped = pc.match_substring_regex(text_nodes, "&")
    escaped = text_nodes.filter(is_escaped).dictionary_encode()
    decoded = pa.array(
        [_decode_char_refs(text) for text in escaped.dictionary.to_pylist()],
        pa.string(),
    )
    text_nodes = pc.replace_with_mask(
        text_nodes, is_escaped, decoded.take(escaped.indices)
    )
    is_collapsible = pa.array(
        (pc.binary_length(pc.ascii_ltrim(text_nodes, ASCII_WHITESPACE)).to_numpy() == 0)
        & ~is_verbatim
    )
    collapsed = pc.if_else(
        pc.match_substring(text_nodes.filter(is_collapsible), "\n"), "\n", " "
    )
    return pc.replace_with_mask(text_nodes, is_collapsible, collapsed)
