"""Detect cards on listing pages from markup structure alone; href is the only attribute used.

A block's shape is a hash of the tags and depths of its leading elements, up to its first link. It is unaffected by
optional fields after that point, or by subsequent cards nested inside an unclosed one. Shapes that repeat next to each
other on a site's pages are that site's templates, so they are recognized even on a page with a single card.

Each window partition covers at most one page. The only site-level aggregates are counts per shape.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.arrays import count_at_most, let, make_struct
from callsift.functions.nodes import HYPERLINK, Node, Page, Selector
from callsift.functions.text import is_blank
from callsift.operators.parse import extractor
from callsift.operators.skew import skew_join
from callsift.workspace import materialize

SHAPE_ELEMENTS = 6
# Minimum share of a template's entries (blocks with a link and other text) that must be adjacent to the same shape.
MIN_REPEATED_SHARE = 0.3

NAV_SELECTOR = Selector("nav")
# Inline formatting tags, and container tags for pages and lists.
NON_CARD_TAGS = (
    *"b em font i small span strong sub sup u".split(),
    *"body dl head html main ol tbody ul".split(),
)


@extractor()
def blocks(page: Page) -> Column:
    """Extract non-leaf elements outside navigation menus. `is_entry` flags those with a link and additional text."""
    piece_positions = F.transform(
        "pieces",
        lambda piece, index: F.when(~is_blank(piece), make_struct(pos=index + 1)),
    )
    nonblank_positions = page.share(
        "filled pieces", lambda: F.array_compact(piece_positions)
    )
    menus = page.share(NAV_SELECTOR, lambda: page.all(NAV_SELECTOR))
    menu_ends = page.share(
        "menu ends",
        lambda: F.sort_array(
            page.each(
                NAV_SELECTOR, lambda menu: make_struct(pos=_last_descendant_pos(menu))
            )
        ),
    )

    def count_nonblank_before(element: Column, offset: Column | int = 0) -> Column:
        return count_at_most(
            nonblank_positions, "pos", element["first_piece"] + offset - 1
        )

    def count_nonblank(element: Column) -> Column:
        return count_nonblank_before(
            element, element["n_pieces"]
        ) - count_nonblank_before(element)

    def is_entry(element: Column, link: Column) -> Column:
        # Exclude prose, which starts with a bare text node or, in a paragraph, with anything other than the link.
        leading_element = F.when(element["tag"] == "p", link).otherwise(
            F.get("elements", element["pos"])
        )
        n_link_pieces = F.when(link["pos"] == element["pos"], 1).otherwise(
            count_nonblank(link)
        )
        starts_with_element = count_nonblank_before(
            leading_element
        ) == count_nonblank_before(element)
        return (
            F.isnotnull(link)
            & (count_nonblank(element) > n_link_pieces)
            & starts_with_element
        )

    def build_block_struct(element: Column, link: Column) -> Column:
        n_shape_descendants = F.least(
            link["pos"] - element["pos"],
            element["n_descendants"],
            F.lit(SHAPE_ELEMENTS - 1),
        )
        prefix = F.slice("elements", element["pos"], n_shape_descendants + 1)
        return make_struct(
            **{
                name: element[name]
                for name in ("pos", "parent_pos", "n_descendants", "tag")
            },
            parent_tag=F.get("elements", element["parent_pos"] - 1)["tag"],
            shape=F.xxhash64(
                prefix["tag"],
                F.transform(prefix["depth"], lambda depth: depth - element["depth"]),
            ),
            is_entry=is_entry(element, link),
        )

    def extract_block(node: Node) -> Column:
        element = node.element
        in_menu = count_at_most(menus, "pos", element["pos"]) > count_at_most(
            menu_ends, "pos", element["pos"] - 1
        )
        is_link = (element["tag"] == "a") & F.isnotnull(node.attr("href"))
        link = F.when(is_link, element).otherwise(node.first(HYPERLINK).element)
        is_block = (
            (element["n_descendants"] > 0)
            & ~element["tag"].isin(*NON_CARD_TAGS)
            & ~in_menu
        )
        return F.when(
            is_block,
            let(link, lambda first_link: build_block_struct(element, first_link)),
        )

    return F.array_compact(page.each(Selector(), extract_block))


def find_cards(blocks_df: DataFrame) -> DataFrame:
    """Return the `url` and `pos` of each card, given rows with `url`, `site_id` and the fields of `blocks`.

    A block is a card if it matches a template or if most of its same-tag siblings do, so a card with a missing link is
    still detected. Inside an unclosed card, blocks before the next card are treated as that card's own content.
    """
    blocks_df = materialize(
        blocks_df.withColumn("template", F.xxhash64("site_id", "parent_tag", "shape"))
    )
    candidates = _flag_template_matches(blocks_df, _find_repeated_templates(blocks_df))
    flagged = _flag_template_matches(
        blocks_df, _drop_wrappers(candidates.where("is_shaped"))
    )
    sibling_window = Window.partitionBy("url", "parent_pos", "tag")
    first_match_pos = F.min(F.when(F.col("is_shaped"), F.col("pos"))).over(
        sibling_window
    )
    with_list_flag = flagged.withColumn(
        "is_listed",
        ~F.equal_null("parent_tag", "tag") | (F.col("pos") >= first_match_pos),
    )
    most_siblings_match = (
        F.avg(F.col("is_shaped").cast("int")).over(sibling_window) > 0.5
    )
    cards = with_list_flag.where("is_listed").withColumn(
        "is_card", F.col("is_shaped") | most_siblings_match
    )
    return cards.where("is_card").select("url", "pos")


def _last_descendant_pos(node: Node) -> Column:
    return node.element["pos"] + node.element["n_descendants"]


def _flag_template_matches(blocks_df: DataFrame, templates: DataFrame) -> DataFrame:
    return skew_join(
        blocks_df, templates.withColumn("is_shaped", F.lit(True)), "template"
    ).fillna({"is_shaped": False})


def _filter_templates_by_share(
    blocks_df: DataFrame, condition: Column, min_share: float
) -> DataFrame:
    shares = (
        blocks_df.withColumn("holds", F.coalesce(condition, F.lit(False)).cast("int"))
        .groupBy("template")
        .avg("holds")
    )
    return shares.where(F.col("avg(holds)") >= min_share).select("template")


def _find_repeated_templates(blocks_df: DataFrame) -> DataFrame:
    """Find templates where the previous or next entry of the same shape is often a sibling, parent or child."""
    shape_window = Window.partitionBy("url", "shape").orderBy("pos")
    pos = F.col("pos")
    parent_pos = F.col("parent_pos")
    adjacent_to_previous = parent_pos.isin(
        F.lag(parent_pos).over(shape_window), F.lag(pos).over(shape_window)
    )
    adjacent_to_next = F.lead(parent_pos).over(shape_window).isin(parent_pos, pos)
    return _filter_templates_by_share(
        blocks_df.where("is_entry"),
        adjacent_to_previous | adjacent_to_next,
        MIN_REPEATED_SHARE,
    )


def _drop_wrappers(matched_blocks: DataFrame) -> DataFrame:
    """Drop wrapper templates, such as a listing's monthly sections, which mostly hold one list of another template."""
    list_size = F.sum(F.col("n_descendants") + 1).over(
        Window.partitionBy("url", "parent_pos", "tag")
    )
    next_block = F.lead(F.struct("pos", "shape", "list_size")).over(
        Window.partitionBy("url").orderBy("pos")
    )
    blocks_df = (
        matched_blocks.repartition("url")
        .withColumn("list_size", list_size)
        .withColumn("following", next_block)
    )
    contains_other_shape = F.expr(
        "following.pos <= pos + n_descendants AND following.shape != shape"
    )
    is_wrapper = contains_other_shape & (
        2 * F.col("following.list_size") > F.col("n_descendants")
    )
    return _filter_templates_by_share(blocks_df, ~is_wrapper.eqNullSafe(True), 0.5)
