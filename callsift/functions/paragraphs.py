"""Build summaries from a page's paragraphs using array aggregations to avoid a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct

SUMMARY_LENGTH = 500


def summarize_within_budget(
    paragraphs: Column,
    get_text: Callable[[Column], Column],
    max_chars: int = SUMMARY_LENGTH,
    drop: Callable[[Column], Column] = lambda text: F.lit(False),
    is_label: Callable[[Column], Column] = lambda text: F.lit(False),
) -> Column:
    """Join with spaces the leading paragraphs whose lengths total at most `max_chars`, or return null if none qualify.

    The summary stops at the first paragraph that exceeds the limit, and later paragraph texts are never evaluated.
    Texts matching `drop` are skipped. Labels are also skipped, unless they are last or directly follow a skipped label.
    """

    def summarize(items: Column) -> Column:
        def update_state(state: Column, text: Column) -> Column:
            skipped_state = state.withField("left", state["left"] - 1)
            total_chars = state["used"] + F.length(text)
            appended_state = make_struct(
                summary=F.when(
                    total_chars <= max_chars, F.concat_ws(" ", state["summary"], text)
                ).otherwise(state["summary"]),
                used=total_chars,
                left=state["left"] - 1,
                after_label=F.lit(False),
            )
            should_skip_label = (
                ~state["after_label"] & (state["left"] > 1) & is_label(text)
            )
            return (
                F.when(drop(text), skipped_state)
                .when(
                    should_skip_label,
                    skipped_state.withField("after_label", F.lit(True)),
                )
                .otherwise(appended_state)
            )

        def merge_paragraph(state: Column, paragraph: Column) -> Column:
            return F.when(state["used"] > max_chars, state).otherwise(
                let(get_text(paragraph), lambda text: update_state(state, text))
            )

        initial_state = make_struct(
            summary=F.lit(None).cast("string"),
            used=F.lit(0),
            left=F.size(items),
            after_label=F.lit(False),
        )
        return F.aggregate(
            items, initial_state, merge_paragraph, lambda state: state["summary"]
        )

    return let(paragraphs, summarize)


def join_first_paragraphs(
    paragraphs: Column,
    get_text: Callable[[Column], Column],
    count: int,
    drop: Callable[[Column], Column],
) -> Column:
    """Join with spaces the first `count` paragraph texts that do not match `drop`, or return null if there are none."""

    def merge_paragraph(acc: Column, paragraph: Column) -> Column:
        filtered_texts = F.filter(
            F.array(get_text(paragraph)), lambda text: ~drop(text)
        )
        return F.when(F.size(acc) < count, F.concat(acc, filtered_texts)).otherwise(acc)

    return F.aggregate(
        paragraphs,
        F.array().cast("array<string>"),
        merge_paragraph,
        lambda acc: F.when(F.size(acc) > 0, F.array_join(acc, " ")),
    )


def coalesce_summaries(**candidates: Column) -> Column:
    """Return a struct with the first non-null candidate as `summary` and its name as `origin` ('none' if all are null)."""

    def tag_with_origin(origin: str, candidate: Column) -> Column:
        return let(
            candidate,
            lambda text: F.when(
                text.isNotNull(), make_struct(summary=text, origin=F.lit(origin))
            ),
        )

    fallback = make_struct(summary=F.lit(None).cast("string"), origin=F.lit("none"))
    return F.coalesce(
        *(
            tag_with_origin(origin, candidate)
            for origin, candidate in candidates.items()
        ),
        fallback
    )
