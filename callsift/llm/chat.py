"""Convert chat event logs to training text with a loss mask, using only built-in Spark functions.

A log has the columns `conv_id`, `turn` (message position), `message_id` (distinguishes messages within a turn), `seq`
(event sequence number), `kind`, `role` and `text`. Input rows may be in any order. The event kinds are:

- `message`, `edit` and `regenerate`: overwrite the message content with `text`;
- `delta`: append `text` to the message;
- `delete`: remove the message until a later `message`, `edit` or `regenerate` event restores it.
"""

import re
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct

MESSAGE = "message"
EDIT = "edit"
REGENERATE = "regenerate"
DELTA = "delta"
DELETE = "delete"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256

# A turn is serialized as: TURN_START, role, ROLE_END, text, TURN_END, newline.
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"
# Every backslash in escaped text starts one of these escape sequences, so unescaping in reverse order is lossless.
TEXT_ESCAPES = {"\\": "\\b", "###": "\\h", TURN_END: "\\e"}
ROLE_ESCAPES = TEXT_ESCAPES | {":": "\\c"}


def messages_to_events(
    messages: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert final messages (`conv_id`, `turn`, `role`, `text`) to one event per row, preserving duplicates.

    The output is partitioned as `compute_final_messages` requires, which avoids shuffling the text again.
    """
    partition_keys = F.col("conv_id"), _part(turns_per_part)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys, "turn").orderBy("role", "text")
    )
    return messages.repartition(*partition_keys).select(
        "conv_id",
        "turn",
        row_number.cast("long").alias("message_id"),
        F.lit(0).cast("long").alias("seq"),
        F.lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def compute_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay each message's events in order. Return `conv_id`, `part`, `turn`, `role` and `text`.

    The log is partitioned by conversation, with long conversations split into parts of `turns_per_part` turns. Events
    are deduplicated and unknown kinds are ignored. Events are sorted by `seq` (nulls first), with ties broken by kind,
    role and text. The last non-null role is used; a missing role or text defaults to an empty string.
    """
    valid_events = events.where(
        F.col("kind").isin(MESSAGE, EDIT, REGENERATE, DELTA, DELETE)
    )
    part = _part(turns_per_part).alias("part")
    keyed_events = valid_events.select(
        "conv_id",
        part,
        "turn",
        "message_id",
        F.struct("seq", "kind", "role", "text").alias("event"),
    )
    events_by_message = keyed_events.repartition("conv_id", "part").groupBy(
        "conv_id", "part", "turn", "message_id"
    )
    logs = events_by_message.agg(F.sort_array(F.collect_set("event")).alias("log"))
    last_reset_index = F.array_max(
        F.transform("log", lambda event, index: F.when(event["kind"] != DELTA, index))
    )
    current_events = logs.withColumn(
        "current",
        F.slice("log", F.zeroifnull(last_reset_index) + 1, F.array_size("log")),
    )
    return current_events.where(F.col("current")[0]["kind"] != DELETE).select(
        "conv_id",
        "part",
        "turn",
        F.coalesce(
            F.try_element_at(F.array_compact("log.role"), F.lit(-1)), F.lit("")
        ).alias("role"),
        F.array_join("current.text", "").alias("text"),
    )


def format_parts(
    events: DataFrame,
    trained_role: str = TRAINED_ROLE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Like `format_conversations`, but return one row per `part` so that no task holds an entire long conversation."""
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), ROLE_ESCAPES), F.lit(ROLE_END)
    )
    messages = compute_final_messages(events, turns_per_part)
    messages = messages.withColumns(
        {"header": header, "body": _escape(F.col("text"), TEXT_ESCAPES)}
    )
    span = make_struct(
        start=F.octet_length("header").cast("long"),
        length=F.octet_length("body").cast("long"),
    )
    turns = messages.withColumns(
        {
            "n_turns": F.lit(1),
            "formatted": F.concat("header", "body", F.lit(f"{TURN_END}\n")),
            "loss_spans": F.filter(
                F.array(span), lambda _: F.col("role") == trained_role
            ),
        }
    )
    return _concat_pieces_by_group(
        turns, ["conv_id", "part"], [F.asc_nulls_last("turn"), "role", "text"]
    )


def format_conversations(
    events: DataFrame,
    trained_role: str = TRAINED_ROLE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render a log's final messages. Return `conv_id`, `n_turns`, the `formatted` text and its `loss_spans`.

    The spans (0-based `start` and `length`, in UTF-8 bytes) cover only the message text of `trained_role`. Messages
    come from `compute_final_messages` and are sorted by `turn` (nulls last), with ties broken by role and text. Events
    with a null `conv_id` form one conversation. Conversations with no remaining messages are omitted, and extra
    columns are ignored.
    """
    # Most conversations only have part 0, so preserve its partitioning and shuffle only the other parts for the join.
    is_main = F.isnotnull("conv_id") & _part(turns_per_part).eqNullSafe(0)
    main_parts, other_parts = (
        format_parts(events.where(condition), trained_role, turns_per_part)
        for condition in (is_main, ~is_main)
    )
    flagged_parts = other_parts.withColumn(
        "is_before", F.coalesce(F.col("part") < 0, F.lit(False))
    ).repartition("conv_id")
    piece = F.struct("n_turns", "formatted", "loss_spans")
    surrounding_parts = (
        _concat_pieces_by_group(
            flagged_parts, ["conv_id", "is_before"], [F.asc_nulls_last("part")]
        )
        .groupBy("conv_id")
        .agg(
            # A literal zero would be constant-folded out of the join keys, forcing a shuffle of the main parts.
            F.min(F.lit(0).cast("long")).alias("part"),
            F.first(F.when(F.col("is_before"), piece), ignorenulls=True).alias(
                "before"
            ),
            F.first(F.when(~F.col("is_before"), piece), ignorenulls=True).alias(
                "after"
            ),
        )
    )
    conversations = main_parts.select("conv_id", "part", piece.alias("main")).join(
        surrounding_parts, ["conv_id", "part"], "full"
    )
    return conversations.select(
        "conv_id",
        F.inline(
            F.array(
                _concat_pieces([F.col(name) for name in ("before", "main", "after")])
            )
        ),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text back into the original `role` and `text` of each turn."""

    def parse_turn(fields: Column) -> Column:
        role = F.substr(fields[0], F.lit(len(TURN_START) + 1))
        return make_struct(
            role=_unescape(role, ROLE_ESCAPES), text=_unescape(fields[1], TEXT_ESCAPES)
        )

    serialized_turns = F.array_remove(
        F.split(formatted, re.escape(TURN_END) + r"\n"), ""
    )
    return F.transform(
        F.transform(serialized_turns, lambda turn: F.split(turn, ROLE_END, 2)),
        parse_turn,
    )


def extract_masked_text(formatted: str, loss_spans: str) -> Column:
    """Concatenate and unescape all text covered by the loss spans."""

    def extract_spans(text_bytes: Column) -> Column:
        span_texts = F.transform(
            loss_spans,
            lambda span: F.substr(text_bytes, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )
        return _unescape(F.array_join(span_texts, ""), TEXT_ESCAPES)

    return let(F.col(formatted).cast("binary"), extract_spans)


def _part(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part)


def _shift_spans(spans: Column, offset: Column) -> Column:
    return F.transform(
        spans, lambda span: span.withField("start", span["start"] + offset)
    )


def _concat_pieces(pieces: list[Column]) -> Column:
    """Concatenate the non-null pieces, summing their turn counts and offsetting their loss spans."""
    offsets = accumulate(
        (F.zeroifnull(F.octet_length(piece["formatted"])) for piece in pieces),
        initial=F.lit(0),
    )
    spans = F.array(
        *(
            _shift_spans(piece["loss_spans"], offset)
            for piece, offset in zip(pieces, offsets)
        )
    )
    return make_struct(
        n_turns=sum(F.zeroifnull(piece["n_turns"]) for piece in pieces),
        formatted=F.concat_ws("", *(piece["formatted"] for piece in pieces)),
        loss_spans=F.flatten(F.array_compact(spans)),
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    return reduce(
        lambda acc, literal: F.replace(acc, F.lit(literal), F.lit(escapes[literal])),
        escapes,
        text,
    )


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return _escape(
        text, {escaped: literal for literal, escaped in reversed(escapes.items())}
    )


def _concat_pieces_by_group(
    pieces: DataFrame, group_keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Concatenate each group's `formatted` pieces in order and offset their `loss_spans` accordingly."""
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = pieces.withColumn(
        "offset",
        F.zeroifnull(F.sum(F.octet_length("formatted")).over(preceding_window)),
    )
    spans = _shift_spans(F.col("loss_spans"), F.col("offset"))
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "formatted", spans.alias("spans")))
    )
    return (
        with_offsets.groupBy(*group_keys)
        .agg(F.sum("n_turns").alias("n_turns"), sorted_pieces.alias("pieces"))
        .select(
            *group_keys,
            "n_turns",
            F.array_join("pieces.formatted", "").alias("formatted"),
            F.flatten("pieces.spans").alias("loss_spans"),
        )
    )
