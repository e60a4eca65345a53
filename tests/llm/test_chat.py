"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from callsift.llm import chat, queries
from callsift.llm.corpus import SCHEMAS
from tests.llm import brute

EVENT_SCHEMA = "conv_id LONG, turn LONG, message_id LONG, seq LONG, kind STRING, role STRING, text STRING"


def collect_conversations(formatted_df):
    columns = {
        "turns": chat.parse_turns("formatted"),
        "loss": chat.extract_masked_text("formatted", "loss_spans"),
    }
    return {row.conv_id: row for row in formatted_df.withColumns(columns).collect()}


def test_merges_deltas_edits_regenerations_and_deletions_into_final_messages(spark):
    history = [
        (0, "message", "user", "Helo"),
        (1, "delta", "assistant", "Wrong "),
        (1, "delta", None, "answer"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi"),
        (1, "delta", None, "!"),
        (1, "delta", None, "!"),
        (1, "rating", None, "ignored"),
        (2, "message", "user", "Withdrawn"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
        (3, "delete", "user", None),
        (3, "edit", None, "Back"),
    ]
    events = [(1, turn, 0, seq, *rest) for seq, (turn, *rest) in enumerate(history)] * 2
    events.append((2, 0, 0, 0, "delete", None, None))
    random.Random(8).shuffle(events)
    events_df = spark.createDataFrame(events, EVENT_SCHEMA).withColumns(
        {"part": F.lit("mine"), "formatted": F.lit(1)}
    )
    [row] = chat.format_conversations(events_df).collect()
    assert (
        row.formatted
        == "### user: Hello</turn>\n### assistant: Hi!!</turn>\n### user: Back</turn>\n"
    )
    assert (row.conv_id, row.n_turns, row.loss_spans) == (1, 3, [(38, 4)])
    assert chat.format_conversations(events_df.limit(0)).collect() == []


def test_formatting_round_trips_arbitrary_text(spark):
    rng = random.Random(9)
    parts = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "</turn",
        ">",
        "\n",
        ": ",
        ":",
        "b",
        "h",
        "e",
        "c",
        "é😀",
        "assistant",
        "\0",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    def make_message(conv_id):
        turn = rng.choice([None, rng.randrange(-9, 40)])
        role = rng.choice(
            ["user", "assistant", "assistant", None, make_adversarial_text()]
        )
        return (
            conv_id,
            turn,
            role,
            rng.choice([None, make_adversarial_text(), make_adversarial_text()]),
        )

    rows = [
        make_message(rng.choice([None, 1, rng.randrange(200)])) for _ in range(2000)
    ]
    rows += rows[:50] + [(1, 5, "assistant", "long ### " * 100_000)]
    events_df = chat.messages_to_events(
        spark.createDataFrame(rows, SCHEMAS["conversations"])
    )
    actual = collect_conversations(
        chat.format_conversations(events_df, turns_per_part=4)
    )
    assert actual.keys() == {row[0] for row in rows}
    for conv_id, row in actual.items():
        expected = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        assert row.turns == [message[2:] for message in expected]
        assert row.loss == "".join(
            text for *_, role, text in expected if role == "assistant"
        )
        assert (
            row.n_turns
            == row.formatted.count("###")
            == row.formatted.count("</turn>")
            == len(expected)
        )


def test_digests_match_reference_on_random_events(spark):
    rng = random.Random(10)
    kinds = ["message", "edit", "regenerate", "delete", *["delta"] * 5]
    roles = ["user", "assistant", None]
    events = [
        (
            rng.randrange(60),
            rng.choice([-1, 0, 1, 2, 300]),
            0,
            seq,
            *map(rng.choice, (kinds, roles)),
        )
        + (rng.choice(["", "é", "### ", "</turn>\n", f"w{seq} "]),)
        for seq in range(1200)
    ]
    events += rng.sample(events, 100)
    expected = {}
    for conv_id, turns in brute.merge_message_events(events).items():
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == "assistant")
        expected[conv_id] = (
            len(turns),
            sha256(lines.encode()).hexdigest(),
            len(loss),
            sha256(loss.encode()).hexdigest(),
        )
    actual = queries.compute_chat_digests(
        spark.createDataFrame(events, EVENT_SCHEMA)
    ).collect()
    assert {row.conv_id: row[1:5] for row in actual} == expected


def test_short_conversation_text_is_shuffled_once(spark, small_dir):
    plan = (
        queries.formatted_conversations(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    main_branch = plan.partition("FullOuter")[2].partition("FileScan")[0]
    assert main_branch.count("Exchange") == 1
    assert "<=> 0" in main_branch.partition("Exchange")[2]
