"""Streaming jobs that announce calls as their pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.links import prepend_base_url
from callsift.layouts import board, portal
from callsift.operators.keywords import match_titles
from callsift.operators.pages import is_ok, extract_from_captures, with_base_url
from callsift.operators.parse import unnest
from callsift.sources.tables import read_table
from callsift.streaming.job import AppendOnlyJob, deduplicate_stream


class NewCalls(AppendOnlyJob):
    """Emit each journal call exactly once. Seen links are kept in Spark's state store, so they survive restarts."""

    name = "new-calls"
    schema = "link STRING, title STRING, capture_id BIGINT, url STRING"

    def rows(self, captures: DataFrame) -> DataFrame:
        pages = extract_from_captures(
            captures, portal.update_cards, "capture_id", "site_id", "url"
        )
        calls = unnest(pages, "update_cards", "card_pos").where(
            portal.is_call(F.col("title")) & F.isnotnull("href")
        )
        calls = with_base_url(calls, read_table(self.spark, self.data_dir, "sites"))
        return deduplicate_stream(
            calls.select(
                prepend_base_url("base", "href").alias("link"),
                "title",
                "capture_id",
                "url",
            ),
            "link",
        )


class BoardMatches(AppendOnlyJob):
    """Match the posts of every successful board capture against the saved keyword filters."""

    name = "board-matches"
    schema = "capture_id BIGINT, card_pos INT, set_id BIGINT, title STRING, link STRING, deadline STRING"

    def rows(self, captures: DataFrame) -> DataFrame:
        boards = extract_from_captures(
            captures.where(is_ok()), board.board_posts, "capture_id"
        ).dropDuplicates(["capture_id"])
        posts = unnest(boards, "board_posts", "card_pos").select(
            "capture_id", "card_pos", "title", "link", "deadline"
        )
        return match_titles(
            posts, read_table(self.spark, self.data_dir, "keyword_sets")
        ).drop("first_term")


def stream_new_calls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archive as a stream and emit each journal call exactly once."""
    return NewCalls.replay(spark, data_dir, output)


def stream_board_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archive as a stream and match board posts against the keyword filters."""
    return BoardMatches.replay(spark, data_dir, output)
