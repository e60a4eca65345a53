"""Command-line interface with one subcommand per job. Options map to the job's keyword arguments."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from callsift.models import (
    calls,
    deadline_questions,
    extensions,
    free_deadlines,
    kinds,
    page_changes,
    topics,
)
from callsift.plans import (
    archive,
    cards,
    crawl,
    deadlines,
    discovery,
    duplicates,
    elements,
    estimates,
    frontier,
    history,
    keywords,
    link_graph,
    profiles,
    retention,
    rule_repair,
    sheets,
    watchlists,
    workbook_import,
)
from callsift.plans.harvest import (
    backfill,
    diagnostics,
    from_buckets,
    refresh,
    reports,
    resume,
    run,
    target_files,
)
from callsift.session import build_session
from callsift.sources.sinks import write_table
from callsift.streaming import alarms, announcements, listings, monitoring, reminders
from callsift.workspace import resolve_output_folder

STREAMS = {
    stream.name: stream
    for stream in (
        announcements.NewCalls,
        announcements.BoardMatches,
        listings.CurrentListings,
        listings.DeadlineChanges,
        listings.CardDetails,
        monitoring.FetchHealth,
        monitoring.CrawlSessions,
        alarms.SiteAlarms,
        reminders.ClosingReminders,
    )
}
OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    Fraction: Fraction,
    date: date.fromisoformat,
}


def follow(
    spark: SparkSession,
    data_dir: str,
    stream: str,
    inbox: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job until all capture files in `inbox` are processed, or until stopped if `every` is set."""
    if stream not in STREAMS:
        raise ValueError(f"Unknown stream {stream!r}; choose one of {list(STREAMS)}")
    job = STREAMS[stream](spark, data_dir, resolve_output_folder(spark, output, stream))
    job.start(inbox, every).awaitTermination()
    return job.result()


COMMANDS = (
    reports.search_report,
    reports.watchlist_report,
    reports.catalog_report,
    reports.board_report,
    reports.library_report,
    reports.homepage_report,
    run.all_calls,
    run.custom_harvest,
    run.harvest_issues,
    run.report_csv_export,
    target_files.target_report_files,
    target_files.report_workbooks,
    from_buckets.stored_page_harvest,
    from_buckets.page_bucket_refresh,
    resume.harvest_resume,
    backfill.search_report_backfill,
    refresh.incremental_catalog_refresh,
    diagnostics.target_outcomes,
    diagnostics.search_paging,
    diagnostics.search_journals,
    diagnostics.field_completeness,
    diagnostics.watchlist_coverage,
    archive.capture_ingest,
    archive.page_store_upsert,
    retention.archive_retention,
    history.page_versions,
    history.deadline_history,
    history.call_lifetimes,
    watchlists.watchlist_urls,
    watchlists.watchlist_audit,
    watchlists.watchlist_cleanup,
    watchlists.watchlist_suggestions,
    watchlists.journal_directory,
    workbook_import.import_workbooks,
    sheets.sheet_import,
    sheets.call_registry,
    sheets.call_registry_merge,
    sheets.sheet_changes,
    cards.update_cards,
    cards.detail_deadlines,
    cards.portal_summaries,
    cards.catalog_summaries,
    cards.card_quarantine,
    cards.link_repairs,
    elements.page_elements,
    elements.selector_matches,
    elements.selector_records,
    elements.paragraph_texts,
    elements.page_links,
    elements.web_page_fields,
    elements.page_sql,
    discovery.card_discovery,
    discovery.card_selectors,
    profiles.profile_extract,
    profiles.selector_drift,
    rule_repair.selector_repair,
    free_deadlines.free_text_deadlines,
    free_deadlines.deadline_reader_quality,
    free_deadlines.call_due_dates,
    deadline_questions.deadline_questions,
    deadlines.deadline_dates,
    deadlines.open_calls,
    deadlines.deadline_calendar,
    deadlines.deadline_crosscheck,
    keywords.keyword_matches,
    keywords.keyword_digest,
    keywords.call_search,
    keywords.frequent_title_terms,
    crawl.live_crawl,
    frontier.fetch_frontier,
    link_graph.redirect_chains,
    link_graph.crawl_depths,
    link_graph.journal_rank,
    duplicates.call_groups,
    duplicates.similar_calls,
    estimates.approx_link_counts,
    estimates.approx_fetch_times,
    estimates.seen_link_screen,
    follow,
    announcements.stream_new_calls,
    announcements.stream_board_matches,
    listings.stream_current_listings,
    listings.stream_deadline_changes,
    listings.stream_card_details,
    monitoring.stream_fetch_health,
    monitoring.stream_crawl_sessions,
    alarms.stream_site_alarms,
    reminders.stream_closing_reminders,
    calls.call_classifier,
    kinds.call_kind_model,
    topics.call_topics,
    extensions.extension_forecast,
    page_changes.page_change_forecast,
)


def _add_cli_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option_type = parameter.annotation
    flag = f"--{parameter.name.replace('_', '-')}"
    option_type = (
        get_args(option_type)[0]
        if get_origin(option_type) is UnionType
        else option_type
    )
    is_sequence = get_origin(option_type) is Sequence
    option_type = get_args(option_type)[0] if is_sequence else option_type
    is_required = parameter.default is parameter.empty
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif option_type in OPTION_PARSERS:
        hint = (
            None
            if is_required or parameter.default is None
            else f"default: {parameter.default}"
        )
        parser.add_argument(
            flag,
            type=OPTION_PARSERS[option_type],
            nargs="+" if is_sequence else None,
            required=is_required,
            help=hint,
        )


def build_parser(commands: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="callsift", description="Run a job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in commands:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=docstring.partition("\n")[0],
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_cli_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the returned rows as a Parquet table",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            help="how many returned rows to print (default: 20)",
        )
        subparser.set_defaults(job=job, save=None, show=20)
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = COMMANDS
) -> None:
    options = vars(build_parser(commands).parse_args(argv))
    job, save_path, rows_to_show = (
        options.pop(name) for name in ("job", "save", "show")
    )
    result_df = job(build_session(), **options)
    if save_path:
        result_df = write_table(result_df, save_path)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=False, vertical=True)
