from datetime import date

import pytest

from callsift import cli
from tests import awkward
from tests.support import read_parquet_rows, write_rows


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_options_are_derived_from_job_signature():
    parser = cli.build_parser()
    args = parser.parse_args(
        "search_report_backfill tables --dates 2025-01-01 2025-02-01".split()
    )
    assert args.dates == [date(2025, 1, 1), date(2025, 2, 1)] and not hasattr(
        args, "output"
    )
    assert parser.parse_args("target_outcomes tables --strict".split()).strict is True
    assert "all_calls" in parser.format_help()


def test_job_writes_and_prints_rows(awkward_dir, tmp_path, capsys):
    cli.main(
        ["all_calls", awkward_dir, "--output", str(tmp_path), "--jobs", "homepage"]
    )
    assert len(read_parquet_rows(tmp_path / "calls/job=homepage")) == 4
    assert "Iota" in capsys.readouterr().out


def test_follow_streams_from_inbox_directory(awkward_dir, tmp_path):
    write_rows(
        tmp_path / "inbox" / "1.parquet",
        "captures",
        awkward.build_edge_case_tables().rows["captures"],
    )
    path_args = [f"--{name}={tmp_path / name}" for name in ("inbox", "output", "save")]
    cli.main(
        [
            "follow",
            awkward_dir,
            "--stream",
            "current-listings",
            "--show",
            "0",
            *path_args,
        ]
    )
    assert "Theta" in {row["title"] for row in read_parquet_rows(tmp_path / "save")}
