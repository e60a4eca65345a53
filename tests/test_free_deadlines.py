from datetime import date

import pytest

from callsift.models.free_deadlines import (
    call_due_dates,
    deadline_reader_quality,
    free_text_deadlines,
)
from callsift.operators.parse import extract
from callsift.plans import page_dates
from tests import awkward
from tests.brute import harvest, pages
from tests.brute.archive import group_by, load
from tests.brute.dom import due
from tests.support import TableBuilder, assert_same_rows, make_timestamp, write_rows

# Synthetic detail pages, all fetched on 10 June 2025, mapped to their expected deadlines.
CASES = {
    "Posted 2 May 2025.<p>Submission deadline: 30 June 2025</p><p>Notification: 1 September 2025</p>": date(
        2025, 6, 30
    ),
    "<td>Papers due</td><td>Sept. 5th, 2025</td><td>Camera-ready papers due</td><td>1 Dec 2025</td>": date(
        2025, 9, 5
    ),
    "Submissions open 1 July 2025. We accept manuscripts until 2025/10/01.": date(
        2025, 10, 1
    ),
    "Submission period: 1 March 2025 to 31 May 2025": date(2025, 5, 31),
    "Submission deadline: 1 July 2025, extended to 15 July 2025": date(2025, 7, 15),
    "Prazo de submissão: 3 de março de 2026. Publicação: 1 de dezembro de 2026": date(
        2026, 3, 3
    ),
    "Fecha límite de envío: 15 de enero de 2026": date(2026, 1, 15),
    "Date limite de soumission : 1er août 2025": date(2025, 8, 1),
    "Einreichung bis 12. Oktober 2025": date(2025, 10, 12),
    "投稿截止：2025年11月30日": date(2025, 11, 30),
    "Zgłoszenia do 30.09.2025": date(2025, 9, 30),
    "Send papers by 15 January: firm.": date(2026, 1, 15),
    "Deadline: May 30": date(2025, 5, 30),
    "Submissions due: February 2028": date(2028, 2, 29),
    "Deadline: 05/07/2025": date(2025, 7, 5),
    "Deadline: 31 June 2025": None,
    "The conference is held on 4 November 2025": None,
    "Our society was founded on 4 May 1990": None,
    "Authors may submit 2 papers. Deadline: ongoing": None,
    "<h1>Public health</h1><p>Submission deadline: 30 September 2025</p>": date(
        2025, 9, 30
    ),
    "<h1>Decision support</h1><p>Submission deadline: 30 September 2025</p>": date(
        2025, 9, 30
    ),
    "The submission deadline for the issue on decision support is 30 September 2025.": date(
        2025, 9, 30
    ),
    "Submission deadline: 30 June 2025. Notification of acceptance will be sent to the corresponding authors of all "
    "submitted papers by 1 December 2025.": date(2025, 6, 30),
    "The submission deadline for this collection on graph learning in medicine and biology is 30 May 2025.": date(
        2025, 5, 30
    ),
    f"The deadline for {'very ' * 300}long titles is 30 May 2025.": date(2025, 5, 30),
    f"<p>Deadline: 1 July 2025</p><aside>{awkward.update('/2', 'CFP', 'Papers due: 9 July 2026')}</aside>": date(
        2025, 7, 1
    ),
    "<main><p>About the issue</p></main><aside>Submission deadline: 2 July 2025</aside>": date(
        2025, 7, 2
    ),
    "Deadline: 15 maart 2026": date(2026, 3, 15),
    "Срок: 15 марта 2026": date(2026, 3, 15),
    "<li>1 May 2025 – Submission deadline</li><li>1 August 2025 – Notification</li>": date(
        2025, 5, 1
    ),
    "<h3>Submission deadline</h3><p>2 May 2025</p><h3>Publication</h3><p>2 May 2026</p>": date(
        2025, 5, 2
    ),
    "Deadline: <del>9 August 2025</del> 3 July 2025": date(2025, 7, 3),
    "The deadline has been moved from 9 August 2025 to 4 July 2025.": date(2025, 7, 4),
    "Submissions are open until 5 May 2025. Deadline for submission of the final version: 9 July 2025": date(
        2025, 5, 5
    ),
    awkward.post("/1", deadline="Deadline: 1 July 2025"): None,
    "To be considered for publication, submit your paper by 30 September 2025.": date(
        2025, 9, 30
    ),
    "Papers on decision support must be submitted by 30 September 2025.": date(
        2025, 9, 30
    ),
    "Special issue on startups: submit by 30 September 2025.": date(2025, 9, 30),
    "<p>Submission deadline: 30 June 2025</p><p>Paper reviews due: 1 August 2025</p>": date(
        2025, 6, 30
    ),
    "<p>Deadline: 30 June 2025</p><p>Registration deadline: 1 October 2025</p>": date(
        2025, 6, 30
    ),
    "Conference: 4 November 2025, Lisbon": None,
}


def table(*rows, head="th"):
    tags = [head] + ["td"] * len(rows)
    lines = (
        "".join(f"<{tag}>{cell}</{tag}>" for cell in row.split("|"))
        for tag, row in zip(tags, rows)
    )
    return f"<table>{''.join(f'<tr>{line}</tr>' for line in lines)}</table>"


def timeline_html(template):
    steps = {
        "1 July 2025": "Submissions open",
        "30 September 2025": "Submission deadline",
        "1 Dec 2025": "Notification",
    }
    return "<h2>Important dates</h2>" + "".join(
        template.format(date=day, label=label) for day, label in steps.items()
    )


# Synthetic pages whose deadline is 30 September 2025.
LAYOUTS = (
    table(
        "Submissions open|Submission deadline|Notification",
        "1 July 2025|30 September 2025|1 December 2025",
    ),
    table("Notification|Papers due", "1 December 2025|30 September 2025", head="td"),
    table(
        "Issue|Publication|Deadline",
        "Graph learning|<p>1 May 2026</p>|<p>30 September 2025</p>",
    ),
    table("Special issue|Submission deadline", "Graph learning|30 September 2025"),
    table(
        "Step|Deadline",
        "Registration|1 July 2025",
        "Manuscripts|30 September 2025",
        "Notification|1 Dec 2025",
    ),
    table(
        "Status|Open for submission",
        "Posted|1 June 2025",
        "Deadline|30 September 2025",
        head="td",
    ),
    table(
        "Date|Step",
        "1 July 2025|Submissions open",
        "30 September 2025|Submission deadline",
    ),
    table("Deadline|Editor", "to be announced|A. Name")
    + table("Posted|Papers due", "1 July 2025|30 September 2025"),
    timeline_html("<h4>{date}</h4><p>{label}</p>"),
    timeline_html("<li><b>{date}</b><br>{label}</li>"),
    timeline_html("<div><div>{date}</div><div>{label}</div></div>"),
    timeline_html("<tr><td><p>{date}</p></td><td><p>{label}</p></td></tr>"),
    timeline_html("{date} – {label} | "),
    timeline_html("<dt>{date}</dt><dd>{label}</dd>"),
    timeline_html("<li>{label}<br>{date}</li>"),
    timeline_html("<p>{label}</p><p>{date}</p>"),
    timeline_html(
        "<h3>{label}</h3><div><p>{date}</p><p>Ask the office for details</p></div>"
    ),
    timeline_html("<h3>{label}</h3><p>Tuesday, {date} (23:59 AoE)</p>"),
    "<h1>Graphs</h1><div><h4>30 September 2025</h4><p>Submission deadline</p></div>",
    "<p>Submission deadline</p><h2>30 September 2025</h2><p>Publication follows review</p>",
    "<h3>Submission window</h3><p>1 July 2025 to 30 September 2025</p>",
    "Deadline: 11:59 p.m. (UTC-12) on Tue. 30 September 2025",
    "Deadline: <span style='color: red; text-decoration: line-through'>1 July 2025</span> 30 September 2025",
)
DATE_FORMAT_CASES = (
    "30-Sep-2025",
    "30/Sep/25",
    "Sep-30-2025",
    "September 30,2025",
    "September the 30th, 2025",
    "30th day of September, 2025",
    "30 Sept ’25",
    "2025 September 30",
    "30/09/25",
    "30.09.25",
    "30. 9. 2025",
    "2025년 9월 30일",
    "2025-09-30T23:59:00Z",
)


@pytest.fixture(scope="module")
def learned(spark, sample_dir, tmp_path_factory):
    """Train a deadline model on the sample tables and return its path and metrics by fold."""
    output_dir = tmp_path_factory.mktemp("reader")
    metrics_df = deadline_reader_quality(spark, sample_dir, str(output_dir))
    return f"{output_dir}/deadline-reader/model", {
        row.fold: row for row in metrics_df.collect()
    }


def collect_deadlines_by_url(spark, data_dir, **options):
    return {
        row.url: row.due_date
        for row in free_text_deadlines(spark, data_dir, **options).collect()
    }


def test_distinguishes_deadlines_from_other_dates_across_languages(
    spark, learned, tmp_path
):
    tables = TableBuilder()
    for html in CASES:
        tables.capture(html, html)
    actual = collect_deadlines_by_url(spark, tables.write(tmp_path), model=learned[0])
    assert {
        html: actual.get(html) for html in CASES if actual.get(html) != CASES[html]
    } == {}


def test_labels_dates_by_column_header_or_adjacent_block(spark, learned, tmp_path):
    tables = TableBuilder()
    for html in LAYOUTS:
        tables.capture(html, html)
    actual = collect_deadlines_by_url(spark, tables.write(tmp_path), model=learned[0])
    assert {
        html: actual.get(html)
        for html in LAYOUTS
        if actual.get(html) != date(2025, 9, 30)
    } == {}


def test_parses_explicit_year_across_date_formats(spark, learned, tmp_path):
    tables = TableBuilder()
    for date_text in (*DATE_FORMAT_CASES, "version 1.2.10", "10.12.25.14"):
        tables.capture(
            date_text,
            f"Submission deadline: {date_text}",
            fetched_at=make_timestamp("06-10").replace(year=2023),
        )
    assert collect_deadlines_by_url(
        spark, tables.write(tmp_path), model=learned[0]
    ) == dict.fromkeys(DATE_FORMAT_CASES, date(2025, 9, 30))


def test_holdout_accuracy_meets_threshold(learned):
    holdout_metrics = learned[1]["test"]
    assert holdout_metrics.n_shown > 20 and holdout_metrics.accuracy >= 0.9


def test_learns_unknown_language_from_reports_alone(spark, tmp_path):
    # Synthetic language: 'zorp' labels the deadline and 'quux' labels another date.
    tables = TableBuilder()
    for day in range(1, 13):
        lines = [
            f"<p>Zorp: 2024-0{7 + day % 2}-{day:02}</p>",
            f"<p>Quux: 2024-0{8 - day % 2}-{day:02}</p>",
        ]
        html = "".join(lines[:: 1 if day % 3 else -1])
        tables.add(
            "saved_pages",
            saved_id=day,
            url=f"u{day}",
            saved_at=make_timestamp("06-01").replace(year=2024),
            html=html,
        )
        tables.sheet(
            day,
            1,
            "06-01",
            {"link": f"u{day}", "deadline": f"2024-0{7 + day % 2}-{day:02}"},
        )
        tables.sheet(
            100 + day,
            1,
            "01-01",
            {"link": f"u{day}", "deadline": f"2024-0{8 - day % 2}-{day:02}"},
        )
    tables.capture(
        "both", "<p>Quux: 2025-07-01</p><p>Zorp: 2025-08-01</p><p>Quux: 2025-09-01</p>"
    )
    tables.capture("other", "Quux: 2025-07-01")
    assert collect_deadlines_by_url(spark, tables.write(tmp_path)) == {
        "both": date(2025, 8, 1)
    }


def test_trains_on_seed_examples_without_saved_pages(spark, tmp_path):
    tables = TableBuilder()
    tables.capture(
        "known",
        "<p>Notification: 1 July 2025</p><p>Deadline for papers: 1 June 2025</p>",
    )
    tables.capture("unknown", "Zorp: 1 July 2025")
    write_rows(tmp_path / "captures.parquet", "captures", tables.rows["captures"])
    assert collect_deadlines_by_url(spark, str(tmp_path), output=str(tmp_path)) == {
        "known": date(2025, 6, 1)
    }
    lenient = collect_deadlines_by_url(
        spark, str(tmp_path), model=f"{tmp_path}/deadline-reader/model", min_score=0.4
    )
    assert lenient["unknown"] == date(2025, 7, 1)


def test_infers_day_month_order_per_site(spark, learned, tmp_path):
    tables = TableBuilder()
    for site_id, unambiguous_date in ((1, "25/12/2025"), (2, "12/25/2025")):
        tables.capture(
            f"{site_id}/telling", f"Deadline: {unambiguous_date}", site_id=site_id
        )
        tables.capture(f"{site_id}/unclear", "Deadline: 08/09/2025", site_id=site_id)
    rows = sorted(
        free_text_deadlines(spark, tables.write(tmp_path), model=learned[0]).collect()
    )
    assert [row.due_date.isoformat() for row in rows] == [
        "2025-12-25",
        "2025-09-08",
        "2025-12-25",
        "2025-08-09",
    ]


def test_model_finds_superset_of_rule_based_deadlines(spark, learned, sample_dir):
    baseline = {
        url: due(deadline)
        for url, _, deadline in pages.detail_deadlines(load(sample_dir))
        if due(deadline)
    }
    actual = collect_deadlines_by_url(spark, sample_dir, model=learned[0])
    assert actual.items() >= baseline.items()
    assert len(actual) > 1.5 * len(baseline)


def test_saved_page_deadlines_match_reported_deadlines(spark, learned, sample_dir):
    dated_rows = (row for row in load(sample_dir).sheet_values() if due(row.deadline))
    reported = {
        link: {due(row.deadline) for row in rows}
        for link, rows in group_by(dated_rows, lambda row: row.link).items()
    }
    actual = collect_deadlines_by_url(
        spark, sample_dir, model=learned[0], saved_pages=True
    )
    labelled_urls = {
        page.url
        for page in load(sample_dir).table("saved_pages")
        if (page.html or "").strip()
    } & reported.keys()
    assert len(labelled_urls) > 100 and sum(
        actual.get(url) in reported[url] for url in labelled_urls
    ) >= 0.85 * len(labelled_urls)


def test_calls_without_parseable_deadline_fall_back_to_page_deadline(
    spark, learned, small_dir
):
    page_deadlines = collect_deadlines_by_url(spark, small_dir, model=learned[0])
    expected = []
    for (
        target_id,
        pos,
        _,
        job,
        *_,
        title,
        link,
        deadline,
        _,
        _,
        _,
        _,
    ) in harvest.all_calls(load(small_dir)):
        due_from = (
            "report" if due(deadline) else "page" if link in page_deadlines else None
        )
        expected.append(
            (
                target_id,
                pos,
                job,
                title,
                link,
                due(deadline) or page_deadlines.get(link),
                due_from,
            )
        )
    assert_same_rows(
        call_due_dates(spark, small_dir, model=learned[0]).drop("score"), expected
    )
    assert {row[-1] for row in expected} == {"report", "page", None}


def test_parses_non_call_pages_only_to_infer_day_month_order(
    spark, learned, tmp_path, monkeypatch
):
    # Synthetic variants of one month-first date, deliberately fragmented in ways the parser tolerates.
    date_variants = [
        "12/25/2025",
        "12.25.25",
        "<b>12</b>-<i>25</i>-2025",
        "12<!-- a > b -->/2<script>x y</script>5/2025",
        "12<style>x y</style>/25/2025",
        '12<a title="a > b">/25/2025',
        "&#49;&#x32;&sol;&#50;&#53;&#47;2025",
        "12.\xa025. 2025",
        "12.<del>or 13.</del>25. 2025",
        "12. Monday 25. 2025",
        "12T10:00/25/2025",
        "12. 5 PM25. 2025",
    ]
    tables, parsed_urls = TableBuilder(), set()
    links = [f"{site_id}/call" for site_id in range(len(date_variants))]
    for site_id, date_html in enumerate(date_variants):
        tables.capture(f"{site_id}/telling", f"Posted {date_html}", site_id=site_id)
        tables.capture(links[site_id], "Deadline: 08/09/2025", site_id=site_id)
    tables.capture("superseded", "Posted 25/12/2025", "06-01", site_id=0)
    tables.capture("superseded", "Deadline: 1 July 2025.", site_id=0)
    tables.capture(
        "board", "".join(awkward.post(link, deadline="soon") for link in links)
    )
    tables.target("board", "board")

    def spy_extract(df, *extractors):
        parsed_urls.update(row.url for row in df.collect() if row.html)
        return extract(df, *extractors)

    monkeypatch.setattr(page_dates, "extract", spy_extract)
    due_dates_df = call_due_dates(spark, tables.write(tmp_path), model=learned[0])
    assert_same_rows(
        due_dates_df.select("link", "due_date"),
        [(link, date(2025, 8, 9)) for link in links],
    )
    assert parsed_urls >= set(links) and "superseded" not in parsed_urls
