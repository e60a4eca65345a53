"""Tests for model quality on holdout data and for the absence of label leakage."""

import shutil
from collections import Counter
from datetime import datetime

import pytest

from callsift.models import calls, extensions, kinds, topics
from tests.awkward import PORTAL, post, update, build_site_tables
from tests.brute import history, pages, titles
from tests.brute.archive import group_by, load
from tests.brute.dom import words
from tests.support import (
    TableBuilder,
    assert_same_rows,
    make_timestamp,
    read_parquet_rows,
    write_rows,
)


def share(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


def test_classifier_returns_every_link_with_latest_label(spark, data_dir):
    archive = load(data_dir)
    sorted_labels = sorted(
        archive.table("card_labels"),
        key=lambda label: (label.labeled_at, label.label_id),
    )
    labels = {
        label.link: (
            "train" if label.labeled_at < datetime(2025, 6, 25) else "test",
            label.is_call,
        )
        for label in sorted_labels
        if label.is_call is not None
    }
    links = {
        archive.base(archive.pages[card[0]]) + card[3]
        for card in pages.update_cards(archive)
        if card[3] is not None
    }
    rows = calls.call_classifier(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(link, *labels.get(link, ("unlabeled", None))) for link in links],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_classifier_meets_keyword_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = calls.call_classifier(spark, sample_dir, str(tmp_path / "output")).collect()
    [metrics] = read_parquet_rows(tmp_path / "output/call-classifier/accuracy")
    assert metrics["model_accuracy"] == pytest.approx(
        share(row.predicted == row.label for row in rows if row.fold == "test")
    )
    assert metrics["model_accuracy"] >= max(0.85, metrics["keyword_accuracy"])

    flipped_dir = tmp_path / "flipped"
    labels = [vars(label) for label in load(sample_dir).table("card_labels")]
    for label in labels:
        if label["is_call"] is not None and label["labeled_at"] >= datetime(
            2025, 6, 25
        ):
            label["is_call"] = not label["is_call"]
    write_rows(flipped_dir / "card_labels.parquet", "card_labels", labels)
    for table in ("captures", "sites"):
        shutil.copyfile(
            f"{sample_dir}/{table}.parquet", flipped_dir / f"{table}.parquet"
        )
    scores = {
        row.link: row.score
        for row in calls.call_classifier(spark, str(flipped_dir)).collect()
    }
    assert scores == pytest.approx({row.link: row.score for row in rows}, abs=1e-6)


def test_kind_model_predicts_kind_from_text(spark, sample_dir, tmp_path):
    rows = kinds.call_kind_model(spark, sample_dir, str(tmp_path)).collect()
    holdout_rows = [row for row in rows if row.fold == "test"]
    assert len(rows) == sum(
        len(page.dom.all("div.callForPaperPostContainer"))
        for page in load(sample_dir).pages.values()
        if page.ok
    )
    assert {row.predicted_kind for row in rows} <= {
        row.given_kind for row in rows if row.fold == "train"
    }
    assert share(row.predicted_kind == row.given_kind for row in holdout_rows) >= 0.7
    reported_counts = {
        row["given_kind"]: row["n_posts"]
        for row in read_parquet_rows(tmp_path / "kind-model/accuracy")
    }
    assert reported_counts == Counter(row.given_kind for row in holdout_rows)


def test_single_training_kind_is_predicted_for_every_post(spark, awkward_dir):
    predictions_df = kinds.call_kind_model(spark, awkward_dir).select(
        "fold", "given_kind", "predicted_kind"
    )
    assert_same_rows(
        predictions_df,
        [("train", "Magazine", "Magazine")] + [("unlabeled", None, "Magazine")] * 7,
    )


def test_topics_cover_nonempty_calls_and_take_top_words_from_members(spark, data_dir):
    tokens = {
        link: words(call.title) + words(call.summary)
        for link, call in titles.registry(load(data_dir)).items()
    }
    rows = topics.call_topics(spark, data_dir).collect()
    assert sorted(row.link for row in rows) == sorted(
        link for link in tokens if tokens[link]
    )
    assert len({(tuple(tokens[row.link]), row.topic) for row in rows}) == len(
        {tuple(tokens[row.link]) for row in rows}
    )
    for topic, members in group_by(rows, lambda row: row.topic).items():
        [top_words] = [text.split() for text in {row.top_words for row in members}]
        assert 1 <= topic <= 12 and 1 <= len(set(top_words)) == len(top_words) <= 5
        assert set(top_words) <= {word for row in members for word in tokens[row.link]}


def test_topics_recover_target_subjects(spark, sample_dir):
    subjects = {target.target_id: target.subject for target in load(sample_dir).targets}
    subject_by_link = {
        link: subjects.get(call.target_id)
        for link, call in titles.registry(load(sample_dir)).items()
    }
    rows = [
        row
        for row in topics.call_topics(spark, sample_dir).collect()
        if subject_by_link[row.link]
    ]
    subject_counts = [
        Counter(subject_by_link[row.link] for row in group)
        for group in group_by(rows, lambda row: row.topic).values()
    ]
    assert sum(max(counts.values()) for counts in subject_counts) >= 0.45 * len(rows)


@pytest.mark.parametrize("other_titles", [[], ["Rare"]])
def test_calls_with_identical_text_share_topic(spark, tmp_path, other_titles):
    tables = TableBuilder()
    tables.sheet(
        1,
        1,
        "01-01",
        *(
            {"link": f"/{n:02}", "title": title}
            for n, title in enumerate(["Same"] * 30 + other_titles)
        ),
    )
    rows = sorted(topics.call_topics(spark, tables.write(tmp_path)).collect())
    assert (
        len(rows) == 30 + len(other_titles)
        and len({row.topic for row in rows[:30]}) == 1
    )


def test_forecast_covers_every_board_call(spark, data_dir):
    expected = []
    for key, observations in history.board_observations(load(data_dir)):
        first, first_due = observations[0]
        fold = (
            "train"
            if first.fetched_at.month < 3
            else "test" if first.fetched_at.month < 5 else "recent"
        )
        expected.append(
            (
                *key,
                first.fetched_at,
                first_due,
                any(due > first_due for _, due in observations),
                fold,
            )
        )
    rows = extensions.extension_forecast(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)


def test_forecast_ranks_extended_calls_higher(spark, large_dir, tmp_path):
    holdout_rows = (
        extensions.extension_forecast(spark, large_dir, str(tmp_path))
        .where("fold = 'test'")
        .collect()
    )
    scores = {
        label: [row.score for row in holdout_rows if row.extended == label]
        for label in (True, False)
    }
    auc = share(
        positive > negative for positive in scores[True] for negative in scores[False]
    )
    assert auc >= 0.7
    assert read_parquet_rows(tmp_path / "extension-forecast/quality")[0][
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)


def write_boards_with_holdout(folder, holdout_label):
    """Write posts whose text predicts their kind and deadline extension; holdout posts all get `holdout_label`."""
    tables = TableBuilder()
    for i in range(40):
        is_holdout = i >= 30
        true_label = ["short", "long"][i % 2]
        label = holdout_label if is_holdout else true_label
        days = ("03-10", "06-25") if is_holdout else ("01-10", "06-01")
        for day, deadline in zip(
            days, ("1 July 2025", "9 July 2025" if label == "long" else "1 July 2025")
        ):
            tables.capture(
                f"board/{i}",
                post("/1", true_label, deadline, kind=label if day > "06" else None),
                day,
            )
    return tables.write(folder)


@pytest.mark.parametrize(
    "job, result",
    [
        (kinds.call_kind_model, "predicted_kind"),
        (extensions.extension_forecast, "score"),
    ],
)
def test_holdout_labels_do_not_leak_into_board_models(spark, tmp_path, job, result):
    baseline, flipped = (
        dict(
            job(spark, write_boards_with_holdout(tmp_path / label, label))
            .select("url", result)
            .collect()
        )
        for label in ("short", "long")
    )
    assert (
        baseline == pytest.approx(flipped)
        and baseline["board/38"] != baseline["board/39"]
    )


def test_classifier_uses_rare_title_variants_of_link(spark, tmp_path):
    tables = build_site_tables()
    for i in range(42):
        titles = ["Journal update"] * 3 + ["Contributions invited"] * (i % 2)
        tables.capture(
            f"updates/{i}", "".join(update(f"/{i}", title) for title in titles)
        )
        if i < 40:
            label = {
                "link": f"{PORTAL}/{i}",
                "is_call": i % 2 == 1,
                "labeled_at": make_timestamp("06-01"),
            }
            tables.add("card_labels", label_id=i, **label)
    unlabeled_df = calls.call_classifier(spark, tables.write(tmp_path)).where(
        "fold = 'unlabeled'"
    )
    assert_same_rows(
        unlabeled_df.select("link", "predicted"),
        [(f"{PORTAL}/40", False), (f"{PORTAL}/41", True)],
    )


@pytest.mark.parametrize(
    "job", [calls.call_classifier, kinds.call_kind_model, topics.call_topics]
)
def test_model_is_saved_for_empty_input(spark, empty_dir, tmp_path, job):
    assert job(spark, empty_dir, str(tmp_path)).collect() == [] and list(
        tmp_path.glob("*/model/stages")
    )
