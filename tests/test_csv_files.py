"""Tests for writing one CSV file per key: round-trip correctness and the overhead of many files."""

from pyspark.sql import functions as F

from callsift.sources.sinks import write_csv_per_key
from tests.support import assert_same_rows, read_text_output


def test_avoids_per_file_tasks_and_driver_side_listing(spark, tmp_path):
    sc = spark.sparkContext
    n_files = 50 * spark.sparkContext.defaultParallelism
    records_df = spark.range(n_files).select(
        "id", F.lit(0).alias("record_no"), F.array(F.lit("header")).alias("cells")
    )
    sc.setLocalProperty("spark.jobGroup.id", "many files")
    try:
        written_df = write_csv_per_key(records_df, str(tmp_path), "id", 1)
        assert_same_rows(written_df, [(key, 0, "header") for key in range(n_files)])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("many files")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )
        < n_files / 4
    )
    assert written_df.inputFiles() == []


def test_cells_round_trip_and_rerun_removes_stale_files(spark, tmp_path):
    output_dir = tmp_path / "my 100% reports"
    schema = "id BIGINT, record_no INT, cells ARRAY<STRING>"
    texts = [
        'a,"b"',
        "\\",
        '\\"',
        "one\ntwo\r\nthree\r",
        " padded ",
        "",
        "né \u2028 😀",
        "\0",
        "long" * 50_000,
    ]
    rows = [(-1, 2 * index, [text, None]) for index, text in enumerate(texts)][::-1] + [
        (None, 0, ["alone"])
    ]
    expected = [(-1, index, text, "", None) for index, text in enumerate(texts)] + [
        (None, 0, "alone", None, None)
    ]
    assert_same_rows(
        write_csv_per_key(
            spark.createDataFrame(rows, schema), str(output_dir), "id", 3
        ),
        expected,
    )

    written_df = write_csv_per_key(
        spark.createDataFrame([(7, 0, ["new"])], schema), str(output_dir), "id", 1
    )
    [csv_path] = output_dir.glob("id=*/*")
    assert read_text_output(output_dir) == f"{csv_path.relative_to(output_dir)}\n"
    csv_path.write_text("edited\n")
    assert_same_rows(written_df, [(7, 0, "edited")])
