"""People's answers to whether a wording introduces a submission deadline, as they saved them from a spreadsheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.free_dates import (
    THIS_DATE,
    parse_context,
    extract_context_terms,
)
from callsift.functions.text import strip
from callsift.workspace import materialize_with_metrics

YES = ("yes", "y", "true", "1")
NO = ("no", "n", "false", "0")


class AnswerError(ValueError):
    """Raised when an answer is neither yes nor no, or its wording lacks the date placeholder."""


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Return `terms` and `is_deadline` for each answered row in a CSV file or a folder of CSV files.

    After the header line, the first two columns are the answer and the wording; extra columns are ignored. Rows
    without an answer are skipped. An invalid row raises `AnswerError`, so that no correction is silently lost.
    """
    raw_df = spark.read.csv(
        path, "answer STRING, wording STRING", header=True, multiLine=True, escape='"'
    )
    answer = F.lower(strip(F.col("answer")))
    wording = F.coalesce("wording", F.lit(""))
    is_valid = answer.isin(*YES, *NO) & F.lower(wording).contains(THIS_DATE)
    invalid_record = F.when(~is_valid, F.concat_ws(",", "answer", "wording")).alias(
        "fault"
    )
    labeled_df = raw_df.where(answer != "").withColumns(parse_context(wording))
    labeled_df = labeled_df.select(
        extract_context_terms().alias("terms"),
        answer.isin(*YES).alias("is_deadline"),
        invalid_record,
    )
    labeled_df, metrics = materialize_with_metrics(
        labeled_df, n=F.count("fault"), example=F.min("fault")
    )
    if metrics["n"]:
        expected = f"yes or no, then a wording with {THIS_DATE}"
        raise AnswerError(
            f"{metrics['n']} answers in {path} are not {expected}, such as {metrics['example']!r}"
        )
    return labeled_df.drop("fault")
