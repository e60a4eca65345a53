"""Five-stage pipeline that turns raw documents into packed training sequences. Part of `callsift.llm`.

Each stage takes a session, the previous stage's output and the input table directory. All but the last preserve their
input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.corpus import read_corpus, releasing_shuffles
from callsift.llm.decontamination import drop_contaminated
from callsift.llm.language import filter_known_languages, build_profiles, rank_ngrams
from callsift.llm.packing import pack_pieces
from callsift.llm.simhash import drop_near_duplicates
from callsift.llm.substrings import remove_repeated_substrings
from callsift.llm.tokens import tokenize_and_chunk
from callsift.sources import files
from callsift.sources.sinks import write_table
from callsift.sources.tables import table_path
from callsift.workspace import create_scratch_folder, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a known language.

    Profiles come from the `language_profiles` table (saved output of `rank_ngrams`) if it exists, and are otherwise
    trained on all labelled documents. With neither, no language can be identified, and a corpus containing any letter
    is rejected. Each row, including duplicates, is classified independently on its full text; ties are dropped.
    """
    profiles_path = table_path(sf_dir, "language_profiles")
    ngrams = (
        spark.read.parquet(profiles_path)
        if files.glob_paths(spark, profiles_path)
        else rank_ngrams(docs)
    )
    return filter_known_languages(docs, build_profiles(ngrams))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster. IDs are deduplicated, and null IDs are dropped."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update `n_chars`, and drop documents that lose all their words.

    Documents without repeats, including null and blank ones, are unchanged. IDs are handled as in the previous stage.
    """
    metadata = F.struct("*").dropFields("text").alias("others")
    cleaned = remove_repeated_substrings(
        docs.select("doc_id", "text", metadata), window=20
    )
    has_removals = F.col("n_removed") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_removals, F.length("text")).otherwise(
            columns["n_chars"]
        )
    remaining = cleaned.where(~has_removals | (F.col("n_removed") < F.col("n_words")))
    return remaining.select(*(expr.alias(name) for name, expr in columns.items()))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or lightly edited copy of an item in the `benchmark` table.

    Each row, including duplicates, is checked independently on its full text. Null and empty texts are kept, and an
    empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a packed sequence.

    Null or empty text becomes a single end-of-document token, and long text is split into chunks. Document IDs are
    deduplicated and null IDs are dropped. Chunks of equal length are packed in ID order.
    """
    packed = pack_pieces(tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output as Parquet for the next stage to read.

    A stage's intermediate input and scratch tables are deleted as soon as its output is written.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    folder = create_scratch_folder(spark)
    stage_outputs = files.ManagedFolders(spark)
    for name, stage in STAGES:
        stage_outputs.make(f"{folder}/{name}")
        with releasing_shuffles(spark), scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
        stage_outputs.remove_all_but([f"{folder}/{name}"])
    return docs
