"""Queries that run each operator over its full input table, given a Spark session and the input data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import (
    chat,
    decontamination,
    language,
    quality,
    simhash,
    substrings,
    toxicity,
    url_filter,
)
from callsift.llm.corpus import is_held_out, read_corpus
from callsift.llm.divergence import audit_sources
from callsift.llm.html_text import extract_text
from callsift.llm.loops import collapse_loops
from callsift.llm.packing import pack_pieces
from callsift.llm.token_store import TokenStore
from callsift.llm.tokens import tokenize_and_chunk
from callsift.sources.tables import read_table
from callsift.workspace import resolve_output_folder

# Default URL filter rules, as (action, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def evaluate_pages(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Apply `URL_RULES` to pages, resolving aliases from their HTML and from `source` -> `target` redirects."""
    links = url_filter.extract_alias_links(pages)
    links = (
        links
        if redirects is None
        else links.union(redirects.select("source", "target"))
    )
    rules = url_filter.create_rules_df(pages.sparkSession, URL_RULES)
    return url_filter.apply_url_rules(
        pages.select("page_id", "url"), rules, links
    ).drop("url")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, resolving aliases from its HTML and from redirects recorded by the crawl."""
    redirects = read_table(spark, data_dir, "captures").selectExpr(
        "url AS source", "redirect_to AS target"
    )
    return evaluate_pages(read_corpus(spark, data_dir, "pages"), redirects)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out fold's labels."""
    labels = read_corpus(spark, data_dir, "labels").where(~is_held_out())
    scored = toxicity.score_toxicity(read_corpus(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "language"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language reference, and `kept` flag."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs, quality.learn_references(docs)).drop(
        "text", "lang"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text, with the spans of the assistant's responses."""
    return chat.format_conversations(
        chat.messages_to_events(read_corpus(spark, data_dir, "conversations"))
    )


def compute_chat_digests(events: DataFrame) -> DataFrame:
    """Format a chat event log and return sizes and digests of the turns and loss text parsed from each result."""
    parsed = chat.format_conversations(events).withColumns(
        {
            "turns": chat.parse_turns("formatted"),
            "loss": chat.extract_masked_text("formatted", "loss_spans"),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum instead of token ids."""
    chunks = tokenize_and_chunk(read_corpus(spark, data_dir, "documents"))
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and the matches."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_items = F.array_size("matches")
    contamination = decontamination.find_contamination(docs, benchmark)
    return contamination.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "matches",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text, preserving layout."""
    return extract_text(read_corpus(spark, data_dir, "pages"))


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words substring deduplication removes from each document, and a digest of the remaining words."""
    cleaned = substrings.remove_repeated_substrings(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _words_sha256().alias("kept_sha256")
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str = "byte_bpe_50k.json",
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read back each document's offset and checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    output_dir = resolve_output_folder(spark, output, "token-store")
    stored_docs = TokenStore.write(docs, output_dir, tokenizer_file, end_id).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by divergence and list its overrepresented terms."""
    return audit_sources(read_corpus(spark, data_dir, "documents"))


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its repetition loops collapsed to one period, along with the detected runs."""
    collapsed = collapse_loops(read_corpus(spark, data_dir, "documents"))
    return collapsed.withColumn("n_chars", F.length("text").cast("long"))


def compute_loop_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of all runs and of the remaining words."""
    runs = F.col("runs")
    # Runs are sorted by start and then period, so ties on length resolve to the first in that order.
    longest = F.get(
        runs,
        (F.array_position(runs["length"], F.array_max(runs["length"])) - 1).cast("int"),
    )
    lines = F.transform(
        runs,
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapse_loops(docs.select("doc_id", "text")).select(
        "doc_id",
        F.array_size(runs).cast("long").alias("n_runs"),
        *(longest[name].alias(name) for name in ("start", "length", "period")),
        F.call_function("div", 1000 * longest["length"], longest["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        _words_sha256().alias("collapsed_sha256"),
    )


def _words_sha256() -> Column:
    """Return the SHA-256 of the words in `text`, joined by single spaces."""
    return F.sha2(
        F.trim(
            F.regexp_replace(
                F.coalesce("text", F.lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
            )
        ),
        256,
    )
