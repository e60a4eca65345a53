"""CLI entry point for the corpus jobs: `python -m callsift.llm JOB DATA_DIR --save FOLDER`."""

from callsift.cli import main
from callsift.llm import queries

COMMANDS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.repeat_removals,
    queries.collapsed_documents,
    queries.contaminated_documents,
    queries.source_divergences,
    queries.formatted_conversations,
    queries.packed_pieces,
    queries.stored_token_ids,
)

if __name__ == "__main__":
    main(commands=COMMANDS)
