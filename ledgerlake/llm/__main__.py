"""Entry point for ``python -m ledgerlake.llm``."""

from ledgerlake.llm import queries
from ledgerlake.llm.command_line import run_command

QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.document_languages,
    queries.near_duplicates,
    queries.texts_without_repeats,
    queries.benchmark_leaks,
    queries.token_counts,
    queries.stored_token_records,
    queries.packed_pieces,
    queries.embedding_neighbours,
)

if __name__ == "__main__":
    run_command(QUERIES)
