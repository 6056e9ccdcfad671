"""Command-line entry point for the corpus jobs: `python -m plybank.llm JOB [options]`."""

from plybank.cli import main
from plybank.llm import queries
from plybank.llm.web_archives import convert_folder

TOPICS = {
    "Judging documents": (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.document_languages,
        queries.document_likelihoods,
    ),
    "Finding what must go": (
        queries.near_duplicate_groups,
        queries.benchmark_leaks,
        queries.secret_findings,
    ),
    "Formats": (queries.piece_round_trip, queries.token_file_index, convert_folder),
}

if __name__ == "__main__":
    main(topics=TOPICS)
