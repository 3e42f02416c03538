"""Command-line interface: `python -m landfall.llm <report> --source <corpus folder> [--save <folder>]`."""

from collections.abc import Sequence

from landfall import cli
from landfall.llm import queries

REPORTS = [
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.paragraph_fingerprints,
    queries.url_verdicts,
    queries.packed_sequences,
    queries.stored_tokens,
]


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(
        argv,
        cli.build_jobs_parser(
            REPORTS, "landfall.llm", "Apply one training-data operator to a corpus."
        ),
    )


if __name__ == "__main__":
    main()
