"""Command-line interface: ``python -m rooftree.llm JOB --source FOLDER --output FOLDER``."""

from collections.abc import Sequence

from rooftree.cli import OPTIONS, build_parser, run_job
from rooftree.llm import queries

JOBS = (
    queries.quality_rules,
    queries.benchmark_matches,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.archived_pages,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.jaccard_classes,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = OPTIONS | {
        "tokenizers": {"help": "folder of tokenizers (default: TOKENIZER_DIR)"}
    }
    jobs = {job.__name__: job for job in JOBS}
    parser = build_parser(
        jobs, options, "rooftree.llm", "Prepare a text corpus for training."
    )
    run_job(**vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()
