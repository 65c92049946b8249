"""Run one corpus job over a folder of tables, and store its result as Parquet in a new folder."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import build_session

JOBS = (
    queries.license_scan,
    queries.near_duplicate_texts,
    queries.nearest_neighbours,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.source_mix,
    queries.token_digests,
    queries.document_languages,
    queries.near_duplicate_embeddings,
    queries.quality_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillroll.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=inspect.getdoc(job))
        command.set_defaults(job=job)
        for flag in ("--data", "--output"):
            command.add_argument(flag, required=True, metavar="PATH")
    args = parser.parse_args(argv)
    args.job(build_session(f"tillroll {args.job.__name__}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
