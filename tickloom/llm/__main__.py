"""Run one corpus operator over a dataset: ``python -m tickloom.llm JOB DATASET OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tickloom.llm import queries
from tickloom.session import get_spark

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.personal_data,
    queries.license_scan,
    queries.url_verdicts,
    queries.token_counts,
    queries.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "tickloom.llm", description="Run one corpus operator."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        command = subparsers.add_parser(job.__name__, help=summary, description=summary)
        command.add_argument("dataset", help="folder with one NAME.parquet per table")
        command.add_argument("output", help="new folder for the result, as Parquet")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_spark(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
