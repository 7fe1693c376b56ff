"""Run one corpus query: ``python -m meterlake.llm NAME --data FOLDER --target FOLDER``."""

import argparse
from collections.abc import Sequence

from meterlake.llm import queries
from meterlake.session import build_session

QUERIES = (
    queries.page_main_texts,
    queries.toxicity_scores,
    queries.host_quality_verdicts,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.license_mentions,
    queries.curriculum_mix,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the named query's result as Parquet."""
    parser = argparse.ArgumentParser(
        "python -m meterlake.llm", description=main.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder of corpus tables"
        )
        subparser.add_argument(
            "--target", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(arguments)
    args.query(build_session(), args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
