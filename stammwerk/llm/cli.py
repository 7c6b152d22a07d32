"""Command-line interface for the corpus operators: `python -m stammwerk.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from stammwerk.llm import queries
from stammwerk.session import build_session
from stammwerk.sinks.publication import publish

JOBS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_components,
    queries.texts_without_repeats,
    queries.benchmark_contamination,
    queries.chat_examples,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.document_shards,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="stammwerk.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "--out",
            required=True,
            help="output folder; a token store goes to 'store' below it",
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    options = (
        {"target": f"{args.out}/store"}
        if "target" in inspect.signature(args.job).parameters
        else {}
    )
    release = publish(
        {args.name: args.job(build_session(args.master), args.data, **options)},
        args.out,
    )
    print(
        f"Wrote {release.datasets[args.name].rows} rows to {release.paths(args.name)[0]}"
    )
