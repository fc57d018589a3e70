"""Run a corpus query over a folder of Parquet tables and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmart.llm import queries
from reelmart.session import build_session

# Maps each query to its CLI options and their types.
_QUERIES = {
    queries.repeated_strings: {"min_bytes": int},
    queries.repeated_strings_and_passages: {"min_bytes": int, "min_words": int},
    queries.near_duplicates: {"shingle_words": int, "max_distance": int},
    queries.document_fingerprints: {"radius": int},
    queries.chat_examples: {"ranks_file": str},
    queries.token_round_trip: {"ranks_file": str},
    queries.shard_assignment: {"n_shards": int, "map_folder": str},
    queries.toxicity_scores: {},
    queries.benchmark_leaks: {},
    queries.archive_round_trip: {"archive": str},
    queries.url_verdicts: {"rules_folder": str},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query, options in _QUERIES.items():
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("folder", help="holds the tables as <name>.parquet")
        command.add_argument("output", help="a new folder for the result")
        for name, option_type in options.items():
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=option_type,
                default=argparse.SUPPRESS,
            )
        command.set_defaults(query=query)
    args = vars(parser.parse_args(argv))
    query = args.pop("query")
    output = args.pop("output")
    query(spark or build_session(), **args).write.parquet(output)


if __name__ == "__main__":
    main()
