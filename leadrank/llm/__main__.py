"""Run a corpus query on a directory of tables and save its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadrank.llm import queries
from leadrank.session import build_session


def get_corpus_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    members = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: query for name, query in members if query.__module__ == queries.__name__
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m leadrank.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_corpus_queries().items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "--input", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.input).write.parquet(options.save)


if __name__ == "__main__":
    main()
