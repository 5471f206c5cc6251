"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from dishlake.llm.queries import QUERIES
from dishlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dishlake.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "folder", help="holds documents.parquet or embeddings.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    result = args.query(build_session(args.master), args.folder)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
