"""Apply one corpus operator to a folder of Parquet tables, and save its result."""

import argparse
from collections.abc import Sequence

from ratebook.llm import queries
from ratebook.session import build_session
from ratebook.sinks import overwrite_parquet

QUERIES = {
    name.removeprefix("run_"): query
    for name, query in vars(queries).items()
    if name.startswith("run_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ratebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    overwrite_parquet(
        QUERIES[args.name](build_session(), args.tables), f"{args.output}/result"
    )


if __name__ == "__main__":
    main()
