"""Run a predefined corpus query on a data directory, or list the queries: ``python -m peerscreen.llm``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from peerscreen.llm.queries import QUERIES
from peerscreen.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m peerscreen.llm",
        description="Run a corpus query, or list them all.",
    )
    parser.add_argument("name", nargs="?", choices=QUERIES, metavar="name")
    parser.add_argument(
        "--data", help="a folder with the corpus tables as <name>.parquet"
    )
    parser.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing its top",
    )
    args = parser.parse_args(argv)
    if args.name is None:
        for name, query in QUERIES.items():
            print(f"{name:26}{query.__doc__}")
    elif args.data is None:
        parser.error("a query needs --data")
    elif args.out:
        QUERIES[args.name](build_session(), args.data).write.parquet(args.out)
    else:
        QUERIES[args.name](build_session(), args.data).show(truncate=40)


if __name__ == "__main__":
    main()
