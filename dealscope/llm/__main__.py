"""``python -m dealscope.llm NAME DATA OUTPUT``: run one corpus query and save its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from dealscope.llm import queries
from dealscope.session import build_session
from dealscope.sources.exports import write_dataset


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in queries.ALL}
    parser = argparse.ArgumentParser(prog="python -m dealscope.llm")
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("data", help="a folder of <table>.parquet data sets")
    parser.add_argument(
        "output", help="the folder to save the result in, under the query's name"
    )
    args = parser.parse_args(argv)
    write_dataset(
        queries_by_name[args.name](build_session(), args.data), args.output, args.name
    ).show()


if __name__ == "__main__":
    main()
