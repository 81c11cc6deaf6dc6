"""Command-line entry point: ``python -m linepulse.llm QUERY CORPUS OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from linepulse.llm import queries
from linepulse.session import get_session
from linepulse.storage import temporary_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query, write its result and clean up its intermediate tables."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m linepulse.llm",
        description="\n".join(
            f"{name:28}{inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=list(queries_by_name), metavar="query")
    parser.add_argument(
        "corpus", help="the folder that holds the tables as <name>.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = get_session(f"linepulse {args.query}")
    with temporary_tables():
        queries_by_name[args.query](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
