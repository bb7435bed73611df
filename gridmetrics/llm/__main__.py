"""Command-line interface. Run with ``python -m gridmetrics.llm <query> <corpus> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from gridmetrics.llm import queries
from gridmetrics.session import build_session, write_parquet


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a query on a corpus folder and write the result to Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    public_queries = {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and name[0] != "_"
    }
    parser = argparse.ArgumentParser(
        prog="python -m gridmetrics.llm", description=main.__doc__
    )
    parser.add_argument("query", choices=public_queries)
    parser.add_argument("corpus", help="the folder of corpus tables")
    parser.add_argument("output", help="a new Parquet folder for the result")
    options = parser.parse_args(arguments)
    write_parquet(
        public_queries[options.query](build_session(options.query), options.corpus),
        options.output,
    )


if __name__ == "__main__":
    main()
