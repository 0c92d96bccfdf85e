"""Run one corpus query: `python -m playtally.llm QUERY CORPUS_FOLDER [--output FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playtally.llm import queries
from playtally.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and name[0] != "_"
    }
    parser = argparse.ArgumentParser(
        prog="playtally.llm", description="Apply a corpus operator to a whole table."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("corpus", help="folder with one NAME.parquet for each table")
    parser.add_argument(
        "--output",
        help="new folder for the whole result; else its first rows are shown",
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.query](spark or build_session(), args.corpus)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
