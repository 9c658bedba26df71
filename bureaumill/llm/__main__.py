"""Run a corpus query over a data folder, and store or show its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bureaumill.llm import queries
from bureaumill.session import create_session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m bureaumill.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    result_df = queries_by_name[args.query](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
