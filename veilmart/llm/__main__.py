"""Run a corpus query on a dataset directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from veilmart.catalog import discover_queries
from veilmart.session import build_session
from veilmart.storage import files, scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, failing fast if the output directory already exists."""
    queries = discover_queries(["llm"])
    parser = argparse.ArgumentParser(
        prog="python -m veilmart.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of those below"
    )
    parser.add_argument("dataset", help="the folder with the tables as <name>.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    if files.path_exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        queries[args.query](spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
