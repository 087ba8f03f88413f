"""Fetch, mask, load, model, test and report on person records."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilmart.catalog import discover_queries
from veilmart.errors import InvalidOptionsError, VeilmartError
from veilmart.load.persons import landing_table, persons_table
from veilmart.models.staging import stage
from veilmart.models.views import (
    define_models_over,
    register_published_views,
    publish_views,
    read_marts,
)
from veilmart.plans.accumulate import accumulate_run
from veilmart.plans.clean import clean
from veilmart.plans.ingest import PageSource
from veilmart.plans.rebuild import rebuild
from veilmart.plans.refresh import refresh_run
from veilmart.privacy import erasure, retention
from veilmart.quality.data_tests import (
    require_bucket_boundary,
    require_tests_passed,
    run_tests,
)
from veilmart.reports.dashboards import show_dashboards
from veilmart.session import build_session
from veilmart.settings import Settings
from veilmart.sources.dataset import read_location
from veilmart.sources.runs import RunOptions
from veilmart.sources.saved import SavedPageSource
from veilmart.sources.schemas import ERASURE_REQUESTS, LONG, PERSONS, struct
from veilmart.sources.web import HttpTransport, WebSource
from veilmart.storage import Workspace, cached

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 on invalid input or a failed data test."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("veilmart").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except VeilmartError as error:
        print(f"veilmart: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with subcommands for each stage, the full pipeline and named queries."""
    parser = argparse.ArgumentParser(prog="veilmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        options = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for add_group in option_groups:
            add_group(options)
        return options

    fetch_parser = add_command(
        "fetch", _fetch, _add_fetch_arguments, _add_settings_arguments
    )
    fetch_parser.add_argument(
        "--narrow-ids", action="store_true", help="refuse ids beyond 32 bits"
    )
    models_parser = add_command(
        "models",
        _models,
        _add_table_argument,
        _add_settings_arguments,
        _add_output_arguments,
    )
    models_parser.add_argument(
        "--sql", help="a query on the views, to give instead of the marts"
    )
    add_command("test", _test, _add_table_argument)
    add_command("report", _report, _add_table_argument, _add_settings_arguments)
    add_command("refresh", _refresh, _add_fetch_arguments, _add_settings_arguments)
    add_command("rebuild", _rebuild, _add_workspace_argument, _add_settings_arguments)
    add_command("publish", _publish, _add_workspace_argument, _add_settings_arguments)
    add_command(
        "sql", _sql, _add_workspace_argument, _add_output_arguments
    ).add_argument("statement")
    erase_parser = add_command(
        "erase", _erase, _add_workspace_argument, _add_output_arguments
    )
    erase_parser.add_argument("requests", help="the erasure requests, as Parquet")
    expire_parser = add_command(
        "expire", _expire, _add_workspace_argument, _add_settings_arguments
    )
    expire_parser.add_argument(
        "--days", type=int, default=retention.RETENTION_DAYS, help="days to keep"
    )
    add_command("clean", _clean, _add_workspace_argument)
    add_command("list", _list)
    add_command("describe", _describe, _add_query_argument)
    run_parser = add_command(
        "run", _run, _add_query_argument, _add_settings_arguments, _add_output_arguments
    )
    run_parser.add_argument("dataset", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--workspace", help="where a job keeps its tables; by default it keeps none"
    )
    return parser


def _add_workspace_argument(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "workspace", help="the folder in which the jobs keep their tables"
    )


def _add_fetch_arguments(options: argparse.ArgumentParser) -> None:
    _add_workspace_argument(options)
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", help="the persons endpoint of the web source")
    source_group.add_argument(
        "--pages", help="a folder of saved pages, named page-<number>.json"
    )
    for name, arg_type in (("gender", str), ("batch_size", int), ("total", int)):
        fallback = getattr(RunOptions, name)
        options.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=os.environ.get(name.upper(), fallback),
            help=f"by default ${name.upper()}, or else {fallback}",
        )
    options.add_argument(
        "--tasks", type=int, default=5, help="tasks that fetch at the same time"
    )
    options.add_argument(
        "--connections", type=int, default=2, help="open requests per task"
    )


def _add_table_argument(options: argparse.ArgumentParser) -> None:
    options.add_argument("table", help="a persons table, as Parquet")


def _add_query_argument(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "query", choices=discover_queries(), metavar="query", help="a name from 'list'"
    )


def _add_settings_arguments(options: argparse.ArgumentParser) -> None:
    defaults = Settings.from_environment()
    options.add_argument(
        "--provider", default=defaults.provider, help="the provider to count"
    )
    options.add_argument(
        "--country", default=defaults.country, help="the country to single out"
    )
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=defaults.as_of,
        help="the day to take ages on",
    )


def _add_output_arguments(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    options.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )


def _fetch(arguments: Arguments) -> None:
    """Fetch, land, mask and insert the records for a single run."""
    options = _build_run_options(arguments)
    workspace = _open_workspace(arguments)
    source = _build_source(arguments)
    record_count = accumulate_run(
        workspace, options, source, arguments.as_of, arguments.narrow_ids
    )
    print(
        f"{record_count} records fetched; their persons are in {persons_table(workspace).path}"
    )


def _models(arguments: Arguments) -> None:
    """Build the staging model and the three marts over a persons table."""
    spark = build_session()
    define_models_over(_read_persons(spark, arguments), _build_settings(arguments))
    _write_or_show(
        spark.sql(arguments.sql) if arguments.sql else read_marts(spark), arguments
    )


def _test(arguments: Arguments) -> None:
    """Run the staging model's tests on a persons table."""
    spark = build_session()
    require_bucket_boundary(spark)
    with cached(run_tests(stage(_read_persons(spark, arguments)))) as results:
        results.show(truncate=False)
        require_tests_passed(results)


def _report(arguments: Arguments) -> None:
    """Print the quality and analytics dashboards for a persons table."""
    spark = build_session()
    _read_persons(spark, arguments)
    show_dashboards(spark, arguments.table, _build_settings(arguments))


def _refresh(arguments: Arguments) -> None:
    """Clean, fetch, load, model, test and report, stopping at the first stage that fails."""
    options = _build_run_options(arguments)
    workspace = _open_workspace(arguments)
    print(
        refresh_run(
            workspace, options, _build_source(arguments), _build_settings(arguments)
        )
    )


def _rebuild(arguments: Arguments) -> None:
    """Rerun the load, model, test and report stages from the landing table without refetching."""
    workspace = _open_workspace(arguments)
    summary = rebuild(
        workspace, landing_table(workspace).read(), _build_settings(arguments)
    )
    summary.show(truncate=False, vertical=True)


def _publish(arguments: Arguments) -> None:
    """Publish the staging view and the marts to a workspace for use in later sessions."""
    publish_views(_open_workspace(arguments), _build_settings(arguments))


def _sql(arguments: Arguments) -> None:
    """Run a SQL query against a workspace's persons table and published views."""
    spark = build_session()
    register_published_views(spark, arguments.workspace)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _erase(arguments: Arguments) -> None:
    """Apply erasure requests to a workspace's tables."""
    requests = read_location(build_session(), arguments.requests, ERASURE_REQUESTS)
    _write_or_show(erasure.erase(_open_workspace(arguments), requests), arguments)


def _expire(arguments: Arguments) -> None:
    """Move landed records older than the retention period to a masked archive."""
    retention.expire(_open_workspace(arguments), arguments.as_of, arguments.days)


def _clean(arguments: Arguments) -> None:
    """Drop a workspace's persons table and views, and list the folders that can be deleted."""
    for folder in clean(_open_workspace(arguments)):
        print(folder)


def _list(arguments: Arguments) -> None:
    """List the queries available to 'run'."""
    for name, query in discover_queries().items():
        print(f"{name:<29}{inspect.getdoc(query).splitlines()[0]}")


def _describe(arguments: Arguments) -> None:
    """Print a query's documentation."""
    print(inspect.getdoc(discover_queries()[arguments.query]))


def _run(arguments: Arguments) -> None:
    """Run a query over a dataset."""
    query = discover_queries()[arguments.query]
    available_kwargs = {
        "settings": _build_settings(arguments),
        "workspace": _open_workspace(arguments) if arguments.workspace else None,
    }
    kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in available_kwargs
    }
    _write_or_show(query(build_session(), arguments.dataset, **kwargs), arguments)


def _build_run_options(arguments: Arguments) -> RunOptions:
    return RunOptions(arguments.gender, arguments.batch_size, arguments.total)


def _build_settings(arguments: Arguments) -> Settings:
    return Settings(arguments.provider, arguments.country, arguments.as_of)


def _open_workspace(arguments: Arguments) -> Workspace:
    return Workspace(build_session(), arguments.workspace)


def _read_persons(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read a persons table. Reject multi-run tables, which would count an id once per run."""
    persons = read_location(spark, arguments.table, struct(PERSONS, run_id=LONG))
    if persons.agg(F.min("run_id") != F.max("run_id")).first()[0]:
        raise InvalidOptionsError(
            f"{arguments.table} holds several runs, and is not keyed on id"
        )
    return persons.drop("run_id")


def _build_source(arguments: Arguments) -> PageSource:
    if arguments.pages:
        return SavedPageSource(arguments.pages)
    if not arguments.url.startswith(("http://", "https://")):
        raise InvalidOptionsError(
            f"url must be an http or https address, not {arguments.url!r}"
        )
    if min(arguments.tasks, arguments.connections) < 1:
        raise InvalidOptionsError("tasks and connections must be at least 1")
    transport = HttpTransport(arguments.url)
    return WebSource(
        transport, tasks=arguments.tasks, connections=arguments.connections
    )


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=False)
