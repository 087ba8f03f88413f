"""End-to-end pipeline jobs that run on a dataset directory in a fresh workspace."""

from pyspark.sql import DataFrame, SparkSession

from veilmart.load.persons import landing_table, persons_table
from veilmart.models.views import (
    MODEL_VIEWS,
    register_published_views,
    publish_views,
    view_definitions_table,
)
from veilmart.operators.reshape import explode_rows
from veilmart.plans.accumulate import accumulate
from veilmart.plans.clean import clean
from veilmart.plans.ingest import ingest, run_persons
from veilmart.plans.rebuild import rebuild
from veilmart.plans.refresh import refresh
from veilmart.plans.resume import ResumableLoad
from veilmart.reports.figures import HEADLINE_METRICS
from veilmart.settings import Settings
from veilmart.sources.dataset import read_table, read_tables, table_location
from veilmart.sources.schemas import BOOLEAN, LONG, PERSONS, TEXT, struct
from veilmart.storage import Table, Workspace, files


def ingest_persons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Land, mask and insert the records of every logged run, atomically per run.

    Returns the masked persons from successful runs, one row per run and id. A single record with
    a missing id or an unparseable birthday fails its entire run. The ``run_status`` table records
    the outcome of each run.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "ingest")
    runs, responses = read_tables(spark, data_dir, "fetch_runs", "api_responses")
    ingest(workspace, runs, responses, settings.as_of)
    return run_persons(workspace).read()


def accumulate_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Append every logged run to ``raw_persons`` and ``persons``, rejecting runs with id conflicts.

    Returns one row per run with its ``status``, its ``landed`` and ``inserted`` counts, and the
    persons row count after the run. Runs are applied in start order, and a rejected run does not
    block later ones.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "accumulate")
    runs, responses = read_tables(spark, data_dir, "fetch_runs", "api_responses")
    return accumulate(workspace, runs, responses, settings.as_of).drop("reason")


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run the full pipeline for every logged run, stopping each at its first failed stage.

    Returns one row per run. The ``status`` is ``bad_options``, ``no_data``, ``load_failed``,
    ``tests_failed`` or ``reported``, and only reported runs have metrics. Dashboards are written to
    the ``run_reports`` table.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "refresh")
    runs, responses = read_tables(spark, data_dir, "fetch_runs", "api_responses")
    run_results = refresh(workspace, runs, responses, settings)
    return run_results.select("run_id", "status", "total_records", *HEADLINE_METRICS)


def rebuild_from_landed(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rebuild persons, models, tests and report from landed records, and publish if tests pass.

    Use this to reprocess data after a rule change without refetching. Returns one row with the
    record counts for each stage and the report metrics, whether or not they were published.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "rebuild")
    records = read_table(spark, data_dir, "raw_persons")
    return rebuild(workspace, records, settings)


def resume_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Process half of the loads, stop, then restart and resume from the checkpoint.

    Returns the final table, where ``load_id`` is the earliest load that contained each id.
    Use ``ResumableLoad`` directly to control where loading may stop.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "resume")
    records = read_table(spark, data_dir, "raw_persons")
    ResumableLoad(workspace, settings.as_of).run(records, groups=2, stop_after=1)
    resumed_load = ResumableLoad(workspace, settings.as_of)
    resumed_load.run(records)
    return resumed_load.persons.read().select("id", "load_id", *PERSONS.names[1:])


def clean_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new workspace as pipeline runs would, clean it, and report what remains.

    Setup writes the landing table twice, then the persons table and the views. Returns one row per
    table or view: its row count before cleanup, the rows left in any file afterwards, and whether
    it was removed. Only the current landing table should remain.
    """
    workspace = Workspace.fresh(spark, "clean")
    tables = {"landed": landing_table(workspace), "persons": persons_table(workspace)}
    tables["landed"].create(copy_of=table_location(data_dir, "raw_persons"))
    tables["landed"].replace(read_table(spark, data_dir, "raw_persons"))
    tables["persons"].create(copy_of=table_location(data_dir, "persons"))
    publish_views(workspace)
    register_published_views(spark, workspace.root)
    counts_before = {item: table.read().count() for item, table in tables.items()}

    clean(workspace)
    is_published = view_definitions_table(workspace).exists()
    report = [
        (
            item,
            counts_before[item],
            _count_rows_in_all_files(workspace, table),
            not table.exists(),
        )
        for item, table in tables.items()
    ]
    for view in MODEL_VIEWS:
        report.append(
            (view, None, None, not (is_published or spark.catalog.tableExists(view)))
        )
    schema = struct(item=TEXT, rows_before=LONG, rows_left=LONG, removed=BOOLEAN)
    rows = [dict(zip(schema.names, row)) for row in report]
    return spark.range(1).select(explode_rows(rows)).to(schema)


def _count_rows_in_all_files(workspace: Workspace, table: Table) -> int:
    """Count a table's rows, including those in superseded or partially written files."""
    spark = workspace.spark
    stale_paths = [
        p for p in workspace.leftovers() if p.rpartition("/")[2].startswith(table.name)
    ]
    parquet_dirs = [
        p for p in (table.path, *stale_paths) if files.list_parquet_files(spark, p)
    ]
    return spark.read.parquet(*parquet_dirs).count() if parquet_dirs else 0
