"""Full refresh pipeline for every run: clean, land, load, model, test and report.

Each stage processes all runs in one DataFrame, grouped by run. A run that fails a stage is
excluded from later stages and does not block the other runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from veilmart.load.persons import landing_table, persons_table
from veilmart.models.staging import count_staged_values
from veilmart.models.views import define_models_over, publish_views
from veilmart.operators.reshape import union_by_name
from veilmart.plans.accumulate import accumulate_run
from veilmart.plans.clean import clean
from veilmart.plans.ingest import PageSource, ingest, run_persons
from veilmart.quality.data_tests import require_tests_passed, evaluate_tests
from veilmart.reports.dashboards import with_dashboard_text
from veilmart.reports.figures import HEADLINE_METRICS, compute_report_metrics
from veilmart.settings import Settings
from veilmart.sources.landing import LANDING_TABLES
from veilmart.sources.runs import RunOptions
from veilmart.storage import Workspace, materialize

REFRESHED_TABLES = (*LANDING_TABLES, "run_persons", "run_tests", "run_reports")

_RUN_SCOPE = ["run_id"]


def refresh(
    workspace: Workspace, runs: DataFrame, responses: DataFrame, settings: Settings
) -> DataFrame:
    """Run all stages from empty tables, and return each run's ``status`` and headline metrics.

    A run that passes every stage is ``reported``, and its metrics and dashboards are written to
    ``run_reports``. Any other run keeps its ``ingest`` status or is marked ``tests_failed``.
    """
    for name in REFRESHED_TABLES:
        workspace.table(name).drop()
    statuses = ingest(workspace, runs, responses, settings.as_of)
    loaded_runs = statuses.filter(col("status") == "loaded").select("run_id")

    staged = define_models_over(run_persons(workspace).read(), settings, _RUN_SCOPE)
    # Add a placeholder row per run so that runs with no staged persons still appear in the counts.
    value_counts = materialize(
        union_by_name([count_staged_values(staged, settings, _RUN_SCOPE), loaded_runs]),
        "census",
    )
    test_results = workspace.table("run_tests").replace(
        evaluate_tests(value_counts, scope=_RUN_SCOPE)
    )

    metrics = compute_report_metrics(value_counts, settings, _RUN_SCOPE)
    passed_runs = metrics.join(test_results.filter("gate_open"), "run_id", "left_semi")
    reports = workspace.table("run_reports").replace(
        with_dashboard_text(passed_runs, settings)
    )

    status = (
        when(isnotnull("total_records"), "reported")
        .when(col("status") == "loaded", "tests_failed")
        .otherwise(col("status"))
    )
    headline_metrics = reports.select("run_id", "total_records", *HEADLINE_METRICS)
    return statuses.join(headline_metrics, "run_id", "left").withColumn(
        "status", status
    )


def refresh_run(
    workspace: Workspace, options: RunOptions, source: PageSource, settings: Settings
) -> str:
    """Rebuild the shared tables from a single run, and return its dashboards.

    Raises at the first stage that fails.
    """
    clean(workspace)
    landing_table(workspace).drop()
    accumulate_run(workspace, options, source, settings.as_of)
    publish_views(workspace, settings)
    staged = define_models_over(persons_table(workspace).read(), settings)
    value_counts = materialize(count_staged_values(staged, settings), "census")
    require_tests_passed(
        workspace.table("test_results").replace(evaluate_tests(value_counts))
    )
    report = with_dashboard_text(
        compute_report_metrics(value_counts, settings), settings
    )
    return workspace.table("report").replace(report).first()["dashboards"]
