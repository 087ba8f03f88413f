"""Rebuild the persons table, models, tests and report from landed records without refetching."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, when

from veilmart.errors import DataTestError
from veilmart.load.persons import replace_persons
from veilmart.models.staging import count_staged_values
from veilmart.models.views import define_models_over
from veilmart.operators.reshape import combine_on_keys
from veilmart.quality.data_tests import NotNull, require_tests_passed, evaluate_tests
from veilmart.reports.dashboards import with_dashboard_text
from veilmart.reports.figures import HEADLINE_METRICS, compute_report_metrics
from veilmart.settings import Settings
from veilmart.storage import Workspace, materialize

logger = logging.getLogger(__name__)


def rebuild(
    workspace: Workspace, records: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Overwrite and test the persons table, then write the ``report`` table only if all tests pass.

    Returns one row summarizing every stage, including the metrics even if they were not published.
    """
    settings = settings or Settings.from_environment()
    persons = replace_persons(workspace, records, settings.as_of)
    staged = define_models_over(persons, settings)
    value_counts = materialize(count_staged_values(staged, settings), "census")
    test_results = workspace.table("test_results").replace(evaluate_tests(value_counts))
    metrics = compute_report_metrics(value_counts, settings)
    try:
        require_tests_passed(test_results)
    except DataTestError as exc:
        logger.warning("the report was not published: %s", exc)
    else:
        metrics = workspace.table("report").replace(
            with_dashboard_text(metrics, settings)
        )

    stage_summaries = [
        workspace.table("quarantine").read().agg(count("*").alias("quarantined")),
        persons.agg(count("*").alias("persons")),
        test_results.agg(
            _not_null_failures("email_provider").alias("null_providers"),
            _not_null_failures("country").alias("null_countries"),
            bool_and("passed").alias("published"),
        ),
        metrics.select("total_records", *HEADLINE_METRICS, "top"),
    ]
    return combine_on_keys(stage_summaries).select(
        "quarantined",
        "persons",
        col("total_records").alias("staged"),
        "null_providers",
        "null_countries",
        "published",
        *HEADLINE_METRICS,
        col("top.country").alias("top_countries"),
    )


def _not_null_failures(column: str) -> Column:
    is_not_null_test = (col("test_name") == NotNull.name) & (
        col("column_name") == column
    )
    return F.sum(when(is_not_null_test, col("failures")))
