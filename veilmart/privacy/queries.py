"""Privacy checks and jobs that run on a dataset directory. None of them returns PII."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from veilmart.load.history import history_table, person_versions
from veilmart.load.persons import landing_table, persons_table
from veilmart.operators.reshape import combine_on_keys
from veilmart.privacy import audits
from veilmart.privacy.anonymity import (
    MIN_GROUP_SIZE,
    build_k_anonymous_groups,
    risk_by_country,
)
from veilmart.privacy.erasure import MAX_BIRTHDAYS, erase
from veilmart.privacy.repair import repair_table
from veilmart.privacy.retention import RETENTION_DAYS, archive_table, expire
from veilmart.settings import Settings
from veilmart.sources.dataset import read_table, table_location
from veilmart.storage import Workspace, scratch_scope
from veilmart.storage.scratch import shuffle_cleanup


def pii_masking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the masking of the persons table column by column.

    Rows may have been edited since they were loaded. Returns one row per masked column and one for
    ``all``, with the number of unmasked rows and their lowest id.
    """
    return audits.audit_masking(read_table(spark, data_dir, "persons"))


def repair_masking(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Reapply masking to a copy of the persons table, and return the repaired ids and columns.

    Fixes the violations found by ``pii_masking_audit``. Age, provider and country are unchanged.
    """
    workspace = workspace or Workspace.fresh(spark, "repair")
    persons_table(workspace).create(copy_of=table_location(data_dir, "persons"))
    return repair_table(workspace).select("id", "repaired", "masked_zipcode")


def pii_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose name, street or city would leak through their email provider or country.

    Both columns are stored in cleartext, so a personal email domain or a misplaced field can expose
    PII. Returns one row per record, column and PII field.
    """
    return audits.leaks(read_table(spark, data_dir, "raw_persons"))


def reidentification_risk(
    spark: SparkSession, data_dir: str, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Measure re-identification risk per country from age, email provider and zipcode prefix.

    A person is ``at_risk`` if fewer than ``min_size`` persons in the country have the same three
    values.
    """
    return risk_by_country(read_table(spark, data_dir, "persons"), min_size)


def k_anonymous_release(
    spark: SparkSession, data_dir: str, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Generalize staged persons level by level until every released group is k-anonymous.

    The zipcode is dropped first, then the exact age, the provider and the country. Returns one row
    per group of at least ``min_size`` persons; all other persons are suppressed.
    """
    return build_k_anonymous_groups(read_table(spark, data_dir, "persons"), min_size)


def erase_persons(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    max_birthdays: int = MAX_BIRTHDAYS,
) -> DataFrame:
    """Apply erasure requests to copies of the landing, history and persons tables.

    Returns one row per request, counting what it would delete from each table in isolation. An id,
    email or phone with more than ``max_birthdays`` distinct birthdays is skipped as ambiguous, and
    a request that specifies it is flagged ``needs_review``.
    """
    workspace = workspace or Workspace.fresh(spark, "erasure")
    persons_table(workspace).create(copy_of=table_location(data_dir, "persons"))
    landing = landing_table(workspace).create(
        copy_of=table_location(data_dir, "raw_persons")
    )
    if not (history := history_table(workspace)).exists():
        with scratch_scope(), shuffle_cleanup(spark):
            history.replace(person_versions(landing.read()))
    return erase(
        workspace, read_table(spark, data_dir, "erasure_requests"), max_birthdays
    )


def expire_landed_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Move records past their retention period from a landing table copy to a masked archive.

    Returns one row per load: its archived record count, its deleted and retained row counts
    (including duplicates), and the fetch time of its oldest retained row.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "retention")
    landing = landing_table(workspace).create(
        copy_of=table_location(data_dir, "raw_persons")
    )
    expire(workspace, settings.as_of, days)

    row_count = count("*")
    min_fetched_at = F.min("fetched_at").alias("oldest_kept")
    metrics = [
        read_table(spark, data_dir, "raw_persons")
        .groupBy("load_id")
        .agg(row_count.alias("given")),
        archive_table(workspace)
        .read()
        .groupBy("load_id")
        .agg(row_count.alias("archived")),
        landing.read()
        .groupBy("load_id")
        .agg(row_count.alias("rows_kept"), min_fetched_at),
    ]
    rows_deleted = (col("given") - col("rows_kept")).alias("rows_deleted")
    metrics_by_load = combine_on_keys(metrics, ["load_id"]).fillna(0)
    return metrics_by_load.select(
        "load_id", "archived", rows_deleted, "rows_kept", "oldest_kept"
    )
