"""Load queries over a dataset's raw records. Jobs that modify the persons table use a copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from veilmart.load import audits, identity
from veilmart.load.history import history_table, person_versions
from veilmart.load.layout import summarize_by_country, publish_by_country
from veilmart.load.masking import mask
from veilmart.load.persons import append_new, load_all, persons_table, upsert
from veilmart.load.screening import quarantine
from veilmart.settings import Settings
from veilmart.sources.dataset import read_table, table_location
from veilmart.storage import Workspace


def mask_records(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Mask names, contact details and street addresses in every raw row so it can be shared.

    Rows are not filtered or deduplicated. An unparseable birthday produces a null age.
    """
    settings = settings or Settings.from_environment()
    return mask(read_table(spark, data_dir, "raw_persons"), settings.as_of, "seq")


def quarantine_raw_records(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine records that would fail the load or the not-null tests, listing every reason.

    Each record is written once, to either the ``quarantine`` or the ``clean`` table. Returns the
    quarantined records without PII; ``blocks_load`` distinguishes load errors from test failures.
    """
    workspace = workspace or Workspace.fresh(spark, "screening")
    records = read_table(spark, data_dir, "raw_persons")
    invalid_records = quarantine(workspace, records)
    return invalid_records.select("seq", "load_id", "id", "reasons", "blocks_load")


def load_masked_persons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run a full load into a new masked table, keeping the first record per id.

    Returns the table. Records with a null id or an unparseable birthday are quarantined first, so
    they cannot displace a valid record. Raises ``EmptyInputError`` if the input is empty.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "load")
    records = read_table(spark, data_dir, "raw_persons")
    return load_all(workspace, records, settings.as_of)


def append_new_persons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Append records with new ids and return the full table, with new rows flagged ``inserted``.

    Existing rows are never modified, so reloading the same batch is idempotent.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "append")
    existing = (
        persons_table(workspace)
        .create(copy_of=table_location(data_dir, "persons"))
        .read()
    )
    inserted = append_new(
        workspace, read_table(spark, data_dir, "raw_persons"), settings.as_of
    )
    existing = existing.withColumn("inserted", lit(False))
    return existing.unionByName(inserted.withColumn("inserted", lit(True)))


def upsert_persons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert the latest raw record per id and return the table with each row's ``action``.

    The latest record is chosen by fetch time rather than ingestion order. It overwrites the entire
    existing row, even with nulls; use ``upsert_preview`` to check the impact first.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "upsert")
    table = persons_table(workspace).create(copy_of=table_location(data_dir, "persons"))
    actions = upsert(
        workspace, read_table(spark, data_dir, "raw_persons"), settings.as_of
    )
    return table.read().join(actions, "id", "left").fillna("kept", "action")


def upsert_preview(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Dry-run the upsert, counting the values it would change or set to null in each column.

    Returns one row per column, covering ids in both the table and the batch. Nothing is written.
    """
    settings = settings or Settings.from_environment()
    records = read_table(spark, data_dir, "raw_persons")
    return audits.preview_merge(
        records, read_table(spark, data_dir, "persons"), settings.as_of
    )


def person_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each id's provider, country and masked zipcode.

    The persons table holds only the current state; the history supports point-in-time queries.
    Returns one row per id and version, with the latest version flagged ``is_current``.
    """
    workspace = workspace or Workspace.fresh(spark, "history")
    versions = person_versions(read_table(spark, data_dir, "raw_persons"))
    return history_table(workspace).replace(versions)


def publish_persons_by_country(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the persons table for lookups by country and return a per-country summary.

    The summary is computed from the written files, so it shows that no spelling of a country was
    lost or merged. Use ``layout.read_country`` for lookups.
    """
    workspace = workspace or Workspace.fresh(spark, "publish")
    persons = read_table(spark, data_dir, "persons")
    return summarize_by_country(publish_by_country(workspace, persons))


def dedupe_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by id, returning one full record and the row count for each id.

    Like the load, this keeps the first record ingested. Rows with a null id form a single group.
    """
    return identity.first_record_per_id(read_table(spark, data_dir, "raw_persons"))


def dedupe_by_content_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id, email and birthday, assigning a surrogate key that exposes none of them.

    The source reuses ids, so deduplicating by id alone would merge different people. The key is
    deterministic across runs.
    """
    return identity.assign_person_keys(read_table(spark, data_dir, "raw_persons"))


def id_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids shared by different people and count the records lost by deduplicating on id.

    Returns one row per id with more than one distinct (email, birthday) pair. ``records_lost``
    counts the records whose pair differs from that of the id's first record.
    """
    return identity.find_id_collisions(read_table(spark, data_dir, "raw_persons"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw records into people or households by shared emails and phone numbers.

    Ids are not used for matching because they are reused and reissued. Returns one row per record,
    with its cluster's first record, size and distinct id count.
    """
    return identity.contact_clusters(read_table(spark, data_dir, "raw_persons"))


def strict_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each load would succeed as an atomic insert with a 32-bit key.

    The counts explain each rejection: null, out-of-range or existing ids, or unparseable
    birthdays. Nothing is written.
    """
    records = read_table(spark, data_dir, "raw_persons")
    return audits.check_strict_load(records, read_table(spark, data_dir, "persons"))


def staging_funnel(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Reconcile row counts between the raw input and staging.

    Returns eight rows: one per filter rule in the order applied, then one for the staged rows. A
    row is attributed to the first rule that drops it, so the counts sum to the input row count.
    """
    settings = settings or Settings.from_environment()
    return audits.build_staging_funnel(
        read_table(spark, data_dir, "raw_persons"), settings.as_of
    )


def age_rule_impact(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Count records that change bucket because the load's age calculation ignores month and day.

    Returns one row per combination of assigned bucket and bucket by completed years. Ages below
    and above the staging range are also treated as buckets.
    """
    settings = settings or Settings.from_environment()
    return audits.compare_age_buckets(
        read_table(spark, data_dir, "raw_persons"), settings.as_of
    )


def decade_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup stored persons into decade-aligned age groups and count the labels that differ.

    The load's label starts at the exact age, so it reveals more than a decade-aligned label would.
    Null or negative ages get a null group.
    """
    return audits.decade_groups(read_table(spark, data_dir, "persons"))
