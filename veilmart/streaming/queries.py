"""Entry points that run each stream on a dataset's available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from veilmart.load.persons import live_persons
from veilmart.settings import Settings
from veilmart.sources.dataset import read_table, stream_table, table_location
from veilmart.storage import Workspace
from veilmart.streaming import monitors, pages, persons

_VALUE_COLUMNS = ("age", "email_provider", "country", "masked_zipcode")


def stream_land_pages(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Parse incoming API responses and ingest each of their records exactly once.

    Run options are ignored: every usable response is ingested in full. The rest are written to the
    dead-letter table ``unusable_responses``.
    """
    workspace = workspace or Workspace.fresh(spark, "stream")
    pages.land_pages(
        workspace, stream_table(spark, data_dir, "api_responses")
    ).awaitTermination()
    return pages.streamed_records(workspace).read()


def stream_run_progress(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Track each run's progress from its responses to detect when it is complete and ready to load.

    Returns one row per valid run that has a response. The state is ``ended_with_gaps`` once every
    page has been fetched or has exhausted its retries, and at least one was not fetched.
    """
    workspace = workspace or Workspace.fresh(spark, "stream")
    responses = stream_table(spark, data_dir, "api_responses")
    runs = read_table(spark, data_dir, "fetch_runs")
    pages.track_runs(workspace, responses, runs).awaitTermination()
    return pages.run_progress(workspace).read().drop("revision")


def stream_mask_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Mask raw records as they arrive, so that only masked rows reach the output.

    Returns one row per raw record, regardless of how many duplicates arrive or how late.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "stream")
    records = stream_table(spark, data_dir, "raw_persons")
    persons.mask_stream(workspace, records, settings.as_of).awaitTermination()
    return persons.masked_records(workspace).read()


def stream_dedupe_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Append each new ID exactly once and quarantine key conflicts.

    Returns the new persons, with ``seq`` identifying each one's source record. Rejected records
    are written to the ``set_aside`` table.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "stream")
    records = stream_table(spark, data_dir, "raw_persons")
    existing_persons = read_table(spark, data_dir, "persons")
    persons.load_new_ids(
        workspace, records, existing_persons, settings.as_of
    ).awaitTermination()
    return persons.new_persons(workspace).read().select("id", "seq", *_VALUE_COLUMNS)


def stream_upsert_persons(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert the stream of raw records into a copy of the persons table.

    Returns the full table. ``last_seq`` identifies the latest record for each ID, and is null for
    existing rows that were not updated.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "stream")
    table = live_persons(workspace, copy_of=table_location(data_dir, "persons"))
    records = stream_table(spark, data_dir, "raw_persons")
    persons.upsert_stream(workspace, records, settings.as_of).awaitTermination()
    return (
        table.read()
        .select("id", *_VALUE_COLUMNS, "seq")
        .withColumnRenamed("seq", "last_seq")
    )


def stream_top_countries(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rank countries by users of one email provider, updating as person records stream in.

    Returns the top three ranks as of the last batch, including ties.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "stream")
    persons_stream = stream_table(spark, data_dir, "persons")
    monitors.rank_countries(workspace, persons_stream, settings).awaitTermination()
    return monitors.country_ranking(workspace).read()


def stream_quality_windows(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Monitor the completeness and format validity of incoming records by fetch date.

    Returns one row per UTC day. Daily windows never close, so late records still update the metrics
    for their fetch date.
    """
    workspace = workspace or Workspace.fresh(spark, "stream")
    records = stream_table(spark, data_dir, "raw_persons")
    monitors.watch_quality(workspace, records).awaitTermination()
    return monitors.daily_quality(workspace).read()
