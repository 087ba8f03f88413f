"""Streaming jobs that keep the country ranking and data quality metrics up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from veilmart.functions.formats import is_valid_record
from veilmart.functions.periods import utc_day, utc_midnight
from veilmart.load.masking import unmasked_columns
from veilmart.models.marts import top_countries
from veilmart.models.staging import stage, usage_by, with_percentage
from veilmart.settings import Settings
from veilmart.sources.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, struct
from veilmart.storage import Table, Workspace, cached
from veilmart.streaming.batches import start, unseen

_DAILY_COUNTS = ("records", "null_providers", "null_countries", "valid_records")


def country_ranking(workspace: Workspace) -> Table:
    """Return the table of top countries by users of the email provider, as of the last batch."""
    schema = struct(
        country=TEXT,
        gmail_users=LONG,
        total_users=LONG,
        gmail_percentage=DOUBLE,
        rank=LONG,
    )
    return workspace.table("country_ranking", schema).create()


def rank_countries(
    workspace: Workspace,
    persons: DataFrame,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite ``country_ranking`` after every batch. The state is two counts per country."""
    ranking_table = country_ranking(workspace)

    def write_batch(country_counts: DataFrame, batch_id: int) -> None:
        with cached(country_counts):
            ranking_table.replace(with_percentage(top_countries(country_counts)))

    counts = usage_by(stage(persons), settings, "country")
    return start(
        workspace, "rank_countries", counts, write_batch, every, output_mode="complete"
    )


def daily_quality(workspace: Workspace) -> Table:
    """Return the table of record completeness and validity metrics per UTC fetch date."""
    count_fields = dict.fromkeys(_DAILY_COUNTS, LONG)
    schema = struct(window_start=TIMESTAMP, **count_fields, valid_share=DOUBLE)
    return workspace.table("daily_quality", schema).create()


def watch_quality(
    workspace: Workspace, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``daily_quality`` up to date. Late records update the metrics for their fetch date.

    ``counted_records`` tracks the batch in which each record first arrived, and ``batch_counts``
    stores each batch's daily counts. Replaying a batch adds no duplicates to either table.
    """
    counts_schema = struct(
        batch=LONG, window_start=TIMESTAMP, **dict.fromkeys(_DAILY_COUNTS, LONG)
    )
    counted_table = workspace.table(
        "counted_records", struct(counts_schema, seq=LONG)
    ).create()
    batch_counts_table = workspace.table("batch_counts", counts_schema).create()
    quality_table = daily_quality(workspace)
    window_start = utc_midnight(utc_day(col("fetched_at"))).alias("window_start")
    flags = (lit(True), isnull("email_provider"), isnull("country"), is_valid_record())
    flagged_records = records.select("seq", window_start, *unmasked_columns()).select(
        "seq",
        "window_start",
        *[flag.cast("long").alias(name) for name, flag in zip(_DAILY_COUNTS, flags)],
    )
    sum_exprs = [F.sum(name).alias(name) for name in _DAILY_COUNTS]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with unseen(batch, counted_table, ["seq"]) as new_records:
            counted_table.append(new_records.withColumn("batch", lit(batch_id)))
        in_batch = col("batch") == batch_id
        if batch_counts_table.read().filter(in_batch).isEmpty():
            by_day = (
                counted_table.read().filter(in_batch).groupBy("batch", "window_start")
            )
            batch_counts_table.append(by_day.agg(*sum_exprs))
        totals = batch_counts_table.read().groupBy("window_start").agg(*sum_exprs)
        quality_table.replace(
            totals.withColumn("valid_share", try_divide("valid_records", "records"))
        )

    return start(workspace, "watch_quality", flagged_records, write_batch, every)
