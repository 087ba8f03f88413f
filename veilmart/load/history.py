"""SCD Type 2 history of each id's masked attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from veilmart.load.masking import unmasked_columns
from veilmart.operators.running import with_prefix_sum
from veilmart.operators.versions import build_scd2_versions
from veilmart.storage import Table, Workspace, materialize

TRACKED_COLUMNS = ("email_provider", "country", "masked_zipcode")


def history_table(workspace: Workspace) -> Table:
    """Return the workspace table that stores the output of ``person_versions``."""
    return workspace.table("person_history")


def history_input_columns() -> list[Column]:
    """Return the raw columns needed to build versions, in addition to ``id`` and ``seq``."""
    address = struct("address.country", "address.zipcode").alias("address")
    return [col("fetched_at"), col("email"), address]


def person_versions(records: DataFrame, hot: Sequence[int] | None = None) -> DataFrame:
    """Return one row per id and period with unchanged provider, country and masked zipcode.

    Records are ordered by fetch time, even if they arrive late. Reverting to an earlier state
    creates a new version. Pass ``hot`` if the hot ids are already known.
    """
    events = records.filter(isnotnull("id")).select(
        "id", "fetched_at", "seq", *unmasked_columns()
    )
    return build_scd2_versions(
        events, "id", "fetched_at", "seq", TRACKED_COLUMNS, hot
    ).select(
        "id",
        "version",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "records",
    )


def version_numbers(
    records: DataFrame, seqs: DataFrame, hot: Sequence[int] | None = None
) -> DataFrame:
    """Map each record in ``seqs`` with a non-null id to a ``version_number`` unique across ids.

    Records are sorted together with version starts, then numbered by a running count of the starts.
    """
    sort_key = struct("fetched_at", "seq").alias("moment")
    events = records.filter(isnotnull("id")).select(
        "id", sort_key, "seq", *unmasked_columns()
    )
    versions = build_scd2_versions(events, "id", "moment", "seq", TRACKED_COLUMNS, hot)
    requested = (
        events.select("id", "moment", "seq").distinct().join(seqs, "seq", "left_semi")
    )
    timeline = requested.select(
        "id", "moment", lit(True).alias("is_record"), lit(0).alias("starts")
    )
    timeline = timeline.union(versions.select("id", "valid_from", lit(False), lit(1)))
    order_by = ["id", "moment", "is_record"]
    numbered = with_prefix_sum(
        materialize(timeline, "marks"), order_by, "starts", "version_number"
    )
    return numbered.filter("is_record").select("moment.seq", "version_number")
