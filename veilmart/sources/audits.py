"""Audits of the source API and of each run, computed from the request log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    map_entries,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, StringType, VariantType

from veilmart.functions.json import json_integer, json_type
from veilmart.functions.numbers import percentage, sum_or_zero
from veilmart.sources.responses import (
    ID_ONLY_SCHEMA,
    MAX_ATTEMPTS,
    PAGE_KEY,
    REQUEST_KEY,
    envelope,
    is_success,
    select_pages_to_land,
    select_records_to_land,
    page_outcomes,
    parse_response_log,
    parse_usable_data,
)
from veilmart.sources.runs import build_page_requests, valid_runs
from veilmart.sources.schemas import ADDRESS, RECORD
from veilmart.storage import materialize

DECLARED_FIELDS = (*RECORD.names, *(f"address.{name}" for name in ADDRESS.names))

_ANY_OBJECT = MapType(StringType(), VariantType())


def find_missing_pages(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return planned requests with no usable response yet, with their attempt count and reason."""
    attempts = responses.select(
        "run_id",
        col("page_no").cast("long"),
        "attempt",
        parse_usable_data().isNotNull().alias("usable"),
    )
    page_stats = attempts.groupBy(*PAGE_KEY).agg(
        count_distinct("attempt").alias("attempts"), F.max("usable").alias("fetched")
    )
    attempt_count = coalesce("attempts", lit(0))
    reason = when(attempt_count == 0, "never_requested").when(
        attempt_count < MAX_ATTEMPTS, "interrupted"
    )
    return (
        build_page_requests(runs)
        .join(page_stats, PAGE_KEY, "left")
        .filter(~col("fetched").eqNullSafe(True))
        .withColumns(
            {"attempts_made": attempt_count, "reason": reason.otherwise("exhausted")}
        )
        .drop("attempts", "fetched")
    )


def summarize_retries(responses: DataFrame) -> DataFrame:
    """Aggregate success rate, records and elapsed time by attempt number and previous result.

    ``after`` is null for a page's first logged attempt, and ``usable`` for a redundant retry.
    """
    result = when(isnull("records"), col("error")).otherwise("usable").alias("result")
    attempts = parse_response_log(responses).select(
        *REQUEST_KEY, "elapsed_ms", "records", result
    )
    previous_result = lag("result").over(
        Window.partitionBy(*PAGE_KEY).orderBy("attempt")
    )
    return (
        attempts.distinct()
        .withColumn("after", previous_result)
        .groupBy("attempt", "after")
        .agg(
            count("*").alias("requests"),
            count("records").alias("usable"),
            percentage(count("records"), count("*")).alias("usable_percentage"),
            sum_or_zero(col("records")).alias("records"),
            sum_or_zero(col("elapsed_ms")).alias("elapsed_ms"),
        )
    )


def count_responses_by_envelope(responses: DataFrame) -> DataFrame:
    """Count responses by HTTP status, body kind and envelope code.

    ``accepted`` rows with an error code are errors that the fetch job silently accepts.
    """
    parsed = responses.select(
        *REQUEST_KEY,
        "http_status",
        (coalesce(octet_length("body"), lit(0)) == 0).alias("no_body"),
        envelope().alias("envelope"),
    )
    record_count = array_size("envelope.data")
    body_kind = (
        when(col("no_body"), "none")
        .when(isnull("envelope"), "not_json")
        .when(record_count.isNull(), "no_data")
        .when(record_count == 0, "empty")
        .otherwise("records")
    )
    classified = parsed.select(
        *REQUEST_KEY,
        "http_status",
        body_kind.alias("body_kind"),
        json_integer(col("envelope.code")).alias("envelope_code"),
        record_count.alias("records"),
    ).distinct()
    return (
        classified.groupBy("http_status", "body_kind", "envelope_code")
        .agg(
            count("*").alias("responses"), sum_or_zero(col("records")).alias("records")
        )
        .withColumn(
            "accepted", is_success() & col("body_kind").isin("empty", "records")
        )
    )


def summarize_run_delivery(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare planned, fetched and kept counts for each valid run."""
    log = materialize(parse_response_log(responses, ID_ONLY_SCHEMA), "ids")
    outcomes = page_outcomes(log)
    fetch_counts = outcomes.groupBy("run_id").agg(
        count("records").alias("pages_fetched"),
        F.sum("records").alias("records_fetched"),
    )
    id_counts = select_records_to_land(
        log, select_pages_to_land(outcomes, runs)
    ).groupBy("run_id")
    id_counts = id_counts.agg(count_distinct("id").alias("distinct_ids"))
    records_kept = least("total", "records_fetched")
    return (
        valid_runs(runs)
        .join(fetch_counts, "run_id", "left")
        .join(id_counts, "run_id", "left")
        .fillna(0, ["pages_fetched", "records_fetched", "distinct_ids"])
        .select(
            "run_id",
            col("pages").alias("pages_planned"),
            "pages_fetched",
            "records_fetched",
            records_kept.alias("records_kept"),
            (col("total") - records_kept).alias("shortfall"),
            "distinct_ids",
            (records_kept == 0).alias("is_empty"),
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Compare the fields and JSON types observed in usable responses with the declared fields.

    A declared field that is missing from a record is counted under the type ``absent``.
    """
    log = responses.withColumn("entry", monotonically_increasing_id())
    records = log.select(
        *REQUEST_KEY, "entry", explode(parse_usable_data(_ANY_OBJECT)).alias("record")
    )
    address = try_element_at("record", lit("address")).try_cast(_ANY_OBJECT)
    # Count schema signatures per log row on the map side. Duplicate log rows then produce
    # identical counts, which distinct() removes.
    signature_counts = (
        records.filter(isnotnull("record"))
        .withColumn("address", address)
        .withColumns(
            {
                "outer": _schema_signature("record"),
                "inner": _schema_signature("address"),
            }
        )
        .groupBy(*REQUEST_KEY, "entry", "outer", "inner")
        .agg(count("*").alias("records"))
        .drop("entry")
        .distinct()
    )

    def add_address_prefix(entry: Column) -> Column:
        return entry.withField("field", concat(lit("address."), entry["field"]))

    def mark_absent(name: Column) -> Column:
        return struct(name.alias("field"), lit("absent").alias("json_type"))

    observed = concat(
        "outer", coalesce(transform("inner", add_address_prefix), array())
    )
    missing = array_except(lit(list(DECLARED_FIELDS)), observed["field"])
    entries = array_distinct(concat(observed, transform(missing, mark_absent)))
    return (
        signature_counts.select("run_id", "records", inline(entries))
        .groupBy("field", "json_type")
        .agg(F.sum("records").alias("records"), count_distinct("run_id").alias("runs"))
        .withColumn("declared", col("field").isin(*DECLARED_FIELDS))
    )


def _schema_signature(map_col: str) -> Column:
    """Return an object's field names and JSON types.

    Signatures have low cardinality, so records are aggregated by signature first.
    """

    def to_typed_field(entry: Column) -> Column:
        return struct(
            entry["key"].alias("field"), json_type(entry["value"]).alias("json_type")
        )

    return transform(map_entries(map_col), to_typed_field)
