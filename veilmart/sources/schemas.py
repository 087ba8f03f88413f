"""Explicit schemas for all inputs. Nothing is inferred, so a missing field is read as null."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def struct(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by the named, nullable ``fields``."""
    inherited = [field for schema in schemas for field in schema]
    return StructType(
        [*inherited, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


ADDRESS = struct(street=TEXT, city=TEXT, country=TEXT, zipcode=TEXT)

# Person attributes provided by the source, excluding the id.
DETAILS = struct(
    firstname=TEXT,
    lastname=TEXT,
    email=TEXT,
    phone=TEXT,
    birthday=TEXT,
    gender=TEXT,
    address=ADDRESS,
)
RECORD = struct(struct(id=LONG), DETAILS)

FETCH_RUNS = struct(
    run_id=LONG, started_at=TIMESTAMP, gender=TEXT, batch_size=INT, total=LONG
)

API_RESPONSES = struct(
    run_id=LONG,
    page_no=INT,
    attempt=INT,
    requested_at=TIMESTAMP,
    elapsed_ms=INT,
    http_status=INT,
    body=TEXT,
)

# Records as landed by a run of the fetch job.
LANDED = struct(struct(run_id=LONG, page_no=INT, pos=INT), RECORD)

# Records from all loads, in landing order. Rows with the same ``seq`` are duplicates.
RAW_PERSONS = struct(struct(seq=LONG, load_id=LONG, fetched_at=TIMESTAMP), RECORD)

PERSONS = struct(
    id=LONG,
    age=INT,
    age_group=TEXT,
    email_provider=TEXT,
    masked_name=TEXT,
    masked_contact=TEXT,
    country=TEXT,
    masked_city=TEXT,
    masked_address=TEXT,
    masked_zipcode=TEXT,
    location_masked=BOOLEAN,
)

MATCH_LABELS = struct(pair_id=LONG, seq_a=LONG, seq_b=LONG, same_person=BOOLEAN)

ERASURE_REQUESTS = struct(
    request_id=LONG, requested_at=TIMESTAMP, id=LONG, email=TEXT, phone=TEXT
)

TABLES = {
    "fetch_runs": FETCH_RUNS,
    "api_responses": API_RESPONSES,
    "raw_persons": RAW_PERSONS,
    "persons": PERSONS,
    "match_labels": MATCH_LABELS,
    "erasure_requests": ERASURE_REQUESTS,
}
