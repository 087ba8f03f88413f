"""Small input rows. All names, contacts and addresses are made up for the tests."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from veilmart.sources.schemas import TABLES

START = datetime(2024, 1, 1, tzinfo=UTC)


def at(days=0, **timedelta_kwargs):
    return START + timedelta(days=days, **timedelta_kwargs)


def run(run_id, total=4, batch_size=2, gender="male"):
    return {
        "run_id": run_id,
        "started_at": START,
        "gender": gender,
        "batch_size": batch_size,
        "total": total,
    }


def record(
    id, country="Germany", zipcode="10115", city="Lindau", street="1 Elm Row", **fields
):
    return {
        "id": id,
        "firstname": "Orla",
        "lastname": "Quennell",
        "email": f"orla{id}@gmail.example",
        "phone": None,
        "birthday": "1990-12-31",
        "gender": "female",
        "address": {
            "street": street,
            "city": city,
            "country": country,
            "zipcode": zipcode,
        },
        **fields,
    }


def body(*records, **envelope):
    return json.dumps({"status": "OK", "code": 200, "data": list(records), **envelope})


def response(run_id, page_no, body_text, attempt=1, status=200, **fields):
    return {
        "run_id": run_id,
        "page_no": page_no,
        "attempt": attempt,
        "requested_at": at(seconds=page_no * 10 + attempt),
        "elapsed_ms": 100,
        "http_status": status,
        "body": body_text,
        **fields,
    }


def landed(seq, id, load_id=1, fetched_at=START, **fields):
    return {
        "seq": seq,
        "load_id": load_id,
        "fetched_at": fetched_at,
        **record(id, **fields),
    }


def person(id, age=34, email_provider="gmail.example", country="Germany", **fields):
    return {
        "id": id,
        "age": age,
        "age_group": "[34-43]",
        "email_provider": email_provider,
        "masked_name": "****",
        "masked_contact": "****",
        "country": country,
        "masked_city": "****",
        "masked_address": "****",
        "masked_zipcode": "10***",
        "location_masked": True,
        **fields,
    }


def make_pair(pair_id, seq_a, seq_b, same_person=None):
    return {
        "pair_id": pair_id,
        "seq_a": seq_a,
        "seq_b": seq_b,
        "same_person": same_person,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def append_table_file(data_dir, table_name, rows):
    """Atomically add a Parquet file to a table so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_dataset(data_dir, **tables):
    """Write the given rows as a dataset with two files per table. Omitted tables are written empty."""
    for table_name in TABLES:
        rows = list(tables.get(table_name, ()))
        append_table_file(data_dir, table_name, rows[0::2])
        append_table_file(data_dir, table_name, rows[1::2])
    return str(data_dir)
