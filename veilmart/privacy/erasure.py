"""Apply erasure requests to the landing, history and persons tables.

A request specifies an id, email or phone. It matches landed records with any of those identifiers,
then cascades to all data stored under the requested id or the matched records' ids, but no further.
The source reuses ids and offices share phones, so an identifier with too many distinct birthdays
is treated as ambiguous: it matches nothing, and a request that specifies it is flagged for review.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    sha2,
    to_json,
)

from veilmart.functions.text import comparable_email, comparable_phone
from veilmart.load.history import (
    history_input_columns,
    history_table,
    person_versions,
    version_numbers,
)
from veilmart.load.persons import landing_table, persons_table
from veilmart.operators.joins import salted_join, avoid_broadcast_if_large
from veilmart.operators.reshape import explode_rows, combine_on_keys, union_by_name
from veilmart.operators.skew import find_hot_keys
from veilmart.storage import Workspace, materialize, scratch_scope
from veilmart.storage.changes import delete_matching, locate_keys, replace_matching
from veilmart.storage.scratch import shuffle_cleanup

MAX_BIRTHDAYS = 5

_COUNT_COLUMNS = ("landed_records", "history_versions", "stored_persons")


def erase(
    workspace: Workspace, requests: DataFrame, max_birthdays: int = MAX_BIRTHDAYS
) -> DataFrame:
    """Apply the requests and return ``erasure_report``, counting each as if it ran in isolation.

    The landing table is updated last because it is needed to resolve requests to their records.
    This makes the job safe to rerun after an interruption.
    """
    landing = landing_table(workspace)
    persons = persons_table(workspace)
    records = landing.read()
    with scratch_scope(), shuffle_cleanup(workspace.spark):
        # Deduplicate requests: those with the same identifiers hash to the same claim key.
        claim_key = sha2(to_json(_identifiers()), 256).alias("claim")
        contacts = array(*_contact_identifiers()).alias("contacts")
        keyed_requests = materialize(
            requests.select("request_id", claim_key, "id", contacts), "requests"
        )
        hot = _find_hot_identifiers(records)

        requested_contacts = (
            keyed_requests.select("claim", explode("contacts").alias("value"))
            .dropna()
            .distinct()
        )
        contact_keys = avoid_broadcast_if_large(
            requested_contacts.select("value").distinct()
        )
        contact_records = _lookup_records(
            _extract_identifiers(records, explode(contacts)), contact_keys, hot
        )
        contact_matches, ambiguous_contacts = _match_claims(
            requested_contacts, contact_records, hot, max_birthdays
        )
        contact_matches = materialize(contact_matches, "reached")

        # Look up requested and matched ids in one pass, which also reads the history input columns.
        requested_ids = keyed_requests.select("claim", col("id").alias("value"))
        candidate_ids = materialize(
            requested_ids.union(contact_matches.select("claim", "id"))
            .dropna()
            .distinct(),
            "ids",
        )
        id_records = _lookup_records(
            _extract_identifiers(records, col("id"), *history_input_columns()),
            _materialize_distinct_keys(candidate_ids, "value"),
            hot,
        )
        id_matches, ambiguous_ids = _match_claims(
            candidate_ids, id_records, hot, max_birthdays
        )
        to_erase = materialize(contact_matches.union(id_matches).distinct(), "erased")

        unambiguous_ids = candidate_ids.join(
            ambiguous_ids, "value", "left_anti"
        ).withColumnRenamed("value", "id")
        person_keys = locate_keys(
            persons, _materialize_distinct_keys(unambiguous_ids, "id"), ["id"]
        )
        person_keys = avoid_broadcast_if_large(materialize(person_keys, "stored"))

        erased_seqs = _materialize_distinct_keys(to_erase, "seq")
        affected_ids = _materialize_distinct_keys(to_erase, "id")
        hot_ids = find_hot_keys(id_records, ["id"])
        history_records = salted_join(
            id_records, affected_ids, ["id"], "left_semi", spread_by="seq", hot=hot_ids
        )
        history_records = materialize(
            history_records.drop("value", "birthday"), "timelines"
        )
        person_matches = unambiguous_ids.join(person_keys, "id", "left_semi")
        flagged_claims = [
            requested_contacts.join(ambiguous_contacts, "value"),
            requested_ids.join(ambiguous_ids, "value"),
        ]
        flagged_claims = union_by_name(df.select("claim") for df in flagged_claims)
        metrics = [
            _count_erased_records(
                to_erase, version_numbers(history_records, erased_seqs, hot_ids)
            ),
            person_matches.groupBy("claim").agg(count("*").alias("stored_persons")),
            flagged_claims.groupBy("claim").agg(lit(True).alias("needs_review")),
        ]
        report = workspace.table("erasure_report").replace(
            _build_erasure_report(keyed_requests, metrics)
        )

        delete_matching(persons, person_keys, ["id"])
        # The history records are already deduplicated, so there is no skew on seq.
        remaining = salted_join(
            history_records, erased_seqs, ["seq"], "left_anti", spread_by="seq", hot=[]
        )
        if (history := history_table(workspace)).exists():
            versions = materialize(person_versions(remaining, hot_ids), "versions")
            replace_matching(
                history, affected_ids, ["id"], versions, then_by=["version"]
            )
        delete_matching(landing, erased_seqs, ["seq"])
    workspace.warn_of_leftovers()
    return report


def _tagged_id() -> Column:
    return concat(lit("id:"), col("id").cast("string"))


def _contact_identifiers() -> list[Column]:
    email = concat(lit("email:"), comparable_email(col("email")))
    phone = concat(lit("phone:"), comparable_phone(col("phone")))
    return [email, phone]


def _identifiers() -> Column:
    """Return an array of the normalized id, email and phone, each type-prefixed or null."""
    return array(_tagged_id(), *_contact_identifiers())


def _find_hot_identifiers(records: DataFrame) -> list[int]:
    """Find hot ids and contacts in one pass. Hashing skips nulls, so each hashes as one column."""
    keys = [{"id": col("id"), "contact": None}]
    keys += [{"id": None, "contact": contact} for contact in _contact_identifiers()]
    return find_hot_keys(
        records.select(explode_rows(keys)).dropna("all"), ["id", "contact"]
    )


def _extract_identifiers(
    records: DataFrame, identifier: Column, *extra_cols: Column
) -> DataFrame:
    identifiers = records.select(
        "seq", "id", "birthday", identifier.alias("value"), *extra_cols
    )
    return identifiers.filter(isnotnull("value"))


def _materialize_distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Materialize a column's distinct non-null values for reuse across joins."""
    return avoid_broadcast_if_large(
        materialize(df.select(column).dropna().distinct(), "keys")
    )


def _lookup_records(
    records: DataFrame, lookup_keys: DataFrame, hot: list[int]
) -> DataFrame:
    """Return the records that match a lookup key, deduplicated and materialized for reuse."""
    matches = salted_join(
        records, lookup_keys, ["value"], "left_semi", spread_by="seq", hot=hot
    )
    return materialize(matches.distinct(), "seen")


def _match_claims(
    claims: DataFrame, records: DataFrame, hot: list[int], max_birthdays: int
) -> tuple[DataFrame, DataFrame]:
    """Return the records matched by each claim, and the identifiers excluded as ambiguous."""
    birthday_counts = records.groupBy("value").agg(
        count_distinct("birthday").alias("birthdays")
    )
    ambiguous = birthday_counts.filter(col("birthdays") > max_birthdays).select("value")
    ambiguous = avoid_broadcast_if_large(materialize(ambiguous, "shared"))
    unambiguous = claims.join(ambiguous, "value", "left_anti")
    matches = salted_join(
        avoid_broadcast_if_large(records),
        unambiguous,
        ["value"],
        spread_by="seq",
        hot=hot,
    )
    return matches.select("claim", "seq", "id"), ambiguous


def _count_erased_records(erased_records: DataFrame, versions: DataFrame) -> DataFrame:
    return (
        erased_records.join(versions, "seq", "left")
        .groupBy("claim")
        .agg(
            count("*").alias("landed_records"),
            count_distinct("version_number").alias("history_versions"),
        )
    )


def _build_erasure_report(requests: DataFrame, metrics: list[DataFrame]) -> DataFrame:
    metrics_by_claim = combine_on_keys(metrics, ["claim"])
    report = salted_join(
        requests, metrics_by_claim, ["claim"], "left", spread_by="request_id"
    )
    return (
        report.select("request_id", *_COUNT_COLUMNS, "needs_review")
        .fillna(0)
        .fillna(False)
    )
