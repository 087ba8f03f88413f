"""Identity resolution for a source that reuses ids across people and assigns people new ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from veilmart.functions.text import comparable_email, comparable_phone, fingerprint
from veilmart.load.screening import deduplicate_records
from veilmart.operators.components import connected_components
from veilmart.operators.dedupe import first_per_key
from veilmart.operators.joins import salted_join
from veilmart.operators.reshape import union_by_name
from veilmart.operators.skew import find_hot_keys, is_hot, hot_keys_from_counts
from veilmart.sources.schemas import DETAILS
from veilmart.storage import leaves_only_result, materialize

IDENTITY_COLUMNS = ("id", "email", "birthday")


def first_record_per_id(records: DataFrame) -> DataFrame:
    """Return each id's first full record and its ``row_count``. Null ids form a single group."""
    details = records.select("id", "seq", *DETAILS.names)
    return first_per_key(details, ["id"], ["seq"], count("*").alias("row_count"))


def assign_person_keys(records: DataFrame, secret: str = "") -> DataFrame:
    """Return one row per combination of id, email and birthday, with a stable ``person_key``.

    Setting a ``secret`` prevents anyone from computing the key by guessing those three values.
    """
    key = fingerprint(lit(secret), *map(col, IDENTITY_COLUMNS))
    return _aggregate_identities(records).select(
        "first_seq", "id", key.alias("person_key"), "records"
    )


def find_id_collisions(records: DataFrame) -> DataFrame:
    """Find ids with multiple identities, and count the records lost by keeping only the first.

    Records of a non-hot id are shuffled once, to a single task. Those of a hot id stay distributed.
    """
    records = records.filter(isnotnull("id"))
    is_hot_id = is_hot(["id"], find_hot_keys(records, ["id"]))
    id_stats = [
        _count_collisions_single_shuffle(records.filter(~is_hot_id)),
        _count_hot_id_collisions(records.filter(is_hot_id)),
    ]
    collisions = union_by_name(id_stats).filter(col("identities") > 1)
    return collisions.select(
        "id", "records", "identities", "loads", "first_seq", "records_lost"
    )


@leaves_only_result
def contact_clusters(records: DataFrame) -> DataFrame:
    """Cluster records that are transitively linked by shared emails or phone numbers.

    A cluster is identified by its lowest ``seq``. Only records that link two shared contacts add
    edges to the graph; the others inherit their anchor's component or form singleton clusters.
    """
    anchored = materialize(_find_contact_anchors(records), "anchors")
    singletons = anchored.filter(isnull("anchor")).select(
        "seq",
        col("seq").alias("cluster_seq"),
        lit(1).cast("long").alias("cluster_size"),
        isnotnull("id").cast("long").alias("cluster_ids"),
    )
    linked = anchored.filter(isnotnull("anchor"))
    components = connected_components(
        linked.select("anchor", "other_anchor").toDF("a", "b")
    )
    components = components.withColumnRenamed("vertex", "anchor")
    members = salted_join(linked, components, ["anchor"], "left", spread_by="seq")
    members = members.select(
        "seq", "id", coalesce("component", "anchor").alias("component")
    )
    members = materialize(members, "members")
    cluster_stats = members.groupBy("component").agg(
        F.min("seq").alias("cluster_seq"),
        count("*").alias("cluster_size"),
        count_distinct("id").alias("cluster_ids"),
    )
    clustered = salted_join(
        members.drop("id"), cluster_stats, ["component"], spread_by="seq"
    )
    return singletons.unionByName(clustered.drop("component"))


def _aggregate_identities(records: DataFrame) -> DataFrame:
    grouped = deduplicate_records(records, *IDENTITY_COLUMNS).groupBy(*IDENTITY_COLUMNS)
    return grouped.agg(F.min("seq").alias("first_seq"), count("*").alias("records"))


def _count_collisions_single_shuffle(records: DataFrame) -> DataFrame:
    """Compute collision statistics for each id with multiple rows, using a single shuffle by id."""
    id_window = Window.partitionBy("id")
    load_rank = dense_rank().over(id_window.orderBy(asc_nulls_last("load_id")))
    ranked = records.withColumn("load", when(isnull("load_id"), 0).otherwise(load_rank))
    counts = {
        "loads": F.max("load").over(id_window).cast("long"),
        "rows": count("*").over(id_window),
    }
    candidates = deduplicate_records(
        ranked.withColumns(counts).filter(col("rows") > 1), *IDENTITY_COLUMNS, "loads"
    )

    ranked = candidates.withColumn(
        "who", dense_rank().over(id_window.orderBy("email", "birthday"))
    )
    is_lost = col("who") != min_by("who", "seq").over(id_window)
    return first_per_key(
        ranked.select("id", "seq", "loads", "who", is_lost.cast("long").alias("lost")),
        ["id"],
        ["seq"],
        count("*").alias("records"),
        F.max("who").cast("long").alias("identities"),
        F.min("seq").alias("first_seq"),
        F.sum("lost").alias("records_lost"),
    )


def _count_hot_id_collisions(records: DataFrame) -> DataFrame:
    """Compute collision statistics for hot ids, using partial aggregation before each shuffle."""
    id_stats = (
        _aggregate_identities(records)
        .groupBy("id")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("identities"),
            F.min("first_seq").alias("first_seq"),
            (F.sum("records") - min_by("records", "first_seq")).alias("records_lost"),
        )
    )
    load_counts = records.groupBy("id").agg(count_distinct("load_id").alias("loads"))
    # Safe to broadcast: there are at most MAX_PIECES hot ids, regardless of input size.
    return id_stats.join(broadcast(load_counts), "id")


def _find_contact_anchors(records: DataFrame) -> DataFrame:
    """Return one row per record with the anchors of its shared contacts, or nulls if it has none.

    A contact's anchor is the first record with it. Linking to it builds a star graph, not a clique.
    """
    # Only emails contain '@', so emails and phone numbers can share a column without colliding.
    contact_array = array(
        comparable_email(col("email")), comparable_phone(col("phone"))
    )
    contacts = records.select("seq", explode(contact_array).alias("contact")).dropna()
    contact_stats = contacts.groupBy("contact").agg(
        F.min("seq").alias("anchor"),
        F.max("seq").alias("last"),
        count("*").alias("rows"),
    )
    shared = materialize(
        contact_stats.filter(col("anchor") < col("last")).drop("last"), "contacts"
    )
    hot_keys = hot_keys_from_counts(shared, ["contact"], "rows")
    links = salted_join(
        contacts, shared.drop("rows"), ["contact"], spread_by="seq", hot=hot_keys
    )
    return (
        union_by_name([records.select("seq", "id"), links.drop("contact")])
        .groupBy("seq")
        .agg(
            F.max("id").alias("id"),
            F.min("anchor").alias("anchor"),
            F.max("anchor").alias("other_anchor"),
        )
    )
