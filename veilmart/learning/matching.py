"""Record linkage: learn from labelled pairs whether two raw records refer to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    levenshtein,
    lit,
    lower,
    nullif,
    struct,
    substring_index,
    trim,
    when,
)

from veilmart.functions.text import comparable_email, comparable_phone
from veilmart.learning.training import fit_logistic, probability, assign_split
from veilmart.load.screening import deduplicate_records
from veilmart.operators.joins import salted_join
from veilmart.operators.skew import find_hot_keys
from veilmart.storage import leaves_only_result, materialize

# Agreement levels for a field, one-hot encoded as features with DIFFERENT as the baseline.
DIFFERENT, MISSING, CLOSE, SAME = range(4)
# Maximum Levenshtein distance at which two values count as CLOSE.
MAX_EDIT_DISTANCE = 2


def normalize_comparison_fields() -> dict[str, Column]:
    """Return a normalized expression for each comparison field. Blank strings become null."""
    text_fields = {
        "firstname": "firstname",
        "lastname": "lastname",
        "birthday": "birthday",
        "street": "address.street",
        "city": "address.city",
    }
    email = comparable_email(col("email"))
    return {
        "id": col("id").cast("string"),
        "mailbox": substring_index(email, "@", 1),
        "phone": comparable_phone(col("phone")),
        **{
            name: nullif(lower(trim(path)), lit(""))
            for name, path in text_fields.items()
        },
    }


@leaves_only_result
def compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute per-field agreement levels for each pair, dropping pairs with a missing record."""
    fields = normalize_comparison_fields()
    paired_seqs = pairs.select(explode(array("seq_a", "seq_b")).alias("seq")).distinct()
    paired = salted_join(records, paired_seqs, ["seq"], "left_semi", spread_by="seq")
    lookup = deduplicate_records(
        paired, *[expr.alias(name) for name, expr in fields.items()]
    )
    lookup = materialize(lookup, "sides").select("seq", struct(*fields))
    joined = pairs
    for side in ("a", "b"):
        key = f"seq_{side}"
        hot_keys = find_hot_keys(pairs, [key])
        joined = salted_join(
            joined, lookup.toDF(key, side), [key], spread_by="pair_id", hot=hot_keys
        )
    levels = [
        _agreement_level(col("a")[name], col("b")[name]).alias(name) for name in fields
    ]
    return joined.select("pair_id", "same_person", *levels)


def score_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Train the match model and return each pair's ``split`` and match ``probability``.

    Agreement levels are symmetric, so swapping the two records does not change the score.
    """
    split = assign_split(col("pair_id"), isnull("same_person"), "unreviewed")
    compared = compare_pairs(pairs, records).withColumn("split", split)
    fields = list(normalize_comparison_fields())
    features = {
        f"{name}_{level}": col(name) == level
        for name in fields
        for level in (MISSING, CLOSE, SAME)
    }
    training = compared.filter(col("split") == "train")
    pattern_counts = training.groupBy(
        *fields, col("same_person").alias("label")
    ).count()
    match_probability = probability(
        fit_logistic(pattern_counts, features).log_odds(features)
    )
    scored = compared.select("pair_id", "split", match_probability.alias("probability"))
    return scored.withColumn("is_match", col("probability") >= 0.5)


def _agreement_level(a: Column, b: Column) -> Column:
    return (
        when(a.isNull() | b.isNull(), MISSING)
        .when(a == b, SAME)
        .when(levenshtein(a, b, MAX_EDIT_DISTANCE) >= 0, CLOSE)
        .otherwise(DIFFERENT)
    )
