"""Stretches of a text, as arrays of ``struct<start, stop>`` in which ``stop`` is not included."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    get,
    length,
    lit,
    nvl,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from veilmart.llm.corpus import text_bytes, join_findings
from veilmart.llm.workers import prepare_workers

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def merge_spans(spans: Column) -> Column:
    """The maximal runs that some spans cover, in order. Spans that touch become one."""

    def runs(edges: Column) -> Column:
        # With starts and stops sorted apart, a gap lies wherever a stop precedes the next start.
        starts, stops = edges["starts"], edges["stops"]
        opening = F.filter(starts, lambda at, i: nvl(get(stops, i - 1) < at, lit(True)))
        closing = F.filter(stops, lambda at, i: nvl(at < get(starts, i + 1), lit(True)))
        return zip_with(
            opening,
            closing,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    edges = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["stop"]).alias("stops"),
    )
    # Passing the sorted arrays through a lambda sorts them once, not once per element.
    return transform(array(edges), runs)[0]


def total_span_length(spans: Column) -> Column:
    """The total length of merged spans."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["stop"] - span["start"]
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """The bytes that are left of a text when its merged spans are cut out."""

    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, map(_split_around_spans, texts, cuts)), pa.binary()
        )

    return arrow_udf(cut, "binary")(data, spans)


def remove_document_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """The documents, with all columns, without the byte ``spans`` found for their ``ROW_KEY``.

    A character that a cut runs through is removed whole, and ``n_chars``, if there is such a
    column, follows the text. A document of which only white space is left is dropped. Those without
    findings stay exactly as they are.
    """

    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        remains = map(_split_around_spans, texts, cuts)
        joined = (
            "".join(part.decode(errors="ignore") for part in parts) for parts in remains
        )
        return pa.array(
            (text if text.strip() else None for text in joined), pa.string()
        )

    prepare_workers(docs.sparkSession)
    untouched = col("spans").isNull()
    data = text_bytes(when(~untouched, col("row.text")))
    left = arrow_udf(cut, "string").asNondeterministic()(data, "spans")
    edited = col("row").withField("text", col("left"))
    if "n_chars" in docs.columns:
        edited = edited.withField(
            "n_chars", length("left").cast(docs.schema["n_chars"].dataType)
        )
    # Marked as it is, the function is not copied into the filter and run a second time.
    rows = join_findings(docs, findings).withColumn("left", left)
    rows = rows.filter(untouched | col("left").isNotNull())
    rows = rows.withColumn("row", when(untouched, col("row")).otherwise(edited))
    return rows.select("row.*")


def _split_around_spans(text: pa.Scalar, spans: pa.Scalar) -> list[bytes]:
    data, parts, resume = text.as_py(), [], 0
    for span in spans.as_py() or ():
        parts.append(data[resume : span["start"]])
        resume = span["stop"]
    return [*parts, data[resume:]]
