"""Five-stage pipeline that turns raw documents into packed training sequences."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from veilmart.llm import packing, stages
from veilmart.llm.corpus import read_corpus_table
from veilmart.session import build_session
from veilmart.storage import files, leaves_only_result, materialize, scratch_scope

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("jaccard_join", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_sequences),
]


@leaves_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the dataset's ``documents`` table and return the packed pieces.

    Each stage's output is materialized as Parquet in the cluster's shared directory, where the
    next stage reads it. Only the final output is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and write the padded sequences to a directory that must not already exist."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    if files.path_exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        packing.assemble_sequences(run(spark, args.dataset)).write.parquet(args.output)


if __name__ == "__main__":
    main()
