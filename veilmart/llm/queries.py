"""Queries that run each operator on its full input table and return a compact result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from veilmart.llm import spans, web_archives
from veilmart.llm.corpus import (
    in_fold,
    ensure_min_partitions,
    read_corpus_table,
    text_bytes,
)
from veilmart.llm.decontamination import find_contamination
from veilmart.llm.embedding_dedup import near_duplicate_vectors
from veilmart.llm.jaccard_join import near_duplicate_groups
from veilmart.llm.language_id import LanguageModel, identify_languages
from veilmart.llm.quality import score_quality
from veilmart.llm.sharding import ShardTree, assign_shards
from veilmart.llm.stages import pack_sequences
from veilmart.llm.substring_dedup import remove_duplicate_substrings
from veilmart.llm.token_counts import UnigramModel, count_tokens
from veilmart.llm.tokenizing import resolve_tokenizer_path
from veilmart.storage import leaves_only_result
from veilmart.storage.scratch import scratch_folder

COUNTING_VOCABULARY = "piece_bpe_32k.model"
NUM_SHARDS = 24
# Per-record storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 8
MIN_QUALITY_SCORE = 0.3


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate substrings (200+ bytes) removed per document and hash the remaining text."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        spans.total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed sequences that preserve the source mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_sequences(spark, docs, data_dir).drop("ids")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation."""
    model = UnigramModel.from_sentencepiece(resolve_tokenizer_path(COUNTING_VOCABULARY))
    return count_tokens(_read_documents(spark, data_dir), model)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after scaling to 25."""
    tree = ShardTree(NUM_SHARDS)
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    assignments = tree.grown().place(
        assign_shards(records, tree), "row.doc_id", "grown_shard"
    )
    placement_policy = lit("key").alias("law")
    return assignments.select(
        "row.*", placement_policy, "shard", "slot", "grown_shard", "region", "rack"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings at cosine similarity >= 0.98 and flag one per group to keep."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


@leaves_only_result
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in ZIP packages, then read them back and return per-record metadata."""
    pages = ensure_min_partitions(
        read_corpus_table(spark, data_dir, "pages"), "page_id"
    )
    with scratch_folder(spark, "archives") as archive_dir:
        web_archives.write_packages(pages, archive_dir)
    records = web_archives.read_records(web_archives.read_index(spark, archive_dir))
    metadata = records.withColumn("payload_bytes", length("payload").cast("long")).drop(
        "payload"
    )
    resolved = web_archives.resolve_revisits(
        metadata, ["payload_bytes", "payload_digest"]
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, LanguageModel.train(docs.filter(~held_out)))
    language = col("lang").alias("lang_pred")
    return predictions.select("doc_id", held_out.alias("held_out"), language, "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        spans.total_span_length(col("word_spans")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("word_spans") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five label folds from training."""
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scores = score_quality(_read_documents(spark, data_dir), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), width=3, threshold=0.9
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
