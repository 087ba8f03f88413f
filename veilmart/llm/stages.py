"""Pipeline stages that turn raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the dataset directory. All stages
except the last preserve the input columns, including any beyond ``doc_id``, ``text``, ``lang`` and
``source``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, crc32, every, min_by, struct

from veilmart.llm import decontamination, jaccard_join, packing, spans, substring_dedup
from veilmart.llm.corpus import ensure_min_partitions, read_corpus_table
from veilmart.llm.language_id import LanguageModel
from veilmart.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from veilmart.storage import materialize

# The predicted language must be at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or a low-confidence language prediction.

    The model is trained on documents with a language label. Predictions depend only on the text, so
    duplicate rows get the same result. If there are no labels, every text with a letter is kept.
    """
    docs = ensure_min_partitions(docs, "doc_id")
    model = LanguageModel.train(docs)
    prediction = model.identify(spark)
    if not model.languages:
        return docs.filter(prediction["n_words"] > 0)
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (five-word shingles, Jaccard >= 0.8).

    If several rows share a retained id, the one whose text sorts first is kept. Texts without words
    never match as duplicates. Rows with a null id cannot be identified in a group and are all kept.
    """
    docs = ensure_min_partitions(docs, "doc_id")
    groups = jaccard_join.near_duplicate_groups(docs).filter(col("doc_id").isNotNull())
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("rows"),
        every(col("doc_id") == col("component_id")).alias("kept"),
    )
    # Materialize only the ids with rows to drop, so the result can be broadcast when it is small.
    duplicate_ids = materialize(
        id_stats.filter(~col("kept") | (col("rows") > 1)), "duplicates"
    )
    unaffected_docs = docs.join(
        duplicate_ids.select("doc_id"), "doc_id", "left_anti"
    ).to(docs.schema)
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unaffected_docs
    candidates = docs.select(
        "doc_id", struct("text").alias("order"), struct("*").alias("row")
    )
    candidates = candidates.join(repeated_ids, "doc_id", "left_semi").groupBy("doc_id")
    return unaffected_docs.union(
        candidates.agg(min_by("row", "order").alias("row")).select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and drop documents left blank.

    Other documents are unchanged, even if null or empty. Ids may be null or duplicated.
    """
    docs = ensure_min_partitions(docs, "doc_id")
    return spans.remove_document_spans(docs, substring_dedup.repeated_spans(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the dataset's benchmark.

    Each row is checked by its own text, regardless of id. Null and empty texts are kept.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    findings = decontamination.find_contamination(
        ensure_min_partitions(docs, "doc_id"), benchmark
    )
    return decontamination.drop_contaminated(docs, findings)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return document chunks packed into 2048-token sequences that each preserve the source mix.

    Every row is packed; see ``packing.pack_documents`` for the output columns. ``ids_crc32`` is a
    checksum of each chunk's ``ids``.
    """
    encoder = TextEncoder(resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    chunks = packing.pack_documents(ensure_min_partitions(docs, "doc_id"), encoder)
    return chunks.select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "source", "ids"),
    )
