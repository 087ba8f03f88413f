import duckdb
import pytest

from tests.llm.samples import documents, sort_rows, collect_sorted_rows
from veilmart.llm import queries, sql
from veilmart.llm.corpus import read_corpus_table

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
DOCUMENT_QUERIES = [
    queries.repeated_passages,
    queries.packed_pieces,
    queries.unigram_token_counts,
    queries.shard_placement,
    queries.predicted_languages,
    queries.benchmark_overlap,
    queries.quality_scores,
    queries.similar_documents,
]


@pytest.fixture(scope="module")
def bare_dirs(spark, example_dir, tmp_path_factory):
    """Return paths to an empty dataset and a dataset with a single all-null document."""
    dataset_dirs = [tmp_path_factory.mktemp(name) for name in ("no-rows", "null-row")]
    empty_tables = {
        name: read_corpus_table(spark, example_dir, name).limit(0) for name in TABLES
    }
    for dataset_dir, doc_rows in zip(dataset_dirs, ([], [(None, None, None, None)])):
        for name, df in (
            empty_tables | {"documents": documents(spark, doc_rows)}
        ).items():
            df.write.parquet(str(dataset_dir / f"{name}.parquet"))
    return [str(dataset_dir) for dataset_dir in dataset_dirs]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES),
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS),
    ],
    ids=["benchmark", "embeddings", "documents"],
)
def test_query_matches_reference_sql(spark, example_dir, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{example_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement).fetchall()
    assert collect_sorted_rows(query(spark, example_dir), "*") == sort_rows(expected)


@pytest.mark.parametrize(
    "query", [*DOCUMENT_QUERIES, queries.embedding_duplicates, queries.archived_pages]
)
def test_empty_input_returns_no_rows(spark, bare_dirs, query):
    assert query(spark, bare_dirs[0]).collect() == []


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_all_null_document_returns_one_row(spark, bare_dirs, query):
    assert [row.doc_id for row in query(spark, bare_dirs[1]).collect()] == [None]
