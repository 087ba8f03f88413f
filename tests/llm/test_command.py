import pytest

from tests.llm.samples import documents, make_edge_case_rows, collect_sorted_rows
from veilmart.llm import queries
from veilmart.llm.__main__ import main


def test_writes_result_and_refuses_to_overwrite_output(
    spark, dataset, tmp_path, capsys
):
    dataset_dir = dataset(documents=documents(spark, make_edge_case_rows()))
    output_dir = str(tmp_path / "counts")
    main(["unigram_token_counts", dataset_dir, output_dir])
    with pytest.raises(SystemExit):
        main(["shard_placement", dataset_dir, output_dir])
    assert "exists already" in capsys.readouterr().err
    expected = queries.unigram_token_counts(spark, dataset_dir)
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "*"
    ) == collect_sorted_rows(expected, "*")


def test_unknown_query_error_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        main(["nothing", "dataset", "output"])
    assert "similar_documents" in capsys.readouterr().err
