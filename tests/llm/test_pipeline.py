from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from veilmart.llm import stages
from veilmart.storage import materialize

BENCHMARK_ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)


def benchmark(spark):
    return spark.createDataFrame([(1, BENCHMARK_ITEM)], "item_id long, text string")


def test_each_stage_removes_only_its_target_content(spark, dataset):
    clean_rows = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(["en", "de", "ru"] * 4)
    ]
    dirty_rows = [
        (20, clean_rows[0][1]),
        (21, make_near_duplicate(clean_rows[1][1], 0, 1), "de"),
        (22, f"{generate_text(22, 80)}<{PASSAGE}>{generate_text(-22, 80)}"),
        (23, f"{generate_text(23, 80)}\n{PASSAGE}"),
        (24, PASSAGE),
        (25, f"{generate_text(25, 80)} {BENCHMARK_ITEM.upper()}"),
    ]
    dataset_dir = dataset(benchmark=benchmark(spark))
    docs = with_conflicting_columns(
        documents(spark, clean_rows + dirty_rows + make_edge_case_rows()[:-1])
    )
    dropped_ids_by_stage = [[100, 101, 102, 103], [20, 21, 105, 106], [24], [25]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_docs = materialize(stage(spark, docs, dataset_dir), "stage")
        assert output_docs.dtypes == docs.dtypes
        before, after = (
            Counter(row.doc_id for row in df.collect()) for df in (docs, output_docs)
        )
        assert after + Counter(dropped_ids) == before
        docs = output_docs

    texts = {row.doc_id: row.text for row in docs.collect()}
    assert [texts[row[0]] for row in clean_rows] == [row[1] for row in clean_rows]
    assert (texts[22], texts[23]) == (
        f"{generate_text(22, 80)}<>{generate_text(-22, 80)}",
        f"{generate_text(23, 80)}\n",
    )
    assert docs.filter("n_chars != length(text) OR spans != 'mine'").isEmpty()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, dataset_dir)
    assert collect_sorted_rows(
        pieces.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


@pytest.mark.parametrize(
    "texts, packed", [([], []), ([PASSAGE, PASSAGE, BENCHMARK_ITEM, None], [(0,)])]
)
def test_run_packs_documents_remaining_after_cleaning(spark, dataset, texts, packed):
    dataset_dir = dataset(documents=documents(spark, texts), benchmark=benchmark(spark))
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, dataset_dir), "doc_id") == packed
    )


def test_cli_writes_padded_sequences_to_new_directory(
    spark, dataset, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    dataset_dir = dataset(
        documents=documents(spark, [PASSAGE, BENCHMARK_ITEM]),
        benchmark=benchmark(spark),
    )
    corpus_pipeline.main(argv := [dataset_dir, str(tmp_path / "sequences")])
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    (sequence,) = spark.read.parquet(argv[1]).collect()
    assert (sequence.doc_ids, len(sequence.ids)) == ([0], 4 * 2048)


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(
        spark, [(1, "some words", None), (2, "123", None), (3, None, None)]
    )
    assert collect_sorted_rows(
        stages.keep_known_languages(spark, docs, ""), "doc_id"
    ) == [(1,)]


def test_span_boundary_inside_multibyte_character_yields_valid_utf8(spark):
    docs = documents(spark, [f"aé{PASSAGE}éb", f"c©{PASSAGE}èd", None, " "])
    deduplicated_docs = stages.cut_repeated_passages(spark, docs, "")
    assert collect_sorted_rows(deduplicated_docs, "doc_id", "text") == [
        (0, "ab"),
        (1, "cd"),
        (2, None),
        (3, " "),
    ]
